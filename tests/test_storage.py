"""Tests for atomic publishing, scratch and checkpoint directories, and idempotent merges."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starcast import storage
from starcast.plans import updates, updates_sql
from starcast.sources.tables import read_table
from starcast.stores.upserts import RatingStore
from tests.support import assert_matches_sql, write_table

KEY_VALUE_SCHEMA = "key string, value long"


def inject_failure(df):
    return df.filter("raise_error('made-up failure') IS NULL")


def test_failed_write_preserves_previous_table(spark, tmp_path):
    path = str(tmp_path / "table")
    storage.publish_table(spark.range(3), path)
    with pytest.raises(Exception, match="made-up failure"):
        storage.publish_table(inject_failure(spark.range(5)), path)
    assert spark.read.parquet(path).count() == 3


def test_failed_rename_restores_previous_table(spark, tmp_path):
    path = str(tmp_path / "table")
    storage.publish_table(spark.range(3), path)
    with pytest.raises(Exception, match="_pending-table|could not publish"):
        storage.publish(spark, path, write=lambda _: None, replace=True)
    assert spark.read.parquet(path).count() == 3


def test_overwrite_keeps_backup_of_previous_table(spark, tmp_path):
    for row_count in (3, 5):
        assert (
            storage.publish_table(
                spark.range(row_count), str(tmp_path / "table")
            ).count()
            == row_count
        )
    (backup_dir,) = tmp_path.glob("_replaced-table-*")
    assert list(backup_dir.glob("*.parquet"))


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_publish_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        storage.publish_table(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_scratch_dir_is_under_checkpoint_root_and_removed_on_scope_exit(spark):
    with storage.scratch_scope(spark):
        path = storage.scratch_path(spark, "name")
        assert path.startswith(storage.checkpoint_root(spark))
        assert storage.exists(spark, str(Path(path).parent))
    assert not storage.exists(spark, str(Path(path).parent))


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_only_auto_created_checkpoint_dir_is_removed_at_exit(monkeypatch, tmp_path):
    checkpoint_dirs, exit_handlers = [None], []
    monkeypatch.setattr(
        storage.atexit,
        "register",
        lambda cleanup, path, **_: exit_handlers.append((cleanup, path)),
    )
    local_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    for conf in ({"spark.checkpoint.dir": str(tmp_path)}, {}):
        storage.checkpoint_root(SimpleNamespace(conf=conf, sparkContext=local_context))
    assert Path(checkpoint_dirs[-1]).exists()
    for cleanup, path in exit_handlers:
        cleanup(path)
    assert tmp_path.exists() and not Path(checkpoint_dirs[-1]).exists()


def test_rating_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path
):
    store = RatingStore(spark, str(tmp_path))
    store.start(read_table(spark, odd_dir, "ratings"))
    for batch_filter in ("seq >= 250", "seq < 300", "seq >= 250"):
        store.merge(read_table(spark, odd_dir, "rating_updates").filter(batch_filter))
    assert_matches_sql(store.read(), odd_dir, updates_sql.CURRENT_RATINGS)


def test_business_feature_upsert_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        merged_df = updates.upsert_business_features(spark, odd_dir, str(tmp_path))
    assert_matches_sql(merged_df, odd_dir, updates_sql.CURRENT_BUSINESS_FEATURES)
