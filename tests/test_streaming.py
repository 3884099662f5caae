"""Tests that streaming jobs restart without losing or duplicating rows."""

from datetime import datetime

import pytest

from starcast.plans import filtering_sql, updates, updates_sql
from starcast.sources.tables import SCHEMAS
from starcast.streaming import ingest
from tests.support import assert_same_rows, create_df

SQL_OF_JOB = {
    updates.upsert_ratings: updates_sql.CURRENT_RATINGS,
    updates.stream_rating_means: updates_sql.CURRENT_MEANS,
    updates.stream_user_feature_refresh: updates_sql.CURRENT_USER_FEATURES,
    updates.stream_cf_scoring: filtering_sql.ITEM_CF_PREDICTIONS,
    updates.stream_error_monitor: updates_sql.DAILY_ERRORS,
}


def write_and_stream_rows(spark, input_dir, rows, table_name):
    create_df(spark, rows, table_name).coalesce(1).write.mode("append").parquet(
        str(input_dir)
    )
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(str(input_dir))


def test_deduplicates_events_across_restarts(spark, tmp_path):
    ratings_df = create_df(spark, [(1, "u", "b", 1.0)], "ratings")
    first_event = (1, "u", "b", 5.0, datetime(2024, 2, 1))
    late_event = (2, "u", "b", 3.0, datetime(2019, 1, 1))
    for rows in ([first_event], [first_event, late_event]):
        stream_df = write_and_stream_rows(
            spark, tmp_path / "inbox", rows, "rating_updates"
        )
        means_df = ingest.maintain_means(
            ratings_df, stream_df, str(tmp_path)
        ).catch_up()
    assert_same_rows(means_df, [("user", "u", 3, 2, 3.0), ("business", "b", 3, 2, 3.0)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "1").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_ingest_appends_new_files_and_keeps_rejected_lines(spark, tmp_path):
    def ingest_lines(rows):
        stream_df = write_and_stream_rows(spark, tmp_path / "inbox", rows, "csv_lines")
        job = ingest.ingest_rating_lines(stream_df, str(tmp_path))
        query = job.start(interval="0 seconds")
        query.processAllAvailable()
        query.stop()
        return job.read()

    ingest_lines([(1, "train", "a", "user,business,stars"), (2, "train", "a", "u,b,4")])
    accepted_df = ingest_lines([(3, "train", "b", "u,b,4"), (4, "pairs", "c", "u,b,4")])
    assert_same_rows(accepted_df, [(2, "a", "u", "b", 4.0), (3, "b", "u", "b", 4.0)])
    rejected_df = spark.read.parquet(str(tmp_path / "table")).filter(
        "status = 'rejected'"
    )
    assert_same_rows(
        rejected_df.select("file_name", "line_text"), [("a", "user,business,stars")]
    )
