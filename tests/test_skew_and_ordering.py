"""Tests that joins and running aggregates stay correct while spreading hot keys across tasks."""

import re

import pytest

from starcast.operators import skew
from starcast.operators.ordering import latest_per_key, top_per_group
from starcast.plans import feature_tables
from tests.support import assert_same_rows, final_plan, create_df


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: half the rows share one key and a quarter have a null key."""
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id % 97 ELSE 7 END AS key"
    return spark.range(4_000).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 50), 3) AS value"
    )


def test_detects_hot_keys_with_default_thresholds(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1L, id) AS key")
    hot_hash = spark.sql("SELECT xxhash64(-1L)").first()[0]
    hot_keys = skew.find_hot_keys(df, "key")
    assert list(hot_keys) == [hot_hash]
    assert hot_keys[hot_hash] >= 8


def test_large_lookup_is_prefiltered_with_broadcast_semi_join(spark):
    small_df = create_df(spark, [(1,), (1,), (None,), (-5,)], "key long")
    joined_df = skew.join_lookups(
        small_df, (spark.range(3_000_000).selectExpr("id AS key", "-id"), "key")
    )
    assert_same_rows(joined_df, [(1, -1), (1, -1), (None, None), (-5, None)])
    assert re.search("BroadcastHashJoin .* LeftSemi", final_plan(joined_df))


def test_repartitions_only_medium_sized_inputs(spark):
    def count_partitions(size):
        return skew.repartition_if_needed(
            spark.range(size, numPartitions=1).toDF("seq")
        ).rdd.getNumPartitions()

    parallelism = spark.sparkContext.defaultParallelism
    assert [count_partitions(size) for size in (100, 500_000, 10**12)] == [
        1,
        parallelism,
        1,
    ]


def test_top_per_group_applies_limit_before_shuffle(lopsided):
    plan = final_plan(top_per_group(lopsided, ["key"], ["value", "id"], 3, "place"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark, [("k", 2, None, 0), ("k", 1, 5, 7)], "key string, seq long, a int, b int"
    )
    assert_same_rows(latest_per_key(df, ["key"]), [("k", 2, None, 0)])


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = final_plan(feature_tables.last_tip_per_user(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,user_id:string,likes:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
