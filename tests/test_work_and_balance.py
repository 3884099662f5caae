"""Tests that collaborative filtering and search avoid redundant computation and partition skew."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from starcast.operators import matrix, skew
from starcast.plans import updates
from tests.support import write_table


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition (1/8 when evenly distributed)."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_stream_cf_scoring_expands_rating_histories_once(spark, small_dir, monkeypatch):
    calls, original_paired = [], matrix._paired
    monkeypatch.setattr(
        matrix, "_paired", lambda *args: calls.append(1) or original_paired(*args)
    )
    updates.stream_cf_scoring(spark, small_dir)
    assert len(calls) == 1
