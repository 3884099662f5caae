"""Tests for training MLlib-equivalent models from a single binned copy of a large table."""

from functools import partial

import numpy as np
import pytest

from starcast.operators import binned_trees
from starcast.operators.boosting import BoostingSettings
from starcast.plans.trees import _load_training_and_held_out
from starcast.storage import stage

TREE_PARAMS = {"tree_count": 3, "max_depth": 3}
CANDIDATES = {
    "plain": BoostingSettings(features=("x", "y", "z"), **TREE_PARAMS),
    "fewer": BoostingSettings(learning_rate=0.5, features=("z", "x"), **TREE_PARAMS),
    "restrained": BoostingSettings(
        features=("x", "y"), min_leaf_rows=900, min_gain=0.05, **TREE_PARAMS
    ),
    "no_split": BoostingSettings(features=("x",), min_gain=100.0, **TREE_PARAMS),
}


@pytest.fixture(scope="module")
def table(spark):
    """Build a table larger than the split sample, with nulls, zeros and duplicate ``seq`` values."""
    features_df = spark.range(30_000, numPartitions=3).selectExpr(
        "id % 25000 AS seq",
        "string(id) AS user_id",
        "'b' AS business_id",
        "randn(1) AS x",
        "if(rand(2) < 0.1, NULL, int(rand(3) * 5)) AS y",
        "int(pow(rand(4), 4) * 200) AS z",
    )
    label_expr = "sin(x) + coalesce(y, 7) / 3 + sqrt(z) / 9 + rand(5) AS label"
    return stage(features_df.selectExpr("*", label_expr), "table")


def test_low_cardinality_features_share_a_histogram_pass(monkeypatch):
    bin_counts = [3, 32, 2, 30, 5, 1]
    columns = [4, 1, 0, 5, 3, 2]
    rng = np.random.default_rng(0)
    bins = np.array(
        [rng.integers(num_bins, size=500) for num_bins in bin_counts], np.uint8
    )
    labels = rng.random(500)
    expected = [
        [np.bincount(bins[i], weights, 32) for i in columns]
        for weights in (None, labels)
    ]
    calls, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )
    stump = [[binned_trees._Node()]]
    (actual,) = binned_trees._build_histograms(
        stump, 0.1, columns, bin_counts, [0], bins, labels
    )
    assert np.allclose(actual, expected) and len(calls) == 4


def test_identical_aggregations_are_computed_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    def scale_labels(factor, bins, labels):
        call_count.add(1)
        return factor * labels

    blocks = spark.sparkContext.parallelize([(None, np.ones(1))], 1)
    sums = binned_trees._aggregate_blocks(
        blocks, [partial(scale_labels, factor) for factor in (2, 3, 2)]
    )
    assert np.hstack(sums).tolist() == [2, 3, 2] and call_count.value == 2
