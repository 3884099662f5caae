"""Tests that jobs comparing two tree models prepare their shared training data only once."""

from functools import partial

import pytest

from starcast.operators import boosting, features, tuning
from starcast.operators.boosting import BoostingSettings
from starcast.plans import trees
from starcast.sources.tables import read_table
from tests.support import assert_same_rows

single_tree_settings = partial(BoostingSettings, tree_count=1)


@pytest.fixture(autouse=True)
def short_fits(monkeypatch):
    monkeypatch.setattr(trees, "BoostingSettings", single_tree_settings)


def test_both_review_feature_sets_share_one_fit_call(spark, small_dir, monkeypatch):
    calls, fit_each = [], boosting.fit_each
    monkeypatch.setattr(
        boosting, "fit_each", lambda *args: calls.append(1) or fit_each(*args)
    )
    actual_df = trees.leak_free_model_comparison(spark, small_dir)
    assert len(calls) == 1

    reviews_df = read_table(spark, small_dir, "reviews")
    splits = trees._load_training_and_held_out(spark, small_dir)
    training_df, held_out_df = (
        features.without_own_review(df, reviews_df) for df in splits
    )
    expected_df = tuning.evaluate_models(
        {"leak_free": boosting.fit(training_df, single_tree_settings())},
        held_out_df,
        "name",
    )
    assert_same_rows(actual_df.filter("review_features = 'leak_free'"), expected_df)
