"""Tests for boosted tree training, persistence, explanations, tuning and model refresh."""

from functools import partial

import numpy as np
import pytest

from starcast.operators import boosting, tuning
from starcast.operators.boosting import BoostingSettings
from starcast.operators.features import FEATURES, FLAG_ATTRIBUTES
from starcast.plans import trees as jobs
from starcast.plans._inputs import load_labelled_pairs, load_pairs_to_score
from starcast.plans.feature_tables_sql import TRAINING_FEATURE_TABLE
from starcast.session import run_concurrently
from starcast.stores.models import ModelRegistry
from tests.support import assert_same_rows, create_df, with_seq, relative_rmse, run_sql

REPORTS = (
    jobs.boosted_tree_predictions,
    jobs.boosted_tree_training,
    jobs.prediction_explanations,
    jobs.feature_importance,
    jobs.learning_rate_search,
    jobs.feature_group_comparison,
    jobs.leak_free_model_comparison,
    jobs.boosting_round_curve,
    jobs.tree_regularisation_search,
    jobs.model_refresh_after_updates,
)


def run_reports(spark, data_dir):
    tasks = [partial(job, spark, data_dir) for job in REPORTS]
    return dict(zip(REPORTS, run_concurrently(spark, *tasks)))


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    return run_reports(spark, medium_dir)


@pytest.fixture(scope="module")
def two_stumps(spark):
    """Return a model with two decision stumps and its training data.

    The label is 2 * x, plus 1 where y is null. The first stump splits on x, the second on y.
    """
    rows = [("u", "b", x, y, 2.0 * x + (y is None)) for x in (0, 1) for y in (7, None)]
    schema = "seq long, user_id string, business_id string, x int, y int, label double"
    train_df = create_df(spark, with_seq(rows), schema)
    settings = BoostingSettings(tree_count=2, max_depth=1, features=("x", "y"))
    return boosting.fit(train_df, settings), train_df


def test_second_tree_adds_residual_scaled_by_learning_rate(two_stumps):
    model, train_df = two_stumps
    scores = [row.model_score for row in model.score(train_df).orderBy("seq").collect()]
    expected = [
        initial_score + 0.23 * residual
        for initial_score in (0.5, 2.5)
        for residual in (-0.5, 0.5)
    ]
    assert scores == pytest.approx(expected)


def test_error_curve_has_null_validation_rmse_for_empty_validation_set(two_stumps):
    model, train_df = two_stumps
    curve_df = tuning.error_curve(model, train_df, train_df.limit(0))
    assert_same_rows(curve_df, [(1, 0.5, None), (2, 0.5 * 0.77, None)])


def test_fit_raises_without_valid_ratings(spark, barren_dir):
    with pytest.raises(ValueError, match="no usable ratings"):
        jobs.boosted_tree_predictions(spark, barren_dir)


def test_predictions_cover_all_pairs_and_beat_mean_baseline(spark, results, medium_dir):
    scored_df = results[jobs.boosted_tree_predictions]
    assert_same_rows(
        scored_df.drop("has_features", "model_score"),
        load_pairs_to_score(spark, medium_dir),
    )
    pdf = scored_df.toPandas()
    assert np.isfinite(pdf.model_score).all()
    assert pdf.model_score[~pdf.has_features].nunique() == 1
    assert relative_rmse(scored_df, medium_dir, "model_score") < 0.9


def test_contributions_sum_to_score_and_fit_is_deterministic(results):
    explanations_df = results[jobs.prediction_explanations]
    pdf = explanations_df.toPandas()
    assert np.allclose(
        pdf.base_score + pdf[list(FEATURES)].sum(axis=1), pdf.model_score
    )
    scores_df = explanations_df.drop("base_score", *FEATURES)
    assert_same_rows(scores_df, results[jobs.boosted_tree_predictions])


def test_training_summary(results, medium_dir):
    summary = results[jobs.boosted_tree_training].first()
    aggregates = "count(*), count(*) FILTER (NOT has_features), avg(label), stddev_pop(label), 20"
    expected = run_sql(
        medium_dir, f"SELECT {aggregates} FROM ({TRAINING_FEATURE_TABLE})"
    )
    assert_same_rows([summary[:5]], expected)
    assert summary.training_rmse < 0.9 * summary.label_std_dev
    default_run = results[jobs.learning_rate_search].where("rate_percent = 23").first()
    assert summary.training_rmse == pytest.approx(default_run.training_rmse)


def test_profile_mean_ratings_rank_high_in_feature_importance(results):
    importance_pdf = (
        results[jobs.feature_importance].toPandas().sort_values("feature_no")
    )
    assert tuple(importance_pdf.feature) == FEATURES
    assert (
        importance_pdf.importance.min() >= 0
        and importance_pdf.importance.sum() == pytest.approx(1)
    )
    feature_ranks = dict(zip(importance_pdf.feature, importance_pdf.importance_rank))
    best_flag_rank = min(feature_ranks[name] for name in FLAG_ATTRIBUTES)
    assert max(feature_ranks["u_average_stars"], feature_ranks["b_stars"]) < min(
        best_flag_rank, 11
    )


def test_learning_rate_search(spark, results, medium_dir):
    search_pdf = results[jobs.learning_rate_search].toPandas().set_index("rate_percent")
    assert sorted(search_pdf.index) == [5, 10, 23, 30, 50]
    assert list(search_pdf.index[search_pdf.is_best]) == [search_pdf.rmse.idxmin()]
    assert search_pdf.training_rmse[23] < search_pdf.training_rmse[5]
    assert set(search_pdf.evaluated_rows) == {
        load_labelled_pairs(spark, medium_dir).count()
    }
    rmse_ratio = relative_rmse(
        results[jobs.boosted_tree_predictions], medium_dir, "model_score"
    )
    assert search_pdf.rmse[23] / search_pdf.baseline_rmse[23] == pytest.approx(
        rmse_ratio
    )


def test_regularisation_search(results):
    search_pdf = results[jobs.tree_regularisation_search].toPandas()
    assert (search_pdf.smallest_leaf >= search_pdf.min_leaf_rows).all()
    assert (search_pdf.rmse < 0.9 * search_pdf.baseline_rmse).all()
    assert list(search_pdf.rmse[search_pdf.is_best]) == [search_pdf.rmse.min()]
    search_pdf = search_pdf.set_index(["min_leaf_rows", "gain_limited"])
    assert search_pdf.leaf_count[1, True] < search_pdf.leaf_count[1, False] <= 20 * 32
    default_run = results[jobs.learning_rate_search].where("rate_percent = 23").first()
    assert search_pdf.rmse[1, False] == pytest.approx(default_run.rmse)


def test_current_and_refreshed_models_beat_baseline_by_ten_percent(results):
    baseline_rmse = results[jobs.learning_rate_search].first().baseline_rmse
    assert (
        results[jobs.model_refresh_after_updates].toPandas().rmse.max()
        < 0.9 * baseline_rmse
    )


@pytest.mark.parametrize("cores", [1, 3])
def test_predictions_are_independent_of_parallelism(
    spark, results, medium_dir, monkeypatch, cores
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    job = jobs.boosted_tree_predictions
    assert_same_rows(job(spark, medium_dir), results[job])


def test_feature_groups(results):
    groups_pdf = (
        results[jobs.feature_group_comparison].toPandas().set_index("feature_set")
    )
    expected_counts = {
        "user": 15,
        "business": 21,
        "profiles": 36,
        "all": 40,
        "extended": 44,
    }
    assert groups_pdf.feature_count.to_dict() == expected_counts
    assert (groups_pdf.rmse < groups_pdf.baseline_rmse).all()
    assert groups_pdf.rmse["profiles"] < min(
        groups_pdf.rmse["user"], groups_pdf.rmse["business"]
    )


def test_removing_target_leakage_lowers_rmse(results):
    rmse_by_model = dict(
        results[jobs.leak_free_model_comparison].drop("evaluated_rows").collect()
    )
    default_run = results[jobs.learning_rate_search].where("rate_percent = 23").first()
    assert (
        rmse_by_model["leak_free"]
        < rmse_by_model["standard"]
        == pytest.approx(default_run.rmse)
    )


def test_reports_are_complete_and_finite_on_edge_case_data(spark, odd_dir):
    pair_count = load_pairs_to_score(spark, odd_dir).count()
    expected_counts = dict(
        zip(REPORTS, (pair_count, 1, pair_count, 40, 5, 5, 2, 50, 6, 2), strict=True)
    )
    for job, result_df in run_reports(spark, odd_dir).items():
        pdf = result_df.toPandas()
        assert len(pdf) == expected_counts[job]
        assert np.isfinite(pdf.select_dtypes("number")).all(axis=None)


def test_boosting_curve_matches_default_model_at_20_trees(results):
    curve_pdf = (
        results[jobs.boosting_round_curve]
        .toPandas()
        .set_index("tree_count")
        .sort_index()
    )
    assert list(curve_pdf.index) == list(range(1, 51))
    assert curve_pdf.training_rmse.is_monotonic_decreasing
    assert list(curve_pdf.index[curve_pdf.is_best]) == [curve_pdf.rmse.idxmin()]
    default_run = results[jobs.learning_rate_search].where("rate_percent = 23").first()
    assert curve_pdf.rmse[20] == pytest.approx(default_run.rmse)


def test_refreshed_model_is_promoted_only_if_rmse_improves(spark, small_dir, tmp_path):
    report_df = jobs.model_refresh_after_updates(spark, small_dir, str(tmp_path))
    current, refreshed = report_df.orderBy("model_name").collect()
    valid_filter = (
        "user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL"
    )
    added_count = run_sql(
        small_dir, f"SELECT DISTINCT seq FROM rating_updates WHERE {valid_filter}"
    ).num_rows
    assert refreshed.training_rows == current.training_rows + added_count
    assert refreshed.promoted == (refreshed.rmse < current.rmse) != current.promoted
    promoted = refreshed if refreshed.promoted else current
    assert (
        ModelRegistry(spark, str(tmp_path)).model_in_use().training_rows
        == promoted.training_rows
    )
    assert len(list((tmp_path / "models").iterdir())) == 2


def test_registered_model_is_inactive_until_promoted(spark, two_stumps, tmp_path):
    model, train_df = two_stumps
    registry = ModelRegistry(spark, str(tmp_path))
    first_model_name = registry.add(model, "first")
    assert registry.name_in_use() is None
    registry.promote(first_model_name)
    registry.add(model, "second")
    assert registry.name_in_use() == first_model_name
    loaded_model = registry.model_in_use()
    assert loaded_model.settings == model.settings
    assert_same_rows(loaded_model.score(train_df), model.score(train_df))
