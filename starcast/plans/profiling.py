"""Jobs that profile features and their source data to guide feature selection."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import feature_reports
from starcast.operators.features import training_rows
from starcast.operators.ratings import PAIR_COLUMNS
from starcast.plans._inputs import (
    load_feature_lookups,
    load_labelled_pairs,
    load_pairs_to_score,
)
from starcast.sources.tables import read_table


def feature_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many training and scoring rows are missing features, and from which lookup.

    Returns one row per dataset and combination of matched user profile, business profile and review.
    """
    training = _load_training_rows(spark, data_dir).selectExpr(
        "'training' AS dataset", "seq", *PAIR_COLUMNS
    )
    scoring = load_pairs_to_score(spark, data_dir).selectExpr(
        "'scoring' AS dataset", "seq", *PAIR_COLUMNS
    )
    return feature_reports.lookup_coverage(
        training.union(scoring),
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "businesses"),
        read_table(spark, data_dir, "reviews"),
    )


def review_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the latest-review feature leaks the target rating."""
    training = _load_training_rows(spark, data_dir).selectExpr(
        "'training' AS dataset", "*"
    )
    held_out = load_labelled_pairs(spark, data_dir).selectExpr(
        "'held_out'", "seq", *PAIR_COLUMNS, "stars"
    )
    reviews = read_table(spark, data_dir, "reviews")
    return feature_reports.review_leakage(training.union(held_out), reviews)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's summary statistics and label correlation on the training set."""
    training = _load_training_rows(spark, data_dir)
    return feature_reports.summarise_features(
        training, load_feature_lookups(spark, data_dir)
    )


def feature_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between the training and scoring sets.

    ``max_gap`` is the Kolmogorov-Smirnov statistic, from 0 (identical) to 1 (no overlap).
    """
    return feature_reports.shift(
        _load_training_rows(spark, data_dir),
        load_pairs_to_score(spark, data_dir),
        load_feature_lookups(spark, data_dir),
    )


def approx_feature_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 quantile bins per feature, the split candidates for tree training.

    Returns 31 rows per feature. A value that spans several bins is repeated as each one's cut point.
    """
    training = _load_training_rows(spark, data_dir)
    return feature_reports.compute_bin_edges(
        training, load_feature_lookups(spark, data_dir)
    )


def attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each business attribute and how ratings vary with it, to find new binary features."""
    return feature_reports.profile_attributes(
        read_table(spark, data_dir, "businesses"),
        read_table(spark, data_dir, "ratings"),
    )


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters in each business category.

    ``rating_count`` is exact; ``rater_estimate`` is typically within 1% of the true count.
    """
    return feature_reports.estimate_audience_sizes(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "businesses"),
    )


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(read_table(spark, data_dir, "ratings"))
