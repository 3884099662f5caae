"""Feature profiling reports for training and scoring data.

Each feature depends only on the user or only on the business, so rows are pre-aggregated per user
and per business and the 40-column feature table is never built.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    xxhash64,
)

from starcast.functions.business import TRUE_TEXT, category_names
from starcast.functions.errors import rmse
from starcast.operators.features import (
    FEATURES,
    FeatureLookups,
    latest_business_profiles,
)
from starcast.operators.ordering import latest_per_key, running_sums
from starcast.operators.ratings import PAIR_COLUMNS, aggregate_ratings, usable
from starcast.operators.skew import join_lookups
from starcast.storage import stage


def sum_by_feature_value(
    df: DataFrame, lookups: FeatureLookups, measures: dict[str, str]
) -> DataFrame:
    """Sum each SQL expression in ``measures``, grouped by ``feature`` and non-null ``value``."""
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    lookup_specs = [(lookups.users, "user_id"), (lookups.businesses, "business_id")]
    matched_df = join_lookups(
        df.selectExpr(
            "seq",
            *PAIR_COLUMNS,
            *[f"{sql} AS {name}" for name, sql in measures.items()],
        ),
        *[(table.select(key), key) for table, key in lookup_specs],
        how="left_semi",
    )
    by_user, by_business = (
        matched_df.groupBy(key)
        .agg(*sum_exprs)
        .join(table, key)
        .drop(key)
        .unpivot(list(measures), None, "feature", "value")
        for table, key in lookup_specs
    )
    feature_values = by_user.union(by_business).filter("value IS NOT NULL")
    return feature_values.groupBy("feature", "value").agg(*sum_exprs)


def summarise_features(df: DataFrame, lookups: FeatureLookups) -> DataFrame:
    """Compute each feature's counts, range, mean, standard deviation and ``label`` correlation."""
    measures = {"n": "1", "labels": "label", "squares": "label * label"}
    feature_values = stage(
        sum_by_feature_value(df, lookups, measures), "feature_values"
    )
    means = feature_values.groupBy("feature").agg(
        expr("sum(n * value) / sum(n) AS mean_value"),
        expr("sum(labels) / sum(n) AS mean_label"),
    )
    # Broadcast the means (one row per feature). Mean-centring keeps the variance numerically stable
    # for values far from zero.
    summary = (
        feature_values.join(broadcast(means), "feature")
        .groupBy("feature", "mean_value")
        .agg(
            expr("sum(n) AS n"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("sum(n * pow(value - mean_value, 2)) AS sxx"),
            expr("sum((value - mean_value) * (labels - n * mean_label)) AS sxy"),
            expr("sum(squares - labels * mean_label) AS syy"),
        )
        .withColumn("sxx", expr("if(min_value < max_value, sxx, 0)"))
    )
    return (
        _feature_names(df.sparkSession)
        .join(summary, "feature", "left")
        .withColumn("row_count", df.selectExpr("count(*)").scalar())
        .selectExpr(
            "feature",
            "coalesce(n, 0) AS value_count",
            "row_count - coalesce(n, 0) AS null_count",
            "min_value",
            "max_value",
            "mean_value",
            "sqrt(sxx / n) AS std_dev",
            "if(sxx > 0 AND syy > 0, sxy / sqrt(sxx * syy), NULL) AS label_correlation",
        )
    )


def shift(
    training: DataFrame, scoring: DataFrame, lookups: FeatureLookups
) -> DataFrame:
    """Measure drift per feature: both datasets' null rates and the exact Kolmogorov-Smirnov distance."""
    combined_df = training.selectExpr("seq", *PAIR_COLUMNS, "1 AS is_training").union(
        scoring.selectExpr("seq", *PAIR_COLUMNS, "0 AS is_training")
    )
    measures = {"training": "is_training", "scoring": "1 - is_training"}
    counts = sum_by_feature_value(combined_df, lookups, measures)
    cdf_diff = "abs(try_divide(training, training_overall) - try_divide(scoring, scoring_overall))"
    ks_stats = (
        running_sums(counts, ["feature"], ["value"], list(measures))
        .groupBy("feature")
        .agg(
            *[F.max(name).alias(name) for name in measures],
            expr(f"max({cdf_diff}) AS max_gap"),
        )
    )

    def null_rate(dataset: str, df: DataFrame) -> Column:
        row_count = df.selectExpr("count(*)").scalar()
        return (1 - try_divide(coalesce(dataset, lit(0)), row_count)).alias(
            f"{dataset}_null_share"
        )

    all_features = _feature_names(training.sparkSession).join(
        ks_stats, "feature", "left"
    )
    return all_features.select(
        "feature",
        null_rate("training", training),
        null_rate("scoring", scoring),
        "max_gap",
    )


def compute_bin_edges(
    df: DataFrame, lookups: FeatureLookups, num_bins: int = 32
) -> DataFrame:
    """Compute equal-frequency bin edges for each feature.

    Cardinality is low relative to the row count, so exact quantiles are cheaper than a quantile
    sketch over all rows.
    """
    counts = sum_by_feature_value(df, lookups, {"own": "1"}).withColumn(
        "reached", col("own")
    )
    # Edge k is the smallest value whose cumulative fraction of rows reaches k / num_bins.
    return (
        running_sums(counts, ["feature"], ["value"], ["reached"])
        .selectExpr(
            "*",
            f"int((reached - own) * {num_bins} DIV reached_overall) + 1 AS first_cut",
            f"least(int(reached * {num_bins} DIV reached_overall), {num_bins - 1}) AS last_cut",
        )
        .filter("first_cut <= last_cut")
        .selectExpr(
            "feature",
            "explode(sequence(first_cut, last_cut)) AS cut_no",
            "reached_overall AS value_count",
            "value AS cut_value",
        )
    )


def lookup_coverage(
    df: DataFrame, profiles: DataFrame, businesses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count rows per ``dataset``, grouped by which of the three feature lookups they match."""
    sources = {
        "has_user": (profiles, "user_id"),
        "has_review": (reviews, "user_id"),
        "has_business": (businesses, "business_id"),
    }
    flagged_df = join_lookups(
        df,
        *[
            (table.select(key).distinct().withColumn(flag, lit(True)), key)
            for flag, (table, key) in sources.items()
        ],
    ).fillna(False, subset=list(sources))
    counts = flagged_df.groupBy(
        "dataset", "has_user", "has_business", "has_review"
    ).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT user_id) AS user_count"),
        expr("count(DISTINCT business_id) AS business_count"),
    )
    return _with_row_share(counts)


def review_leakage(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Measure target leakage per ``dataset`` by comparing ``r_stars`` with ``label``.

    When a user's latest review is for the business being predicted, its rating usually equals the
    label. If that is common in training but rare at inference, the model overfits to ``r_stars``.
    """
    latest_reviews = latest_per_key(
        reviews.selectExpr(
            "user_id", "seq", "business_id AS reviewed_id", "stars AS r_stars"
        ),
        ["user_id"],
    )
    leakage_stats = (
        join_lookups(
            df,
            (latest_reviews.drop("seq").filter("r_stars IS NOT NULL"), "user_id"),
            how="inner",
        )
        .groupBy("dataset", expr("(business_id = reviewed_id) IS TRUE AS own_business"))
        .agg(
            expr("count(*) AS row_count"),
            expr("avg(double(r_stars = label)) AS equal_share"),
            rmse(expr("r_stars - label")).alias("rmse"),
        )
    )
    return _with_row_share(leakage_stats)


def profile_attributes(businesses: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute counts per business attribute, and the mean rating where it is true versus elsewhere."""
    business_ratings = latest_business_profiles(businesses, "attributes").join(
        aggregate_ratings(ratings, "business_id"), "business_id", "left"
    )
    is_true = f"value = '{TRUE_TEXT}'"
    attribute_stats = (
        business_ratings.selectExpr(
            "*", "explode(attributes) AS (attribute_key, value)"
        )
        .groupBy("attribute_key")
        .agg(
            expr("count(*) AS business_count"),
            expr(f"count_if({is_true}) AS true_count"),
            expr("count(DISTINCT value) AS distinct_values"),
            expr(
                f"coalesce(sum(rating_count) FILTER (WHERE {is_true}), 0) AS true_ratings"
            ),
            expr(
                f"coalesce(sum(star_total) FILTER (WHERE {is_true}), 0) AS true_stars"
            ),
        )
    )
    totals = business_ratings.selectExpr(
        "struct(sum(rating_count) AS ratings, sum(star_total) AS stars)"
    )
    return attribute_stats.withColumn("whole", totals.scalar()).selectExpr(
        "attribute_key",
        "business_count",
        "true_count",
        "distinct_values",
        "try_divide(true_stars, true_ratings) AS mean_stars_true",
        "try_divide(whole.stars - true_stars, whole.ratings - true_ratings) AS mean_stars_other",
    )


def estimate_audience_sizes(
    ratings: DataFrame, businesses: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Compute the exact rating count and approximate distinct rater count per category.

    Raters are aggregated into one HyperLogLog sketch per business before the join, and the sketches
    are then merged per category. With 14 bits the standard error is about 0.8%.
    """
    rater_sketches = (
        usable(ratings)
        .groupBy("business_id")
        .agg(
            count("*").alias("ratings"),
            hll_sketch_agg(xxhash64("user_id"), sketch_bits).alias("raters"),
        )
    )
    business_categories = latest_business_profiles(businesses, "categories")
    return (
        rater_sketches.join(business_categories, "business_id")
        .withColumn("category", explode(category_names(col("categories"))))
        .groupBy("category")
        .agg(
            F.sum("ratings").alias("rating_count"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("rater_estimate"),
        )
    )


def _with_row_share(group_counts: DataFrame) -> DataFrame:
    dataset_row_count = F.sum("row_count").over(Window.partitionBy("dataset"))
    return group_counts.withColumn("row_share", col("row_count") / dataset_row_count)


def _feature_names(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(FEATURES))).alias("feature")
    )
