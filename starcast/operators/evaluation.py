"""Evaluation metrics for rating predictions and recommendation lists.

``scored_pairs`` arguments hold labelled pairs with a ``prediction`` and, where needed, a ``route``.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    percentile_approx,
    row_number,
    struct,
)

from starcast.functions.errors import absolute_error, error_summary, rmse
from starcast.functions.similarity import desc_rounded
from starcast.operators import item_cf, user_cf
from starcast.operators.matrix import REQUEST_KEY, RatingMatrix
from starcast.operators.ordering import top_per_group
from starcast.operators.ratings import PAIR_COLUMNS, RATING_COLUMNS, labelled, usable
from starcast.operators.skew import is_small_input, join_lookups, partition_count
from starcast.session import run_concurrently
from starcast.storage import prompt_shuffle_cleanup, stage, stage_result

ERROR_DECIMALS = 9


def prediction_errors(pairs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``prediction`` and absolute ``error`` to each labelled pair, or nulls if unmatched.

    Predictions are deduplicated per pair, keeping the highest value.
    """
    deduplicated = predictions.groupBy(*PAIR_COLUMNS).agg(
        F.max("prediction").alias("prediction")
    )
    return join_lookups(labelled(pairs), (deduplicated, PAIR_COLUMNS)).select(
        *pairs.columns, "prediction", absolute_error().alias("error")
    )


def error_report(errors: DataFrame) -> DataFrame:
    """Summarise ``prediction_errors`` in one row: matched and unmatched counts, RMSE and histogram."""
    evaluated_count, *metrics = error_summary(col("error"))
    return errors.agg(
        evaluated_count, count_if(isnull("error")).alias("unmatched_rows"), *metrics
    )


def compare_predictors(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute RMSE and MAE on the labelled pairs for each ``method`` that uses only ratings."""
    pairs = labelled(pairs)
    cf_predictors = {
        "item_cf": partial(item_cf.predict, matrix, pairs),
        "item_cf_one_star": partial(
            item_cf.predict, matrix, pairs, item_cf.CoRaters.ONE_STAR
        ),
        "user_cf": partial(user_cf.predict, matrix, pairs),
    }
    scores = matrix.with_means(pairs).selectExpr(
        "seq",
        "stars",
        "overall_mean",
        "coalesce(user_mean, overall_mean) AS user_mean",
        "coalesce(business_mean, overall_mean) AS business_mean",
    )

    def run_predictor(method: str) -> DataFrame:
        return cf_predictors[method]().selectExpr("seq", f"prediction AS {method}")

    spark = pairs.sparkSession
    jobs = [partial(run_predictor, method) for method in cf_predictors]
    if is_small_input(matrix.pages):
        predictions = run_concurrently(spark, *jobs)
    else:
        # Run sequentially: each method saturates the cluster. Only its predictions stay on disk.
        predictions = [stage_result(spark, "predictions", job) for job in jobs]
    for method_predictions in predictions:
        scores = scores.join(method_predictions, "seq")
    metric_structs = [
        struct(
            lit(method).alias("method"),
            count("*").alias("evaluated_rows"),
            rmse(absolute_error(method)).alias("rmse"),
            avg(absolute_error(method)).alias("mae"),
        )
        for method in ("overall_mean", "user_mean", "business_mean", *cf_predictors)
    ]
    return aggregate_to_rows(scores, metric_structs)


def errors_by_segment(scored_pairs: DataFrame, user_totals: DataFrame) -> DataFrame:
    """Compute RMSE and the error histogram per route and user rating-count bucket."""
    history_bucket = expr("""
        CASE WHEN rating_count IS NULL THEN '0' WHEN rating_count < 5 THEN '1-4'
             WHEN rating_count < 20 THEN '5-19' ELSE '20+'
        END AS history_band
    """)
    return (
        join_lookups(
            scored_pairs, (user_totals.select("user_id", "rating_count"), "user_id")
        )
        .groupBy("route", history_bucket)
        .agg(*error_summary(absolute_error(decimals=ERROR_DECIMALS)))
    )


def calibration(scored_pairs: DataFrame) -> DataFrame:
    """Compare mean predicted and actual ratings per route and prediction rounded to half a star."""
    bucket = expr(
        f"floor(round(prediction, {ERROR_DECIMALS}) * 2 + 0.5) / 2D AS predicted_stars"
    )
    return scored_pairs.groupBy("route", bucket).agg(
        count("*").alias("evaluated_rows"),
        avg("prediction").alias("mean_prediction"),
        avg("stars").alias("mean_stars"),
    )


def error_quantiles(
    scored_pairs: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate absolute error quantiles per route and for ``all``, with rank error within 0.1%."""
    levels = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        absolute_error(decimals=ERROR_DECIMALS), levels, accuracy=2_000
    )
    return (
        scored_pairs.withColumn("route", expr("explode(array(route, 'all'))"))
        .groupBy("route")
        .agg(count("*").alias("evaluated_rows"), quantiles.alias("error_value"))
        .withColumn("percent_level", lit(list(percentiles)))
        .selectExpr(
            "route", "evaluated_rows", "inline(arrays_zip(percent_level, error_value))"
        )
        .select("route", "percent_level", "evaluated_rows", "error_value")
    )


def top_error_businesses(scored_pairs: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` businesses with the highest total squared error."""
    sort_order = [desc_rounded("squared_error", decimals=6), "business_id"]
    top_errors = (
        scored_pairs.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            expr("count(*) AS evaluated_rows"),
            expr("sum(pow(prediction - stars, 2)) AS squared_error"),
            expr(f"round(avg(prediction - stars), {ERROR_DECIMALS}) AS mean_error"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_order)).alias("error_rank")
    return top_errors.select(
        "business_id", rank, "evaluated_rows", "squared_error", "mean_error"
    )


def ndcg_per_user(scored_pairs: DataFrame, k: int = 5) -> DataFrame:
    """Compute NDCG@k of the predicted ranking for each user with at least two distinct pairs."""
    # Emit each pair twice: once for the user's predicted ranking and once for the ideal ranking.
    stacked = stage(scored_pairs, "predicted").selectExpr(
        *PAIR_COLUMNS,
        "stars",
        "stack(2, false, prediction, true, stars) AS (is_ideal, merit)",
    )
    top_pairs = top_per_group(
        stacked,
        ["user_id", "is_ideal"],
        [desc_rounded("merit"), "business_id"],
        k,
        "place",
    )
    gains = top_pairs.groupBy("user_id").agg(
        expr("sum(stars / log2(place + 1)) FILTER (WHERE NOT is_ideal) AS dcg"),
        expr("sum(stars / log2(place + 1)) FILTER (WHERE is_ideal) AS ideal_dcg"),
    )
    pair_counts = stacked.groupBy("user_id").agg(
        count_if("is_ideal").alias("pair_count")
    )
    return (
        pair_counts.filter("pair_count >= 2")
        .join(gains, "user_id")
        .withColumn("ndcg", expr("least(try_divide(dcg, ideal_dcg), 1D)"))
    )


def hit_rates(
    recs: DataFrame,
    liked: DataFrame,
    cutoffs: Sequence[int] = (1, 3, 5, 10),
    join_keys: list[str] = PAIR_COLUMNS,
) -> DataFrame:
    """Compute the recommendation hit rate on the distinct ``liked`` pairs at each top-k cutoff."""
    liked_with_rank = join_lookups(
        liked, (recs.select(*join_keys, "list_rank"), join_keys)
    )
    metric_structs = [
        struct(
            lit(k).alias("list_size"),
            expr("count(*) AS liked_pairs"),
            expr(f"count_if(list_rank <= {k}) AS hits"),
            expr(f"try_divide(count_if(list_rank <= {k}), count(*)) AS hit_rate"),
        )
        for k in cutoffs
    ]
    return aggregate_to_rows(liked_with_rank, metric_structs)


def compare_recommendation_lists(
    recs_by_method: Mapping[str, DataFrame], liked: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the hit rate on ``liked`` pairs and the ``catalogue`` coverage for each ``method``.

    All inputs must be deduplicated. A method with no recommendations still produces a row.
    """
    liked_count, catalogue_size = (
        lit(df.count()).cast("long") for df in (liked, catalogue)
    )
    reports = [
        recs.select(*PAIR_COLUMNS)
        .join(
            liked.select(*PAIR_COLUMNS, lit(True).alias("is_liked")),
            PAIR_COLUMNS,
            "left",
        )
        .agg(
            lit(method).alias("method"),
            liked_count.alias("liked_pairs"),
            catalogue_size.alias("catalogue_size"),
            count("*").alias("listed_rows"),
            count_distinct("user_id").alias("listed_users"),
            count_distinct("business_id").alias("listed_businesses"),
            count("is_liked").alias("hits"),
        )
        for method, recs in recs_by_method.items()
    ]
    return reduce(DataFrame.union, reports).selectExpr(
        "*",
        "try_divide(hits, liked_pairs) AS hit_rate",
        "try_divide(listed_businesses, catalogue_size) AS coverage",
    )


def sweep_neighbourhood_sizes(
    matrix: RatingMatrix,
    pairs: DataFrame,
    neighbour_limits: Sequence[int] = (1, 2, 5, 10, 20, 50),
) -> DataFrame:
    """Compute item-based CF RMSE for each limit k, using only each pair's top-k neighbours."""
    pairs = labelled(pairs)
    top_neighbours = top_per_group(
        item_cf.weighted_neighbours(matrix, pairs),
        REQUEST_KEY,
        item_cf.neighbour_sort_order(),
        max(neighbour_limits) + 1,
        "place",
    )
    rank_filters = {k: f"FILTER (WHERE place <= {k})" for k in neighbour_limits}
    scores = top_neighbours.groupBy(*REQUEST_KEY).agg(
        count("weight").alias("kept"),
        *[
            expr(
                f"sum(weight * stars) {rank_filter} / sum(weight) {rank_filter} AS first_{k}"
            )
            for k, rank_filter in rank_filters.items()
        ],
    )
    metric_structs = [
        struct(
            lit(k).alias("max_neighbours"),
            expr("count(*) AS evaluated_rows"),
            expr(f"count_if(kept > {k}) AS shortened_rows"),
            rmse(expr(f"stars - coalesce(first_{k}, fallback_stars)")).alias("rmse"),
        )
        for k in neighbour_limits
    ]
    return aggregate_to_rows(
        join_lookups(matrix.with_means(pairs), (scores, REQUEST_KEY)), metric_structs
    )


def cross_validate(ratings: DataFrame, folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation of item-based CF and return the RMSE per fold.

    Duplicate pairs are assigned to the same fold. Ids are prefixed with the test fold, so the
    training sets form disjoint blocks of one matrix and all folds can be scored in a single pass.
    Large inputs use one pass per fold, so only one fold's intermediate tables and shuffle files
    are on disk at a time.
    """
    spark = ratings.sparkSession
    valid_df = usable(ratings).select(*RATING_COLUMNS)
    pair_folds = valid_df.groupBy(*PAIR_COLUMNS).agg(
        expr(f"int(pmod(min(seq), {folds})) AS fold")
    )
    assigned = join_lookups(valid_df, (pair_folds, PAIR_COLUMNS)).repartition(
        partition_count(valid_df), "seq"
    )
    with prompt_shuffle_cleanup(spark):
        assigned = stage(assigned, "folds")
    batches = (
        [range(folds)]
        if is_small_input(valid_df)
        else [range(i, i + 1) for i in range(folds)]
    )
    errors = [
        stage_result(spark, "errors", partial(_fold_errors, assigned, batch))
        for batch in batches
    ]
    return reduce(DataFrame.union, errors)


def _fold_errors(assigned: DataFrame, folds: range) -> DataFrame:
    prefixed_ids = {name: concat_ws(":", "fold", name) for name in PAIR_COLUMNS}
    other_folds = expr(
        f"explode(array_remove(sequence({folds[0]}, {folds[-1]}), fold))"
    )
    train_df = assigned.withColumn("fold", other_folds).withColumns(prefixed_ids)
    test_df = assigned.filter(col("fold").isin(*folds)).withColumns(prefixed_ids)

    # One row per fold, so this is small enough to broadcast.
    train_stats = train_df.groupBy("fold").agg(
        count("*").alias("training_rows"), avg("stars").alias("fold_mean")
    )
    test_metrics = (
        item_cf.predict(RatingMatrix.of(train_df), test_df)
        .join(broadcast(train_stats), "fold", "left")
        .groupBy("fold")
        .agg(
            expr("count(*) AS evaluated_rows"),
            expr("count_if(route = 'cf') AS cf_rows"),
            rmse(expr("stars - if(route = 'cold_both', fold_mean, prediction)")).alias(
                "rmse"
            ),
        )
    )
    return (
        assigned.sparkSession.range(folds.start, folds.stop, numPartitions=1)
        .selectExpr("int(id) AS fold")
        .join(train_stats.drop("fold_mean"), "fold", "left")
        .join(test_metrics, "fold", "left")
        .fillna(0, subset=["training_rows", "evaluated_rows", "cf_rows"])
    )


def aggregate_to_rows(df: DataFrame, metric_structs: Sequence[Column]) -> DataFrame:
    """Aggregate in a single pass and return one row per struct, even if the input is empty."""
    return df.agg(array(*metric_structs).alias("results")).selectExpr("inline(results)")
