"""Streaming jobs that score incoming pairs and monitor prediction error."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starcast.functions.errors import ERROR_BUCKETS, absolute_error, error_histogram
from starcast.operators import item_cf
from starcast.operators.boosting import BoostedTrees
from starcast.operators.evaluation import ERROR_DECIMALS
from starcast.operators.features import FeatureLookups
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import PAIR_COLUMNS, RATING_COLUMNS, usable
from starcast.stores.versioned import AppendTable, KeyedTable
from starcast.streaming.runner import StreamJob, foreach_batch_writer


def score_by_filtering(
    matrix: RatingMatrix, pairs: DataFrame, job_dir: str
) -> StreamJob:
    """Append each incoming pair's route and item-based CF prediction, using a static matrix.

    The sums used for similarity weights are precomputed once and looked up per batch.
    """
    matrix = matrix.for_many_batches()
    return _append_scores(
        pairs, job_dir, lambda batch_df: item_cf.predict(matrix, batch_df)
    )


def score_by_model(
    model: BoostedTrees, lookups: FeatureLookups, pairs: DataFrame, job_dir: str
) -> StreamJob:
    """Append each incoming pair's boosted-tree score, using static feature lookups."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = model.score(lookups.enrich(batch_df))
        return scored_df.select("seq", *PAIR_COLUMNS, "has_features", "model_score")

    return _append_scores(pairs, job_dir, score_batch)


def monitor_errors(matrix: RatingMatrix, updates: DataFrame, job_dir: str) -> StreamJob:
    """Maintain the daily RMSE and error histogram of item-based CF against incoming ratings.

    Ratings are deduplicated and aggregated by event date however late they arrive, so no watermark
    is used. The table stores daily sums, which late ratings simply increment.
    """
    matrix = matrix.for_many_batches()
    table = KeyedTable(updates.sparkSession, f"{job_dir}/table", ["rated_on"])
    error = absolute_error(decimals=ERROR_DECIMALS)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        daily_totals_df = (
            item_cf.predict(matrix, batch_df)
            .groupBy("rated_on")
            .agg(
                count("*").alias("evaluated_rows"),
                F.sum(error * error).alias("squared_error"),
                *error_histogram(error),
            )
        )
        table.add(daily_totals_df, batch_id)

    def read_metrics() -> DataFrame:
        rmse_expr = "sqrt(squared_error / evaluated_rows) AS rmse"
        return table.read().selectExpr(
            "rated_on", "evaluated_rows", rmse_expr, *ERROR_BUCKETS
        )

    valid_df = usable(updates).filter("rated_at IS NOT NULL")
    deduped_df = valid_df.selectExpr(
        *RATING_COLUMNS, "date(rated_at) AS rated_on"
    ).dropDuplicates(["seq"])
    return StreamJob(
        table.spark,
        foreach_batch_writer(deduped_df, job_dir, update_totals),
        read_metrics,
    )


def _append_scores(
    pairs: DataFrame, job_dir: str, score_batch: Callable[[DataFrame], DataFrame]
) -> StreamJob:
    table = AppendTable(pairs.sparkSession, f"{job_dir}/table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(score_batch(batch_df), batch_id)

    writer = foreach_batch_writer(
        pairs.select("seq", *PAIR_COLUMNS), job_dir, append_batch
    )
    return StreamJob(table.spark, writer, table.read)
