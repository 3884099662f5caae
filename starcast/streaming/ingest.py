"""Streaming ingestion jobs that keep the recommender's inputs up to date."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starcast.operators.features import (
    REVIEW_FEATURES,
    REVIEW_FIELDS,
    USER_FEATURES,
    USER_FIELDS,
    to_feature_exprs,
)
from starcast.operators.ratings import RATING_COLUMNS, aggregate_ratings_by_kind, usable
from starcast.sources.feeds import TRAINING_RATINGS, read_loaded_feed, to_storage_format
from starcast.stores.upserts import RatingStore
from starcast.stores.versioned import KeyedTable
from starcast.streaming.runner import StreamJob, foreach_batch_writer

# All columns in a group come from the user's row with the highest seq in that source.
_USER_COLUMNS_BY_SEQ = {
    "profile_seq": USER_FEATURES,
    "review_seq": REVIEW_FEATURES,
    "tip_seq": ("tip_likes",),
}


def ingest_rating_lines(lines: DataFrame, job_dir: str) -> StreamJob:
    """Parse incoming training lines into ``<job_dir>/table``, partitioned by ``status``."""
    parsed_df = to_storage_format(
        TRAINING_RATINGS, TRAINING_RATINGS.parse_each_alone(lines)
    )
    writer = parsed_df.writeStream.format("parquet").partitionBy("status")

    def read_accepted() -> DataFrame:
        return read_loaded_feed(
            lines.sparkSession, TRAINING_RATINGS, f"{job_dir}/table"
        ).accepted

    options = {
        "path": f"{job_dir}/table",
        "checkpointLocation": f"{job_dir}/checkpoint",
    }
    return StreamJob(lines.sparkSession, writer.options(**options), read_accepted)


def maintain_ratings(ratings: DataFrame, updates: DataFrame, job_dir: str) -> StreamJob:
    """Maintain the latest rating for each user-business pair, initialized from ``ratings``."""
    store = RatingStore(ratings.sparkSession, f"{job_dir}/table")
    store.start(ratings)
    writer = foreach_batch_writer(
        updates, job_dir, lambda batch_df, _: store.merge(batch_df)
    )
    return StreamJob(updates.sparkSession, writer, store.read)


def maintain_means(ratings: DataFrame, updates: DataFrame, job_dir: str) -> StreamJob:
    """Maintain the mean rating per user and per business, initialized from ``ratings``.

    Updates can be redelivered at any time, so they are deduplicated on ``seq`` without a watermark.
    """
    keys = ["kind", "entity_id"]
    table = KeyedTable(ratings.sparkSession, f"{job_dir}/table", keys)
    table.upsert(
        aggregate_ratings_by_kind(ratings).selectExpr("*", "0L AS update_count"),
        version=0,
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate_ratings_by_kind(batch_df).selectExpr(
            "*", "rating_count AS update_count"
        )
        table.add(totals_df, version=batch_id + 1)

    def read_means() -> DataFrame:
        mean_expr = "star_total / rating_count AS mean_stars"
        return table.read().selectExpr(*keys, "rating_count", "update_count", mean_expr)

    deduped_df = usable(updates).select(*RATING_COLUMNS).dropDuplicates(["seq"])
    return StreamJob(
        table.spark,
        foreach_batch_writer(deduped_df, job_dir, update_totals),
        read_means,
    )


def maintain_user_features(
    profiles: DataFrame, reviews: DataFrame, tips: DataFrame, job_dir: str
) -> StreamJob:
    """Maintain one row per user from their latest profile, review and tip, in any arrival order."""
    source_dfs = [
        profiles.selectExpr(
            "user_id", "seq AS profile_seq", *to_feature_exprs("u", USER_FIELDS)
        ),
        reviews.selectExpr(
            "user_id", "seq AS review_seq", *to_feature_exprs("r", REVIEW_FIELDS)
        ),
        tips.selectExpr("user_id", "seq AS tip_seq", "likes AS tip_likes"),
    ]
    updates_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )
    table = KeyedTable(profiles.sparkSession, f"{job_dir}/table", ["user_id"])
    latest_exprs = [
        expr(f"max({seq_col}) AS {seq_col}") for seq_col in _USER_COLUMNS_BY_SEQ
    ] + [
        expr(f"max_by({column}, {seq_col}) AS {column}")
        for seq_col, columns in _USER_COLUMNS_BY_SEQ.items()
        for column in columns
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = (
            batch_df.unionByName(table.rows_for(batch_df))
            if table.version >= 0
            else batch_df
        )
        table.upsert(combined_df.groupBy("user_id").agg(*latest_exprs), batch_id)

    writer = foreach_batch_writer(
        updates_df.filter("user_id IS NOT NULL"), job_dir, upsert_batch
    )
    return StreamJob(table.spark, writer, table.read)
