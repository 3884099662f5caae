"""Jobs that incrementally update stored tables from all currently available input.

Streaming jobs replay their input table in micro-batches. When rerun with the same ``output_dir``,
each job resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.boosting import BoostedTrees
from starcast.plans._inputs import (
    load_feature_lookups,
    load_pairs_to_score,
    load_rating_matrix,
    load_or_fit_tree_model,
)
from starcast.sources import feeds
from starcast.sources.tables import read_table
from starcast.storage import exists, scratch_path
from starcast.stores.upserts import BusinessFeatureStore
from starcast.streaming import ingest, scoring
from starcast.streaming.runner import replay_as_stream


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rating updates into a table of the latest rating per user and business.

    ``status`` compares each rating with the initial table: ``inserted``, ``changed`` or
    ``unchanged``.
    """
    base_dir = output_dir or scratch_path(spark, "current_ratings")
    updates = replay_as_stream(
        read_table(spark, data_dir, "rating_updates"), f"{base_dir}/inbox"
    )
    ratings = read_table(spark, data_dir, "ratings")
    return ingest.maintain_ratings(ratings, updates, base_dir).catch_up()


def upsert_business_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming business profiles into the business feature store.

    ``status`` is ``inserted``, ``replaced`` or ``kept``. Rows are never deleted.
    """
    base_dir = output_dir or scratch_path(spark, "business_features")
    store = BusinessFeatureStore(spark, f"{base_dir}/table")
    store.start(read_table(spark, data_dir, "businesses"))
    lines = read_table(spark, data_dir, "json_lines")
    store.merge(
        feeds.load(feeds.BUSINESS_PROFILES, lines, f"{base_dir}/delivery").accepted
    )
    return store.read()


def stream_rating_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of training rating lines into a typed table."""
    base_dir = output_dir or scratch_path(spark, "ingested_ratings")
    lines = replay_as_stream(
        read_table(spark, data_dir, "csv_lines"), f"{base_dir}/inbox"
    )
    return ingest.ingest_rating_lines(lines, base_dir).catch_up()


def stream_rating_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the user and business means as new ratings arrive.

    Redelivered updates are deduplicated; ``update_count`` is the number of distinct updates applied.
    """
    base_dir = output_dir or scratch_path(spark, "rating_means")
    updates = replay_as_stream(
        read_table(spark, data_dir, "rating_updates"), f"{base_dir}/inbox"
    )
    return ingest.maintain_means(
        read_table(spark, data_dir, "ratings"), updates, base_dir
    ).catch_up()


def stream_user_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest feature row per user from the profile, review and tip streams."""
    base_dir = output_dir or scratch_path(spark, "user_features")
    streams = []
    for name in ("user_profiles", "reviews", "tips"):
        table = read_table(spark, data_dir, name).drop("review_text", "tip_text")
        streams.append(replay_as_stream(table, f"{base_dir}/inbox/{name}"))
    return ingest.maintain_user_features(*streams, base_dir).catch_up()


def stream_cf_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of pairs with item-based collaborative filtering against static ratings."""
    base_dir = output_dir or scratch_path(spark, "cf_scores")
    pairs = replay_as_stream(load_pairs_to_score(spark, data_dir), f"{base_dir}/inbox")
    return scoring.score_by_filtering(
        load_rating_matrix(spark, data_dir), pairs, base_dir
    ).catch_up()


def stream_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of pairs with a saved tree model, which is trained on the first run."""
    base_dir = output_dir or scratch_path(spark, "model_scores")
    lookups = load_feature_lookups(spark, data_dir).staged()
    if not exists(spark, f"{base_dir}/model"):
        load_or_fit_tree_model(spark, data_dir, lookups).save(
            spark, f"{base_dir}/model"
        )
    tree_model = BoostedTrees.load(spark, f"{base_dir}/model")
    pairs = replay_as_stream(load_pairs_to_score(spark, data_dir), f"{base_dir}/inbox")
    return scoring.score_by_model(tree_model, lookups, pairs, base_dir).catch_up()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the daily error of item-based collaborative filtering against incoming ratings.

    Returns one row per UTC day. A late-arriving rating updates the row for its event date.
    """
    base_dir = output_dir or scratch_path(spark, "daily_errors")
    updates = replay_as_stream(
        read_table(spark, data_dir, "rating_updates"), f"{base_dir}/inbox"
    )
    return scoring.monitor_errors(
        load_rating_matrix(spark, data_dir), updates, base_dir
    ).catch_up()
