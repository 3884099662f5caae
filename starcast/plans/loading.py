"""Jobs that parse raw input lines into typed tables and quarantine rejected lines."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.session import run_concurrently
from starcast.sources import feeds
from starcast.sources.quarantine import (
    BrokenDelivery,
    count_rejected_lines,
    write_rejected,
)
from starcast.sources.tables import read_table
from starcast.storage import scratch_path


def load_training_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the training ratings from CSV. With ``strict``, non-numeric stars fail the job."""
    feed = replace(feeds.TRAINING_RATINGS, strict=strict)
    return _load_feed(feed, read_table(spark, data_dir, "csv_lines"), output_dir)


def load_candidate_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the candidate pairs from CSV, with ground-truth stars where available."""
    return _load_feed(
        feeds.CANDIDATE_PAIRS, read_table(spark, data_dir, "csv_lines"), output_dir
    )


def load_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the id and the 15 model fields of each user profile from JSON Lines."""
    return _load_feed(
        feeds.USER_PROFILES, read_table(spark, data_dir, "json_lines"), output_dir
    )


def load_business_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load business profiles from JSON Lines.

    Attributes and hours are stored as maps and returned as key and value arrays, sorted by key.
    """
    profiles = _load_feed(
        feeds.BUSINESS_PROFILES, read_table(spark, data_dir, "json_lines"), output_dir
    )
    array_exprs = [
        f"sort_array(map_entries({column})).{field} AS {prefix}_{field}s"
        for column, prefix in (("attributes", "attribute"), ("hours", "hour"))
        for field in ("key", "value")
    ]
    return profiles.selectExpr("* EXCEPT (attributes, hours)", *array_exprs)


def load_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the user, stars and vote counts of each review from JSON Lines."""
    return _load_feed(
        feeds.REVIEWS, read_table(spark, data_dir, "json_lines"), output_dir
    )


def load_tips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the user and likes of each tip from JSON Lines."""
    return _load_feed(feeds.TIPS, read_table(spark, data_dir, "json_lines"), output_dir)


def input_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's accepted, incomplete, duplicate and rejected lines before a run.

    Returns one row per feed and file. A line is incomplete if it loads with a null numeric field,
    and a duplicate if its text exactly matches another accepted line in the same file.
    """
    return feeds.validate_lines(
        read_table(spark, data_dir, "csv_lines"),
        read_table(spark, data_dir, "json_lines"),
    )


def delivery_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine every rejected input line with its line number and rejection reason.

    With ``strict``, raises ``BrokenDelivery`` after writing if any line was rejected.
    """

    def load_named_feed(feed: feeds.Feed) -> tuple[str, feeds.LoadedFeed]:
        table_name = "csv_lines" if feed in feeds.CSV_FEEDS else "json_lines"
        lines = read_table(spark, data_dir, table_name)
        return feed.name, feeds.load(feed, lines, scratch_path(spark, feed.name))

    load_tasks = [
        partial(load_named_feed, feed) for feed in feeds.CSV_FEEDS + feeds.JSON_FEEDS
    ]
    loaded_feeds = dict(run_concurrently(spark, *load_tasks))
    path = output_dir or scratch_path(spark, "rejected")
    rejected = write_rejected(loaded_feeds, path)
    if strict and not rejected.isEmpty():
        raise BrokenDelivery(count_rejected_lines(loaded_feeds), path)
    return rejected


def _load_feed(feed: feeds.Feed, lines: DataFrame, output_dir: str | None) -> DataFrame:
    path = output_dir or scratch_path(lines.sparkSession, feed.name)
    return feeds.load(feed, lines, path).accepted.drop("file_name")
