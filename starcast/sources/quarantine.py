"""Count and quarantine rejected input lines, with their source location and rejection reason."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starcast.operators.ordering import rank_within_group
from starcast.sources.feeds import LoadedFeed
from starcast.storage import publish_table


class BrokenDelivery(ValueError):
    """Raised when a strict run finds rejected lines. ``counts`` holds the count per feed."""

    def __init__(self, counts: dict[str, int], path: str):
        summary = ", ".join(f"{feed} {count}" for feed, count in counts.items())
        super().__init__(f"lines were rejected ({summary}); they are listed in {path}")
        self.counts = counts


def count_rejected_lines(loaded_feeds: Mapping[str, LoadedFeed]) -> dict[str, int]:
    """Return the number of rejected lines per feed, including feeds with none."""
    counts_df = (
        _union_feed_lines(loaded_feeds)
        .filter("status = 'rejected'")
        .groupBy("feed")
        .count()
    )
    return dict.fromkeys(loaded_feeds, 0) | dict(counts_df.collect())


def write_rejected(loaded_feeds: Mapping[str, LoadedFeed], path: str) -> DataFrame:
    """Publish rejected lines with their per-file ``line_no`` and rejection ``reason``."""
    rejected_df = (
        rank_within_group(
            _union_feed_lines(loaded_feeds), ["feed", "file_name"], ["seq"]
        )
        .filter("status = 'rejected'")
        .selectExpr(
            "feed", "file_name", "place AS line_no", "seq", "reason", "line_text"
        )
    )
    return publish_table(rejected_df, path)


def _union_feed_lines(loaded_feeds: Mapping[str, LoadedFeed]) -> DataFrame:
    feed_dfs = [
        feed.lines.withColumn("feed", lit(name)) for name, feed in loaded_feeds.items()
    ]
    return reduce(DataFrame.union, feed_dfs)
