"""Locate and load a delivery: a folder of raw CSV and JSON Lines files, plus the pairs to score."""

from collections.abc import Mapping
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from starcast.session import run_concurrently
from starcast.sources import feeds
from starcast.sources.lines import read_feed_lines
from starcast.storage import exists, glob_paths

# Default glob for each feed, relative to the input folder. It may match a file or a directory.
FEED_PATTERNS = {
    "train": "*train*.csv",
    "user": "user*.json",
    "business": "business*.json",
    "review": "review*.json",
    "tip": "tip*.json",
}
# The standard feature set does not use tips.
OPTIONAL_FEEDS = {"tip"}

_FEEDS = {feed.name: feed for feed in feeds.CSV_FEEDS + feeds.JSON_FEEDS}


def find_files(
    spark: SparkSession,
    input_folder: str,
    pairs_path: str,
    named: Mapping[str, str] | None = None,
) -> dict[str, list[str]]:
    """Return the input paths of each available feed. ``named`` overrides a feed's path or glob.

    To prevent held-out data from leaking into training, default patterns exclude the pairs files
    and must match only one path, and no file may belong to two feeds.
    """
    named = {**(named or {}), "pairs": pairs_path}
    if unknown_feeds := named.keys() - _FEEDS.keys():
        raise ValueError(f"there is no feed called {', '.join(sorted(unknown_feeds))}")
    pairs_files = glob_paths(spark, pairs_path)
    feed_paths = {}
    for name in _FEEDS:
        pattern = named.get(name) or f"{input_folder}/{FEED_PATTERNS[name]}"
        matches = glob_paths(spark, pattern)
        paths = [path for path in matches if name in named or path not in pairs_files]
        if len(paths) > 1 and name not in named:
            raise ValueError(
                f"the {name} feed could be any of {', '.join(paths)}; name its path"
            )
        if paths:
            feed_paths[name] = paths
        elif name in named or name not in OPTIONAL_FEEDS:
            raise FileNotFoundError(f"found no {name} feed at {pattern}")
    _check_no_overlapping_paths(feed_paths)
    return feed_paths


def load_files(
    spark: SparkSession, feed_paths: dict[str, list[str]], output_dir: str
) -> dict[str, feeds.LoadedFeed]:
    """Load each feed into ``<output_dir>/<feed>``, reusing any existing output."""

    def load_feed(name: str) -> feeds.LoadedFeed:
        feed = _FEEDS[name]
        source_paths = {name: feed_paths[name]}
        target_path = f"{output_dir}/{name}"
        if exists(spark, target_path):
            return feeds.read_loaded_feed(spark, feed, target_path)
        if isinstance(feed, feeds.CsvFeed):
            # Header detection depends on line order, so assign seq before parsing.
            return feeds.load(feed, read_feed_lines(spark, source_paths), target_path)
        parsed_df = read_feed_lines(
            spark,
            source_paths,
            lambda df: feeds.clear_accepted_line_text(feed.parse(df)),
        )
        return feeds.write_feed(feed, parsed_df, target_path)

    return dict(
        zip(
            feed_paths,
            run_concurrently(spark, *[partial(load_feed, name) for name in feed_paths]),
        )
    )


def _check_no_overlapping_paths(feed_paths: dict[str, list[str]]) -> None:
    feed_by_path = {
        PurePosixPath(path): name
        for name, paths in feed_paths.items()
        for path in paths
    }
    for name, paths in feed_paths.items():
        for path in map(PurePosixPath, paths):
            for other in {
                feed_by_path.get(prefix, name) for prefix in (path, *path.parents)
            } - {name}:
                raise ValueError(
                    f"{path} belongs to both the {name} feed and the {other} feed"
                )
