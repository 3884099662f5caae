"""Read raw text files into a DataFrame of numbered lines."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from starcast.storage import stage


def read_feed_lines(
    spark: SparkSession,
    feed_paths: dict[str, list[str]],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read each feed's files or directories as ``seq``, ``feed``, ``file_name`` and ``line_text``.

    ``seq`` orders a feed's lines by file name, then by position in the file, and defines the order
    for last-record-wins deduplication. Large files are still read in parallel splits. Numbering
    requires staging the lines; ``transform`` can parse them and drop the raw text beforehand.
    """
    feed_dfs = [
        placed(spark.read.text(paths), feed_name).withColumnRenamed(
            "value", "line_text"
        )
        for feed_name, paths in feed_paths.items()
    ]
    return assign_seq(transform(reduce(DataFrame.union, feed_dfs)))


def placed(scan_df: DataFrame, feed_name: str) -> DataFrame:
    """Tag scanned rows with feed, file, block offset and a ``seq`` increasing within each block."""
    return scan_df.select(
        monotonically_increasing_id().alias("seq"),
        lit(feed_name).alias("feed"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        "*",
    )


def assign_seq(df: DataFrame) -> DataFrame:
    """Renumber the output of ``placed`` so ``seq`` runs from 1 across each feed's files."""
    # Splits and row IDs can change between reads, so stage the rows to scan the files only once.
    staged_df = stage(df, "lines")
    block_keys = ["feed", "file_name", "block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("feed").orderBy(*block_keys)
    )
    # One row per file block.
    offsets_df = (
        staged_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("seq").alias("last_seq"))
        .select(*block_keys, (cumulative_lines - col("last_seq")).alias("offset"))
    )
    return (
        staged_df.join(stage(offsets_df, "blocks"), block_keys, "left")
        .withColumn("seq", expr("seq + offset"))
        .select(*df.drop("block_start").columns)
    )
