"""DataFrame helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
    xxhash64,
)

# Ids may be null or duplicated, so results are joined back on a composite key of id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]
# Row limit for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000
SMALL_BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_hash() -> Column:
    return xxhash64(text_or_empty())


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using ``lower`` as a fast path for all-ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and broadcast it if small, avoiding a shuffle join."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against the materialized ``rejected`` table, keeping all columns."""
    rejected_keys = rejected.select(*DOCUMENT_KEY).toDF("rejected_id", "rejected_hash")
    join_condition = documents["doc_id"].eqNullSafe(rejected_keys["rejected_id"]) & (
        text_hash() == rejected_keys["rejected_hash"]
    )
    return documents.join(
        broadcast_if_few_rows(rejected_keys), join_condition, "left_anti"
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few MB for the rest of the session, unless a size is already set.

    Python workers are reused and retain the memory of their largest batch. In a multi-stage
    pipeline, this adds to a JVM heap that has already grown to its limit. Rows are never split.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SMALL_BATCH_BYTES)
