"""Skew-aware joins for tables in which a few keys account for many of the rows.

Adaptive query execution (AQE) cannot split a skewed join when the other side is the direct output
of an aggregation, which is nearly always the case here. These joins detect and salt hot keys.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

ROWS_PER_SALT = 20_000
# With the top 8 keys per task salted, any other key is under 1/8 of an average partition.
HOT_KEYS_PER_TASK = 8
_SAMPLED_ROWS_PER_SALT = 100
_MIN_REPARTITION_BYTES = 2**20
# Typical size of a Parquet row group, which is read by a single task.
_ROW_GROUP_BYTES = 32 * 2**20
_EXPANDED_BYTES_PER_TASK = 2 * 2**20

Keys = str | Sequence[str]
HotKeys = dict[int, int]


def is_small_input(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is within the session's broadcast threshold.

    Skew has little effect on inputs this small, so skew detection is skipped for them.
    """
    return _largest_input_bytes(df) <= _broadcast_threshold(df)


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions to use before a step that increases the row count."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if is_small_input(df):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def expansion_partition_count(df: DataFrame) -> int:
    """Like ``partition_count``, but scale with input size so each task's output fits in memory."""
    if is_small_input(df) or not df.inputFiles():
        return partition_count(df)
    return max(
        partition_count(df), _largest_input_bytes(df) // _EXPANDED_BYTES_PER_TASK
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition by ``seq`` before expensive per-row work if the scan would leave cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_REPARTITION_BYTES <= _largest_input_bytes(df) < cores * _ROW_GROUP_BYTES:
        return df.repartition(cores, "seq")
    return df


def find_hot_keys(df: DataFrame, keys: Keys) -> HotKeys:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    Counts are estimated from a sample. They only affect partitioning, never the join result.
    """
    if is_small_input(df):
        return {}
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    sample = df.select(*_as_list(keys)).sample(fraction=fraction, seed=0)
    return find_hot_keys_from_counts(
        sample.groupBy(*_as_list(keys)).count(), keys, col("count") / fraction
    )


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Keys, row_count: Column
) -> HotKeys:
    """Like ``find_hot_keys``, but use precomputed input or output row counts, one row per key."""
    num_partitions = partition_count(key_counts)
    top_keys = (
        key_counts.select(
            xxhash64(*_as_list(keys)).alias("key"), row_count.alias("size")
        )
        .filter(col("size") > ROWS_PER_SALT)
        .orderBy(desc("size"), "key")
        .take(HOT_KEYS_PER_TASK * num_partitions)
    )
    return {
        key: min(math.ceil(size / ROWS_PER_SALT), 4 * num_partitions)
        for key, size in top_keys
    }


def is_hot(keys: Keys, hot_keys: HotKeys) -> Column:
    return xxhash64(*_as_list(keys)).isin(list(hot_keys)) if hot_keys else lit(False)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Keys,
    hot_keys: HotKeys,
    how: str = "left",
    expands: bool = False,
) -> DataFrame:
    """Equi-join, salting hot keys in ``left`` and replicating their matching rows in ``right``.

    ``how`` can be any join type that drops unmatched rows of ``right``. Spark coalesces partitions
    by input size, so set ``expands`` to pin the partition count when the join fans out.
    """
    keys = _as_list(keys)
    if not hot_keys:
        return left.join(right, keys, how)
    salted, replicated = _salt_and_replicate(
        left, right, _salt_count(keys, hot_keys), "_salt"
    )
    if expands:
        salted = salted.repartition(partition_count(left), *keys, "_salt").hint("merge")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Keys
) -> DataFrame:
    """Run a many-to-many inner join of stored tables, salting keys by their output row count.

    Hot keys are salted on both sides: ``right`` is split into task-sized buckets, then ``left``
    into as many buckets as are needed to distribute the output evenly.
    """
    keys = _as_list(keys)
    if is_small_input(right):
        return left.repartition(partition_count(left), _row_hash(left)).join(
            broadcast(right), keys
        )
    right_counts = right.groupBy(*keys).agg(F.count("*").alias("matches"))
    key_counts = right_counts.join(left.groupBy(*keys).count(), keys, "left")
    hot_keys = find_hot_keys_from_counts(
        key_counts, keys, expr("double(coalesce(count, 1)) * matches")
    )
    if not (
        right_salts := hot_keys
        and find_hot_keys_from_counts(right_counts, keys, col("matches"))
    ):
        return salted_join(left, right, keys, hot_keys, "inner", expands=True)
    left_salts = {
        key: math.ceil(total / right_salts.get(key, 1))
        for key, total in hot_keys.items()
    }
    left, right = _salt_and_replicate(
        left, right, _salt_count(keys, left_salts), "_salt"
    )
    right, left = _salt_and_replicate(
        right, left, _salt_count(keys, right_salts), "_part"
    )
    salted_keys = [*keys, "_salt", "_part"]
    repartitioned = left.repartition(partition_count(right), *salted_keys).hint("merge")
    return repartitioned.join(right, salted_keys).drop("_salt", "_part")


def join_lookups(
    df: DataFrame,
    *lookups: tuple[DataFrame, Keys],
    how: str = "left",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join each ``(lookup, keys)`` to ``df``.

    Lookups within the broadcast threshold are left for Spark to broadcast. If ``df`` is the small
    side, the lookup is first filtered with a semi join to avoid shuffling the full table. All
    other joins are salted. Detecting hot keys takes an extra pass over ``df``; if it is expensive
    to compute, pass a cheaper DataFrame with the same hot keys as ``skew_of``.
    """
    joined = df
    for lookup, keys in lookups:
        keys, hot_keys = _as_list(keys), {}
        if not is_small_input(lookup):
            if _will_be_broadcast(df.select(*keys)):
                lookup = lookup.join(df.select(*keys), keys, "left_semi")
            else:
                hot_keys = find_hot_keys(df if skew_of is None else skew_of, keys)
        joined = salted_join(joined, lookup, keys, hot_keys, how)
    return joined


def _salt_and_replicate(
    to_salt: DataFrame, to_replicate: DataFrame, num_salts: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col``: one salt per row of ``to_salt``, and every salt for ``to_replicate``."""
    salt = when(num_salts > 1, pmod(_row_hash(to_salt), num_salts)).otherwise(0)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return to_salt.withColumn(salt_col, salt), to_replicate.withColumn(
        salt_col, all_salts
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a retry-stable row hash, excluding doubles (their low bits can vary) and maps."""
    return F.hash(
        *[
            name
            for name, dtype in df.dtypes
            if dtype != "double" and "map<" not in dtype
        ]
    )


def _largest_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _will_be_broadcast(df: DataFrame) -> bool:
    if not is_small_input(df):
        return False
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _broadcast_threshold(df)


def _salt_count(keys: list[str], hot_keys: HotKeys) -> Column:
    """Return the key's salt count, rounded up to a power of two to need only a few set lookups."""
    hashes_by_count = defaultdict(list)
    for key_hash, num_salts in hot_keys.items():
        hashes_by_count[1 << (num_salts - 1).bit_length()].append(key_hash)
    cases = [
        when(xxhash64(*keys).isin(hashes), count)
        for count, hashes in hashes_by_count.items()
    ]
    return coalesce(*cases, lit(1))


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
