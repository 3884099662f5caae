"""Deduplication, ranking and running aggregates for groups of any size.

A plain window function processes a whole group in one task. The running aggregates here instead
range-partition the rows evenly, aggregate within each partition and carry only subtotals across
partition boundaries. Grouping columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    spark_partition_id,
)

from starcast.operators.skew import partition_count
from starcast.storage import stage

SortOrder = Sequence[Column | str]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Return the row with the highest ``order`` per key. Nulls are not filled from other rows.

    Rows with the same key and ``order`` must be exact duplicates.
    """
    agg_exprs = [
        (
            expr(f"max(`{name}`) AS `{name}`")
            if name == order
            else expr(f"max_by(`{name}`, `{order}`) AS `{name}`")
        )
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def rank_within_group(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``place``, the 1-based row number within the group, and ``group_size``."""
    ranked = running_sums(df.withColumn("place", lit(1)), group_keys, order, ["place"])
    return ranked.withColumnRenamed("place_overall", "group_size")


def running_sums(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Replace each column with its running sum and add the group total as ``<column>_overall``."""
    return _running_aggregate(df, group_keys, order, columns, F.sum, _null_safe_add)


def running_max(
    df: DataFrame, group_keys: Sequence[str], order: SortOrder, *columns: str
) -> DataFrame:
    """Replace each column with its running maximum, ignoring nulls."""
    result = _running_aggregate(df, group_keys, order, columns, F.max, greatest)
    return result.drop(*[f"{name}_overall" for name in columns])


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _running_aggregate(
    df: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are non-deterministic, so stage the rows to pin their partition ids.
    partitioned = df.repartitionByRange(*group_keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    staged = stage(partitioned, "slices")
    local_keys = ["_slice", *group_keys]

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can cross a boundary: at most two rows per partition.
    carryover = (
        staged.groupBy(*local_keys)
        .agg(*[aggregate(name).alias(name) for name in columns])
        .select(
            *local_keys,
            count("*").over(group_window).alias("_slices"),
            *[
                aggregate(name).over(preceding_window).alias(f"_before_{name}")
                for name in columns
            ],
            *[
                aggregate(name).over(group_window).alias(f"_all_{name}")
                for name in columns
            ],
        )
        .filter("_slices > 1")
    )

    local_window = Window.partitionBy(*local_keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = []
    for name in columns:
        running = merge(col(f"_before_{name}"), aggregate(name).over(running_window))
        overall = coalesce(f"_all_{name}", aggregate(name).over(unbounded_window))
        result_columns += [running.alias(name), overall.alias(f"{name}_overall")]
    passthrough_columns = [name for name in df.columns if name not in columns]
    # Hash partitioning could send several full ranges of one group to the same task.
    repartitioned = staged.repartitionById(partition_count(staged), "_slice")
    return repartitioned.join(broadcast(carryover), local_keys, "left").select(
        *passthrough_columns, *result_columns
    )
