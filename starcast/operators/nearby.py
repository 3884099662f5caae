"""Radius aggregation: sum the places within a given distance of each centre using a spatial grid.

Each centre is joined only to its neighbouring grid cells. Cells fully inside the radius contribute
their pre-aggregated sums, and cells fully outside are pruned. Boundary cells are checked place by
place if sparse and subdivided if dense, which avoids pairwise comparisons in dense areas.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starcast.functions.geo import AXES
from starcast.operators.skew import join_lookups, partition_count
from starcast.storage import stage

PLACES_PER_CELL = 256
_SPLIT_FACTOR = 4
_MIN_CELL_KM = 1e-9

_CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
_PARENT_COLUMNS = [f"parent_{axis}" for axis in AXES]
# Per-axis distance from a centre to a place, and its minimum and maximum over a cell's bounding box.
_PLACE_DELTA_SQL = "(place.{axis} - centre.{axis})"
_MIN_CELL_DELTA_SQL = (
    "greatest(low_{axis} - centre.{axis}, centre.{axis} - high_{axis}, 0)"
)
_MAX_CELL_DELTA_SQL = (
    "greatest(centre.{axis} - low_{axis}, high_{axis} - centre.{axis})"
)


def sum_within_radius(
    centres: DataFrame, places: DataFrame, radius: float
) -> DataFrame:
    """Sum ``count`` and ``total`` over the places within ``radius`` of each ``centre``.

    ``centre`` and ``place`` are structs of ``AXES``. Centres must be distinct, and those with no
    places in range are omitted.
    """
    # Slightly over twice the radius, so two cells per axis cover the search area despite rounding.
    cell_size = 2.001 * radius
    places = _assign_cells(_sum_by_keys(places, "place"), cell_size)
    cells = _summarise_cells(places, _CELL_COLUMNS, cell_size)
    candidates = join_lookups(
        _explode_neighbour_cells(centres, cell_size),
        (cells, _CELL_COLUMNS),
        how="inner",
    )
    overlaps = _within_radius_sql(_MIN_CELL_DELTA_SQL, radius)
    contained = _within_radius_sql(_MAX_CELL_DELTA_SQL, radius)

    matches = []
    while True:
        boundary_cells = candidates.filter(f"{overlaps} AND NOT {contained}").select(
            "centre", *_CELL_COLUMNS, "crowded"
        )
        boundary_places = join_lookups(
            boundary_cells.filter("NOT crowded"), (places, _CELL_COLUMNS), how="inner"
        )
        matches += [
            candidates.filter(contained),
            boundary_places.filter(_within_radius_sql(_PLACE_DELTA_SQL, radius)),
        ]
        dense_cells = cells.filter("crowded").select(*_CELL_COLUMNS)
        if dense_cells.isEmpty():
            break
        cell_size /= _SPLIT_FACTOR
        places = join_lookups(
            places.drop(*_PARENT_COLUMNS), (dense_cells, _CELL_COLUMNS), how="left_semi"
        )
        places = stage(
            _assign_cells(_rename_cells_to_parents(places), cell_size), "places"
        )
        cells = _summarise_cells(places, _PARENT_COLUMNS + _CELL_COLUMNS, cell_size)
        parent_cells = _rename_cells_to_parents(
            boundary_cells.filter("crowded").drop("crowded")
        )
        parent_cells = stage(
            parent_cells.repartition(partition_count(parent_cells), "centre"), "visits"
        )
        candidates = join_lookups(parent_cells, (cells, _PARENT_COLUMNS), how="inner")

    partial_sums = [df.select("centre", "count", "total") for df in matches]
    return _sum_by_keys(reduce(DataFrame.union, partial_sums), "centre")


def _within_radius_sql(delta_sql: str, radius: float) -> str:
    squared_deltas = [f"{delta_sql} * {delta_sql}".format(axis=axis) for axis in AXES]
    return f"({' + '.join(squared_deltas)} <= {radius * radius}D)"


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.sum("total").alias("total")
    )


def _assign_cells(places: DataFrame, cell_size: float) -> DataFrame:
    cell_exprs = [f"floor(place.{axis} / {cell_size}D) AS cell_{axis}" for axis in AXES]
    return places.selectExpr("*", *cell_exprs)


def _explode_neighbour_cells(centres: DataFrame, cell_size: float) -> DataFrame:
    for axis in AXES:
        lower_cell_sql = f"floor(centre.{axis} / {cell_size}D - 0.5D)"
        centres = centres.selectExpr(
            "*",
            f"explode(array({lower_cell_sql}, {lower_cell_sql} + 1)) AS cell_{axis}",
        )
    return centres


def _rename_cells_to_parents(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(dict(zip(_CELL_COLUMNS, _PARENT_COLUMNS)))


def _summarise_cells(
    places: DataFrame, cell_columns: list[str], cell_size: float
) -> DataFrame:
    summary = places.groupBy(*cell_columns).agg(
        expr("sum(count) AS count"),
        expr("sum(total) AS total"),
        expr(f"count(*) > {PLACES_PER_CELL} AND {cell_size > _MIN_CELL_KM} AS crowded"),
        *[expr(f"min(place.{axis}) AS low_{axis}") for axis in AXES],
        *[expr(f"max(place.{axis}) AS high_{axis}") for axis in AXES],
    )
    return stage(summary, "cells")
