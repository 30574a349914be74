"""Exact DBSCAN on two decimal columns, using the grid method of Gunawan (2013) and Gan and Tao (2015).

Decimals are scaled to integers, so squared distances are exact and duplicate points collapse into one weighted point.
The plane is partitioned into cells small enough that all points in a cell are neighbours. Then:

* all points in a cell with at least ``min_points`` are core points, with no distance checks needed;
* only the few points in sparse cells are compared with nearby points, which takes linear time;
* clusters are the connected components of cells, and two cells are linked by comparing their boundary points.
"""

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.columns import all_not_null
from clicksieve.graph.components import connected_components
from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize

RADIUS = Decimal("0.01")

_POINT_COLUMNS = ["x", "y"]
_CELL_COLUMNS = ["cell_x", "cell_y"]


@dataclass(frozen=True)
class _Grid:
    """A grid of square cells over integer coordinates, for a neighbourhood radius of ``sqrt(reach_squared)``."""

    reach_squared: int

    @property
    def side(self) -> int:
        return math.isqrt(self.reach_squared // 2) + 1

    def offsets(self) -> list[tuple[int, int]]:
        """Return the relative offsets of all cells that can contain a neighbour of a given cell's points."""
        max_offset = math.isqrt(self.reach_squared) // self.side + 1
        gap = {
            offset: max(0, (abs(offset) - 1) * self.side + 1)
            for offset in range(-max_offset, max_offset + 1)
        }
        return [
            (dx, dy)
            for dx in gap
            for dy in gap
            if gap[dx] ** 2 + gap[dy] ** 2 <= self.reach_squared
        ]

    def within_reach(self, dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy <= self.reach_squared

    def reaches_cell(self, point: Column) -> Column:
        """Check whether any part of the row's cell is within the radius of ``point``."""

        def distance_to_cell(axis: str, cell_column: str) -> Column:
            start = F.col(cell_column) * self.side
            return F.greatest(
                start - point[axis], point[axis] - (start + self.side - 1), F.lit(0)
            )

        return self.within_reach(*map(distance_to_cell, _POINT_COLUMNS, _CELL_COLUMNS))


def _replicate_to_cells(df: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Replicate each row once per offset, shifting its cell coordinates by that offset."""
    offset_array = F.array(*(F.lit([dx, dy]) for dx, dy in offsets)).cast(
        "array<array<int>>"
    )
    shifted = {
        name: F.col(name) + F.col("offset")[axis]
        for axis, name in enumerate(_CELL_COLUMNS)
    }
    return (
        df.withColumn("offset", F.explode(offset_array))
        .withColumns(shifted)
        .drop("offset")
    )


def _join_neighbours(
    query_points: DataFrame, points: DataFrame, value_column: str, grid: _Grid
) -> DataFrame:
    """Join each query point's ``x`` and ``y`` to the ``value_column`` of every point within the radius."""
    candidates = points.select(
        *_CELL_COLUMNS,
        F.col("x").alias("other_x"),
        F.col("y").alias("other_y"),
        value_column
    )
    is_neighbour = grid.within_reach(
        F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
    )
    return (
        _replicate_to_cells(
            query_points.select(*_POINT_COLUMNS, *_CELL_COLUMNS), grid.offsets()
        )
        .join(candidates, _CELL_COLUMNS)
        .filter(is_neighbour)
    )


def _mark_core_points(points: DataFrame, grid: _Grid, min_points: int) -> DataFrame:
    in_dense_cell = F.col("cell_weight") >= min_points
    neighbour_counts = (
        _join_neighbours(points.filter(~in_dense_cell), points, "weight", grid)
        .groupBy(*_POINT_COLUMNS)
        .agg(F.sum("weight").alias("crowd"))
    )
    return points.join(neighbour_counts, _POINT_COLUMNS, "left").withColumn(
        "is_core", in_dense_cell | (F.col("crowd") >= min_points)
    )


def _cluster_cells(core_points: DataFrame, grid: _Grid) -> DataFrame:
    """Assign a ``cluster_id`` to each cell that contains core points.

    The closest points between two cells are at the extremes of their lattice rows or columns. Each cell is therefore
    represented by these boundary points, of which there are at most four per unit of side length.
    """

    def is_boundary_point(axis: str, fixed_axis: str) -> Column:
        window = Window.partitionBy(*_CELL_COLUMNS, fixed_axis)
        return F.col(axis).isin(F.min(axis).over(window), F.max(axis).over(window))

    cells = materialize(
        core_points.repartition(*_CELL_COLUMNS)
        .withColumn(
            "on_outline", is_boundary_point("x", "y") | is_boundary_point("y", "x")
        )
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.min("lowest_id").alias("node"),
            F.collect_list(
                F.when(F.col("on_outline"), F.struct(*_POINT_COLUMNS))
            ).alias("outline"),
        )
    )
    target_cells = cells.withColumnsRenamed(
        {"node": "target", "outline": "other_outline"}
    )
    # With long boundaries, a point in range of the other cell nearly always has a neighbour, so exists short-circuits.
    is_connected = F.exists(
        "outline",
        lambda a: grid.reaches_cell(a)
        & F.exists("other_outline", lambda b: grid.within_reach(a.x - b.x, a.y - b.y)),
    )
    forward_offsets = [offset for offset in grid.offsets() if offset > (0, 0)]
    edges = (
        _replicate_to_cells(cells, forward_offsets)
        .join(target_cells, _CELL_COLUMNS)
        .filter(is_connected)
        .withColumnRenamed("node", "source")
    )
    clustered = cells.join(connected_components(edges), "node", "left")
    return clustered.select(
        *_CELL_COLUMNS, F.coalesce("component", "node").alias("cluster_id")
    )


def run_dbscan(
    df: DataFrame,
    id_column: str,
    x_column: str,
    y_column: str,
    radius: Decimal = RADIUS,
    min_points: int = 5,
) -> DataFrame:
    """Return the ``point_type`` (core, border or noise) and ``cluster_id`` of each row that has both coordinates.

    A cluster's id is the smallest id among its core points, and a border point takes the smallest cluster id within
    its radius, so the result does not depend on row order.
    """
    scale_factor = 10 ** max(
        df.schema[name].dataType.scale for name in (x_column, y_column)
    )
    grid = _Grid(int((radius * scale_factor) ** 2))
    scaled = df.filter(all_not_null(x_column, y_column)).select(
        id_column,
        (F.col(x_column) * scale_factor).cast("long").alias("x"),
        (F.col(y_column) * scale_factor).cast("long").alias("y"),
    )
    points = materialize(
        scaled.groupBy(*_POINT_COLUMNS)
        .agg(F.count("*").alias("weight"), F.min(id_column).alias("lowest_id"))
        .withColumns(
            {
                cell: F.floor(F.col(axis) / grid.side)
                for cell, axis in zip(_CELL_COLUMNS, _POINT_COLUMNS)
            }
        )
        .withColumn(
            "cell_weight", F.sum("weight").over(Window.partitionBy(*_CELL_COLUMNS))
        )
    )
    points = materialize(_mark_core_points(points, grid, min_points))

    core_points = points.filter("is_core")
    core_points = core_points.join(_cluster_cells(core_points, grid), _CELL_COLUMNS)
    border_points = _join_neighbours(
        points.filter(~F.col("is_core")), core_points, "cluster_id", grid
    )
    clustered = core_points.select(
        *_POINT_COLUMNS, "cluster_id", F.lit("core").alias("point_type")
    ).unionByName(
        border_points.groupBy(*_POINT_COLUMNS).agg(
            F.min("cluster_id").alias("cluster_id"), F.lit("border").alias("point_type")
        )
    )
    labelled = join_lookup(scaled, clustered, _POINT_COLUMNS).fillna(
        {"point_type": "noise"}
    )
    return labelled.select(id_column, "point_type", "cluster_id")
