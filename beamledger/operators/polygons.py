"""Point-in-polygon joins and raster clipping using the even-odd rule, which includes islands and excludes holes.

A shape is a row with ``shape_id`` and ``rings``, arrays of ``lon``/``lat`` vertices in degrees. Each
``collect_list`` here aggregates the edges of a single shape, so its size is bounded by that one input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    collect_list,
    expr,
    greatest,
    least,
    posexplode,
)

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure

# Global grid resolution. Rows are indexed from 90 degrees north and columns from 180 degrees west.
CELLS_PER_DEGREE = 120

COMPLETE_VERTICES = (
    "filter({}, v -> v.lon + v.lat IS NOT NULL AND NOT isnan(v.lon + v.lat))"
)

_CENTRE_LAT = f"90 - (grid_row + 0.5D) / {CELLS_PER_DEGREE} AS lat"
_CENTRE_LON = f"-180 + (grid_col + 0.5D) / {CELLS_PER_DEGREE} AS lon"
_INDEX_TILE_DEGREES = 10
_TILE_CELLS = 4096

# Edges are half-open and include only their southern endpoint, so a ray through a vertex is counted once.
_EDGE_CROSSES_LAT = "({edge}.lat1 > lat) != ({edge}.lat2 > lat)"
_CROSSING_LON = "{edge}.lon1 + (lat - {edge}.lat1) * ({edge}.lon2 - {edge}.lon1) / ({edge}.lat2 - {edge}.lat1)"


def compute_bounding_boxes(shapes: DataFrame) -> DataFrame:
    """Return each shape's ``west``, ``east``, ``south`` and ``north`` bounds, null if it has no complete vertex."""
    vertices = COMPLETE_VERTICES.format("flatten(array_compact(rings))")
    return shapes.selectExpr("shape_id", f"{vertices} AS v").select(
        "shape_id",
        array_min("v.lon").alias("west"),
        array_max("v.lon").alias("east"),
        array_min("v.lat").alias("south"),
        array_max("v.lat").alias("north"),
    )


def with_cell_centres(cells: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` of the centre of the cell at ``grid_row`` and ``grid_col``."""
    return cells.selectExpr("*", _CENTRE_LAT, _CENTRE_LON)


def join_points_to_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join ``points`` (with ``lat`` and ``lon``) to every shape that contains them, adding ``shape_id``."""
    tiled_points = points.selectExpr(
        "*", "floor(lat) AS band", f"floor(lon / {_INDEX_TILE_DEGREES}) AS tile"
    )
    crosses_eastward_ray = (
        f"if({_EDGE_CROSSES_LAT}, {_CROSSING_LON} > lon, false)".format(edge="e")
    )
    return (
        lookup_join(tiled_points, _build_tile_index(shapes), ["band", "tile"], "inner")
        .where(f"size(filter(edges, e -> {crosses_eastward_ray})) % 2 = 1")
        .select(*points.columns, "shape_id")
    )


def clip_cells_to_shapes(
    strips: DataFrame, shapes: DataFrame, values_col: str
) -> DataFrame:
    """Clip raster strips to shapes, returning one row per shape and cell whose centre lies inside it.

    A strip has ``grid_row``, ``first_col`` and the array ``values_col``. The last two are replaced by ``shape_id``,
    ``grid_col`` and ``value``. Shapes are rasterized into column spans once, and strips are sliced by the spans
    they overlap. This avoids testing cells against edges and exploding cells outside the shapes.
    """
    passthrough_cols = [
        name for name in strips.columns if name not in (values_col, "first_col")
    ]
    tiles_template = f"explode(sequence(floor({{0}} / {_TILE_CELLS}), floor({{1}} / {_TILE_CELLS}))) AS tile"
    spans = _compute_column_spans(
        shapes, strips.select("grid_row").distinct()
    ).selectExpr("*", tiles_template.format("west_col", "east_col"))
    tiled_strips = strips.selectExpr(
        "*", f"first_col + size(`{values_col}`) - 1L AS last_col"
    ).selectExpr("*", tiles_template.format("first_col", "last_col"))
    overlaps = (
        lookup_join(tiled_strips, spans, ["grid_row", "tile"], "inner")
        .selectExpr(
            "*",
            "greatest(first_col, west_col) AS start",
            "least(last_col, east_col) AS stop",
        )
        .where(f"start <= stop AND floor(start / {_TILE_CELLS}) = tile")
    )
    clipped_values = expr(
        f"slice(`{values_col}`, int(start - first_col + 1), int(stop - start + 1))"
    )
    return overlaps.select(
        *passthrough_cols,
        "shape_id",
        "start",
        posexplode(clipped_values).alias("offset", "value"),
    ).select(
        *passthrough_cols, "shape_id", expr("int(start + offset) AS grid_col"), "value"
    )


def _extract_edges(shapes: DataFrame) -> DataFrame:
    next_vertex = "ring[(i + 1) % size(ring)]"
    edge = f"struct(v.lon AS lon1, v.lat AS lat1, {next_vertex}.lon AS lon2, {next_vertex}.lat AS lat2)"
    return (
        shapes.selectExpr("shape_id", "explode(rings) AS ring")
        .selectExpr("shape_id", COMPLETE_VERTICES.format("ring") + " AS ring")
        .selectExpr("shape_id", f"explode(transform(ring, (v, i) -> {edge})) AS edge")
    )


def _build_tile_index(shapes: DataFrame) -> Measured:
    """Build a spatial index from each tile a shape may cover to its edges in that tile's one-degree latitude band."""
    bands = "sequence(floor(least(edge.lat1, edge.lat2)), floor(greatest(edge.lat1, edge.lat2)))"
    tiles = f"sequence(floor(west / {_INDEX_TILE_DEGREES}), floor(east / {_INDEX_TILE_DEGREES}))"
    return measure(
        _extract_edges(shapes)
        .selectExpr("*", f"explode({bands}) AS band")
        .groupBy("shape_id", "band")
        .agg(
            collect_list("edge").alias("edges"),
            F.min(least("edge.lon1", "edge.lon2")).alias("west"),
            F.max(greatest("edge.lon1", "edge.lon2")).alias("east"),
        )
        .selectExpr("shape_id", "edges", "band", f"explode({tiles}) AS tile")
    )


def _compute_column_spans(shapes: DataFrame, grid_rows: DataFrame) -> DataFrame:
    """Return the column spans, ``west_col`` to ``east_col``, that each shape covers in each of the given grid rows."""
    grid_row_template = (
        f"int(floor((90 - {{}}(edge.lat1, edge.lat2)) * {CELLS_PER_DEGREE}))"
    )
    edges_by_row = _extract_edges(shapes).selectExpr(
        "*",
        f"explode(sequence({grid_row_template.format('greatest')}, {grid_row_template.format('least')})) AS grid_row",
    )
    first_col_east = (
        f"ceil(({_CROSSING_LON.format(edge='edge')} + 180) * {CELLS_PER_DEGREE} - 0.5D)"
    )
    return (
        lookup_join(edges_by_row, grid_rows, "grid_row", "semi")
        .selectExpr("*", _CENTRE_LAT)
        .where(_EDGE_CROSSES_LAT.format(edge="edge"))
        .groupBy("shape_id", "grid_row")
        .agg(expr(f"sort_array(collect_list({first_col_east})) AS cuts"))
        .selectExpr("*", "explode(sequence(1, size(cuts), 2)) AS i")
        .selectExpr(
            "shape_id", "grid_row", "cuts[i - 1] AS west_col", "cuts[i] - 1 AS east_col"
        )
        .where("west_col <= east_col")
    )
