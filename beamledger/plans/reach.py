"""Distance from a country's population to the nearest of its cities with a machine.

Comparing every cell with every city would be quadratic. Instead the grid is split into progressively smaller tiles,
and each tile prunes its parent's candidate cities to those that can be the nearest neighbour of one of its cells.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    expr,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
)

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure, write_through
from beamledger.operators.polygons import CELLS_PER_DEGREE

EARTH_RADIUS_KM = 6_371

_CELL_KM = EARTH_RADIUS_KM * math.pi / 180 / CELLS_PER_DEGREE

# Tile side lengths in cells, from coarse to fine. The first level is a single tile covering the world.
_TILE_SIDES = (1 << 31, 512, 64, 8)
_TILE_KEY = ["shape_id", "tile_row", "tile_col"]


def population_reach(
    cities: DataFrame, boundaries: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return each country's ``points``, ``cells``, ``population``, and ``mean_km`` and ``max_km`` to the nearest point.

    ``cities`` has ``country``, ``lat`` and ``lon``; any valid coordinates count, even outside the country.
    ``boundaries`` maps each country to its ``shape_id``, and ``cells`` holds the populated cells of each shape.
    The mean is population-weighted. Countries without points or without cells are omitted.
    """
    valid_cities = cities.where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    locations = valid_cities.groupBy("country", "lat", "lon").agg(
        count("*").alias("points")
    )
    locations = measure(
        lookup_join(
            locations, boundaries.select("country", "shape_id"), "country", "inner"
        )
    )
    grid = measure(
        cells.groupBy(
            "shape_id", col("grid_row").alias("row"), col("grid_col").alias("col")
        ).agg(count("*").alias("cells"), F.sum("density").alias("density"))
    ).frame
    candidates = locations.view(
        lambda df: df.selectExpr(
            "shape_id", "0L AS tile_row", "0L AS tile_col", "country", "lat", "lon"
        )
    )
    for parent_size, child_size in pairwise(_TILE_SIDES):
        candidates = _prune_candidates(candidates, grid, parent_size, child_size)
    population = col("density") * _CELL_KM**2 * cos(_tile_centre(1)[0])
    return (
        lookup_join(
            _with_tile_coordinates(grid, _TILE_SIDES[-1]),
            candidates,
            _TILE_KEY,
            "inner",
            fans_out=True,
        )
        .groupBy("country", "row", "col", "cells", "density")
        .agg(F.min(_haversine_km(1)).alias("km"))
        .groupBy("country")
        .agg(
            F.sum("cells").alias("cells"),
            F.sum(population).alias("population"),
            try_divide(F.sum(population * col("km")), F.sum(population)).alias(
                "mean_km"
            ),
            F.max("km").alias("max_km"),
        )
        .join(
            locations.frame.groupBy("country").agg(F.sum("points").alias("points")),
            "country",
        )
        .select("country", "points", "cells", "population", "mean_km", "max_km")
    )


def _prune_candidates(
    candidates: Measured, grid: DataFrame, parent_size: int, child_size: int
) -> Measured:
    """Derive the candidates of each populated child tile by pruning those of its parent tile.

    No cell is more than half a diagonal from its tile's centre, so its nearest point is at most one diagonal
    farther from that centre than the centre's own nearest point.
    """
    tile_origins = grid.selectExpr(
        "shape_id",
        *(
            f"floor({axis} / {child_size}) * {child_size} AS {axis}"
            for axis in ("row", "col")
        ),
    )
    tile_candidates = lookup_join(
        _with_tile_coordinates(tile_origins.distinct(), parent_size),
        candidates,
        _TILE_KEY,
        "inner",
        fans_out=True,
    )
    tile_candidates = _with_tile_coordinates(tile_candidates, child_size).select(
        *_TILE_KEY, "country", "lat", "lon", _haversine_km(child_size).alias("km")
    )
    min_distances = tile_candidates.groupBy(*_TILE_KEY, "country").agg(
        F.min("km").alias("least_km")
    )
    within_bound = col("km") <= col("least_km") + child_size * _CELL_KM * math.sqrt(2)
    pruned = lookup_join(
        tile_candidates, measure(min_distances, write_through), [*_TILE_KEY, "country"]
    ).where(within_bound)
    return measure(pruned.drop("km", "least_km"), write_through)


def _with_tile_coordinates(cells: DataFrame, tile_size: int) -> DataFrame:
    index_template = (
        "0L" if tile_size == _TILE_SIDES[0] else f"floor({{}} / {tile_size})"
    )
    return cells.withColumns(
        {f"tile_{axis}": expr(index_template.format(axis)) for axis in ("row", "col")}
    )


def _tile_centre(tile_size: int) -> tuple[Column, Column]:
    """Return the centre latitude and longitude, in radians, of the tile whose origin is at ``row`` and ``col``."""
    lat_offset, lon_offset = (
        (col(axis) + tile_size / 2) / CELLS_PER_DEGREE for axis in ("row", "col")
    )
    return radians(90 - lat_offset), radians(lon_offset - 180)


def _haversine_km(tile_size: int) -> Column:
    """Return the great-circle (haversine) distance in km from a tile's centre to ``lat`` and ``lon``."""
    (lat, lon), to_lat, to_lon = _tile_centre(tile_size), radians("lat"), radians("lon")
    haversine = (
        sin((to_lat - lat) / 2) ** 2
        + cos(lat) * cos(to_lat) * sin((to_lon - lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(F.abs(haversine), lit(1.0))))
