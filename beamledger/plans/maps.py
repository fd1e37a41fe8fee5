"""Build the country map layers: boundaries, population density and city points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    percentile_approx,
    when,
)

from beamledger.functions.text import fold
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import materialize, measure
from beamledger.operators.polygons import (
    compute_bounding_boxes,
    clip_cells_to_shapes,
    join_points_to_shapes,
)
from beamledger.operators.ranking import exact_quantiles
from beamledger.plans.editions import crawl_scoped_key

# Density quantiles used as the lower and upper bounds of a map's colour scale.
COLOUR_FRACTIONS = {"colour_low": 0.10, "colour_high": 0.99}


def match_country_boundaries(countries: DataFrame, shapes: DataFrame) -> DataFrame:
    """Match each country to a ``shape_id`` by ISO code, falling back to name. ``shapes`` counts the candidates."""
    shape_lookup = measure(shapes.select("shape_id", "iso_a3", "shape_name"))
    joined = countries.withColumn("lower_name", fold("country"))
    for kind, join_key, shape_key in (
        ("iso3", "country_iso3", "iso_a3"),
        ("name", "lower_name", "lower(shape_name)"),
    ):
        candidates = shape_lookup.frame.groupBy(expr(shape_key).alias(join_key)).agg(
            expr(
                f"struct(min(shape_id) AS shape_id, int(count(*)) AS shapes, '{kind}' AS matched_by) AS by_{kind}"
            )
        )
        joined = lookup_join(
            joined,
            shape_lookup.bound(candidates, wider_by=shape_lookup.widest),
            join_key,
        )
    return (
        joined.withColumn("boundary", coalesce("by_iso3", "by_name"))
        .select(*crawl_scoped_key(countries, "country"), "country_iso3", "boundary.*")
        .fillna({"shapes": 0})
    )


def find_populated_cells(strips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the grid cells inside each shape that have a finite, positive ``density``."""
    return (
        clip_cells_to_shapes(strips, shapes, "densities")
        .where("value > 0 AND value < float('inf')")
        .selectExpr("shape_id", "strip_id", "grid_col", "grid_row", "value AS density")
    )


def compute_colour_bounds(cells: DataFrame) -> DataFrame:
    """Compute each shape's number of ``cells`` and the exact bounds of its colour scale."""
    histogram = cells.groupBy("shape_id", "density").count()
    bounds = exact_quantiles(
        histogram, ["shape_id"], "density", "count", COLOUR_FRACTIONS
    )
    return bounds.withColumnRenamed("total", "cells")


def estimate_colour_bounds(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``compute_colour_bounds`` within 1/accuracy in rank, shuffling only one sketch per task and shape."""
    estimates = percentile_approx(
        col("density").cast("double"), list(COLOUR_FRACTIONS.values()), accuracy
    )
    return cells.groupBy("shape_id").agg(
        count("*").alias("cells"),
        *[estimates[index].alias(name) for index, name in enumerate(COLOUR_FRACTIONS)],
    )


def find_misplaced_points(
    points: DataFrame, boundaries: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Return the geocoded cities that fall outside their country's shape.

    ``found_in`` is the first shape that contains the point. ``swapped`` is true if swapping latitude and longitude
    would put the point inside the expected shape.
    """
    geocoded = points.where("lat IS NOT NULL").select("country", "city", "lat", "lon")
    expected_shapes = boundaries.where("shape_id IS NOT NULL").selectExpr(
        "country", "shape_id AS own_shape"
    )
    points_to_check = materialize(
        lookup_join(geocoded, expected_shapes, "country", "inner")
    )
    coordinate_variants = points_to_check.selectExpr(
        "country",
        "city",
        "own_shape",
        "stack(2, false, lat, lon, true, lon, lat) AS (exchanged, lat, lon)",
    )
    shape_matches = (
        join_points_to_shapes(coordinate_variants, shapes)
        .groupBy("country", "city")
        .agg(
            expr("bool_or(NOT exchanged AND shape_id = own_shape) AS at_home"),
            expr("min(shape_id) FILTER (WHERE NOT exchanged) AS found_in"),
            expr("bool_or(exchanged AND shape_id = own_shape) AS swapped"),
        )
    )
    return (
        points_to_check.join(shape_matches, ["country", "city"], "left")
        .where("at_home IS NOT TRUE")
        .selectExpr(
            "country",
            "city",
            "lat",
            "lon",
            "own_shape AS shape_id",
            "found_in",
            "swapped IS TRUE AS swapped",
        )
    )


def select_mapped_countries(cities: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the countries that have geocoded cities to map, with their ``points`` count and ``shape_id``."""
    key_columns = crawl_scoped_key(cities, "country")
    counts = (
        cities.where("lat IS NOT NULL")
        .groupBy(*key_columns)
        .agg(count("*").alias("points"))
    )
    return counts.join(boundaries.select(*key_columns, "shape_id"), key_columns)


def build_map_frames(
    countries: DataFrame, shapes: DataFrame, colour_bounds: DataFrame
) -> DataFrame:
    """Add each map's extent and colour scale to the output of ``select_mapped_countries``."""
    shape_bounds = compute_bounding_boxes(shapes).join(
        colour_bounds, "shape_id", "left"
    )
    return (
        lookup_join(countries, shape_bounds, "shape_id")
        .select(
            *countries.columns,
            "west",
            "east",
            "south",
            "north",
            "cells",
            *COLOUR_FRACTIONS,
        )
        .fillna({"cells": 0})
    )


def map_title() -> Column:
    """Return the map title for a row of ``build_map_frames``."""
    suffix = when(col("cells") > 0, " (pop density background)").otherwise("")
    return concat("country", lit(" – cyclotron cities"), suffix).alias("map_title")
