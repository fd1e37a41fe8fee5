"""Render country maps as SVG.

Density cells and cities are first aggregated to a fixed-size grid, so the SVG stays small regardless of how many
cells and cities a country has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    collect_list,
    count,
    expr,
    format_string,
    sort_array,
)

from beamledger.functions.markup import escape_html
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import measure
from beamledger.operators.polygons import COMPLETE_VERTICES, with_cell_centres
from beamledger.plans.editions import crawl_scoped_key
from beamledger.plans.maps import map_title

GRID_SIZE = 120

_MIN_EXTENT_DEGREES = 1
_X = "({} - west) * zoom"
_Y = "(north - {}) * zoom"
_IN_VIEW = " AND ".join(
    f"{coord} BETWEEN -1 AND {GRID_SIZE + 1}"
    for coord in (_X.format("lon"), _Y.format("lat"))
)
_OPACITY_SQL = """CASE WHEN mean >= colour_high THEN 1D WHEN mean <= colour_low THEN 0.1D
    ELSE 0.1D + 0.9D * ln(mean / colour_low) / ln(colour_high / colour_low) END"""
_PIXEL_SVG = '<rect x="%d" y="%d" width="1" height="1" opacity="%.2f"/>'
_CITY_MARKER_SVG = '<circle cx="%d.5" cy="%d.5" r="0.8"/>'


def map_pictures(
    map_frames: DataFrame, cells: DataFrame, points: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Render each country's ``svg``, with its ``map_title``, ``shaded_pixels``, ``city_marks`` and ``stray_points``.

    Mean density is shaded on a log scale between the colour bounds. The viewport fits the boundary, or the cities if
    there is no boundary. Cities outside the viewport usually have incorrect coordinates and are counted but not drawn.
    """
    key_columns = crawl_scoped_key(map_frames, "country")
    viewports = measure(_compute_viewports(map_frames, points))
    # Shading depends only on the shape, so render it once and reuse it across countries and crawls.
    shape_viewports = (
        viewports.frame.where("shape_id IS NOT NULL")
        .drop(*key_columns, "map_title")
        .distinct()
    )
    pixels = (
        _with_pixel_coordinates(
            lookup_join(
                with_cell_centres(cells),
                viewports.bound(shape_viewports),
                "shape_id",
                "inner",
            )
        )
        .groupBy("shape_id", "x", "y", "colour_low", "colour_high")
        .agg(avg("density").alias("mean"))
        .select(
            "shape_id",
            format_string(_PIXEL_SVG, "x", "y", expr(_OPACITY_SQL)).alias("tag"),
        )
    )
    flagged_points = lookup_join(points, viewports, key_columns, "inner").withColumn(
        "in_view", expr(f"({_IN_VIEW}) IS TRUE")
    )
    out_of_view_counts = flagged_points.groupBy(*key_columns).agg(
        expr("count_if(NOT in_view) AS stray_points")
    )
    markers = (
        _with_pixel_coordinates(flagged_points.where("in_view"))
        .select(*key_columns, format_string(_CITY_MARKER_SVG, "x", "y").alias("tag"))
        .distinct()
    )
    vertex_sql = f"printf('%.2f %.2f', {_X.format('v.lon')}, {_Y.format('v.lat')})"
    ring_sql = f"'M' || nullif(array_join(transform({COMPLETE_VERTICES.format('ring')}, v -> {vertex_sql}), ' '), '') || 'Z'"
    outlines = lookup_join(
        boundaries.drop("shape_id"), viewports, key_columns, "inner"
    ).selectExpr(
        *key_columns, f"array_join(transform(rings, ring -> {ring_sql}), '') AS outline"
    )
    svg = format_string(
        f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="-1 -7 {GRID_SIZE + 2} {GRID_SIZE + 8}"><g fill="steelblue">%s</g>'
        '<path d="%s" fill="none" stroke="black" stroke-width="0.2"/><g fill="firebrick">%s</g>'
        '<text y="-3" font-size="3">%s</text></svg>',
        "shading",
        "outline",
        "cities",
        escape_html("map_title"),
    )
    return (
        viewports.frame.join(
            _aggregate_svg_tags(pixels, "shading", "shaded_pixels"), "shape_id", "left"
        )
        .join(_aggregate_svg_tags(markers, "cities", "city_marks"), key_columns, "left")
        .join(out_of_view_counts, key_columns)
        .join(outlines, key_columns, "left")
        .fillna(
            {
                "shading": "",
                "outline": "",
                "cities": "",
                "shaded_pixels": 0,
                "city_marks": 0,
            }
        )
        .select(
            *key_columns,
            "map_title",
            "shaded_pixels",
            "city_marks",
            "stray_points",
            svg.alias("svg"),
        )
    )


def _compute_viewports(map_frames: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each map's title, north-west corner and ``zoom`` in pixels per degree."""
    key_columns = crawl_scoped_key(map_frames, "country")
    valid_points = points.where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    point_bounds = valid_points.groupBy(*key_columns).agg(
        expr(
            "struct(min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north) AS reach"
        )
    )
    extent_columns = {
        side: coalesce(side, f"reach.{side}")
        for side in ("west", "east", "south", "north")
    }
    extents = map_frames.join(point_bounds, key_columns, "left").withColumns(
        extent_columns
    )
    zoom = expr(
        f"{GRID_SIZE} / greatest(east - west, north - south, {_MIN_EXTENT_DEGREES}) AS zoom"
    )
    return extents.select(
        *key_columns,
        map_title(),
        "shape_id",
        "west",
        "north",
        zoom,
        "colour_low",
        "colour_high",
    )


def _with_pixel_coordinates(points: DataFrame) -> DataFrame:
    clamp_template = f"greatest(0, least(floor({{}}), {GRID_SIZE - 1}))"
    return points.selectExpr(
        "*",
        f"{clamp_template.format(_X.format('lon'))} AS x",
        f"{clamp_template.format(_Y.format('lat'))} AS y",
    )


def _aggregate_svg_tags(tags: DataFrame, svg_col: str, count_col: str) -> DataFrame:
    """Concatenate and count the SVG tags per map or shape. Each group has at most one tag per pixel."""
    concatenated = array_join(sort_array(collect_list("tag")), "")
    return tags.groupBy(*tags.drop("tag").columns).agg(
        concatenated.alias(svg_col), count("*").alias(count_col)
    )
