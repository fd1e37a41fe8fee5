"""Queries for city coordinates, boundaries and population density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beamledger.jobs import mapping
from beamledger.operators.lineage import Measured
from beamledger.plans import geocoding, maps, profiles, replies
from beamledger.queries.inputs import load_clean_registry
from beamledger.services.recorded import RecordedServices
from beamledger.sources.tables import Tables
from beamledger.sources.workspace import Workspace


def city_points_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each registry city's cached coordinates by country code, falling back to country name."""
    return _load_cached_points(spark, data_dir).drop("known")


def geocode_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the cities that still need geocoding, with their query strings."""
    return Workspace(spark, data_dir).save(
        "geocode_worklist",
        geocoding.build_worklist(_load_cached_points(spark, data_dir)),
    )


def geocoder_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each recorded geocoder request after at most three attempts."""
    return replies.geocoder_outcomes(Tables(spark, data_dir)["service_replies"])


def geocode_cache_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the worklist's geocoder hits and misses to the geocode cache and return the updated cache."""
    workspace = Workspace(spark, data_dir)
    previous_max_seq = geocoding.last_entry_seq(workspace.geocodes.rows())
    mapping.extend_geocode_cache(
        workspace,
        _load_cached_points(spark, data_dir),
        RecordedServices(workspace.tables),
    )
    return workspace.geocodes.rows().withColumn(
        "is_new", col("entry_seq") > previous_max_seq
    )


def geocode_cache_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the geocode cache by dropping rows that no lookup can return."""
    return mapping.compact_geocode_cache(Workspace(spark, data_dir))


def geocode_retry_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify cached geocoder misses as superseded by a later hit, abandoned or retryable, and repair the cache."""
    workspace = Workspace(spark, data_dir)
    classified_misses = mapping.retry_misses(
        workspace,
        _load_place_counts(spark, data_dir),
        workspace.tables["service_replies"],
    )
    return classified_misses.select(
        "country", "city", "machines", "miss_seq", "status", "lat", "lon"
    )


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates for each registry city from the cache, falling back to the geocoder."""
    workspace = Workspace(spark, data_dir)
    return mapping.geocode_cities(
        workspace,
        _load_place_counts(spark, data_dir),
        RecordedServices(workspace.tables),
    )


def boundary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each country to its boundary shape by code, falling back to name."""
    countries = profiles.get_country_codes(
        profiles.count_by_dimension(load_clean_registry(spark, data_dir), ["code"])
    ).frame
    return maps.match_country_boundaries(
        countries, Tables(spark, data_dir)["country_shapes"]
    )


def points_outside_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached city coordinates that fall outside their country's boundary."""
    tables = Tables(spark, data_dir)
    place_counts = _load_place_counts(spark, data_dir)
    shapes = tables["country_shapes"]
    boundaries = maps.match_country_boundaries(
        profiles.get_country_codes(place_counts).frame, shapes
    )
    return maps.find_misplaced_points(
        geocoding.look_up_cached_points(place_counts, tables["geocode_cache"]),
        boundaries,
        shapes,
    )


def density_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop the global density grid to the populated cells inside each boundary shape."""
    workspace = Workspace(spark, data_dir)
    return mapping.crop_density(workspace, workspace.tables["country_shapes"])


def density_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shape's colour scale bounds as the exact 10th and 99th percentiles of population density."""
    return maps.compute_colour_bounds(_load_populated_cells(spark, data_dir))


def density_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shape's colour scale bounds without sorting its cells."""
    return maps.estimate_colour_bounds(_load_populated_cells(spark, data_dir))


def country_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each country's point, boundary and density layers and return its map frame."""
    workspace = Workspace(spark, data_dir)
    return mapping.build_map_layers(
        workspace,
        load_clean_registry(spark, data_dir),
        RecordedServices(workspace.tables),
    ).frames


def country_map_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a titled SVG map for each country, with population density shading, boundary and cities."""
    workspace = Workspace(spark, data_dir)
    layers = mapping.build_map_layers(
        workspace,
        load_clean_registry(spark, data_dir),
        RecordedServices(workspace.tables),
    )
    return mapping.render_maps(workspace, layers)


def population_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's population and its mean and maximum distance to the nearest city with a machine."""
    workspace = Workspace(spark, data_dir)
    return mapping.measure_population_coverage(
        workspace,
        _load_place_counts(spark, data_dir),
        RecordedServices(workspace.tables),
    )


def _load_place_counts(spark: SparkSession, data_dir: str) -> Measured:
    return geocoding.count_places(load_clean_registry(spark, data_dir))


def _load_cached_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.look_up_cached_points(
        _load_place_counts(spark, data_dir), Tables(spark, data_dir)["geocode_cache"]
    )


def _load_populated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return maps.find_populated_cells(tables["density_strips"], tables["country_shapes"])
