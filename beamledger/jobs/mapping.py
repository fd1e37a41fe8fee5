"""Jobs that geocode the registry's cities and build the country map layers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, struct

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, collect_bounded, materialize, measure
from beamledger.operators.ranking import first_row_per_group
from beamledger.plans import geocoding, maps, pictures
from beamledger.plans.editions import crawl_scoped_key
from beamledger.plans.profiles import get_country_codes
from beamledger.plans.reach import population_reach
from beamledger.plans.replies import geocoder_outcomes
from beamledger.services import Services
from beamledger.session import run_concurrently
from beamledger.sources.workspace import Workspace

_MAX_SHAPES = 100_000


class MapLayers(NamedTuple):
    """The saved layers of all country maps. ``asked`` holds the cities sent to the geocoder to build them."""

    frames: DataFrame
    cells: DataFrame
    points: DataFrame
    boundaries: DataFrame
    asked: DataFrame


def query_geocoder(worklist_df: DataFrame, geocoder: Services) -> DataFrame:
    """Geocode the cities in a worklist, adding a ``hit`` column that is null when there is no match.

    Each city is queried with its country name first, falling back to the country code only if that finds nothing.
    """

    def fetch_outcomes(cities_df: DataFrame, query_column: str) -> DataFrame:
        requests_df = (
            cities_df.where(col(query_column).isNotNull())
            .groupBy(lower(query_column))
            .agg(F.min(query_column).alias("request"))
        )
        return geocoder_outcomes(
            geocoder.ask("geocoder", requests_df.select("request"))
        )

    cities_df = materialize(worklist_df)
    cities_df = geocoding.with_geocoder_hit(
        cities_df, fetch_outcomes(cities_df, "first_query"), "first_query", "by_name"
    )
    fallback_outcomes_df = fetch_outcomes(
        cities_df.where("by_name IS NULL"), "second_query"
    )
    cities_df = geocoding.with_geocoder_hit(
        cities_df, fallback_outcomes_df, "second_query", "by_code"
    )
    return cities_df.withColumn("hit", coalesce("by_name", "by_code"))


def extend_geocode_cache(
    workspace: Workspace, points_df: DataFrame, geocoder: Services
) -> DataFrame:
    """Append the geocoder's hits and misses for uncached cities to the cache, and return the appended rows."""
    new_entries_df = geocoding.build_cache_entries(
        query_geocoder(geocoding.build_worklist(points_df), geocoder),
        workspace.geocodes.rows(),
    )
    workspace.geocodes.append(new_entries_df)
    return new_entries_df


def compact_geocode_cache(
    workspace: Workspace, forget_misses: bool = False
) -> DataFrame:
    """Compact the stored cache to the rows reachable by a lookup, and return them.

    With ``forget_misses``, rows without coordinates are also evicted so that their cities are geocoded again.
    """
    cache_df = workspace.geocodes.rows()
    compacted_df = materialize(
        geocoding.compact(
            cache_df.dropna(subset=["lat", "lon"]) if forget_misses else cache_df
        )
    )
    workspace.geocodes.compact(compacted_df)
    return compacted_df


def retry_misses(
    workspace: Workspace, places: Measured, replies_df: DataFrame
) -> DataFrame:
    """Classify cached geocoder misses using later cache rows and the logged replies in ``replies_df``.

    Repairs the cache so that cities with a hit resolve in future lookups, and saves retryable cities as
    ``geocode_retries``. Returns the classified misses.
    """
    cache_df = workspace.geocodes.rows()
    points_df = geocoding.look_up_cached_points(places, cache_df)
    classified_df = materialize(
        geocoding.classify_cached_misses(
            points_df, cache_df, geocoder_outcomes(replies_df)
        )
    )
    retries_df = classified_df.where("status = 'ask_again'").drop(
        "status", "lat", "lon", "display_name"
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.save("geocode_retries", retries_df),
        lambda: workspace.geocodes.compact(
            geocoding.repair_cache(cache_df, classified_df)
        ),
    )
    return classified_df


def geocode_cities(
    workspace: Workspace, places: Measured, geocoder: Services
) -> DataFrame:
    """Look up every city from ``count_places`` in the cache, falling back to the geocoder, and save the result."""
    return _locate_cities(
        workspace,
        materialize(geocoding.look_up_cached_points(places, workspace.geocodes.rows())),
        geocoder,
    )


def crop_density(workspace: Workspace, shapes_df: DataFrame) -> DataFrame:
    """Save the populated grid cells inside each shape, partitioned by ``shape_id``."""
    cells_df = maps.find_populated_cells(workspace.tables["density_strips"], shapes_df)
    # Rebalancing coalesces a small shape into one file and splits a large one across many tasks.
    return workspace.save(
        "density_cells", cells_df.hint("rebalance", "shape_id"), ["shape_id"]
    )


def build_map_layers(
    workspace: Workspace, clean_df: DataFrame, geocoder: Services
) -> MapLayers:
    """Save the frame, density cells, city points and boundary of every country's map, per crawl if there are crawls.

    All crawls are processed in one pass, with the same result as geocoding them sequentially.
    """
    spark = workspace.spark
    shapes_df = workspace.tables["country_shapes"]
    partition_by = crawl_scoped_key(clean_df)
    places = geocoding.count_places(clean_df)
    geocode = _geocode_crawls if partition_by else _geocode_and_log_requests
    (cities_df, requested_df), boundaries_df, grid_digest = run_concurrently(
        spark,
        lambda: geocode(workspace, places, geocoder),
        lambda: _match_country_boundaries(places, shapes_df),
        lambda: workspace.tables.digest("density_strips", "country_shapes"),
    )
    countries = measure(maps.select_mapped_countries(cities_df, boundaries_df))
    cells_df = _get_density_cells(workspace, countries.frame, grid_digest)
    rings_df = lookup_join(shapes_df, countries, "shape_id", "inner").select(
        *partition_by, "country", "shape_id", "rings"
    )
    frames_df, points_df, outlines_df = run_concurrently(
        spark,
        lambda: workspace.save(
            "map_frames",
            maps.build_map_frames(
                countries.frame, shapes_df, maps.compute_colour_bounds(cells_df)
            ),
            partition_by,
        ),
        lambda: workspace.save(
            "map_points",
            cities_df.where("lat IS NOT NULL").orderBy(
                *partition_by, "country", "city"
            ),
            partition_by,
        ),
        lambda: workspace.save("map_boundaries", rings_df, partition_by),
    )
    return MapLayers(frames_df, cells_df, points_df, outlines_df, requested_df)


def render_maps(workspace: Workspace, layers: MapLayers) -> DataFrame:
    """Render and save every country's titled map as an SVG image."""
    rendered_df = pictures.map_pictures(
        layers.frames, layers.cells, layers.points, layers.boundaries
    )
    return workspace.save("map_pictures", rendered_df, crawl_scoped_key(rendered_df))


def measure_population_coverage(
    workspace: Workspace, places: Measured, geocoder: Services
) -> DataFrame:
    """Compute and save how far each country's population lives from the nearest of its geocoded cities."""
    shapes_df = workspace.tables["country_shapes"]
    cities_df, boundaries_df = run_concurrently(
        workspace.spark,
        lambda: geocode_cities(workspace, places, geocoder),
        lambda: _match_country_boundaries(places, shapes_df),
    )
    matched_shapes_df = lookup_join(
        shapes_df, boundaries_df.select("shape_id"), "shape_id", "semi"
    )
    cells_df = maps.find_populated_cells(
        workspace.tables["density_strips"], matched_shapes_df
    )
    return workspace.save(
        "population_reach", population_reach(cities_df, boundaries_df, cells_df)
    )


def _match_country_boundaries(places: Measured, shapes_df: DataFrame) -> DataFrame:
    return materialize(
        maps.match_country_boundaries(get_country_codes(places).frame, shapes_df)
    )


def _get_density_cells(
    workspace: Workspace, countries_df: DataFrame, grid_digest: str
) -> DataFrame:
    """Return the saved cells of the countries' shapes, cropping the grid only for shapes not saved with this digest."""
    shape_id_rows = collect_bounded(
        countries_df.select("shape_id").dropna().distinct(),
        _MAX_SHAPES,
        "boundary shapes",
    )
    output = workspace.output("density_cells")
    saved_digests = output.manifest().notes
    missing_ids = [
        shape_id
        for (shape_id,) in shape_id_rows
        if saved_digests.get(str(shape_id)) != grid_digest
    ]
    if missing_ids or not saved_digests:
        shapes_df = workspace.tables["country_shapes"].where(
            col("shape_id").isin(missing_ids)
        )
        cells_df = maps.find_populated_cells(
            workspace.tables["density_strips"], shapes_df
        )
        output.save(
            dict.fromkeys(missing_ids, grid_digest),
            cells_df.hint("rebalance", "shape_id"),
            ["shape_id"],
        )
    return output.read(shape_id for (shape_id,) in shape_id_rows)


def _geocode_crawls(
    workspace: Workspace, places: Measured, geocoder: Services
) -> tuple[DataFrame, DataFrame]:
    """Return each crawl's geocoded cities and the geocoder requests attributed to it.

    Cache rows that an earlier run added for these crawls are excluded from the initial lookup, so a rerun or a late
    page attributes cities to crawls as a first run would. Those rows are reused rather than geocoded again.
    """
    cache_df = workspace.geocodes.rows()
    request_log_df = workspace.asked_cities.rows()
    first_requests_df = (
        geocoding.with_name_key(request_log_df)
        .groupBy("name_key")
        .agg(F.min("crawl_no").alias("claimed_by"))
    )
    if workspace.crawls:
        first_requests_df = first_requests_df.where(
            col("claimed_by") >= min(workspace.crawls)
        )
    replay_keys = measure(first_requests_df.select("name_key"))
    keyed_cache_df = geocoding.with_name_key(cache_df)
    base_cache_df, replay_cache_df = (
        lookup_join(keyed_cache_df, replay_keys, "name_key", how)
        for how in ("anti", "semi")
    )

    requested_df = materialize(
        geocoding.with_name_key(
            geocoding.build_incremental_worklist(
                geocoding.look_up_cached_points(places, base_cache_df)
            )
        )
    )
    uncached_df = requested_df.join(replay_cache_df, "name_key", "anti").drop(
        "name_key"
    )
    new_entries_df, _ = run_concurrently(
        workspace.spark,
        lambda: geocoding.build_cache_entries(
            query_geocoder(uncached_df, geocoder), cache_df
        ),
        lambda: workspace.asked_cities.append(
            requested_df.join(request_log_df, request_log_df.columns, "anti")
        ),
    )
    candidates_df = replay_cache_df.unionByName(
        geocoding.with_name_key(new_entries_df)
    ).selectExpr(
        "name_key", "entry_seq", "lat", "lon", "struct(country, city) AS answered"
    )
    exact_match_first = [struct("country", "city") != col("answered"), "entry_seq"]
    resolved_df = first_row_per_group(
        requested_df.join(candidates_df, "name_key"),
        request_log_df.columns,
        exact_match_first,
    ).select("crawl_no", "entry_seq", "country_iso3", "country", "city", "lat", "lon")
    points_df = geocoding.look_up_cached_points(
        places, base_cache_df.unionByName(resolved_df, allowMissingColumns=True)
    )
    cities_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save(
            "located_cities",
            geocoding.located_cities(points_df, resolved_df),
            ["crawl_no"],
        ),
        lambda: workspace.geocodes.append(new_entries_df),
    )
    return cities_df, requested_df


def _geocode_and_log_requests(
    workspace: Workspace, places: Measured, geocoder: Services
) -> tuple[DataFrame, DataFrame]:
    """Return the geocoded cities and the cities sent to the geocoder.

    Requests are logged before the cache is updated, so a rerun still reports them.
    """
    points_df = materialize(
        geocoding.look_up_cached_points(places, workspace.geocodes.rows())
    )
    requested_df = geocoding.build_worklist(points_df).select("country", "city")
    if workspace.output("asked_cities").latest():
        requested_df = requested_df.union(workspace.load("asked_cities")).distinct()
    requested_df = workspace.save("asked_cities", requested_df)
    return _locate_cities(workspace, points_df, geocoder), requested_df


def _locate_cities(
    workspace: Workspace, points_df: DataFrame, geocoder: Services
) -> DataFrame:
    new_entries_df = extend_geocode_cache(workspace, points_df, geocoder)
    return workspace.save(
        "located_cities", geocoding.located_cities(points_df, new_entries_df)
    )
