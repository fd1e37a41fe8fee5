"""Look up city coordinates in an append-only cache and find the cities that still need geocoding.

Each cache row has two lookup keys, (country code, city) and (country name, city), compared after trimming and
ignoring case. Lookups use only the first row written for each key, even if it is a cached miss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    expr,
    first,
    inline,
    least,
    lit,
    lower,
    nullif,
    struct,
    when,
)

from beamledger.functions.text import fold, strip
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, write_through
from beamledger.operators.ranking import first_row_per_group, with_row_number
from beamledger.plans.editions import crawl_scoped_key
from beamledger.plans.profiles import get_country_codes, count_by_dimension

# The country column for each kind of lookup key, in order of precedence.
_COUNTRY_KEY_COLUMNS = {"iso3": "country_iso3", "name": "country"}
_CACHE_KEY = ["kind", "country_key", "city_key"]
_QUERY_EXPRS = (
    "city || ', ' || country AS first_query",
    "city || ', ' || country_iso3 AS second_query",
)
_HAS_VALID_COORDINATES = (
    "lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)"
)


def count_places(cleaned: DataFrame) -> Measured:
    """Count the registry's cities and country codes in one pass."""
    return count_by_dimension(
        cleaned, ["city", "code"], crawl_scoped_key(cleaned, "country")
    )


def look_up_cached_points(place_counts: Measured, cache: DataFrame) -> DataFrame:
    """Return each city with its cached ``lat``, ``lon`` and ``matched_by``. ``known`` is also true for cached misses.

    A cache row with a ``crawl_no`` was added for that crawl and is visible only to later crawls.
    """
    key_columns = crawl_scoped_key(place_counts.frame, "country")
    cities = place_counts.frame.where(
        "dimension = 'city' AND country IS NOT NULL"
    ).selectExpr(*key_columns, "item AS city", "machines")
    joined = lookup_join(
        cities, get_country_codes(place_counts), key_columns
    ).withColumn("city_key", fold("city"))
    first_entries = _first_entry_per_key(cache).withColumnRenamed(
        "crawl_no", "added_for"
    )
    for kind, country_col in _COUNTRY_KEY_COLUMNS.items():
        entry = expr(
            f"struct(lat, lon, kind AS matched_by{', added_for' if crawl_scoped_key(cache) else ''}) AS by_{kind}"
        )
        entries = first_entries.where(col("kind") == kind).select(
            "country_key", "city_key", entry
        )
        joined = joined.withColumn("country_key", fold(country_col)).join(
            entries, ["country_key", "city_key"], "left"
        )
        if crawl_scoped_key(cache):
            joined = joined.withColumn(
                f"by_{kind}",
                expr(f"if(by_{kind}.added_for >= crawl_no, NULL, by_{kind})"),
            )
    valid_point_template = "if({0}.lat IS NULL OR {0}.lon IS NULL OR isnan({0}.lat) OR isnan({0}.lon), NULL, {0})"
    point_sql = f"coalesce({valid_point_template.format('by_iso3')}, {valid_point_template.format('by_name')})"
    return joined.withColumn(
        "point", expr(point_sql).dropFields("added_for")
    ).selectExpr(
        *key_columns,
        "city",
        "country_iso3",
        "machines",
        "point.*",
        "coalesce(by_iso3, by_name) IS NOT NULL AS known",
    )


def build_worklist(points: DataFrame) -> DataFrame:
    """Return the uncached cities, deduplicated case-insensitively, each with two geocoder queries."""
    return (
        _unknown(points)
        .groupBy(*_spelling_key(points))
        .agg(
            F.min(struct("country", "city", "country_iso3")).alias("first"),
            F.sum("machines").alias("machines"),
        )
        .select(*crawl_scoped_key(points), "first.*", "machines")
        .selectExpr("*", *_QUERY_EXPRS)
    )


def build_incremental_worklist(points: DataFrame) -> DataFrame:
    """Build each crawl's worklist as if the crawls were geocoded sequentially, each appending to the cache.

    A city is requested in the first crawl that contains it, found as the minimum over each of its two keys. This
    resolves all cities in one pass, except those sharing a key with an earlier city that may itself be skipped through
    its other key. Only those need another pass. Both keys include the city name, so each pass needs one shuffle.
    """

    def earliest_crawl(crawl_no: Column) -> Column:
        country_code = nullif(fold("country_iso3"), lit(""))
        code_window = Window.partitionBy(
            "city_key", country_code, when(country_code.isNull(), fold("country"))
        )
        name_window = Window.partitionBy("city_key", fold("country"))
        return least(
            F.min(crawl_no).over(code_window),
            F.min(crawl_no).over(name_window),
            "crawl_no",
        )

    pending = _unknown(points)
    spelling_window = Window.partitionBy("city_key", *_spelling_key(points))
    batches = []
    while not batches or not pending.isEmpty():
        flagged = write_through(
            pending.withColumn("city_key", fold("city"))
            .repartition("city_key")
            .withColumn("first", earliest_crawl(col("crawl_no")) == col("crawl_no"))
            .withColumn("sure", bool_and("first").over(spelling_window))
            .withColumn(
                "leads",
                struct("country", "city")
                == F.min(struct("country", "city")).over(spelling_window),
            )
            .withColumn(
                "spared",
                earliest_crawl(expr("if(sure AND leads, crawl_no, NULL)"))
                < col("crawl_no"),
            )
        )
        batches.append(flagged.where("sure"))
        pending = flagged.where("NOT sure AND NOT spared")
    return build_worklist(reduce(DataFrame.union, batches))


def with_name_key(places: DataFrame) -> DataFrame:
    """Add ``name_key``, the normalized (country name, city) cache key."""
    return places.withColumn(
        "name_key", struct(fold("country").alias("country"), fold("city").alias("city"))
    )


def with_geocoder_hit(
    cities: DataFrame, outcomes: DataFrame, query_col: str, name: str
) -> DataFrame:
    """Add a struct column ``name`` with the geocoder hit for the query in ``query_col``, or null if there is none."""
    hits = outcomes.where("outcome = 'hit'").selectExpr(
        "request", f"struct(lat, lon, display_name) AS {name}"
    )
    return lookup_join(
        cities.withColumn("request", lower(query_col)), hits, "request"
    ).drop("request")


def last_entry_seq(cache: DataFrame) -> int:
    """Return the highest ``entry_seq`` in the cache, or 0 if it is empty."""
    return cache.agg(F.max("entry_seq")).first()[0] or 0


def build_cache_entries(geocoded: DataFrame, cache: DataFrame) -> DataFrame:
    """Build cache rows from worklist rows with a ``hit`` (null for a miss), continuing ``entry_seq`` in name order."""
    numbered = with_row_number(
        geocoded, [], crawl_scoped_key(geocoded, "country", "city")
    )
    entry_seq = (col("rank") + last_entry_seq(cache)).alias("entry_seq")
    return numbered.fillna("", "country_iso3").select(
        entry_seq, "country_iso3", "country", "city", "hit.*"
    )


def located_cities(points: DataFrame, added: DataFrame) -> DataFrame:
    """Return each city with its coordinates and their ``origin``: cache, service, new_miss or stored_miss."""
    crawl_key = crawl_scoped_key(points)
    key_exprs = ["lower(country) AS country_key", "lower(city) AS city_key"]
    origin_sql = """CASE WHEN lat IS NOT NULL THEN 'cache' WHEN fresh.lat IS NOT NULL THEN 'service'
        WHEN fresh IS NOT NULL THEN 'new_miss' ELSE 'stored_miss' END AS origin"""
    return (
        points.selectExpr("*", *key_exprs)
        .join(
            added.selectExpr(*crawl_key, *key_exprs, "struct(lat, lon) AS fresh"),
            [*crawl_key, "country_key", "city_key"],
            "left",
        )
        .selectExpr(
            *crawl_key,
            "country",
            "city",
            *(f"coalesce({x}, fresh.{x}) AS {x}" for x in ("lat", "lon")),
            origin_sql,
        )
    )


def compact(cache: DataFrame) -> DataFrame:
    """Keep only the first cache row per lookup key, with flags showing which keys each row is first for."""
    flags = [
        expr(f"bool_or(kind = '{kind}') AS first_by_{kind}")
        for kind in _COUNTRY_KEY_COLUMNS
    ]
    values = [first(name).alias(name) for name in cache.columns if name != "entry_seq"]
    return _first_entry_per_key(cache).groupBy("entry_seq").agg(*values, *flags)


def classify_cached_misses(
    points: DataFrame, cache: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the cached misses from ``look_up_cached_points`` with ``miss_seq``, their queries and a ``status``.

    The status is 'hidden_hit' if the miss shadows a later valid cache row, or 'new_hit' if the geocoder ``outcomes``
    contain a hit; both include the hit's ``lat``, ``lon`` and ``display_name``. It is 'not_found' if the geocoder
    reported no match for all of the city's queries. Otherwise it is 'ask_again', meaning the city should be retried.
    """
    first_hit_sql = f"min(if({_HAS_VALID_COORDINATES}, struct(entry_seq, struct(lat, lon, display_name) AS hit), NULL)).hit"
    cache_by_key = (
        _explode_cache_keys(cache)
        .groupBy(*_CACHE_KEY)
        .agg(expr(f"struct(min(entry_seq) AS seq, {first_hit_sql} AS hit) AS entries"))
    )
    misses = points.where("known AND lat IS NULL").selectExpr(
        "country", "city", "country_iso3", "machines", *_QUERY_EXPRS
    )
    for kind, country_col in _COUNTRY_KEY_COLUMNS.items():
        keyed = misses.withColumns(
            {
                "kind": lit(kind),
                "country_key": fold(country_col),
                "city_key": fold("city"),
            }
        )
        misses = keyed.join(
            cache_by_key.withColumnRenamed("entries", f"by_{kind}"), _CACHE_KEY, "left"
        )
    for query in ("first", "second"):
        hit_sql = "if(outcome = 'hit', struct(lat, lon, display_name), NULL) AS hit"
        responses = outcomes.selectExpr(
            "request", f"struct(outcome, {hit_sql}) AS {query}"
        )
        misses = lookup_join(
            misses.withColumn("request", lower(f"{query}_query")), responses, "request"
        )
    status_sql = """CASE WHEN coalesce(by_iso3.hit, by_name.hit) IS NOT NULL THEN 'hidden_hit'
        WHEN hit IS NOT NULL THEN 'new_hit'
        WHEN first.outcome = 'none' AND (second_query IS NULL OR second.outcome = 'none') THEN 'not_found'
        ELSE 'ask_again' END AS status"""
    return misses.withColumn(
        "hit", coalesce("by_iso3.hit", "by_name.hit", "first.hit", "second.hit")
    ).selectExpr(
        "country",
        "city",
        "country_iso3",
        "machines",
        "first_query",
        "second_query",
        "least(by_iso3.seq, by_name.seq) AS miss_seq",
        status_sql,
        "hit.*",
    )


def repair_cache(cache: DataFrame, classified_misses: DataFrame) -> DataFrame:
    """Remove the cached misses for which ``classify_cached_misses`` found a hit, and append the new hits."""
    resolved_keys = (
        _explode_cache_keys(classified_misses.where("lat IS NOT NULL"))
        .select(*_CACHE_KEY)
        .distinct()
    )
    stale_misses = lookup_join(
        _explode_cache_keys(cache.where(f"NOT ({_HAS_VALID_COORDINATES})")),
        resolved_keys,
        _CACHE_KEY,
        "semi",
    )
    dedup_keys = {
        f"{name}_key": fold(name) for name in ("country_iso3", "country", "city")
    }
    new_hits = first_row_per_group(
        classified_misses.where("status = 'new_hit'").withColumns(dedup_keys),
        [*dedup_keys],
        ["country", "city"],
    )
    new_entries = build_cache_entries(
        new_hits.withColumn("hit", struct("lat", "lon", "display_name")), cache
    )
    return cache.join(
        stale_misses.select("entry_seq"), "entry_seq", "anti"
    ).unionByName(new_entries)


def _unknown(points: DataFrame) -> DataFrame:
    return points.where(~col("known") & (strip("country") != ""))


def _spelling_key(points: DataFrame) -> list[Column | str]:
    return [*crawl_scoped_key(points), lower("country"), lower("city")]


def _explode_cache_keys(places: DataFrame) -> DataFrame:
    """Explode each row into one row per non-empty lookup key."""
    keys = [
        struct(lit(kind).alias("kind"), fold(country_col).alias("country_key"))
        for kind, country_col in _COUNTRY_KEY_COLUMNS.items()
    ]
    keyed = places.select("*", fold("city").alias("city_key"), inline(array(*keys)))
    return keyed.where("country_key != '' AND city_key != ''")


def _first_entry_per_key(cache: DataFrame) -> DataFrame:
    return first_row_per_group(
        _explode_cache_keys(cache), _CACHE_KEY, crawl_scoped_key(cache, "entry_seq")
    )
