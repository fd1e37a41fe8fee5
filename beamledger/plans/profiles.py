"""Totals, energy statistics and top-k lists for all countries at once.

Everything here derives from *value counts*: row counts per scope, dimension and value. They take one pass over the
registry and one pre-aggregated shuffle, with a key fine-grained enough to spread a large country over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    desc,
    explode,
    expr,
    format_string,
    lit,
    lower,
    nanvl,
    regexp_like,
    sort_array,
    struct,
    when,
)

from beamledger.functions.text import fold
from beamledger.operators.lineage import Measured, materialize, measure
from beamledger.operators.ranking import (
    exact_quantiles,
    with_row_number,
    with_running_totals,
    top_k,
)
from beamledger.plans.editions import crawl_scoped_key
from beamledger.sources.tables import create_numbered_table

# Grouping expressions for each dimension, as (item, sub_item, energy_num).
_DIMENSIONS = {
    "city": ("city", "NULL", "NULL"),
    "facility": ("facility", "NULL", "NULL"),
    "manufacturer": ("manufacturer", "NULL", "NULL"),
    "model": ("model", "NULL", "NULL"),
    "manufacturer_model": ("if(model IS NULL, NULL, manufacturer)", "model", "NULL"),
    "code": ("country_iso3", "NULL", "NULL"),
    "energy": ("NULL", "NULL", "energy_num"),
}
LIST_DIMENSIONS = ("city", "facility", "manufacturer", "model", "manufacturer_model")
TOTALS_DIMENSIONS = ("city", "facility", "energy")
SECTION_DIMENSIONS = ("city", "facility", "manufacturer", "model")
ENERGY_FIGURES = ("energy_count", "energy_min", "energy_median", "energy_max")

COUNTRY_SCOPE = ("country",)
_LIST_ORDER = ("item", "sub_item")
_FIRST_ISO3_SQL = "min_by(item, first_row) FILTER (WHERE dimension = 'code' AND item IS NOT NULL) AS country_iso3"


def explode_dimensions(
    clean_df: DataFrame, dimensions: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Emit each row once per ``dimension`` in which it has a value. 'energy' and 'code' also keep nulls."""
    stack_args = ", ".join(
        "'{}', string({}), string({}), double({})".format(name, *_DIMENSIONS[name])
        for name in dimensions
    )
    stacked = clean_df.selectExpr(
        *passthrough_cols,
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, item, sub_item, energy_num)",
    )
    return stacked.where("item IS NOT NULL OR dimension IN ('energy', 'code')")


def count_by_dimension(
    clean_df: DataFrame, dimensions: Sequence[str], scope: Sequence[str] = COUNTRY_SCOPE
) -> Measured:
    """Count ``machines`` per scope, ``dimension`` and value, including rows with a null country."""
    first_row = col("row_seq") if "code" in dimensions else lit(0)
    return measure(
        explode_dimensions(
            clean_df.withColumn("first_row", first_row),
            dimensions,
            [*scope, "first_row"],
        )
        .groupBy(*scope, "dimension", "item", "sub_item", "energy_num")
        .agg(count("*").alias("machines"), F.min("first_row").alias("first_row"))
    )


def compute_totals(
    value_counts: Measured, scope: Sequence[str] = COUNTRY_SCOPE
) -> DataFrame:
    """Return each country's ISO3 code, machine count, distinct counts and energy statistics."""
    totals = (
        value_counts.frame.where("country IS NOT NULL")
        .groupBy(*scope)
        .agg(
            expr(_FIRST_ISO3_SQL),
            expr("sum(machines) FILTER (WHERE dimension = 'energy') AS machines"),
            expr("count_if(dimension = 'city') AS cities"),
            expr("count_if(dimension = 'facility') AS facilities"),
            expr("count_if(dimension = 'manufacturer') AS manufacturers"),
        )
    )
    return with_energy_figures(totals, value_counts, scope)


def get_country_codes(value_counts: Measured) -> Measured:
    """Return each ``country`` with its first non-null ``country_iso3``."""
    code_counts = value_counts.frame.where("dimension = 'code' AND country IS NOT NULL")
    return value_counts.bound(
        code_counts.groupBy(*crawl_scoped_key(code_counts, "country")).agg(
            expr(_FIRST_ISO3_SQL)
        )
    )


def with_energy_figures(
    groups: DataFrame, value_counts: Measured, scope: Sequence[str] = COUNTRY_SCOPE
) -> DataFrame:
    """Add the count, minimum, exact median and maximum of each group's energies."""
    quantiles = {"energy_min": 0, "energy_median": 0.5, "energy_max": 1}
    energy_counts = value_counts.bound(
        value_counts.frame.where("energy_num IS NOT NULL")
    )
    stats = exact_quantiles(energy_counts, scope, "energy_num", "machines", quantiles)
    joined = groups.join(
        stats.withColumnRenamed("total", "energy_count"), list(scope), "left"
    )
    return joined.fillna({"energy_count": 0})


def rank_top_values(
    value_counts: Measured,
    dimensions: Sequence[str],
    k: int,
    scope: Sequence[str] = COUNTRY_SCOPE,
) -> DataFrame:
    """Rank the ``k`` most frequent values per country and dimension, breaking ties in code-point order."""
    filtered = value_counts.frame.where(
        col("country").isNotNull() & col("dimension").isin(*dimensions)
    )
    return top_k(
        filtered, [*scope, "dimension"], [desc("machines"), *_LIST_ORDER], k
    ).select(*scope, "dimension", "rank", "item", "sub_item", "machines")


def rank_all_values(value_counts: Measured, dimension: str) -> DataFrame:
    """Rank all values of one dimension per country, in the same order as ``rank_top_values``."""
    filtered = value_counts.bound(
        value_counts.frame.where(f"country IS NOT NULL AND dimension = '{dimension}'")
    )
    return with_row_number(
        filtered, COUNTRY_SCOPE, [desc("machines"), *_LIST_ORDER]
    ).selectExpr(
        "country", "dimension", "int(rank) AS rank", "item", "sub_item", "machines"
    )


def with_nested_lists(
    groups: DataFrame,
    top_values: DataFrame,
    output_cols: Mapping[str, str],
    scope: Sequence[str] = COUNTRY_SCOPE,
) -> DataFrame:
    """Nest ``rank_top_values`` output as one rank-ordered, possibly empty array per dimension in ``output_cols``."""
    nested = top_values.groupBy(*scope).agg(
        sort_array(
            collect_list(struct("dimension", "rank", "item", "sub_item", "machines"))
        ).alias("entries")
    )
    array_exprs = []
    for dimension, name in output_cols.items():
        is_pair = dimension == "manufacturer_model"
        fields_sql = (
            "e.item AS manufacturer, e.sub_item AS model"
            if is_pair
            else "e.item AS item"
        )
        entries_sql = (
            f"filter(coalesce(entries, array()), e -> e.dimension = '{dimension}')"
        )
        array_exprs.append(
            f"transform({entries_sql}, e -> struct({fields_sql}, e.machines AS machines)) AS {name}"
        )
    return groups.join(nested, list(scope), "left").selectExpr(
        *groups.columns, *array_exprs
    )


def build_country_profiles(value_counts: Measured, k: int = 15) -> DataFrame:
    """Build one nested record per country from value counts for all list dimensions and 'energy'."""
    totals = compute_totals(value_counts).select(
        "country", "machines", "cities", "facilities", "manufacturers", *ENERGY_FIGURES
    )
    list_cols = (
        "top_cities",
        "top_facilities",
        "top_manufacturers",
        "top_models",
        "top_pairs",
    )
    return with_nested_lists(
        totals,
        rank_top_values(value_counts, LIST_DIMENSIONS, k),
        dict(zip(LIST_DIMENSIONS, list_cols)),
    )


def get_most_frequent_values(clean_df: DataFrame, field: str, k: int) -> DataFrame:
    """Return the ``k`` values of a field with the most ``machines`` worldwide, with ``rank``."""
    counts = (
        clean_df.groupBy(field)
        .agg(count("*").alias("machines"))
        .where(col(field).isNotNull())
    )
    return top_k(counts, [], [desc("machines"), field], k).select(
        "rank", field, "machines"
    )


def compare_country_energies(
    country_totals: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return energy statistics for the ``k`` countries with the most numeric energy values, with ``rank``."""
    top_countries = top_k(
        country_totals, group_cols, [desc("energy_count"), "country"], k
    )
    return top_countries.select(*group_cols, "rank", "country", *ENERGY_FIGURES)


def count_by_energy_band(clean_df: DataFrame, width: float = 5) -> DataFrame:
    """Count each country's machines per energy band, with each band's share and cumulative share."""
    band_low = col("energy_num") - nanvl(col("energy_num") % width, lit(0))
    band_counts = (
        clean_df.groupBy("country", band_low.alias("band_low"))
        .agg(count("energy_num").alias("machines"))
        .where("country IS NOT NULL AND machines > 0")
    )
    return with_running_totals(
        band_counts, COUNTRY_SCOPE, ["band_low"], "machines"
    ).selectExpr(
        "country",
        "band_low",
        "machines",
        "machines / total AS share",
        "running / total AS running_share",
    )


def look_up_countries(
    clean_df: DataFrame,
    requests: Sequence[str],
    max_suggestions: int = 20,
    use_regex: bool = False,
) -> DataFrame:
    """Match requests to countries case-insensitively, or else suggest the first countries containing the request.

    With ``use_regex``, the search treats each request as a regular expression instead of a substring.
    """
    requests = list(dict.fromkeys(requests))
    countries = clean_df.groupBy("country").agg(count("*").alias("machines"))
    match_fn = regexp_like if use_regex else contains
    matching_requests = F.filter(
        lit(requests).cast("array<string>"),
        lambda text: match_fn(lower("country"), fold(text)),
    )
    matches = materialize(countries.withColumn("request", explode(matching_requests)))
    exact_matches = (
        matches.where(lower("country") == fold("request"))
        .groupBy("request")
        .agg(F.sum("machines").alias("equal"))
    )
    suggestions = (
        top_k(matches, ["request"], ["country"], max_suggestions)
        .groupBy("request")
        .agg(sort_array(collect_list("country")).alias("similar"))
    )
    hint = coalesce(array_join("similar", ", "), lit("(no close matches)"))
    message = format_string(
        "No exact match for '%s'. Did you mean: %s?", "request", hint
    )
    return (
        create_numbered_table(clean_df.sparkSession, requests, "request_no", "request")
        .join(exact_matches, "request", "left")
        .join(suggestions, "request", "left")
        .select(
            "request",
            expr("equal IS NOT NULL AS found"),
            expr("coalesce(equal, 0) AS machines"),
            expr(
                "if(equal IS NULL, coalesce(similar, array()), array()) AS suggestions"
            ),
            when(col("equal").isNull(), message).alias("message"),
        )
    )
