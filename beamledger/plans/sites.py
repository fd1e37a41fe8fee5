"""Site-level aggregations. A site is a distinct (country, facility) pair in a clean registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
    struct,
)

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, materialize, measure
from beamledger.operators.ranking import first_row_per_group, with_row_number, top_k
from beamledger.plans.editions import crawl_scoped_key
from beamledger.plans.name_groups import (
    SAME_NAME_THRESHOLD,
    group_names,
    find_similar_names,
)
from beamledger.plans.profiles import (
    count_by_dimension,
    rank_top_values,
    with_nested_lists,
)

SITE_KEY = ["country", "facility"]

_EXAMPLE_FIELDS = (
    "facility",
    "city",
    "manufacturer",
    "model",
    "proton_energy",
    "energy_num",
)
_TOP_VALUE_COLUMNS = {
    "city": "top_cities",
    "manufacturer": "top_manufacturers",
    "model": "top_models",
}


def get_site_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns that identify a site in ``df``."""
    return crawl_scoped_key(df, *SITE_KEY)


def aggregate_sites(clean_df: DataFrame) -> DataFrame:
    """Return each site's counts of ``machines`` and ``cities``, and its most frequent city as ``top_city``."""
    return (
        clean_df.groupBy(*get_site_key_columns(clean_df), "city")
        .agg(count("facility").alias("in_city"))
        .where("country IS NOT NULL AND in_city > 0")
        .groupBy(*get_site_key_columns(clean_df))
        .agg(
            expr("sum(in_city) AS machines"),
            expr("count(city) AS cities"),
            expr(
                "min(if(city IS NULL, NULL, struct(-in_city, city))).city AS top_city"
            ),
        )
    )


def rank_sites(clean_df: DataFrame) -> DataFrame:
    """Return ``aggregate_sites`` output with each site's ``rank`` by machine count within its country."""
    sites = with_row_number(
        aggregate_sites(clean_df),
        crawl_scoped_key(clean_df, "country"),
        [desc("machines"), "facility"],
    )
    return sites.withColumn("rank", col("rank").cast("int"))


def get_top_sites(clean_df: DataFrame) -> DataFrame:
    """Return the largest site in each country."""
    return first_row_per_group(
        aggregate_sites(clean_df),
        crawl_scoped_key(clean_df, "country"),
        [desc("machines"), "facility"],
    )


def get_top_site_rows(clean_df: DataFrame, value_counts: Measured) -> DataFrame:
    """Return the rows of each country's largest site, using facility ``value_counts`` to avoid shuffling the rows."""
    country_key = crawl_scoped_key(clean_df, "country")
    top_sites = rank_top_values(value_counts, ["facility"], 1, country_key).selectExpr(
        *country_key, "item AS facility"
    )
    return lookup_join(clean_df, top_sites, get_site_key_columns(clean_df), "semi")


def top_site_context(
    clean_df: DataFrame, k: int = 3, max_examples: int = 8
) -> DataFrame:
    """Return each country's largest site with its top ``k`` cities, manufacturers and models, and its first rows."""
    site_key = get_site_key_columns(clean_df)
    top_sites = measure(get_top_sites(clean_df).drop("cities"))
    site_rows = materialize(
        lookup_join(clean_df, top_sites, site_key, "semi").select(
            *site_key, "row_seq", *_EXAMPLE_FIELDS[1:]
        )
    )
    top_values = rank_top_values(
        count_by_dimension(site_rows, list(_TOP_VALUE_COLUMNS), site_key),
        list(_TOP_VALUE_COLUMNS),
        k,
        site_key,
    )
    ranked_example = struct("rank", struct(*_EXAMPLE_FIELDS).alias("example"))
    first_examples = (
        top_k(site_rows, site_key, ["row_seq"], max_examples)
        .groupBy(*site_key)
        .agg(sort_array(collect_list(ranked_example))["example"].alias("examples"))
    )
    return with_nested_lists(
        top_sites.frame, top_values, _TOP_VALUE_COLUMNS, site_key
    ).join(first_examples, site_key)


def merge_facility_names(
    clean_df: DataFrame, threshold: int = SAME_NAME_THRESHOLD
) -> DataFrame:
    """Map each facility name in a city to the ``representative`` and machine count of its group of similar names."""
    name_counts = (
        clean_df.groupBy("country", "city", col("facility").alias("name"))
        .agg(expr("count(city, facility) AS machines"))
        .where("country IS NOT NULL AND machines > 0")
    )
    return group_names(
        name_counts, threshold, within=["country", "city"], weight="machines"
    ).selectExpr(
        "country",
        "city",
        "name AS facility",
        "machines",
        "representative",
        "group_size AS group_machines",
    )


def find_similar_facilities(
    clean_df: DataFrame, threshold: int = SAME_NAME_THRESHOLD
) -> DataFrame:
    """Find pairs of near-duplicate facility names within each country, regardless of city or name length."""
    names = (
        clean_df.selectExpr("country", "facility AS name")
        .where("country IS NOT NULL")
        .distinct()
    )
    pairs = find_similar_names(names, threshold, within=["country"])
    return pairs.toDF("country", "facility_a", "facility_b", "score")
