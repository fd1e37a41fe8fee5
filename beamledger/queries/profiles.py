"""Queries for country and site profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beamledger.jobs.cleaning import build_cleaner
from beamledger.plans import profiles, quality, sites, sketches
from beamledger.plans.profiles import LIST_DIMENSIONS, TOTALS_DIMENSIONS
from beamledger.queries.inputs import load_clean_registry
from beamledger.session import run_concurrently
from beamledger.sources.workspace import Workspace


def top_countries(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return the top ``k`` countries by machine count."""
    return profiles.get_most_frequent_values(
        load_clean_registry(spark, data_dir), "country", k
    )


def top_manufacturers(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` manufacturers by global machine count, after name resolution."""
    workspace = Workspace(spark, data_dir)
    registry = (
        build_cleaner(workspace)
        .clean(workspace.tables["registry_raw"], resolve_countries=False)
        .rows
    )
    return profiles.get_most_frequent_values(registry, "manufacturer", k)


def energy_by_country(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The least, median and greatest proton energy of the countries with the most numeric energies."""
    return profiles.compare_country_energies(
        profiles.compute_totals(
            profiles.count_by_dimension(
                load_clean_registry(spark, data_dir), ["energy"]
            )
        ),
        k,
    )


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's code, its machine, city and facility counts, and its energy statistics."""
    counts = profiles.count_by_dimension(
        load_clean_registry(spark, data_dir), [*TOTALS_DIMENSIONS, "code"]
    )
    return profiles.compute_totals(counts).drop("manufacturers")


def country_toplists(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Rank each country's top ``k`` cities, facilities, models and manufacturer-model pairs, and all its manufacturers."""
    counts = profiles.count_by_dimension(
        load_clean_registry(spark, data_dir, resolve_vendors=True), LIST_DIMENSIONS
    )
    top_k_dimensions = [
        dimension for dimension in LIST_DIMENSIONS if dimension != "manufacturer"
    ]
    return profiles.rank_top_values(counts, top_k_dimensions, k).union(
        profiles.rank_all_values(counts, "manufacturer")
    )


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return one nested record per country, and save the full manufacturer lists in a separate table."""
    workspace = Workspace(spark, data_dir)
    counts = profiles.count_by_dimension(
        load_clean_registry(spark, data_dir, resolve_vendors=True),
        [*LIST_DIMENSIONS, "energy"],
    )
    profiles_df, _ = run_concurrently(
        spark,
        lambda: workspace.save(
            "country_profiles", profiles.build_country_profiles(counts)
        ),
        lambda: workspace.save(
            "country_manufacturers", profiles.rank_all_values(counts, "manufacturer")
        ),
    )
    return profiles_df


def country_lookup(
    spark: SparkSession, data_dir: str, requests: Sequence[str]
) -> DataFrame:
    """Look up each requested country's machines, returning suggestions for unmatched country names."""
    return profiles.look_up_countries(load_clean_registry(spark, data_dir), requests)


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per field, globally and by country."""
    return quality.data_quality(load_clean_registry(spark, data_dir))


def energy_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a proton energy histogram for each country, using 5 MeV bins."""
    return profiles.count_by_energy_band(load_clean_registry(spark, data_dir))


def site_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's machine count, main city and rank within its country."""
    return sites.rank_sites(load_clean_registry(spark, data_dir))


def top_site_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's largest site with its top cities, manufacturers and models, and example rows."""
    return sites.top_site_context(
        load_clean_registry(spark, data_dir, resolve_vendors=True)
    )


def facility_name_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants of each facility within a city to one representative name."""
    return sites.merge_facility_names(load_clean_registry(spark, data_dir))


def facility_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate facility names within each country as merge candidates, with no false negatives."""
    return sites.find_similar_facilities(load_clean_registry(spark, data_dir))


def country_distincts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct city, facility and model counts per country."""
    return sketches.estimate_distinct_counts(load_clean_registry(spark, data_dir))


def energy_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles of proton energy per country."""
    return sketches.estimate_energy_quartiles(load_clean_registry(spark, data_dir))


def frequent_sites_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with at least 0.1% of all machines using a heavy-hitter sketch."""
    return sketches.find_frequent_sites(load_clean_registry(spark, data_dir))
