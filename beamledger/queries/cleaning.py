"""Queries that clean the registry, resolve country names, and maintain the decision cache."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beamledger.jobs import cleaning, exchange
from beamledger.plans import decisions, replies
from beamledger.plans.ballots import PAGE_SIZE
from beamledger.plans.cleaning import normalize
from beamledger.plans.countries import count_country_spellings
from beamledger.queries.inputs import prepare_export_folder
from beamledger.services.recorded import RecordedServices
from beamledger.session import run_concurrently
from beamledger.sources import json_stores
from beamledger.sources.tables import Tables
from beamledger.sources.workspace import Workspace

# (table, row ID column, country column) for each input table that contains country names.
_COUNTRY_COLUMNS = (
    ("registry_raw", "row_seq", "country"),
    ("geocode_cache", "entry_seq", "country"),
    ("country_shapes", "shape_id", "shape_name"),
)


def registry_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim registry values, replace placeholders with nulls and parse energy as a number, without resolving names."""
    return normalize(Tables(spark, data_dir)["registry_raw"])


def registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized registry with canonical countries, country codes and manufacturers."""
    workspace = Workspace(spark, data_dir)
    return cleaning.clean_registry(workspace, workspace.tables.spread("registry_raw"))


def registry_clean_assisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the registry, falling back to validated resolver answers for unresolved names."""
    workspace = Workspace(spark, data_dir)
    registry = workspace.tables.spread("registry_raw")
    return cleaning.clean_registry(
        workspace, registry, RecordedServices(workspace.tables)
    )


def registry_reclean(
    spark: SparkSession, data_dir: str, match_score: int = 90
) -> DataFrame:
    """Clean the registry, cache the resolver's decisions, then clean it again with the given match threshold."""
    workspace = Workspace(spark, data_dir)
    cleaning.clean_registry(workspace, workspace.tables.spread("registry_raw"))
    cleaning.update_decisions(workspace, RecordedServices(workspace.tables))
    return cleaning.reclean_registry(workspace, cleaning.Thresholds(match_score))


def exports_clean_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the CSV export files, preserving any extra columns."""
    workspace = Workspace(spark, data_dir)
    return cleaning.clean_exports(workspace, prepare_export_folder(workspace))


def country_column_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and resolved country for every registry, geocode cache and boundary row."""
    workspace = Workspace(spark, data_dir)

    def resolve_table(table: str, id_col: str, country_col: str) -> DataFrame:
        df = workspace.tables[table].withColumn("typed", col(country_col))
        resolved = cleaning.resolve_country_column(
            workspace, df, country_col, f"{table}_resolved", method="method"
        )
        select_exprs = [
            f"'{table}' AS source_table",
            f"{id_col} AS row_id",
            "typed",
            f"{country_col} AS country",
        ]
        return resolved.selectExpr(*select_exprs, "country_iso3", "method")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(resolve_table, *spec) for spec in _COUNTRY_COLUMNS)
        ),
    )


def country_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the short name, country code and resolution method for each country spelling."""
    workspace = Workspace(spark, data_dir)
    return cleaning.build_cleaner(workspace).resolve_countries(
        count_country_spellings(workspace.tables["registry_raw"])
    )


def country_reply_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the resolver's answers for unresolved countries against the country list."""
    workspace = Workspace(spark, data_dir)
    cleaner = cleaning.build_cleaner(workspace, RecordedServices(workspace.tables))
    resolved = cleaner.resolve_countries(
        count_country_spellings(workspace.tables["registry_raw"])
    )
    return resolved.where("method = 'reply'").select(
        "country_raw", "answer", "accepted", "country", "country_iso3"
    )


def latest_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable answer to each resolver and writer request."""
    return replies.latest_replies(Tables(spark, data_dir)["service_replies"])


def resolver_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending resolver requests for country and manufacturer names, with their prompts."""
    return cleaning.list_resolver_requests(Workspace(spark, data_dir))


def vendor_request_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build a request per unresolved manufacturer and paginate all canonical vendors to fit in the same prompt."""
    return cleaning.submit_vendor_requests(Workspace(spark, data_dir), page_size)


def decision_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert decisions from an assisted cleaning run and mark each cache row as inserted, updated or unchanged."""
    workspace = Workspace(spark, data_dir)
    return cleaning.update_decisions(workspace, RecordedServices(workspace.tables))


def stale_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached decisions now overridden by the country list, alias rules or canonical vendor list."""
    cleaner = cleaning.build_cleaner(Workspace(spark, data_dir))
    return decisions.stale_decisions(
        cleaner.decisions, cleaner.country_list, cleaner.canon
    )


def decision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of cached vendor decisions to their final names and detect cycles."""
    return decisions.decision_chains(Workspace(spark, data_dir).decisions.rows())


def stores_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the caches and the canonical vendor list to JSON and read them back."""
    cache_folder, canon_folder = exchange.export_stores(Workspace(spark, data_dir))
    caches = json_stores.read_caches(spark, cache_folder).selectExpr(
        "'cache' AS kind",
        "cache_name AS store_name",
        "cache_key AS entry_key",
        "cache_value AS entry_value",
    )
    return caches.union(
        json_stores.read_canon(spark, canon_folder).selectExpr(
            "'canon'", "'canon'", "canon", "NULL"
        )
    )
