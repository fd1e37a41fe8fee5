"""Queries for site web evidence and site descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamledger.jobs import enrichment
from beamledger.operators.lineage import materialize
from beamledger.plans import blurbs, evidence, sites
from beamledger.queries.inputs import load_clean_registry
from beamledger.services.recorded import RecordedServices
from beamledger.sources.tables import Tables
from beamledger.sources.workspace import Workspace


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched page's plain text, truncated to 6000 characters, and its full length."""
    texts = evidence.page_texts(Tables(spark, data_dir).spread("site_pages"))
    return texts.select("fetch_id", "url", "full_length", "text")


def site_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stable key and three web search queries for each site."""
    return evidence.build_search_queries(_load_sites(spark, data_dir))


def site_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct links from each site's three searches."""
    _, services = _create_recorded_context(spark, data_dir)
    return enrichment.search_sites(_load_sites(spark, data_dir), services)


def site_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the page text for each site's top two links."""
    _, services = _create_recorded_context(spark, data_dir)
    return enrichment.fetch_linked_pages(
        materialize(site_links(spark, data_dir)), services
    )


def site_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's links and page texts from the evidence store, fetching and storing them on a cache miss."""
    workspace, services = _create_recorded_context(spark, data_dir)
    return enrichment.gather_evidence(workspace, _load_sites(spark, data_dir), services)


def page_fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pages still to be fetched for sites without stored evidence."""
    workspace, services = _create_recorded_context(spark, data_dir)
    return enrichment.list_missing_pages(
        workspace, _load_sites(spark, data_dir), services
    )


def top_site_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first three web sources of each country's top site for the report."""
    workspace, services = _create_recorded_context(spark, data_dir)
    top_sites = sites.get_top_sites(load_clean_registry(spark, data_dir))
    evidence_df = enrichment.find_evidence(
        workspace, top_sites, services, read_pages=False
    )
    return evidence.format_source_lines(evidence.build_evidence_lists(evidence_df))


def site_blurbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's short description from the blurb store, generating and storing it on a cache miss."""
    workspace, services = _create_recorded_context(spark, data_dir)
    blurbs_df = enrichment.describe_sites(
        workspace, blurbs.with_facts(_load_sites(spark, data_dir)), services
    )
    return blurbs_df.select(*sites.SITE_KEY, "blurb_key", "blurb", "origin")


def blurb_citation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source cited in a site's description appears in that site's evidence."""
    return blurbs.check_citations(*_build_blurbs_and_evidence(spark, data_dir))


def blurb_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each site's description has six to ten sentences and cites only its web evidence."""
    return blurbs.validate_blurbs(*_build_blurbs_and_evidence(spark, data_dir))


def blurb_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the facts to send to the writer service for each top site without a description."""
    workspace, services = _create_recorded_context(spark, data_dir)
    sites_without_blurbs = _get_top_sites_with_blurbs(workspace, services).where(
        "origin = 'none'"
    )
    requests = sites_without_blurbs.selectExpr(
        *sites.SITE_KEY,
        "blurb_key",
        "size(links) AS link_count",
        "size(page_urls) AS page_count",
        "facts",
    )
    return workspace.save("blurb_requests", requests)


def _load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.aggregate_sites(load_clean_registry(spark, data_dir))


def _create_recorded_context(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, RecordedServices]:
    workspace = Workspace(spark, data_dir)
    return workspace, RecordedServices(workspace.tables)


def _build_blurbs_and_evidence(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return site descriptions and their evidence lists for citation checks.

    Page fetches are skipped because the URL of any new page is already among the site's links.
    """
    workspace, services = _create_recorded_context(spark, data_dir)
    blurbs_df = enrichment.find_blurbs(
        workspace, blurbs.with_facts(_load_sites(spark, data_dir)), services
    )
    sites_with_blurbs = materialize(blurbs_df.where("blurb IS NOT NULL").drop("facts"))
    evidence_df = enrichment.find_evidence(
        workspace, sites_with_blurbs, services, read_pages=False
    )
    return sites_with_blurbs, evidence.build_evidence_lists(evidence_df)


def _get_top_sites_with_blurbs(
    workspace: Workspace, services: RecordedServices
) -> DataFrame:
    registry = load_clean_registry(
        workspace.spark, workspace.tables.folder, resolve_vendors=True
    )
    site_context = materialize(sites.top_site_context(registry))
    evidence_lists = evidence.build_evidence_lists(
        enrichment.find_evidence(workspace, site_context, services)
    )
    return enrichment.find_blurbs(
        workspace, blurbs.with_facts(site_context, evidence_lists), services
    )
