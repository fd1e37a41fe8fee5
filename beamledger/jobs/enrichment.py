"""Jobs that enrich sites with web evidence and descriptions. External services are called only on cache misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beamledger.operators.lineage import materialize
from beamledger.plans import blurbs, evidence
from beamledger.plans.evidence import EvidenceLimits
from beamledger.plans.replies import get_latest_answers
from beamledger.schemas import TABLES
from beamledger.services import Services
from beamledger.sources.tables import empty_table
from beamledger.sources.workspace import Workspace


def search_sites(
    sites_df: DataFrame, services: Services, limits: EvidenceLimits = EvidenceLimits()
) -> DataFrame:
    """Search the web for each site and return its top-ranked links."""
    queries_df = evidence.build_search_queries(sites_df)
    results_df = services.search(
        queries_df.selectExpr("query_text AS request").distinct()
    )
    return evidence.site_links(queries_df, results_df, limits.links)


def fetch_linked_pages(
    links_df: DataFrame, services: Services, limits: EvidenceLimits = EvidenceLimits()
) -> DataFrame:
    """Fetch each site's top-ranked links, once per distinct URL, and return the page texts."""
    top_links_df = evidence.select_links_to_fetch(links_df, limits.pages)
    responses_df = services.fetch(top_links_df.selectExpr("url AS request").distinct())
    return evidence.join_page_texts(top_links_df, responses_df, limits.characters)


def find_evidence(
    workspace: Workspace,
    sites_df: DataFrame,
    services: Services,
    read_pages: bool = True,
    limits: EvidenceLimits = EvidenceLimits(),
) -> DataFrame:
    """Return each site's stored evidence, falling back to a search and its top pages. Does not write to the store."""
    cache_keys_df = evidence.with_search_terms(sites_df).selectExpr(
        "'evidence' AS cache_name", "site_key AS cache_key"
    )
    cache_lookup_df = materialize(
        evidence.with_stored_evidence(
            sites_df, workspace.evidence.covering(cache_keys_df)
        )
    )
    links_df = materialize(
        search_sites(cache_lookup_df.where("origin = 'fresh'"), services, limits)
    )
    if read_pages:
        page_texts_df = fetch_linked_pages(links_df, services, limits)
    else:
        page_texts_df = evidence.join_page_texts(
            evidence.select_links_to_fetch(links_df),
            empty_table(workspace.spark, TABLES["site_pages"]),
        )
    return evidence.with_fresh_evidence(cache_lookup_df, links_df, page_texts_df)


def gather_evidence(
    workspace: Workspace,
    sites_df: DataFrame,
    services: Services,
    limits: EvidenceLimits = EvidenceLimits(),
) -> DataFrame:
    """Find evidence for sites, append new evidence to the store, and return each site's evidence lists."""
    evidence_df = materialize(
        find_evidence(workspace, sites_df, services, limits=limits)
    )
    workspace.evidence.append(evidence.store_entries(evidence_df))
    return evidence.build_evidence_lists(evidence_df)


def get_required_pages(
    workspace: Workspace, sites_df: DataFrame, services: Services
) -> DataFrame:
    """Return the top-ranked links for sites that have no stored evidence."""
    uncached_df = evidence.with_stored_evidence(
        sites_df, workspace.evidence.rows()
    ).where("origin = 'fresh'")
    return evidence.select_links_to_fetch(search_sites(uncached_df, services))


def list_missing_pages(
    workspace: Workspace, sites_df: DataFrame, services: Services
) -> DataFrame:
    """Save the URLs from ``get_required_pages`` that no recorded fetch has retrieved."""
    required_pages_df = get_required_pages(workspace, sites_df, services)
    return workspace.save(
        "page_worklist",
        evidence.find_missing_pages(required_pages_df, workspace.tables["site_pages"]),
    )


def find_blurbs(
    workspace: Workspace,
    sites_df: DataFrame,
    writer: Services | None,
    writer_name: str = blurbs.DEFAULT_WRITER,
    web_evidence: bool = True,
) -> DataFrame:
    """Add a stored or newly generated ``blurb`` to sites that have ``facts``. Does not write to the store."""
    cache_keys_df = sites_df.select(
        lit("blurb"), blurbs.blurb_key(writer_name, web_evidence)
    ).toDF("cache_name", "cache_key")
    cache_lookup_df = blurbs.with_stored_blurb(
        sites_df, workspace.blurbs.covering(cache_keys_df), writer_name, web_evidence
    )
    if writer is None:
        replies_df = empty_table(workspace.spark, TABLES["service_replies"])
    else:
        replies_df = writer.ask("blurb", blurbs.build_writer_requests(cache_lookup_df))
    return blurbs.with_blurb(
        cache_lookup_df, get_latest_answers(replies_df, "blurb_key")
    )


def describe_sites(
    workspace: Workspace,
    sites_df: DataFrame,
    writer: Services | None,
    writer_name: str = blurbs.DEFAULT_WRITER,
    web_evidence: bool = True,
) -> DataFrame:
    """Run ``find_blurbs`` and append the new descriptions to the blurb store."""
    described_df = materialize(
        find_blurbs(workspace, sites_df, writer, writer_name, web_evidence).drop(
            "facts"
        )
    )
    workspace.blurbs.append(blurbs.build_store_entries(described_df))
    return described_df
