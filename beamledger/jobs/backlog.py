"""Run all external service calls the registry needs, so later jobs can read the responses from the journal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beamledger.jobs.cleaning import build_cleaner
from beamledger.jobs.enrichment import get_required_pages
from beamledger.jobs.mapping import query_geocoder
from beamledger.plans import geocoding
from beamledger.plans.sites import aggregate_sites
from beamledger.services.live import LiveServices
from beamledger.sources.workspace import Workspace


def process_backlog(workspace: Workspace, services: LiveServices) -> DataFrame:
    """Process pending resolver, geocoder, search and page requests, and save the outcome of each.

    Each stage depends on responses from earlier stages. Requests already covered by the stores or the journal
    are skipped, so an interrupted run resumes where it stopped.
    """
    clean_df = (
        build_cleaner(workspace, services).clean(workspace.tables["registry_raw"]).rows
    )
    points = geocoding.look_up_cached_points(
        geocoding.count_places(clean_df), workspace.geocodes.rows()
    )
    query_geocoder(geocoding.build_worklist(points), services)
    pages_df = get_required_pages(workspace, aggregate_sites(clean_df), services)
    services.ask("page", pages_df.selectExpr("url AS request").distinct())
    return workspace.save("call_outcomes", services.journal.outcomes())
