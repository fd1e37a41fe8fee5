"""Compare every exact query with its brute-force reference implementation."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from beamledger.queries import (
    cleaning,
    evidence,
    geography,
    ingest,
    profiles,
    reports,
    streams,
    vendors,
)
from tests.brute_force import basics, names, registry
from tests.brute_force import evidence as slow_evidence
from tests.brute_force import geography as slow_geography
from tests.brute_force import ingest as slow_ingest
from tests.comparison import assert_same_rows, collect_dicts
from tests.odd_tables import TABLE_SCHEMAS, write_tables
from tests.result_columns import run_and_check_schema

BRUTE_FORCE = {
    ingest.cell_tokens: slow_ingest.cell_tokens,
    ingest.cells_aligned: slow_ingest.cells_aligned,
    ingest.scrape_ingest: slow_ingest.scrape_ingest,
    ingest.page_ingest_audit: slow_ingest.page_ingest_audit,
    ingest.crawl_changes: slow_ingest.crawl_changes,
    ingest.registry_history: slow_ingest.registry_history,
    ingest.registry_history_feed: slow_ingest.registry_history_feed,
    ingest.csv_header_plan: slow_ingest.csv_header_plan,
    ingest.registry_csv_load: slow_ingest.registry_csv_load,
    ingest.file_quality: slow_ingest.file_quality,
    cleaning.registry_normalize: names.registry_normalize,
    cleaning.registry_clean: registry.registry_clean,
    cleaning.registry_clean_assisted: registry.registry_clean_assisted,
    cleaning.registry_reclean: registry.registry_reclean,
    cleaning.exports_clean_all_columns: registry.exports_clean_all_columns,
    cleaning.country_resolve: names.country_resolve,
    cleaning.country_column_resolve: names.country_column_resolve,
    cleaning.country_reply_review: names.country_reply_review,
    cleaning.latest_replies: basics.latest_replies,
    cleaning.resolver_requests: names.resolver_requests,
    cleaning.vendor_request_pages: names.vendor_request_pages,
    cleaning.decision_cache_upsert: names.decision_cache_upsert,
    cleaning.stale_decisions: names.stale_decisions,
    cleaning.decision_chains: names.decision_chains,
    cleaning.stores_json_roundtrip: names.stores_json_roundtrip,
    vendors.vendor_labels: names.vendor_labels,
    vendors.vendor_strong_keys: names.vendor_labels,
    vendors.vendor_rules: names.vendor_labels,
    vendors.vendor_similar_pairs: names.vendor_similar_pairs,
    vendors.vendor_similar_keys: names.vendor_similar_keys,
    vendors.vendor_label_families: names.vendor_label_families,
    vendors.vendor_canon_dedup: names.vendor_canon_dedup,
    vendors.vendor_fuzzy_match: names.vendor_fuzzy_match,
    vendors.vendor_threshold_sweep: names.vendor_threshold_sweep,
    vendors.vendor_resolve: names.vendor_resolve,
    vendors.vendor_reply_review: names.vendor_reply_review,
    vendors.vendor_canon_grow: names.vendor_canon_grow,
    vendors.vendor_canon_grow_assisted: names.vendor_canon_grow_assisted,
    vendors.registry_vendors_grown: names.registry_vendors_grown,
    profiles.top_countries: registry.top_countries,
    profiles.top_manufacturers: registry.top_manufacturers,
    profiles.energy_by_country: registry.energy_by_country,
    profiles.country_totals: registry.country_totals,
    profiles.country_toplists: registry.country_toplists,
    profiles.country_profile: registry.country_profile,
    profiles.country_lookup: registry.country_lookup,
    profiles.data_quality: registry.data_quality,
    profiles.energy_distribution: registry.energy_distribution,
    profiles.site_profiles: registry.site_profiles,
    profiles.top_site_context: registry.top_site_context,
    profiles.facility_name_merge: registry.facility_name_merge,
    profiles.facility_pairs_approx: registry.facility_pairs,
    reports.report_run: registry.report_run,
    reports.report_run_from_scrape: registry.report_run_from_scrape,
    reports.report_run_selected: registry.report_run_selected,
    reports.report_run_enriched: slow_evidence.report_run_enriched,
    reports.report_run_successive: slow_evidence.report_run_successive,
    reports.report_two_columns: registry.report_two_columns,
    reports.country_section_text: registry.country_section_text,
    reports.country_text_report: registry.country_text_report,
    geography.city_points_cached: slow_geography.city_points_cached,
    geography.geocode_worklist: slow_geography.geocode_worklist,
    geography.geocoder_outcomes: slow_geography.geocoder_outcomes,
    geography.geocode_cache_append: slow_geography.geocode_cache_append,
    geography.geocode_cache_compact: slow_geography.geocode_cache_compact,
    geography.geocode_retry_misses: slow_geography.geocode_retry_misses,
    geography.geocode_cities: slow_geography.geocode_cities,
    geography.boundary_match: slow_geography.boundary_match,
    geography.points_outside_boundary: slow_geography.points_outside_boundary,
    geography.density_crop: slow_geography.density_crop,
    geography.density_bounds: slow_geography.density_bounds,
    geography.country_map_layers: slow_geography.country_map_layers,
    geography.population_reach: slow_geography.population_reach,
    evidence.page_text: slow_evidence.page_text,
    evidence.site_search_queries: slow_evidence.site_search_queries,
    evidence.site_links: slow_evidence.site_links,
    evidence.site_page_texts: slow_evidence.site_page_texts,
    evidence.site_evidence: slow_evidence.site_evidence,
    evidence.page_fetch_worklist: slow_evidence.page_fetch_worklist,
    evidence.top_site_sources: slow_evidence.top_site_sources,
    evidence.site_blurbs: slow_evidence.site_blurbs,
    evidence.blurb_citation_check: slow_evidence.blurb_citation_check,
    evidence.blurb_review: slow_evidence.blurb_review,
    evidence.blurb_requests: slow_evidence.blurb_requests,
    streams.stream_scrape_dedup: slow_ingest.stream_scrape_dedup,
    streams.stream_registry_clean: registry.stream_registry_clean,
    streams.stream_registry_upsert: slow_ingest.stream_registry_upsert,
    streams.stream_ingest_hours: slow_ingest.stream_ingest_hours,
    streams.stream_country_totals: registry.country_totals,
    streams.stream_reply_upsert: basics.latest_replies,
    streams.stream_csv_folder: slow_ingest.csv_header_plan,
}
ARGUMENTS = {
    cleaning.vendor_request_pages: (70,),
    profiles.country_lookup: (
        [" ARLAND ", "ünland", "ia", "a.l", "lemuria", "Dubai", ""],
    ),
    reports.report_run_selected: (
        [" lemuria ", "", "Nowhere", "lemuria", "ARLAND", "Arland", "Borvia"],
        4,
    ),
}

# Together, these queries cover every operator that switches strategy based on input size.
LOW_LIMIT_QUERIES = [
    ingest.page_ingest_audit,
    ingest.registry_history,
    ingest.registry_history_feed,
    vendors.vendor_similar_pairs,
    vendors.vendor_canon_grow_assisted,
    profiles.country_toplists,
    profiles.facility_name_merge,
    geography.points_outside_boundary,
    geography.population_reach,
    streams.stream_country_totals,
    reports.report_run_enriched,
]
EMPTY_TABLE_QUERIES = [
    ingest.registry_history,
    ingest.registry_history_feed,
    ingest.registry_csv_load,
    cleaning.stores_json_roundtrip,
    cleaning.vendor_request_pages,
    vendors.vendor_threshold_sweep,
    profiles.data_quality,
    reports.report_run_from_scrape,
    reports.report_run_enriched,
    reports.report_run_successive,
    geography.geocode_retry_misses,
    geography.population_reach,
    streams.stream_country_totals,
]
CODEGEN_QUERIES = [
    ingest.registry_csv_load,
    vendors.vendor_threshold_sweep,
    reports.report_run_from_scrape,
    geography.geocoder_outcomes,
    geography.density_bounds,
    evidence.site_evidence,
]
CASES = [
    *[("odd", query) for query in BRUTE_FORCE],
    *[("cramped", query) for query in LOW_LIMIT_QUERIES],
    *[("empty", query) for query in EMPTY_TABLE_QUERIES],
    *[("compiled", query) for query in CODEGEN_QUERIES],
]


@pytest.fixture(scope="module")
def settings(spark, cramped, compiled, odd, tmp_path_factory):
    empty_tables = basics.InputTables(
        write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, []))
    )
    return {
        "odd": (spark, odd),
        "cramped": (cramped, odd),
        "empty": (spark, empty_tables),
        "compiled": (compiled, odd),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Yield futures for the selected queries, run concurrently because each mostly waits on small Spark jobs."""

    def run_query(setting, query):
        session, tables = settings[setting]
        return collect_dicts(
            run_and_check_schema(
                query, session, tables.folder, *ARGUMENTS.get(query, ())
            )
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["setting"], case["query"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("setting", "query"), CASES)
def test_query_matches_brute_force(setting, query, settings, results):
    rows = results[setting, query].result()
    for row in rows:
        if "prompt" in row:
            assert row["request"] in row.pop("prompt")
        if "question" in row:
            assert (row["request"] or "") in (row.pop("question") or "")
        if "facts" in row:
            row["facts"] = json.loads(row["facts"])
    expected = BRUTE_FORCE[query](settings[setting][1], *ARGUMENTS.get(query, ()))
    assert expected or setting == "empty"
    assert_same_rows(rows, expected)
