"""Expected output schema (column names, order and types) of each built-in query."""

from pyspark.sql.types import StructType

RESULT_COLUMNS = {
    "cell_tokens": "page_id bigint, row_no int, token_no int, token string, had_prefix boolean",
    "cells_aligned": (
        "page_id bigint, row_no int, crawl_no int, tokens int, status string, first_token int, badness int, "
        "country string, city string, facility string, manufacturer string, model string, proton_energy string"
    ),
    "scrape_ingest": (
        "crawl_no int, fingerprint string, sort_no bigint, page_id bigint, row_no int, country string, city string, "
        "facility string, manufacturer string, model string, proton_energy string"
    ),
    "page_ingest_audit": (
        "crawl_no int, page_id bigint, delivered bigint, empty_rows bigint, short_rows bigint, repeat_rows bigint, "
        "kept_rows bigint, stalled boolean"
    ),
    "crawl_changes": (
        "crawl_no int, fingerprint string, previous_crawl int, change string, country string, city string, "
        "facility string, manufacturer string, model string, proton_energy string"
    ),
    "registry_history": (
        "fingerprint string, first_crawl int, last_crawl int, crawls int, is_current boolean, country string, "
        "city string, facility string, manufacturer string, model string, proton_energy string"
    ),
    "registry_history_feed": (
        "load_day date, fingerprint string, first_crawl int, change string, last_crawl int, crawls int, "
        "is_current boolean, country string, city string, facility string, manufacturer string, model string, "
        "proton_energy string"
    ),
    "exports_clean_all_columns": (
        "file_id bigint, record_no int, country string, country_iso3 string, city string, facility string, "
        "manufacturer string, manufacturer_raw string, model string, proton_energy string, energy_num double, "
        "other_names array<string>, other_values array<string>"
    ),
    "country_column_resolve": (
        "source_table string, row_id bigint, typed string, country string, country_iso3 string, method string"
    ),
    "vendor_request_pages": "kind string, part_no bigint, request string, question string, names int, options string",
    "csv_header_plan": (
        "file_id bigint, header_fields int, country_col int, city_col int, facility_col int, manufacturer_col int, "
        "model_col int, energy_col int, accepted boolean"
    ),
    "registry_csv_load": (
        "file_id bigint, record_no int, country string, city string, facility string, manufacturer string, "
        "model string, proton_energy string, energy_num double"
    ),
    "file_quality": (
        "file_id bigint, field string, column_present boolean, total_rows bigint, missing bigint, missing_pct double"
    ),
    "registry_normalize": (
        "row_seq bigint, country string, city string, facility string, manufacturer string, model string, "
        "proton_energy string, energy_num double"
    ),
    "registry_clean": (
        "row_seq bigint, country string, country_iso3 string, city string, facility string, manufacturer string, "
        "manufacturer_raw string, model string, proton_energy string, energy_num double"
    ),
    "registry_clean_assisted": (
        "row_seq bigint, country string, country_iso3 string, city string, facility string, manufacturer string, "
        "manufacturer_raw string, model string, proton_energy string, energy_num double, country_method string, "
        "vendor_method string"
    ),
    "registry_reclean": (
        "row_seq bigint, country string, country_iso3 string, city string, facility string, manufacturer string, "
        "manufacturer_raw string, model string, proton_energy string, energy_num double, previous_country string, "
        "previous_manufacturer string, changed boolean"
    ),
    "country_resolve": (
        "country_raw string, machines bigint, lookup string, candidates int, country string, country_iso3 string, "
        "method string"
    ),
    "country_reply_review": "country_raw string, answer string, accepted boolean, country string, country_iso3 string",
    "latest_replies": (
        "service string, request string, reply_id bigint, body string, replied_at timestamp, calls bigint, "
        "failed_calls bigint"
    ),
    "resolver_requests": "service string, request string, machines bigint, failed_calls bigint, prompt string",
    "decision_cache_upsert": "cache_name string, cache_key string, cache_value string, old_value string, change string",
    "stale_decisions": "cache_name string, cache_key string, stored_value string, current_value string, method string",
    "decision_chains": "cache_key string, final_name string, hops int, circular boolean",
    "stores_json_roundtrip": "kind string, store_name string, entry_key string, entry_value string",
    "vendor_labels": "label string, machines bigint, light_key string, acsi_like boolean",
    "vendor_strong_keys": "label string, strong_key string, safe_to_add boolean",
    "vendor_rules": "label string, rule_no int, vendor string",
    "vendor_similar_pairs": "label_a string, label_b string, score double",
    "vendor_similar_keys": (
        "key_a string, key_b string, score double, labels_a bigint, labels_b bigint, machines_a bigint, "
        "machines_b bigint"
    ),
    "vendor_label_families": "label string, family string, family_labels bigint, family_machines bigint",
    "vendor_canon_dedup": "canon string, leader string, representative string, group_size bigint",
    "vendor_fuzzy_match": "label string, canon string, score double",
    "vendor_threshold_sweep": "threshold int, labels bigint, machines bigint, vendors bigint, unmatched_labels bigint",
    "vendor_resolve": "label string, machines bigint, lookup string, vendor string, method string",
    "vendor_reply_review": "label string, lookup string, proposal string, verdict string, vendor string",
    "vendor_canon_grow": "label string, vendor string, method string, added boolean",
    "vendor_canon_grow_assisted": "label string, vendor string, method string, verdict string, added boolean",
    "registry_vendors_grown": (
        "row_seq bigint, country string, city string, facility string, manufacturer string, model string, "
        "proton_energy string, energy_num double, manufacturer_clean string, vendor_method string, new_vendor boolean"
    ),
    "top_countries": "rank int, country string, machines bigint",
    "top_manufacturers": "rank int, manufacturer string, machines bigint",
    "energy_by_country": (
        "rank int, country string, energy_count bigint, energy_min double, energy_median double, energy_max double"
    ),
    "country_totals": (
        "country string, country_iso3 string, machines bigint, cities bigint, facilities bigint, energy_count bigint, "
        "energy_min double, energy_median double, energy_max double"
    ),
    "country_toplists": "country string, dimension string, rank int, item string, sub_item string, machines bigint",
    "country_profile": (
        "country string, machines bigint, cities bigint, facilities bigint, manufacturers bigint, "
        "energy_count bigint, energy_min double, energy_median double, energy_max double, "
        "top_cities array<struct<item:string,machines:bigint>>, "
        "top_facilities array<struct<item:string,machines:bigint>>, "
        "top_manufacturers array<struct<item:string,machines:bigint>>, "
        "top_models array<struct<item:string,machines:bigint>>, "
        "top_pairs array<struct<manufacturer:string,model:string,machines:bigint>>"
    ),
    "country_lookup": "request string, found boolean, machines bigint, suggestions array<string>, message string",
    "data_quality": "level string, scope string, field string, total_rows bigint, missing bigint, missing_pct double",
    "energy_distribution": "country string, band_low double, machines bigint, share double, running_share double",
    "site_profiles": "country string, facility string, machines bigint, cities bigint, top_city string, rank int",
    "top_site_context": (
        "country string, facility string, machines bigint, top_city string, "
        "top_cities array<struct<item:string,machines:bigint>>, "
        "top_manufacturers array<struct<item:string,machines:bigint>>, "
        "top_models array<struct<item:string,machines:bigint>>, "
        "examples array<struct<facility:string,city:string,manufacturer:string,model:string,"
        "proton_energy:string,energy_num:double>>"
    ),
    "facility_name_merge": (
        "country string, city string, facility string, machines bigint, representative string, group_machines bigint"
    ),
    "facility_pairs_approx": "country string, facility_a string, facility_b string, score double",
    "country_distincts_approx": "country string, machines bigint, cities bigint, facilities bigint, models bigint",
    "energy_quantiles_approx": (
        "country string, energy_count bigint, energy_min double, q25 double, q50 double, q75 double, "
        "energy_max double"
    ),
    "frequent_sites_approx": "country string, facility string, machines bigint, total_rows bigint",
    "report_run": (
        "section string, scope string, rank int, item string, machines bigint, cities bigint, facilities bigint, "
        "energy_count bigint, energy_min double, energy_median double, energy_max double"
    ),
    "report_run_from_scrape": (
        "crawl_no int, section string, scope string, rank int, item string, machines bigint, cities bigint, "
        "facilities bigint, energy_count bigint, energy_min double, energy_median double, energy_max double"
    ),
    "report_run_selected": (
        "request_no int, request string, section string, rank int, item string, machines bigint, cities bigint, "
        "facilities bigint, energy_count bigint, energy_min double, energy_median double, energy_max double"
    ),
    "report_run_enriched": (
        "country string, machines bigint, points bigint, shape_id bigint, colour_low double, colour_high double, "
        "facility string, top_city string, blurb string, source_links array<string>"
    ),
    "report_run_successive": (
        "crawl_no int, country string, machines bigint, asked_cities bigint, points bigint, map_title string, "
        "facility string, source_links array<string>"
    ),
    "report_document": "page_no bigint, title string, html string",
    "report_two_columns": (
        "section string, line_no int, left_item string, left_count bigint, left_min double, left_median double, "
        "left_max double, right_item string, right_count bigint, right_min double, right_median double, "
        "right_max double"
    ),
    "country_section_text": "country string, summary string",
    "country_text_report": "country string, report string",
    "city_points_cached": (
        "country string, city string, country_iso3 string, machines bigint, lat double, lon double, matched_by string"
    ),
    "geocode_worklist": (
        "country string, city string, country_iso3 string, machines bigint, first_query string, second_query string"
    ),
    "geocoder_outcomes": "request string, outcome string, attempts int, lat double, lon double, display_name string",
    "geocode_cache_append": (
        "entry_seq bigint, country_iso3 string, country string, city string, lat double, lon double, "
        "display_name string, is_new boolean"
    ),
    "geocode_cache_compact": (
        "entry_seq bigint, country_iso3 string, country string, city string, lat double, lon double, "
        "display_name string, first_by_iso3 boolean, first_by_name boolean"
    ),
    "geocode_retry_misses": (
        "country string, city string, machines bigint, miss_seq bigint, status string, lat double, lon double"
    ),
    "geocode_cities": "country string, city string, lat double, lon double, origin string",
    "boundary_match": "country string, country_iso3 string, shape_id bigint, shapes int, matched_by string",
    "points_outside_boundary": (
        "country string, city string, lat double, lon double, shape_id bigint, found_in bigint, swapped boolean"
    ),
    "density_crop": "shape_id bigint, strip_id bigint, grid_col int, grid_row int, density float",
    "density_bounds": "shape_id bigint, cells bigint, colour_low double, colour_high double",
    "density_bounds_approx": "shape_id bigint, cells bigint, colour_low double, colour_high double",
    "country_map_layers": (
        "country string, points bigint, shape_id bigint, west double, east double, south double, north double, "
        "cells bigint, colour_low double, colour_high double"
    ),
    "country_map_pictures": (
        "country string, map_title string, shaded_pixels bigint, city_marks bigint, stray_points bigint, svg string"
    ),
    "population_reach": "country string, points bigint, cells bigint, population double, mean_km double, max_km double",
    "page_text": "fetch_id bigint, url string, full_length int, text string",
    "site_search_queries": "country string, facility string, query_no int, site_key string, query_text string",
    "site_links": "country string, facility string, rank int, query_no int, link string, title string, snippet string",
    "site_page_texts": "country string, facility string, rank int, fetch_id bigint, url string, text string",
    "site_evidence": (
        "country string, facility string, site_key string, origin string, titles array<string>, links array<string>, "
        "page_urls array<string>, page_texts array<string>"
    ),
    "page_fetch_worklist": "url string, sites bigint, failed_fetches bigint, last_status int",
    "top_site_sources": "country string, source_no int, facility string, link string, line string",
    "site_blurbs": "country string, facility string, blurb_key string, blurb string, origin string",
    "blurb_citation_check": "country string, facility string, url string, citations int, supported boolean",
    "blurb_requests": "country string, facility string, blurb_key string, link_count int, page_count int, facts string",
    "blurb_review": (
        "country string, facility string, origin string, sentences int, cut_off boolean, citations int, "
        "unsupported int, has_evidence boolean, passed boolean"
    ),
    "stream_scrape_dedup": (
        "crawl_no int, fingerprint string, country string, city string, facility string, manufacturer string, "
        "model string, proton_energy string"
    ),
    "stream_registry_clean": (
        "crawl_no int, fingerprint string, country string, country_iso3 string, city string, facility string, "
        "manufacturer string, manufacturer_raw string, model string, proton_energy string, energy_num double"
    ),
    "stream_registry_upsert": (
        "fingerprint string, first_seen timestamp, last_seen timestamp, sightings bigint, crawls int, country string, "
        "city string, facility string, manufacturer string, model string, proton_energy string"
    ),
    "stream_ingest_hours": (
        "crawl_no int, hour_start timestamp, aligned_rows bigint, short_rows bigint, empty_rows bigint, "
        "late_rows bigint"
    ),
    "stream_country_totals": (
        "country string, machines bigint, cities bigint, facilities bigint, energy_count bigint, energy_min double, "
        "energy_median double, energy_max double"
    ),
    "stream_reply_upsert": "service string, request string, reply_id bigint, body string, replied_at timestamp",
    "stream_csv_folder": "file_id bigint, status string, loaded_rows bigint, quarantined_rows bigint",
    "vendor_match_learned": "role string, label string, decided string, suggestion string, confidence double",
    "energy_fill_learned": "row_seq bigint, role string, energy_num double, estimate double",
    "short_row_repair_learned": "page_id bigint, row_no int, role string, removed_field int, missing_field int",
}


def run_and_check_schema(query, *args):
    """Run a query, assert that its result has the expected schema, and return the result."""
    result_df = query(*args)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(RESULT_COLUMNS[query.__name__]).simpleString()
    )
    return result_df
