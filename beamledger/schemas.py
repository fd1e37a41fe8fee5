"""Input table schemas and header aliases for registry columns."""

from __future__ import annotations

# Maps the six registry fields to their headers in a raw registry CSV.
FIELD_HEADERS = {
    "country": "Country",
    "city": "City",
    "facility": "Facility",
    "manufacturer": "Manufacturer",
    "model": "Model",
    "proton_energy": "Proton energy (MeV)",
}
FIELDS = tuple(FIELD_HEADERS)

# Lowercase header aliases for each field, in priority order. The first alias present is used.
HEADER_ALIASES = {
    "country": (
        "country",
        "member state",
        "state",
        "country/region",
        "country region",
        "nation",
        "country name",
    ),
    "city": ("city",),
    "facility": ("facility",),
    "manufacturer": ("manufacturer",),
    "model": ("model",),
    "proton_energy": (
        "proton energy (mev)",
        "proton energy",
        "energy (mev)",
        "proton energy mev",
        "proton energy/mev",
    ),
}

TABLES = {
    "registry_raw": "row_seq bigint, "
    + ", ".join(f"{field} string" for field in FIELDS),
    "scraped_rows": (
        "page_id bigint, row_no int, crawl_no int, fetched_at timestamp, received_at timestamp, cells array<string>"
    ),
    "registry_files": "file_id bigint, file_name string, csv_text string, exported_at timestamp",
    "country_names": "iso3 string, name_short string, aliases array<string>, name_regex string",
    "vendor_canon": "canon string",
    "cache_entries": "entry_seq bigint, cache_name string, cache_key string, cache_value string",
    "geocode_cache": (
        "entry_seq bigint, country_iso3 string, country string, city string, lat double, lon double, "
        "display_name string"
    ),
    "service_replies": (
        "reply_id bigint, service string, request string, http_status int, body string, replied_at timestamp"
    ),
    "search_replies": (
        "search_id bigint, query_text string, http_status int, "
        "organic array<struct<title: string, link: string, snippet: string, pos: int>>, searched_at timestamp"
    ),
    "site_pages": "fetch_id bigint, url string, http_status int, html string, fetched_at timestamp",
    "country_shapes": (
        "shape_id bigint, iso_a3 string, shape_name string, rings array<array<struct<lon: double, lat: double>>>"
    ),
    "density_strips": "strip_id bigint, grid_row int, first_col int, densities array<float>",
}

# These tables are written by previous runs, so they do not exist on the first run.
OPTIONAL_TABLES = (
    "vendor_canon",
    "cache_entries",
    "geocode_cache",
    "service_replies",
    "search_replies",
    "site_pages",
)
