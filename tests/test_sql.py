"""Compare Spark queries with their SQL equivalents, run in DuckDB on the sample tables."""

import duckdb
import pytest

from beamledger.queries import (
    cleaning,
    evidence,
    geography,
    ingest,
    profiles,
    streams,
    vendors,
)
from beamledger.queries.sql import load_statement
from beamledger.schemas import TABLES
from tests.comparison import assert_same_rows

QUERIES = [
    ingest.cells_aligned,
    ingest.registry_history,
    ingest.registry_history_feed,
    ingest.csv_header_plan,
    ingest.registry_csv_load,
    streams.stream_scrape_dedup,
    cleaning.country_column_resolve,
    cleaning.registry_normalize,
    cleaning.country_resolve,
    cleaning.latest_replies,
    vendors.vendor_labels,
    profiles.country_totals,
    profiles.top_countries,
    profiles.energy_by_country,
    profiles.energy_distribution,
    profiles.site_profiles,
    geography.geocode_cache_compact,
    evidence.page_text,
    evidence.site_search_queries,
    evidence.site_links,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_duckdb_sql(spark, samples, query):
    folder = samples / "sf0.01"
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        cursor = conn.execute(load_statement(query.__name__))
        columns = [column[0] for column in cursor.description]
        expected = [dict(zip(columns, row)) for row in cursor.fetchall()]
    result_df = query(spark, str(folder))
    assert expected and result_df.columns == columns
    assert_same_rows(result_df, expected)
