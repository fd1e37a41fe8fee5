"""Replay recorded service calls, for reruns without API costs and for offline use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beamledger.operators.joins import lookup_join
from beamledger.sources.tables import Tables


class RecordedServices:
    """Serves replies from the ``service_replies``, ``search_replies`` and ``site_pages`` tables."""

    def __init__(self, tables: Tables) -> None:
        self.tables = tables

    def ask(
        self, service: str, requests: DataFrame, choices: DataFrame | None = None
    ) -> DataFrame:
        """Return the service's full log; the caller's join filters it to the requested rows."""
        return self.tables["service_replies"].where(col("service") == service)

    def search(self, requests: DataFrame) -> DataFrame:
        """Return the full search log."""
        return self.tables["search_replies"]

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return fetches for the requested URLs only, since extracting text from a page is expensive."""
        return lookup_join(
            self.tables["site_pages"],
            requests.selectExpr("request AS url"),
            "url",
            "semi",
        )

    def attempts(self) -> DataFrame:
        """Union all three logs in the ``service_replies`` schema, adding the service names 'search' and 'page'."""
        searches = self.tables["search_replies"].selectExpr(
            "search_id",
            "'search'",
            "query_text",
            "http_status",
            "to_json(struct(organic))",
            "searched_at",
        )
        pages = self.tables["site_pages"].selectExpr(
            "fetch_id", "'page'", "url", "http_status", "html", "fetched_at"
        )
        return self.tables["service_replies"].union(searches).union(pages)
