"""External services for geocoding, name resolution, description generation, web search and page fetching.

Jobs pass a DataFrame of distinct requests to a ``Services`` object and receive a log of attempts. The log has the
same schema whether the calls are made at run time (``live``) or replayed (``recorded``).
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Services(Protocol):
    """Interface for calling external services.

    The ``request`` column holds the request text. Returned logs may also include attempts for other requests.
    """

    def ask(
        self, service: str, requests: DataFrame, choices: DataFrame | None = None
    ) -> DataFrame:
        """Return attempts for 'geocoder', 'country', 'vendor' or 'blurb' requests, in the ``service_replies`` schema.

        All requests except geocoder requests include a ``prompt``. ``choices`` holds the canonical names that
        vendor answers are selected from.
        """

    def search(self, requests: DataFrame) -> DataFrame:
        """Return web search attempts, in the ``search_replies`` schema."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return URL fetch attempts, in the ``site_pages`` schema."""
