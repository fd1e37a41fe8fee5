"""Live services with the same interface as ``RecordedServices``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from beamledger.operators.joins import lookup_join
from beamledger.plans.replies import succeeded
from beamledger.services import http_clients
from beamledger.services.calls import CallJournal, CallPolicy, Client
from beamledger.services.knockout import TournamentResolver
from beamledger.services.recorded import RecordedServices
from beamledger.sources.workspace import Workspace

_CLIENT_FACTORIES = {
    "geocoder": http_clients.Geocoder,
    "search": http_clients.WebSearch,
    "page": lambda: http_clients.fetch_page,
    "country": http_clients.ChatModel,
    "vendor": http_clients.ChatModel,
    "blurb": http_clients.ChatModel,
}
_SEARCH_BODY_SCHEMA = (
    "organic array<struct<title: string, link: string, snippet: string, position: int>>"
)
_ORGANIC_RESULTS_TYPE = (
    "array<struct<title: string, link: string, snippet: string, pos: int>>"
)

# Code points of canonical names per prompt: a few thousand names, which fits any current model's context window.
LIVE_PAGE_SIZE = 100_000


class LiveServices:
    """Calls each service through its client and logs every attempt, so that logged requests are not repeated.

    A service without a client is not called and returns only the attempts already in the journal. The resolver gets
    canonical names in pages of ``page_size``. With ``retry_failed``, requests that have never succeeded are retried.
    """

    def __init__(
        self,
        workspace: Workspace,
        clients: Mapping[str, Client],
        policies: Mapping[str, CallPolicy] | None = None,
        earlier: DataFrame | None = None,
        page_size: int = LIVE_PAGE_SIZE,
        retry_failed: bool = False,
    ) -> None:
        self.page_size = page_size
        self.retry_failed = retry_failed
        self.journal = CallJournal(workspace, earlier)
        self.clients = clients
        self.policies = policies or {}

    @classmethod
    def from_settings(
        cls, workspace: Workspace, settings: Mapping[str, Mapping]
    ) -> LiveServices:
        """Build services from ``{service: {"client": client arguments, "policy": CallPolicy arguments}}``.

        'vendor' may also set a ``page_size``. Requests with a successful recorded reply in the input tables are not
        repeated.
        """
        clients = {
            name: _CLIENT_FACTORIES[name](**config.get("client", {}))
            for name, config in settings.items()
        }
        policies = {
            name: CallPolicy(**config.get("policy", {}))
            for name, config in settings.items()
        }
        recorded = (
            RecordedServices(workspace.tables).attempts().where(succeeded("body"))
        )
        return cls(
            workspace,
            clients,
            policies,
            recorded,
            settings.get("vendor", {}).get("page_size", LIVE_PAGE_SIZE),
        )

    def ask(
        self, service: str, requests: DataFrame, choices: DataFrame | None = None
    ) -> DataFrame:
        """Send the pending requests to the given service and return all of its attempts."""
        if service not in self.clients:
            return self.journal.attempts(service)
        client = self.clients[service]
        policy = self.policies.get(service, CallPolicy())
        if choices is not None:
            return TournamentResolver(
                self.journal, client, policy, self.page_size
            ).work_off(requests, choices, self.retry_failed)
        return self.journal.work_off(
            service, requests, client, policy, self.retry_failed
        )

    def search(self, requests: DataFrame) -> DataFrame:
        """Run web searches and parse the organic results from the reply bodies."""
        organic = from_json("body", _SEARCH_BODY_SCHEMA)["organic"].cast(
            _ORGANIC_RESULTS_TYPE
        )
        attempts = self.ask("search", requests).select(
            "reply_id", "request", "http_status", organic, "replied_at"
        )
        return attempts.toDF(
            "search_id", "query_text", "http_status", "organic", "searched_at"
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch the requested URLs and return the attempts for those URLs only."""
        attempts = lookup_join(
            self.ask("page", requests), requests.select("request"), "request", "semi"
        )
        return attempts.selectExpr(
            "reply_id AS fetch_id",
            "request AS url",
            "http_status",
            "body AS html",
            "replied_at AS fetched_at",
        )
