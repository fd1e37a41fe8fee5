"""Execute a DataFrame of requests on the executors against a slow, rate-limited and unreliable service."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from beamledger.operators.lineage import Measured, measure, write_through
from beamledger.schemas import TABLES
from beamledger.sources.stores import AppendStore
from beamledger.sources.tables import empty_table
from beamledger.sources.workspace import Workspace

SERVICE_NAMES = (
    "geocoder",
    "country",
    "vendor",
    "vendor_page",
    "blurb",
    "search",
    "page",
)

_ATTEMPT_SCHEMA = "request string, http_status int, body string, replied_at timestamp"
_ATTEMPT_ARROW_SCHEMA = pa.schema(
    {
        "request": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "replied_at": pa.timestamp("us", "UTC"),
    }
)
_ATTEMPTS_PER_BATCH = 200
_TOO_MANY_REQUESTS = 429
_TASKS_PER_WAVE = 1 << 10
_IDS_PER_WAVE = _TASKS_PER_WAVE << 33


class Reply(NamedTuple):
    """The result of one attempt. A status of None means a timeout or a connection error."""

    status: int | None
    body: str | None = None
    retry_after_seconds: float = 0


# Takes a request row and a timeout in seconds, and makes a single attempt.
Client = Callable[[dict, float], Reply]


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit, concurrency and retry settings for a service.

    ``calls_per_second`` is the combined limit across all ``connections``, each of which is a Spark task. Transient
    failures are retried up to ``retries`` times with exponential backoff. Attempts are committed in waves of about
    ``requests_per_wave`` requests, which bounds the work lost when a run is interrupted.
    """

    calls_per_second: float = 5
    connections: int = 4
    timeout_seconds: float = 15
    retries: int = 2
    backoff_seconds: float = 1
    requests_per_wave: int = 5_000


class CallJournal:
    """A workspace's log of every external service call attempt, with the ``service_replies`` schema.

    Each service has its own store, so different services can be processed concurrently.
    ``earlier`` attempts, recorded elsewhere, are treated as part of the log.
    """

    def __init__(self, workspace: Workspace, earlier: DataFrame | None = None) -> None:
        empty_df = empty_table(workspace.spark, TABLES["service_replies"])
        self.stores = {
            name: AppendStore(workspace.store_path(f"calls/{name}"), empty_df)
            for name in SERVICE_NAMES
        }
        self.earlier = empty_df if earlier is None else earlier

    def attempts(self, service: str) -> DataFrame:
        """Return all attempts for one service."""
        return (
            self.stores[service]
            .rows()
            .union(self.earlier.where(col("service") == service))
        )

    def outcomes(self) -> DataFrame:
        """Return the attempt count, last status and outcome ('answered' or 'failed') of this workspace's requests."""
        attempts = reduce(
            DataFrame.union, [store.rows() for store in self.stores.values()]
        )
        return attempts.groupBy("service", "request").agg(
            expr("int(count(*)) AS attempts"),
            expr("max_by(http_status, reply_id) AS last_status"),
            expr("if(min(http_status) < 400, 'answered', 'failed') AS outcome"),
        )

    def pending(
        self, service: str, requests: DataFrame, retry_failed: bool = False
    ) -> Measured:
        """Return requests not yet in the journal and, with ``retry_failed``, those that have never succeeded."""
        completed = self.attempts(service).where(
            "http_status < 400" if retry_failed else "true"
        )
        return measure(requests.join(completed, "request", "anti"))

    def log(self, service: str, attempts: DataFrame) -> None:
        """Append attempts with the columns ``request``, ``http_status``, ``body`` and ``replied_at``."""
        version = max(self.stores[service].folder.versions(), default=0) + 1
        reply_id = monotonically_increasing_id() + version * _IDS_PER_WAVE
        with_ids = attempts.coalesce(_TASKS_PER_WAVE).withColumns(
            {"service": lit(service), "reply_id": reply_id}
        )
        self.stores[service].append(with_ids, version)

    def work_off(
        self,
        service: str,
        requests: DataFrame,
        client: Client,
        policy: CallPolicy,
        retry_failed: bool = False,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Call the service for each distinct ``request`` that is ``pending``, and return ``attempts``.

        ``prepare`` runs on each wave and can add columns too large to materialize for all requests. A retried task
        repeats its calls, but no attempt is logged twice.
        """
        pending = self.pending(service, requests, retry_failed)
        num_waves = -(-pending.rows // policy.requests_per_wave)
        assigned = pending.frame.withColumn(
            "_wave", pmod(xxhash64("request"), lit(max(num_waves, 1)))
        )
        if num_waves > 1:
            # Sort by wave before writing so that each wave's scan can skip most of the other requests.
            assigned = write_through(assigned.orderBy("_wave"))
        for wave in range(num_waves):
            wave_df = prepare(
                assigned.where(col("_wave") == wave).drop("_wave")
            ).repartition(policy.connections, "request")
            self.log(
                service,
                wave_df.mapInArrow(
                    partial(_call_partition, client=client, policy=policy),
                    _ATTEMPT_SCHEMA,
                ),
            )
        return self.attempts(service)


def _call_partition(
    batches: Iterator[pa.RecordBatch], client: Client, policy: CallPolicy
) -> Iterator[pa.RecordBatch]:
    attempts = _iter_rate_limited_attempts(
        (row for batch in batches for row in batch.to_pylist()), client, policy
    )
    while chunk := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), _ATTEMPT_ARROW_SCHEMA)


def _iter_rate_limited_attempts(
    rows: Iterator[dict], client: Client, policy: CallPolicy
) -> Iterator[tuple]:
    interval = policy.connections / policy.calls_per_second
    next_call_at = time.monotonic()
    for row in rows:
        for retry in range(policy.retries + 1):
            if (wait_seconds := next_call_at - time.monotonic()) > 0:
                time.sleep(wait_seconds)
            next_call_at = time.monotonic() + interval
            reply = _call_once(client, row, policy.timeout_seconds)
            yield row["request"], reply.status, reply.body, datetime.now(UTC)
            if not _is_retryable(reply):
                break
            backoff = policy.backoff_seconds * 2**retry if retry < policy.retries else 0
            next_call_at = max(
                next_call_at, time.monotonic() + reply.retry_after_seconds + backoff
            )


def _call_once(client: Client, row: dict, timeout_seconds: float) -> Reply:
    try:
        return client(row, timeout_seconds)
    except OSError:
        return Reply(None)


def _is_retryable(reply: Reply) -> bool:
    """Return whether the attempt failed with a potentially transient error."""
    return (
        reply.status is None
        or reply.status == _TOO_MANY_REQUESTS
        or reply.status >= 500
    )
