"""Streaming deduplication with bounded state that handles arbitrarily late duplicates.

Rows are assigned to tumbling processing-time windows (*periods*), so no row can be late for its window. A streaming
aggregation combines duplicates within each task and keeps each row in state until its period ends. A row missing from
the state is new unless it was stored in an earlier period. That is checked against the stored table, filtered to the
batch's crawls, so no stored rows are read as long as a crawl starts and ends within one period.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, window

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, collect_bounded, measure
from beamledger.plans.editions import MAX_CRAWLS
from beamledger.sources.workspace import Workspace
from beamledger.streaming.inbox import Inbox
from beamledger.streaming.sinks import open_append_store

# Maximum tolerated backward clock skew, e.g. after the job moves to another machine.
_CLOCK_SLACK_SECONDS = 3_600


def deduplicate_stream(
    workspace: Workspace,
    inbox: Inbox,
    name: str,
    stream_df: DataFrame,
    keys: Sequence[str],
    schema: str,
    batch_handler: Callable[[DataFrame, int], DataFrame] = lambda df, batch_id: df,
) -> DataFrame:
    """Pass each batch's new rows to ``batch_handler``, append the result to the store ``name``, and return its table.

    Rows with the same ``crawl_no`` and ``keys`` must be identical. ``batch_handler`` must return a row for each input
    row, including those key columns and ``period``. The store persists the columns in ``schema``.
    """
    store = open_append_store(workspace, name, f"{schema}, period string")
    is_resumed = store.folder.latest() is not None
    seen_periods = set()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        candidates = measure(
            batch_df.observe(observation, F.max("period").alias("period"))
        )
        period, new_df = observation.get["period"], candidates.frame
        if candidates.rows and (is_resumed or seen_periods - {period, None}):
            crawl_nos = [
                row.crawl_no
                for row in collect_bounded(
                    new_df.select("crawl_no").distinct(), MAX_CRAWLS, "crawls"
                )
            ]
            stored_df = store.rows().where(
                col("crawl_no").isin(crawl_nos) & (col("period") != period)
            )
            new_df = exclude_stored_rows(candidates, stored_df, ["crawl_no", *keys])
        seen_periods.add(period)
        store.append(batch_handler(new_df, batch_id), batch_id)

    inbox.run(
        workspace,
        name,
        deduplicate_within_period(stream_df, inbox.memory_seconds),
        process_batch,
    )
    return store.rows().drop("period")


def deduplicate_within_period(stream_df: DataFrame, period_seconds: int) -> DataFrame:
    """Emit each distinct row once per period, in the first batch that contains it, and add a ``period`` column."""
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .withWatermark(
            "_batch_time", f"{min(period_seconds, _CLOCK_SLACK_SECONDS)} seconds"
        )
        .groupBy(window("_batch_time", f"{period_seconds} seconds"), *stream_df.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _first"))
        .where("_first")
        .selectExpr(
            *stream_df.columns,
            f"unix_seconds(window.start) || '+{period_seconds}' AS period",
        )
    )


def exclude_stored_rows(
    candidates: Measured, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the candidates whose keys are not in ``stored_df``. Expects one candidate per key.

    As long as the candidates are small enough to broadcast, the stored table is scanned but not shuffled.
    """
    existing_keys_df = lookup_join(
        stored_df.select(*keys),
        candidates.view(lambda df: df.select(*keys)),
        keys,
        "semi",
    )
    return lookup_join(candidates.frame, existing_keys_df, keys, "anti")
