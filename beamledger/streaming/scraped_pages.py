"""Streaming jobs over scraped rows.

Duplicates can arrive days or crawls apart, and late rows are never dropped. See ``repeats`` for the deduplication.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    pmod,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
)

from beamledger.functions.text import collapse_whitespace
from beamledger.jobs.cleaning import build_cleaner
from beamledger.operators.lineage import write_through
from beamledger.plans.cleaning import CLEAN_SCHEMA
from beamledger.plans.scrape import align_cells, sightings
from beamledger.schemas import FIELDS
from beamledger.sources.workspace import Workspace
from beamledger.streaming.inbox import Inbox
from beamledger.streaming.repeats import deduplicate_stream
from beamledger.streaming.sinks import open_aggregate_store, get_schema_ddl

_ROW_ID_SCHEMA = "crawl_no int, page_id bigint, row_no int"
_MICROSECONDS_PER_HOUR = 3_600_000_000


def keep_raw_registry(workspace: Workspace, inbox: Inbox) -> DataFrame:
    """Append the first occurrence of each entry in a crawl to the raw registry."""
    entries_df = _read_entries(workspace, inbox)
    return deduplicate_stream(
        workspace,
        inbox,
        "raw_entries",
        entries_df,
        ["fingerprint"],
        get_schema_ddl(entries_df),
    )


def keep_clean_registry(workspace: Workspace, inbox: Inbox) -> DataFrame:
    """Clean and append each batch's new entries. Canonical values and decisions are prepared once for all batches."""
    cleaner = replace(
        build_cleaner(workspace), decisions=write_through(workspace.decisions.rows())
    )
    entries_df = _read_entries(workspace, inbox)
    schema = f"crawl_no int, fingerprint string, {CLEAN_SCHEMA}"
    return deduplicate_stream(
        workspace,
        inbox,
        "clean_entries",
        entries_df,
        ["fingerprint"],
        schema,
        lambda new_df, _: cleaner.clean(new_df).rows,
    )


def keep_entry_sightings(workspace: Workspace, inbox: Inbox) -> DataFrame:
    """Maintain one row per entry across crawls: first and last seen times, counts, and its earliest field values."""

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        # Explode each partial aggregate by crawl to avoid collecting an array of arrays for a frequent entry.
        grouped = partials_df.select(
            "*", posexplode("crawls").alias("place", "crawl")
        ).groupBy("fingerprint")
        return grouped.agg(
            F.min("earliest").alias("earliest"),
            F.max("last_seen").alias("last_seen"),
            F.expr("sum(if(place = 0, sightings, 0)) AS sightings"),
            collect_set("crawl").alias("crawls"),
        )

    partial_exprs = {
        "fingerprint": col("fingerprint"),
        "earliest": struct("fetched_at", "page_id", "row_no", *FIELDS),
        "last_seen": col("fetched_at"),
        "sightings": lit(1),
        "crawls": array("crawl_no"),
    }
    sightings_df = sightings(_read_aligned_rows(workspace, inbox))
    return _maintain_aggregate(
        workspace, inbox, "entry_sightings", sightings_df, partial_exprs, merge_partials
    ).selectExpr(
        "fingerprint",
        "earliest.fetched_at AS first_seen",
        "last_seen",
        "sightings",
        "size(crawls) AS crawls",
        *[f"earliest.{field}" for field in FIELDS],
    )


def keep_hourly_counts(workspace: Workspace, inbox: Inbox) -> DataFrame:
    """Count aligned, short, empty and late rows per crawl and UTC hour of ``fetched_at``."""
    fetched_micros = unix_micros("fetched_at")
    count_conditions = {
        "aligned_rows": col("status").isin("exact", "trimmed"),
        "short_rows": col("status") == "short",
        "empty_rows": col("status") == "empty",
        "late_rows": unix_micros("received_at") - fetched_micros
        > _MICROSECONDS_PER_HOUR,
    }

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("crawl_no", "hour_start").agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )

    hour_start = timestamp_micros(
        fetched_micros - pmod(fetched_micros, lit(_MICROSECONDS_PER_HOUR))
    )
    partial_exprs = {
        "hour_start": hour_start,
        **{name: condition.cast("int") for name, condition in count_conditions.items()},
    }
    return _maintain_aggregate(
        workspace,
        inbox,
        "hourly_counts",
        _read_aligned_rows(workspace, inbox),
        partial_exprs,
        merge_partials,
    )


def _read_aligned_rows(workspace: Workspace, inbox: Inbox) -> DataFrame:
    return align_cells(inbox.rows(workspace.spark, "scraped_rows"))


def _read_entries(workspace: Workspace, inbox: Inbox) -> DataFrame:
    """Read entries with whitespace collapsed, so duplicates are identical and arrival order does not matter."""
    normalized_cols = [collapse_whitespace(field).alias(field) for field in FIELDS]
    return sightings(_read_aligned_rows(workspace, inbox)).select(
        "crawl_no", "fingerprint", *normalized_cols
    )


def _maintain_aggregate(
    workspace: Workspace,
    inbox: Inbox,
    name: str,
    scraped_df: DataFrame,
    partial_exprs: Mapping[str, Column],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally aggregate ``partial_exprs`` over deduplicated rows into the store ``name`` and return its table."""
    stream_df = scraped_df.select(
        "crawl_no",
        "page_id",
        "row_no",
        *(expr.alias(col_name) for col_name, expr in partial_exprs.items()),
    )
    store = open_aggregate_store(workspace, name, get_schema_ddl(stream_df), merge_fn)

    def update_aggregate(new_df: DataFrame, batch_id: int) -> DataFrame:
        store.append(merge_fn(new_df), batch_id)
        return new_df

    deduplicate_stream(
        workspace,
        inbox,
        f"{name}_rows",
        stream_df,
        ["page_id", "row_no"],
        _ROW_ID_SCHEMA,
        update_aggregate,
    )
    return store.rows()
