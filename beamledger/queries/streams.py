"""Queries that replay a stored table through a streaming job in micro-batches and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamledger.sources.workspace import Workspace
from beamledger.streaming import scraped_pages
from beamledger.streaming.country_totals import keep_country_totals
from beamledger.streaming.exports import keep_loaded_exports
from beamledger.streaming.inbox import Inbox, replay_exports, replay_table
from beamledger.streaming.replies import keep_latest_answers


def stream_scrape_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate registry entries within each crawl, emitting them as scraped pages arrive."""
    return scraped_pages.keep_raw_registry(
        *_prepare_replay(spark, data_dir, "scraped_rows", "received_at")
    )


def stream_registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the clean registry as scraped pages arrive."""
    return scraped_pages.keep_clean_registry(
        *_prepare_replay(spark, data_dir, "scraped_rows", "received_at")
    )


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per entry across all crawls, tracking when it was first and last seen."""
    return scraped_pages.keep_entry_sightings(
        *_prepare_replay(spark, data_dir, "scraped_rows", "received_at")
    )


def stream_ingest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aligned, rejected and late rows per crawl and hour."""
    return scraped_pages.keep_hourly_counts(
        *_prepare_replay(spark, data_dir, "scraped_rows", "received_at")
    )


def stream_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each country's totals and energy statistics as registry rows arrive."""
    return keep_country_totals(
        *_prepare_replay(spark, data_dir, "registry_raw", "row_seq")
    )


def stream_reply_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest usable answer per request as replies arrive."""
    return keep_latest_answers(
        *_prepare_replay(spark, data_dir, "service_replies", "reply_id")
    )


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports from a watched folder and return the audit log of each file's outcome."""
    workspace = Workspace(spark, data_dir)
    return keep_loaded_exports(workspace, replay_exports(workspace))["export_ledger"]


def _prepare_replay(
    spark: SparkSession, data_dir: str, table: str, order_col: str
) -> tuple[Workspace, Inbox]:
    workspace = Workspace(spark, data_dir)
    return workspace, replay_table(workspace, table, order_col)
