"""Queries for scraped rows, crawls and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamledger.jobs import ingest
from beamledger.jobs.history import History
from beamledger.plans import exports, history, scrape
from beamledger.queries.inputs import prepare_export_folder
from beamledger.sources.tables import Tables
from beamledger.sources.workspace import Workspace


def cell_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each scraped row, removing header labels and label prefixes."""
    return scrape.cell_tokens(Tables(spark, data_dir)["scraped_rows"])


def cells_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each distinct scraped row to the six registry fields, or report why it was rejected."""
    distinct_rows = (
        Tables(spark, data_dir)["scraped_rows"]
        .select("page_id", "row_no", "crawl_no", "cells")
        .distinct()
    )
    return scrape.align_cells(distinct_rows).drop("fingerprint")


def scrape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align, deduplicate and sort each crawl's rows, and save them as a raw registry CSV."""
    return scrape.with_sort_no(ingest.ingest_scrape(Workspace(spark, data_dir)))


def page_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row ingestion outcomes per page and flag pages that duplicate the previous page."""
    return scrape.audit_pages(Tables(spark, data_dir)["scraped_rows"])


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added or removed between consecutive crawls."""
    return history.crawl_changes(Tables(spark, data_dir).spread("scraped_rows"))


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of consecutive crawls in which each entry was present."""
    return History(Workspace(spark, data_dir)).merge(publish=False).rows()


def registry_history_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history change feed (inserts, updates and retractions) by page arrival day, with no lateness limit."""
    return History(Workspace(spark, data_dir)).merge().changes()


def csv_header_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's column positions for the six fields, and whether it has the required country column."""
    parsed_headers = exports.parse_file_headers(
        exports.as_blocks(Tables(spark, data_dir)["registry_files"])
    )
    return parsed_headers.select(
        "file_id", "header_fields", *exports.POSITION_COLUMNS.values(), "accepted"
    )


def registry_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports as CSV files and load them into a single normalized table."""
    workspace = Workspace(spark, data_dir)
    return ingest.load_exports(workspace, prepare_export_folder(workspace))


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per export and field to identify files with a missing column."""
    blocks = exports.as_blocks(Tables(spark, data_dir).spread("registry_files"))
    return exports.file_quality(exports.parse_file_headers(blocks))
