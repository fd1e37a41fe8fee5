"""Queries for end-to-end report runs, report text and table layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beamledger.jobs.report import ReportOptions, run_report
from beamledger.operators.lineage import materialize
from beamledger.plans import profiles, report
from beamledger.queries.inputs import load_clean_registry
from beamledger.sources.workspace import Workspace


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the global summary tables and a section for each country from the raw registry CSV."""
    return run_report(Workspace(spark, data_dir)).tables


def report_run_from_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report tables for each crawl from the scraped rows."""
    return run_report(Workspace(spark, data_dir), ReportOptions(start="scrape")).tables


def report_run_selected(
    spark: SparkSession, data_dir: str, countries: Sequence[str], max_sections: int = 0
) -> DataFrame:
    """Build report sections for the requested countries, numbered in request order."""
    options = ReportOptions(countries=countries, max_sections=max_sections)
    sections = run_report(Workspace(spark, data_dir), options).sections
    return sections.selectExpr(
        "request_no", "scope AS request", "section", "rank", "item", *report.FIGURES
    )


def report_run_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report with the resolver, maps and web evidence; return each country's map and top site description."""
    options = ReportOptions(maps=True, resolver=True, web_evidence=True)
    return run_report(Workspace(spark, data_dir), options).overview.drop(
        "asked_cities", "map_title", "source_titles"
    )


def report_run_successive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titled map and top site per crawl and country, geocoding only new cities."""
    options = ReportOptions(start="scrape", maps=True, web_evidence=True, document=True)
    return run_report(Workspace(spark, data_dir), options).overview.select(
        "crawl_no",
        "country",
        "machines",
        "asked_cities",
        "points",
        "map_title",
        "facility",
        "source_links",
    )


def report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the report as printable HTML, with one page of global summary tables and one page per country."""
    return run_report(Workspace(spark, data_dir), ReportOptions(document=True)).pages


def report_two_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each of the three global summary tables in half for a two-column layout."""
    counts = profiles.count_by_dimension(
        load_clean_registry(spark, data_dir, resolve_vendors=True),
        ["manufacturer", "energy"],
    )
    return report.split_into_two_columns(
        report.world_tables(counts, materialize(profiles.compute_totals(counts)))
    )


def country_section_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-line summary at the start of each country's section."""
    totals = profiles.compute_totals(
        profiles.count_by_dimension(
            load_clean_registry(spark, data_dir), profiles.TOTALS_DIMENSIONS
        )
    )
    return totals.select("country", report.summary_text().alias("summary"))


def country_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a plain-text report per country, with totals and four top-ten lists."""
    return report.render_text_reports(
        profiles.count_by_dimension(
            load_clean_registry(spark, data_dir, resolve_vendors=True),
            report.REPORT_DIMENSIONS,
        )
    )
