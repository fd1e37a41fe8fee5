"""End-to-end pipeline: ingest or read the raw registry, clean it, and build the report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, lit, lower

from beamledger.jobs import enrichment, ingest
from beamledger.jobs.cleaning import Thresholds, build_cleaner, save_cleaned
from beamledger.jobs.mapping import MapLayers, build_map_layers, render_maps
from beamledger.jobs.upkeep import IncrementalRefresh
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, materialize
from beamledger.plans import blurbs, document, profiles, report
from beamledger.plans.editions import crawl_scoped_key
from beamledger.plans.evidence import PRINTED_SOURCES, EvidenceLimits
from beamledger.plans.maps import map_title
from beamledger.plans.sites import (
    get_site_key_columns,
    top_site_context,
    get_top_site_rows,
)
from beamledger.services import Services
from beamledger.services.recorded import RecordedServices
from beamledger.session import run_concurrently
from beamledger.sources.csv_files import read_registry_csv, read_written_registry
from beamledger.sources.workspace import Workspace

START_MODES = ("table", "raw_csv", "scrape", "saved_crawls")


@dataclass(frozen=True)
class ReportOptions:
    """Input source and content options for a report run.

    start: 'table' saves ``registry_raw`` as the raw CSV and uses it as input; 'raw_csv' reads an existing CSV.
        'scrape' ingests the scraped rows and reports on every crawl; 'saved_crawls' reads previously ingested crawls.
    raw_csv: path to the raw registry CSV; defaults to the one saved in the workspace.
    countries: countries to build sections for, in output order; None for all.
    max_sections: maximum number of country sections; 0 for no limit.
    maps: geocode the cities and build the map layers.
    resolver: use external services to resolve unmatched names and describe each top site.
    web_evidence: search the web for each top site.
    writer_name: name under which site descriptions are stored.
    document: also write the report as printable HTML and render its maps.
    thresholds: score thresholds for matching manufacturers to canonical names and for merging canonical names.
    evidence: limits on the links, pages and characters collected per site.
    """

    start: str = "table"
    raw_csv: str | None = None
    countries: Sequence[str] | None = None
    max_sections: int = 0
    maps: bool = False
    resolver: bool = False
    web_evidence: bool = False
    writer_name: str = blurbs.DEFAULT_WRITER
    document: bool = False
    thresholds: Thresholds = Thresholds()
    evidence: EvidenceLimits = EvidenceLimits()

    def __post_init__(self) -> None:
        if self.start not in START_MODES:
            raise ValueError(f"start must be one of {START_MODES}, not {self.start!r}.")
        if self.raw_csv and self.start != "raw_csv":
            raise ValueError("raw_csv is only read with start='raw_csv'.")
        if self.max_sections < 0:
            raise ValueError("max_sections must not be negative.")

    @property
    def enriched(self) -> bool:
        """Whether the report includes a country overview with maps and top sites."""
        return self.maps or self.resolver or self.web_evidence


@dataclass(frozen=True)
class Report:
    """Output tables of a report run.

    Sections for explicitly requested countries include a ``request_no``. ``overview`` has one row per reported country
    with its map and top site; it is set only if maps, resolver or web evidence is enabled. ``pages`` holds the
    rendered document, if requested. In crawl-based reports, every table has a ``crawl_no`` column.
    """

    clean: DataFrame
    world: DataFrame
    sections: DataFrame
    overview: DataFrame | None
    pages: DataFrame | None

    @property
    def tables(self) -> DataFrame:
        """The union of the world tables and the country sections."""
        return self.world.unionByName(self.sections, allowMissingColumns=True)


def run_report(
    workspace: Workspace,
    options: ReportOptions = ReportOptions(),
    services: Services | None = None,
) -> Report:
    """Run the report pipeline. ``services`` defaults to the responses recorded in the input tables.

    Crawl-based reports are incremental: only the crawls that ``IncrementalRefresh`` finds stale are computed, in a
    single pass, but the returned tables cover all crawls. Use ``Workspace.for_crawl`` to read one crawl's outputs.
    """
    services = services or RecordedServices(workspace.tables)
    if options.start not in ("scrape", "saved_crawls"):
        return _clean_and_report(
            workspace,
            partial(_load_raw_registry, workspace, options),
            options,
            services,
        )
    if options.start == "scrape":
        ingest.ingest_changed_crawls(workspace)
    optional = [
        "country_overview" if options.enriched else None,
        "document_pages" if options.document else None,
    ]
    table_names = ["clean", "world_tables", "country_sections", *optional]
    output_names = list(filter(None, table_names))
    lookup_tables = [
        "country_names",
        "vendor_canon",
        *(["country_shapes", "density_strips"] if options.maps else []),
    ]
    refresh = IncrementalRefresh(
        workspace,
        f"{replace(options, start='scrape')} {type(services).__name__}",
        lookup_tables,
    )
    # With maps enabled, each crawl depends on earlier ones, which determine what still needs geocoding.
    stale_crawls = refresh.outdated(
        ingest.saved_crawls(workspace), output_names, chained=options.maps
    )
    if stale_crawls or not all(
        workspace.output(name).manifest().partition_by for name in output_names
    ):
        read_raw = partial(ingest.read_saved_crawls, workspace, stale_crawls)
        _clean_and_report(
            workspace.for_crawls(stale_crawls), read_raw, options, services
        )
        refresh.finish(stale_crawls)
    return Report(*(name and workspace.load(name) for name in table_names))


def _load_raw_registry(workspace: Workspace, options: ReportOptions) -> DataFrame:
    if options.start == "table":
        return read_written_registry(
            workspace.spark, ingest.save_raw_registry(workspace)
        )
    path = options.raw_csv or workspace.output("raw").latest()
    if path is None:
        raise FileNotFoundError(
            f"There is no raw registry CSV in {workspace.folder}; save one or name its path."
        )
    return read_registry_csv(workspace.spark, path)


def _clean_and_report(
    workspace: Workspace,
    read_raw: Callable[[], DataFrame],
    options: ReportOptions,
    services: Services,
) -> Report:
    cleaner = build_cleaner(
        workspace, services if options.resolver else None, options.thresholds
    )
    raw_df, _ = run_concurrently(
        workspace.spark, read_raw, lambda: cleaner.canon.index(cleaner.match_score)
    )
    build_report = partial(_build_report, workspace, options=options, services=services)
    return save_cleaned(
        workspace,
        cleaner.clean(raw_df),
        cleaner.canon,
        crawl_scoped_key(raw_df),
        build_report,
    )


def _build_report(
    workspace: Workspace, clean: DataFrame, options: ReportOptions, services: Services
) -> Report:
    keys = crawl_scoped_key(clean)
    counts = profiles.count_by_dimension(
        clean, report.REPORT_DIMENSIONS, [*keys, "country"]
    )
    totals = materialize(
        profiles.compute_totals(counts, [*keys, "country"]).drop("country_iso3")
    )
    world, sections = run_concurrently(
        workspace.spark,
        lambda: workspace.save(
            "world_tables",
            report.world_tables(counts, totals, keys),
            [*keys, "section"],
        ),
        lambda: workspace.save(
            "country_sections",
            _build_sections(counts, totals, options, keys),
            [*keys, "section"],
        ),
    )
    layers = overview = pages = None
    if options.enriched:
        reported_df = _filter_reported_rows(clean, sections, options)
        layers, sites = run_concurrently(
            workspace.spark,
            lambda: (
                build_map_layers(workspace, reported_df, services)
                if options.maps
                else None
            ),
            lambda: _describe_top_sites(
                workspace, get_top_site_rows(reported_df, counts), options, services
            ),
        )
        countries = _filter_reported_rows(totals, sections, options).select(
            *keys, "country", "machines"
        )
        overview = workspace.save(
            "country_overview", _build_overview(countries, layers, sites), keys
        )
    if options.document:
        images = render_maps(workspace, layers) if layers else None
        pages = workspace.save(
            "document_pages",
            document.render_report_pages(world, sections, overview, images),
            keys,
        )
        html_df = pages.orderBy(*keys, "page_no").select(*keys, "html")
        workspace.publish("document", html_df.write.partitionBy(*keys).text, keys)
    return Report(clean, world, sections, overview, pages)


def _build_sections(
    counts: Measured, totals: DataFrame, options: ReportOptions, keys: list[str]
) -> DataFrame:
    if options.countries is not None:
        requests = report.clean_requests(options.countries, options.max_sections)
        requested_counts = report.select_requested_counts(counts, requests, keys)
        request_keys = [*keys, "request_no"]
        requested_totals = profiles.compute_totals(
            requested_counts, [*request_keys, "country"]
        )
        sections = report.country_sections(
            requested_counts, requested_totals, request_keys
        )
        return sections.orderBy(*keys, "section", "request_no", "rank")
    sections = report.country_sections(counts, totals, keys)
    if options.max_sections:
        sections = report.limit_countries(sections, totals, options.max_sections, keys)
    return sections


def _filter_reported_rows(
    df: DataFrame, sections: DataFrame, options: ReportOptions
) -> DataFrame:
    """Filter ``df`` to the countries that have a report section."""
    if options.countries is None and not options.max_sections:
        return df
    join_keys = crawl_scoped_key(df, "reported")
    countries = (
        sections.where("section = 'summary'")
        .withColumn("reported", lower("scope"))
        .select(*join_keys)
    )
    return lookup_join(
        df.withColumn("reported", lower("country")), countries, join_keys, "semi"
    ).drop("reported")


def _build_overview(
    overview: DataFrame, layers: MapLayers | None, sites: DataFrame
) -> DataFrame:
    join_keys = crawl_scoped_key(overview, "country")
    if layers:
        city_counts = layers.asked.groupBy(*join_keys).agg(
            count("*").alias("asked_cities")
        )
        map_metadata = layers.frames.select(
            *join_keys, "points", map_title(), "shape_id", "colour_low", "colour_high"
        )
        joined_df = overview.join(city_counts, join_keys, "left").join(
            map_metadata, join_keys, "left"
        )
        overview = joined_df.fillna({"asked_cities": 0, "points": 0})
    source_columns = {
        f"source_{name}": coalesce(F.slice(name, 1, PRINTED_SOURCES), array())
        for name in ("links", "titles")
    }
    return (
        overview.join(sites, join_keys, "left")
        .withColumns(source_columns)
        .drop("links", "titles")
    )


def _describe_top_sites(
    workspace: Workspace, clean: DataFrame, options: ReportOptions, services: Services
) -> DataFrame:
    context = materialize(top_site_context(clean))
    if options.web_evidence:
        sites = blurbs.with_facts(
            context,
            enrichment.gather_evidence(workspace, context, services, options.evidence),
        )
    else:
        empty_array = lit([]).cast("array<string>")
        sites = blurbs.with_facts(context).withColumns(
            {"links": empty_array, "titles": empty_array}
        )
    writer = services if options.resolver else None
    descriptions = enrichment.describe_sites(
        workspace, sites, writer, options.writer_name, options.web_evidence
    )
    return descriptions.select(
        *get_site_key_columns(descriptions), "top_city", "blurb", "links", "titles"
    )
