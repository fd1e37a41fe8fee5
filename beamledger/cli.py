"""The command line: ``python -m beamledger --data TABLES --out WORKSPACE COMMAND``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from beamledger.jobs import backlog, cleaning, exchange, ingest, mapping
from beamledger.jobs.cleaning import Thresholds
from beamledger.jobs.history import History
from beamledger.jobs.report import START_MODES, ReportOptions, run_report
from beamledger.operators.lineage import Measured
from beamledger.plans.ballots import PAGE_SIZE
from beamledger.plans.cleaning import VendorColumns
from beamledger.plans.evidence import EvidenceLimits
from beamledger.plans.geocoding import count_places
from beamledger.services import Services
from beamledger.services.live import LiveServices
from beamledger.services.recorded import RecordedServices
from beamledger.session import build_session
from beamledger.sources.files import exists, list_folder
from beamledger.sources.tables import empty_table
from beamledger.sources.workspace import Workspace
from beamledger.streaming import scraped_pages
from beamledger.streaming.country_totals import keep_country_totals
from beamledger.streaming.exports import keep_loaded_exports
from beamledger.streaming.inbox import Inbox
from beamledger.streaming.replies import keep_latest_answers

_STREAMS = {
    "raw-registry": scraped_pages.keep_raw_registry,
    "clean-registry": scraped_pages.keep_clean_registry,
    "sightings": scraped_pages.keep_entry_sightings,
    "hourly-counts": scraped_pages.keep_hourly_counts,
    "country-totals": keep_country_totals,
    "exports": keep_loaded_exports,
    "answers": keep_latest_answers,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print where the workspace's current outputs are."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    workspace = Workspace(build_session(), args.data, args.out)
    try:
        args.run(workspace, args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if exists(workspace.spark, workspace.folder):
        for name in sorted(list_folder(workspace.spark, workspace.folder)):
            output = workspace.output(name)
            by_crawl = "crawl_no" in output.manifest().partition_by
            for folder in (
                output.folders().values()
                if by_crawl
                else [output.latest() or output.path]
            ):
                print(f"{name}: {folder}")


def _load_services(workspace: Workspace, args: argparse.Namespace) -> Services:
    if args.services is None:
        return RecordedServices(workspace.tables)
    return LiveServices.from_settings(
        workspace, json.loads(args.services.read_text(encoding="utf-8"))
    )


def _load_resolver(workspace: Workspace, args: argparse.Namespace) -> Services | None:
    return _load_services(workspace, args) if args.resolver else None


def _options_from_args(kind: type, args: argparse.Namespace):
    """A dataclass of options, filled from the arguments of the same names."""
    return kind(**{option.name: getattr(args, option.name) for option in fields(kind)})


def _compute_place_counts(workspace: Workspace) -> Measured:
    cleaned = cleaning.build_cleaner(workspace).clean(
        workspace.tables["registry_raw"], resolve_vendors=False
    )
    return count_places(cleaned.rows)


def _report(workspace: Workspace, args: argparse.Namespace) -> None:
    """Run everything from the raw or scraped registry to the report."""
    args.thresholds, args.evidence = _options_from_args(
        Thresholds, args
    ), _options_from_args(EvidenceLimits, args)
    run_report(
        workspace,
        _options_from_args(ReportOptions, args),
        _load_services(workspace, args),
    )


def _clean(workspace: Workspace, args: argparse.Namespace) -> None:
    """Clean a raw registry."""
    cleaning.clean_registry(
        workspace,
        args.raw_csv or workspace.tables["registry_raw"],
        _load_resolver(workspace, args),
        args.resolve_countries,
        args.resolve_vendors,
        thresholds=_options_from_args(Thresholds, args),
        keep_country_as=args.keep_country_as,
    )


def _reclean(workspace: Workspace, args: argparse.Namespace) -> None:
    """Bring the saved clean table up to date with the saved canon and the present decisions."""
    cleaning.reclean_registry(
        workspace, _options_from_args(Thresholds, args), args.keep_previous
    )


def _assign_vendors(workspace: Workspace, args: argparse.Namespace) -> None:
    """Give every registry row its vendor, from a canon that grows on the way."""
    columns = _options_from_args(VendorColumns, args)
    thresholds = _options_from_args(Thresholds, args)
    cleaning.assign_vendors(
        workspace, None, columns, _load_resolver(workspace, args), thresholds, args.grow
    )


def _ingest(workspace: Workspace, args: argparse.Namespace) -> None:
    """Turn scraped rows into one raw registry CSV folder per crawl."""
    ingest.ingest_scrape(workspace, args.crawls)


def _history(workspace: Workspace, args: argparse.Namespace) -> None:
    """Merge newly arrived pages into the history of entries, and publish each day's changes."""
    History(workspace).merge(args.up_to_crawl, args.through_day, args.publish)


def _load_exports(workspace: Workspace, args: argparse.Namespace) -> None:
    """Load a folder of CSV exports with differing headers."""
    ingest.load_exports(workspace, args.folder)


def _clean_exports(workspace: Workspace, args: argparse.Namespace) -> None:
    """Load and clean a folder of CSV exports, keeping all their other columns."""
    cleaning.clean_exports(
        workspace,
        args.folder,
        _load_resolver(workspace, args),
        _options_from_args(Thresholds, args),
    )


def _resolve_countries(workspace: Workspace, args: argparse.Namespace) -> None:
    """Resolve the countries in one column of any Parquet table."""
    table = workspace.spark.read.parquet(args.table)
    resolver = _load_resolver(workspace, args)
    cleaning.resolve_country_column(
        workspace, table, args.column, args.name, args.output, args.method, resolver
    )


def _offer_canon(workspace: Workspace, args: argparse.Namespace) -> None:
    """Write the open vendor questions and the canon in pages, and put them to the resolver named by --services."""
    live = _load_services(workspace, args) if args.services else None
    resolver = (
        (live.clients["vendor"], live.policies["vendor"])
        if live and "vendor" in live.clients
        else ()
    )
    cleaning.submit_vendor_requests(workspace, args.page_size, *resolver)


def _grow_canon(workspace: Workspace, args: argparse.Namespace) -> None:
    """Add the registry's new vendors to the canon."""
    cleaning.extend_vendor_canon(
        workspace, _load_resolver(workspace, args), _options_from_args(Thresholds, args)
    )


def _compact_geocodes(workspace: Workspace, args: argparse.Namespace) -> None:
    """Shrink the geocode cache to the rows that a lookup can reach."""
    mapping.compact_geocode_cache(workspace, args.forget_misses)


def _retry_geocodes(workspace: Workspace, args: argparse.Namespace) -> None:
    """Replace the stored misses that a later hit settles, and list those worth asking again."""
    logged = _load_services(workspace, args).ask(
        "geocoder", empty_table(workspace.spark, "request string")
    )
    mapping.retry_misses(workspace, _compute_place_counts(workspace), logged)


def _population_reach(workspace: Workspace, args: argparse.Namespace) -> None:
    """Measure how far each country's people live from the nearest city with a machine."""
    mapping.measure_population_coverage(
        workspace, _compute_place_counts(workspace), _load_services(workspace, args)
    )


def _call_services(workspace: Workspace, args: argparse.Namespace) -> None:
    """Work off the open requests against the services named by --services."""
    if args.services is None:
        raise ValueError("call-services needs --services.")
    backlog.process_backlog(workspace, _load_services(workspace, args))


def _stream(workspace: Workspace, args: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    inbox = Inbox(
        args.inbox,
        args.files_per_batch,
        args.poll_seconds,
        memory_seconds=args.memory_seconds,
    )
    _STREAMS[args.table](workspace, inbox)


def _import_store(workspace: Workspace, args: argparse.Namespace) -> None:
    """Add a JSON cache, a JSON canon or a geocode CSV to the workspace's stores."""
    exchange.import_stores(workspace, {args.kind: args.path})


def _export_stores(workspace: Workspace, args: argparse.Namespace) -> None:
    """Save the caches and the accepted vendor names as JSON."""
    exchange.export_stores(workspace)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="beamledger", description="Jobs on a registry of medical accelerators."
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="workspace folder for outputs and stores"
    )
    parser.add_argument(
        "--services",
        type=Path,
        help="JSON settings of live services; default: the recorded replies",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Workspace, argparse.Namespace], None],
    ) -> Callable[..., argparse.Action]:
        subparser = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    def with_thresholds(
        option: Callable[..., argparse.Action],
    ) -> Callable[..., argparse.Action]:
        option(
            "--match-score",
            type=int,
            default=Thresholds.match_score,
            help="least score of a match with the canon",
        )
        option(
            "--merge-score",
            type=int,
            default=Thresholds.merge_score,
            help="least score of merged canon names",
        )
        option(
            "--no-merge",
            dest="merge_score",
            action="store_const",
            const=None,
            help="leave the canon unmerged",
        )
        return option

    switch = argparse.BooleanOptionalAction
    option = with_thresholds(command(_report))
    option(
        "--start",
        choices=START_MODES,
        default=ReportOptions.start,
        help="where the raw registry comes from",
    )
    option(
        "--raw-csv",
        help="the CSV to read with --start raw_csv; default: the workspace's own",
    )
    option(
        "--countries",
        nargs="*",
        help="countries that get a section, in this order; default: all",
    )
    option(
        "--max-sections",
        type=int,
        default=0,
        help="most country sections; 0 for no cap",
    )
    option("--maps", action="store_true", help="geocode cities and prepare maps")
    option(
        "--resolver",
        action="store_true",
        help="ask the resolver about open names and the writer about top sites",
    )
    option(
        "--web-evidence", action="store_true", help="search the web for each top site"
    )
    option(
        "--writer-name",
        default=ReportOptions.writer_name,
        help="name under which descriptions are stored",
    )
    option(
        "--document", action=switch, default=True, help="write the report as HTML too"
    )
    option(
        "--links", type=int, default=EvidenceLimits.links, help="links kept per site"
    )
    option(
        "--pages", type=int, default=EvidenceLimits.pages, help="pages read per site"
    )
    option(
        "--characters",
        type=int,
        default=EvidenceLimits.characters,
        help="characters kept per page",
    )

    option = with_thresholds(command(_clean))
    option("--raw-csv", help="CSV file or folder; default: the table registry_raw")
    option("--resolver", action="store_true", help="ask the resolver about open names")
    option("--resolve-countries", action=switch, default=True)
    option("--resolve-vendors", action=switch, default=True)
    option("--keep-country-as", help="a column for the country as it came in")

    option = with_thresholds(command(_reclean))
    option(
        "--keep-previous",
        action=switch,
        default=True,
        help="keep the saved country and manufacturer beside",
    )

    option = with_thresholds(command(_assign_vendors))
    option(
        "--source",
        default=VendorColumns.source,
        help="the column of typed manufacturers",
    )
    option(
        "--output", default=VendorColumns.output, help="the column for their vendors"
    )
    option(
        "--overwrite",
        action="store_true",
        help="write the vendors into the source column instead",
    )
    option(
        "--backup",
        action=switch,
        default=True,
        help="with --overwrite, keep the typed names in SOURCE_raw",
    )
    option("--grow", action=switch, default=True, help="let new names join the canon")
    option("--resolver", action="store_true", help="ask the resolver about open names")

    option = with_thresholds(command(_clean_exports))
    option("folder")
    option("--resolver", action="store_true", help="ask the resolver about open names")

    option = command(_resolve_countries)
    option("table", help="a Parquet file or folder")
    option("column", help="the column that names countries")
    option(
        "--name",
        default="resolved_countries",
        help="the output that the table is saved as",
    )
    option("--output", help="a further column for the resolved name")
    option("--method", help="a column that says how each name was found")
    option("--resolver", action="store_true", help="ask the resolver about open names")

    option = command(_history)
    option("--up-to-crawl", type=int, help="hold back later crawls")
    option(
        "--through-day",
        type=date.fromisoformat,
        help="hold back what arrived after this UTC day",
    )
    option("--publish", action=switch, default=True, help="work out each day's changes")

    command(_ingest)("--crawls", type=int, nargs="+", help="default: all")
    command(_load_exports)("folder")
    command(_offer_canon)(
        "--page-size",
        type=int,
        default=PAGE_SIZE,
        help="most code points of names in a prompt",
    )
    with_thresholds(command(_grow_canon))(
        "--resolver", action="store_true", help="ask the resolver about open names"
    )
    command(_compact_geocodes)(
        "--forget-misses",
        action="store_true",
        help="have missed cities asked for again",
    )
    command(_retry_geocodes)
    command(_population_reach)
    command(_call_services)

    option = command(_stream)
    option("table", choices=_STREAMS)
    option("inbox", help="the watched folder")
    option("--files-per-batch", type=int, default=Inbox.files_per_batch)
    option(
        "--poll-seconds",
        type=int,
        help="keep watching; default: stop when all files are done",
    )
    option(
        "--memory-seconds",
        type=int,
        default=Inbox.memory_seconds,
        help="how long the state holds seen rows",
    )

    option = command(_import_store)
    option(
        "kind", choices=("country", "vendor", "blurb", "evidence", "canon", "geocodes")
    )
    option("path")
    command(_export_stores)
    return parser
