"""Jobs that ingest rows from scraped pages and CSV exports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from beamledger.operators.lineage import Measured, collect_bounded, measure
from beamledger.plans import exports, scrape
from beamledger.plans.editions import MAX_CRAWLS
from beamledger.schemas import TABLES
from beamledger.session import run_concurrently
from beamledger.sources.csv_files import read_written_registry, write_registry_csv
from beamledger.sources.export_files import read_exports
from beamledger.sources.tables import empty_table
from beamledger.sources.workspace import Workspace


def ingest_scrape(
    workspace: Workspace, crawls: Sequence[int] | None = None
) -> Measured:
    """Save and return the deduplicated entries of some or all crawls, with one sorted raw CSV folder per crawl."""
    crawl_filter = lit(True) if crawls is None else col("crawl_no").isin(list(crawls))
    entries, digests = run_concurrently(
        workspace.spark,
        lambda: measure(
            scrape.build_raw_registries(
                workspace.tables.spread("scraped_rows").where(crawl_filter)
            )
        ),
        lambda: _compute_crawl_digests(
            workspace.tables["scraped_rows"].where(crawl_filter)
        ),
    )
    _save_crawls(workspace, entries, dict.fromkeys(crawls or (), "") | digests)
    return entries


def ingest_changed_crawls(workspace: Workspace) -> None:
    """Like ``ingest_scrape``, but only for new crawls and those whose scraped rows changed since they were saved."""
    saved_digests = (
        saved_crawls(workspace) if workspace.output("raw_crawls").latest() else None
    )
    changed_digests = dict(
        _compute_crawl_digests(workspace.tables["scraped_rows"]).items()
        - (saved_digests or {}).items()
    )
    if changed_digests or saved_digests is None:
        scraped_df = workspace.tables.spread("scraped_rows").where(
            col("crawl_no").isin(list(changed_digests))
        )
        _save_crawls(
            workspace, measure(scrape.build_raw_registries(scraped_df)), changed_digests
        )


def saved_crawls(workspace: Workspace) -> dict[int, str]:
    """Return a mapping from each ingested crawl number to the digest of its scraped rows."""
    output = workspace.output("raw_crawls")
    if output.latest() is None:
        raise FileNotFoundError(
            f"No crawl has been ingested into {workspace.folder} yet."
        )
    return {
        int(crawl_no): digest for crawl_no, digest in output.manifest().notes.items()
    }


def get_crawl_folders(
    workspace: Workspace, crawls: Iterable[int] | None = None
) -> dict[int, str]:
    """Return the current raw CSV folder of each non-empty crawl. Re-ingesting a crawl replaces only its own folder."""
    return {
        int(crawl_no): folder
        for crawl_no, folder in workspace.output("raw_crawls").folders(crawls).items()
    }


def read_saved_crawls(
    workspace: Workspace, crawls: Iterable[int] | None = None
) -> DataFrame:
    """Read some or all raw registries saved by ``ingest_scrape`` into one DataFrame with a ``crawl_no`` column."""
    folders = get_crawl_folders(
        workspace, saved_crawls(workspace) if crawls is None else crawls
    ).values()
    if not folders:
        return empty_table(workspace.spark, "crawl_no int, " + TABLES["registry_raw"])
    crawl_no = regexp_extract("path", r"/crawl_no=(-?\d+)/[^/]+$", 1).cast("int")
    return read_written_registry(
        workspace.spark, *folders, from_path={"crawl_no": crawl_no}
    )


def save_raw_registry(workspace: Workspace) -> str:
    """Save the ``registry_raw`` table as the workspace's raw CSV and return its folder."""
    registry_df = workspace.tables["registry_raw"]
    row_count = registry_df.count()
    return workspace.output("raw").publish(
        lambda path: write_registry_csv(registry_df, path, ["row_seq"], rows=row_count)
    )


def load_exports(
    workspace: Workspace, folder: str, other_columns: bool = False
) -> DataFrame:
    """Load a folder of CSV exports and return the loaded rows, including extra columns if ``other_columns`` is set.

    All records are written once to ``export_records``, partitioned by outcome. Quarantined (overlong) records and
    file rejection reasons are also saved as separate outputs.
    """
    parsed_df = exports.parse_records(
        exports.parse_file_headers(read_exports(workspace.spark, folder)), other_columns
    )
    records_df = workspace.save("export_records", parsed_df, ["outcome"])
    run_concurrently(
        workspace.spark,
        lambda: workspace.save(
            "quarantined_records", exports.quarantined_records(records_df)
        ),
        lambda: workspace.save("rejected_files", exports.rejected_files(records_df)),
    )
    return exports.loaded_rows(records_df)


def _compute_crawl_digests(scraped_df: DataFrame) -> dict[int, str]:
    return dict(
        collect_bounded(
            scraped_df.groupBy("crawl_no").agg(scrape.rows_digest("cells")),
            MAX_CRAWLS,
            "crawls",
        )
    )


def _save_crawls(
    workspace: Workspace, entries: Measured, digests: Mapping[int, str]
) -> None:
    def write_entries(path: str) -> None:
        write_registry_csv(
            entries.frame, path, scrape.REGISTRY_ORDER, ["crawl_no"], entries.rows
        )

    workspace.output("raw_crawls").replace(digests, write_entries, ["crawl_no"])
