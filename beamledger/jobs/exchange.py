"""Jobs that import and export stores as plain JSON and CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.functions import col

from beamledger.plans.geocoding import last_entry_seq
from beamledger.session import run_concurrently
from beamledger.sources import json_stores
from beamledger.sources.csv_files import read_csv_with_schema
from beamledger.sources.workspace import Workspace, get_latest_cache_entries


def export_stores(workspace: Workspace) -> tuple[str, str]:
    """Export the current entries of every cache and the accepted vendor names as JSON, and return both folders."""
    entries_df = get_latest_cache_entries(workspace.tables["cache_entries"])
    for store in dict.fromkeys(workspace.caches.values()):
        if store.folder.latest():
            cache_names = [
                name
                for name, backing_store in workspace.caches.items()
                if backing_store is store
            ]
            entries_df = entries_df.where(~col("cache_name").isin(cache_names)).union(
                store.rows()
            )
    accepted_names_df = workspace.accepted_names.rows()
    caches_folder, canon_folder = run_concurrently(
        workspace.spark,
        lambda: workspace.output("caches_json").publish(
            lambda path: json_stores.write_caches(entries_df, path)
        ),
        lambda: workspace.output("canon_json").publish(
            lambda path: json_stores.write_canon(accepted_names_df, path)
        ),
    )
    return caches_folder, canon_folder


def import_stores(workspace: Workspace, paths_by_kind: Mapping[str, str]) -> None:
    """Import files into the workspace's stores, given one path per store kind.

    'country', 'vendor', 'blurb' and 'evidence' are JSON objects whose entries are upserted. 'canon' is a
    JSON array of names. 'geocodes' is a CSV whose rows are appended in file order.
    """
    for kind, path in paths_by_kind.items():
        if kind == "canon":
            workspace.accepted_names.append(
                json_stores.read_canon(workspace.spark, path)
            )
        elif kind == "geocodes":
            cache_df = workspace.geocodes.rows()
            imported_df = read_csv_with_schema(
                workspace.spark, [path], cache_df.schema, numbered=True
            )
            workspace.geocodes.append(
                imported_df.withColumn(
                    "entry_seq", col("row_seq") + last_entry_seq(cache_df)
                )
            )
        elif kind in workspace.caches:
            workspace.caches[kind].append(
                json_stores.read_cache(workspace.spark, path, kind)
            )
        else:
            raise ValueError(f"There is no store of the kind '{kind}'.")
