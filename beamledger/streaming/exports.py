"""Streaming ingestion of CSV exports from a landing directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from beamledger.operators.lineage import materialize
from beamledger.plans import exports
from beamledger.session import run_concurrently
from beamledger.sources.export_files import BLOCK_SCHEMA, read_export_batch
from beamledger.sources.stores import AppendStore
from beamledger.sources.tables import empty_table
from beamledger.sources.workspace import Workspace
from beamledger.streaming.inbox import Inbox, get_batch_files


def keep_loaded_exports(workspace: Workspace, inbox: Inbox) -> dict[str, DataFrame]:
    """Ingest each new file using its own header and return the output tables, keyed by name.

    The tables hold the loaded rows, the quarantined overlong records, the rejected files and their records, and a load
    ledger with one row per file.
    """
    empty_outputs = _split_by_outcome(
        exports.parse_records(
            exports.parse_file_headers(empty_table(workspace.spark, BLOCK_SCHEMA))
        )
    )
    stores = {
        name: AppendStore(workspace.store_path(name), df, sole_writer=True)
        for name, df in empty_outputs.items()
    }

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        blocks_df = read_export_batch(
            files_df,
            get_batch_files(workspace, "exports", batch_id),
            inbox.files_per_batch,
        )
        outputs = _split_by_outcome(
            materialize(exports.parse_records(exports.parse_file_headers(blocks_df)))
        )
        run_concurrently(
            files_df.sparkSession,
            *[
                partial(stores[name].append, df, batch_id)
                for name, df in outputs.items()
            ],
        )

    inbox.run(workspace, "exports", inbox.exports(workspace.spark), process_batch)
    return {name: store.rows() for name, store in stores.items()}


def _split_by_outcome(records_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "export_rows": exports.loaded_rows(records_df),
        "quarantined_records": exports.quarantined_records(records_df),
        "rejected_files": exports.rejected_files(records_df),
        "rejected_records": exports.get_rejected_records(records_df),
        "export_ledger": exports.build_load_ledger(records_df),
    }
