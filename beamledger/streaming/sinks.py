"""Idempotent streaming sinks. Each micro-batch is stored under its batch ID, so replaying it is a no-op."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from beamledger.sources.stores import AppendStore, AggregateStore
from beamledger.sources.tables import empty_table
from beamledger.sources.workspace import Workspace


def open_append_store(workspace: Workspace, name: str, schema: str) -> AppendStore:
    """Open an append store with the given schema. A new store starts empty."""
    return AppendStore(
        workspace.store_path(name),
        empty_table(workspace.spark, schema),
        sole_writer=True,
    )


def open_aggregate_store(
    workspace: Workspace,
    name: str,
    schema: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> AggregateStore:
    """Open a store that aggregates rows of the given schema with ``merge_fn``. A new store starts empty."""
    return AggregateStore(
        workspace.store_path(name),
        merge_fn(empty_table(workspace.spark, schema)),
        merge_fn,
        sole_writer=True,
    )


def get_schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string, the format used to declare stores."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
