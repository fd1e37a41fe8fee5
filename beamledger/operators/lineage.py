"""Materialize DataFrames in the shared folder and collect size statistics in the same pass."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from beamledger.functions.text import quoted_name
from beamledger.session import (
    broadcast_bytes,
    new_scratch_path,
    get_shared_folder,
    get_max_task_bytes,
    get_max_task_rows,
)

_MIN_ROWS_PER_CORE = 1_000


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its number of ``rows`` and, in bytes, its in-memory ``size`` and ``widest`` row."""

    frame: DataFrame
    rows: int
    size: int
    widest: int
    computed: bool = True

    @property
    def tasks(self) -> int:
        """The number of tasks needed to stay within the per-task row and byte limits."""
        spark = self.frame.sparkSession
        return max(
            1,
            -(-self.rows // get_max_task_rows(spark)),
            min(self.rows, -(-self.size // get_max_task_bytes(spark))),
        )

    @property
    def broadcastable(self) -> bool:
        """Whether the table fits within the broadcast size limit."""
        return self.size <= broadcast_bytes(self.frame.sparkSession)

    def spread(self) -> DataFrame:
        """Repartition across cores to parallelize expensive work on a table too small to be partitioned already."""
        num_cores = min(
            self.rows // _MIN_ROWS_PER_CORE,
            self.frame.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            self.frame.repartition(num_cores) if num_cores > self.tasks else self.frame
        )

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> Measured:
        """Apply a filter, projection or rename, keeping the same bounds."""
        return replace(self, frame=transform(self.frame))

    def bound(self, derived: DataFrame, copies: int = 1, wider_by: int = 0) -> Measured:
        """Derive bounds for a table with at most ``copies`` rows per input row, each at most ``wider_by`` bytes wider.

        If these bounds already show that the table is small, ``measure`` skips materializing it.
        """
        max_rows = self.rows * copies
        return Measured(
            derived,
            max_rows,
            self.size * copies + max_rows * wider_by,
            self.widest + wider_by,
            computed=False,
        )


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint, which survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_through(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared folder and read it back.

    Use this instead of ``materialize`` in loops: a checkpoint inherits the size estimate of its plan, and
    every self-join squares that estimate.
    """
    path = new_scratch_path(frame.sparkSession, "stage")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def measure(
    table: DataFrame | Measured,
    materializer: Callable[[DataFrame], DataFrame] = materialize,
) -> Measured:
    """Materialize a table and count its rows and bytes in one pass, unless it is already computed or known to be small."""
    if isinstance(table, Measured):
        if table.computed or (table.broadcastable and table.tasks == 1):
            return table
        table = table.frame
    row_size = " + ".join(["16L", *map(_size_expression, table.schema)])
    metrics = (
        "count(*) AS rows",
        f"coalesce(sum({row_size}), 0) AS size",
        f"coalesce(max({row_size}), 0) AS widest",
    )
    observation = Observation()
    materialized_df = materializer(table.observe(observation, *map(expr, metrics)))
    return Measured(materialized_df, **observation.get)


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression so that Spark does not inline it into every downstream filter."""
    return explode(array(expression))


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a table that is expected to be small, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, found more.")
    return rows


def _size_expression(field: StructField) -> str:
    column = quoted_name(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({column}), 0)"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"24 + 9L * coalesce(array_size({column}), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"16 + 2L * coalesce(octet_length(CAST({column} AS STRING)), 0)"
    return "8"
