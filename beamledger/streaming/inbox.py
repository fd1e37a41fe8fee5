"""File-based streaming sources, with helpers to run streaming queries and replay stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamReader

from beamledger.schemas import TABLES
from beamledger.session import get_max_task_rows, clone_session
from beamledger.sources.export_files import to_file_arrivals, write_export_files
from beamledger.sources.files import exists, make_folder
from beamledger.sources.workspace import Workspace

REPLAY_BATCHES = 3

_MIN_ROWS_PER_STATE_STORE = 10_000
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Unless overridden in the session config: keep state off-heap in RocksDB, checkpoint only each batch's changes, and
# evict expired state in the next batch with data rather than in a separate no-data micro-batch.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory read as a streaming file source.

    ``files_per_batch`` limits the size of a micro-batch. Without ``poll_seconds``, a job processes the available files
    and returns; with it, the job keeps polling. ``state_partitions`` is fixed on a stream's first run and defaults to
    ``spark.sql.shuffle.partitions``. ``memory_seconds`` is the retention period of the deduplication state; it trades
    state size against lookups and never affects results.
    """

    folder: str
    files_per_batch: int = 1_000
    poll_seconds: int | None = None
    state_partitions: int | None = None
    memory_seconds: int = 7 * 24 * 3600

    def rows(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read Parquet files as a stream, using the declared schema of an input table."""
        return self._reader(spark).schema(TABLES[table_name]).parquet(self.folder)

    def exports(self, spark: SparkSession) -> DataFrame:
        """Read CSV exports as a stream, in the format returned by ``to_file_arrivals``."""
        reader = self._reader(spark).format("binaryFile").schema(_FILE_SCHEMA)
        return to_file_arrivals(reader.load(self.folder))

    def run(
        self,
        workspace: Workspace,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Run the stream, calling ``batch_handler`` with each micro-batch's new and updated rows and its batch ID.

        Offsets and state are checkpointed in the workspace, so the next run resumes where this one stopped.
        """
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        writer.start(
            checkpointLocation=_get_checkpoint_path(workspace, name)
        ).awaitTermination()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        make_folder(spark, self.folder)
        settings = {
            key: spark.conf.get(key, default) for key, default in STATE_DEFAULTS.items()
        }
        # By default, Spark launches one task per file in a batch just to look up its size.
        settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = (
            spark.sparkContext.defaultParallelism
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        return clone_session(spark, settings).readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )


def get_batch_files(workspace: Workspace, name: str, batch_id: int) -> DataFrame:
    """Return the ``path`` of every file in a micro-batch, including empty files, from the checkpoint's source log."""
    log_path = f"{_get_checkpoint_path(workspace, name)}/sources/0/{batch_id}"
    entries_df = workspace.spark.read.schema("path string, batchId bigint").json(
        log_path if exists(workspace.spark, log_path) else f"{log_path}.compact"
    )
    return entries_df.where(col("batchId") == batch_id).select("path")


def replay_table(
    workspace: Workspace,
    table_name: str,
    order_col: str,
    num_batches: int = REPLAY_BATCHES,
) -> Inbox:
    """Return an inbox that replays a stored table once, batched by ascending ``order_col``, to backfill a stream."""
    rows_per_batch, batch_dfs = _split_into_batches(
        workspace.tables[table_name], order_col, num_batches
    )
    num_files = max(
        workspace.spark.sparkContext.defaultParallelism,
        -(-rows_per_batch // get_max_task_rows(workspace.spark)),
    )

    def write_batches(folder: str) -> None:
        for batch_df in batch_dfs:
            batch_df.repartition(num_files).write.mode("append").parquet(folder)

    state_partitions = min(num_files, 1 + rows_per_batch // _MIN_ROWS_PER_STATE_STORE)
    return Inbox(
        _publish_once(workspace, table_name, write_batches),
        files_per_batch=num_files,
        state_partitions=state_partitions,
    )


def replay_exports(workspace: Workspace, num_batches: int = REPLAY_BATCHES) -> Inbox:
    """Return an inbox that replays ``registry_files`` once as CSV files, batched by ascending ``file_id``."""
    files_per_batch, batch_dfs = _split_into_batches(
        workspace.tables["registry_files"], "file_id", num_batches
    )

    def write_batches(folder: str) -> None:
        for batch_df in batch_dfs:
            write_export_files(batch_df, folder)

    return Inbox(
        _publish_once(workspace, "registry_files", write_batches),
        files_per_batch=max(files_per_batch, 1),
    )


def _get_checkpoint_path(workspace: Workspace, name: str) -> str:
    return f"{workspace.folder}/streams/{name}"


def _publish_once(
    workspace: Workspace, table_name: str, write_fn: Callable[[str], None]
) -> str:
    output = workspace.output(f"inbox/{table_name}")
    return output.latest() or output.publish(write_fn)


def _split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> tuple[int, Iterator[DataFrame]]:
    """Split ``df`` at approximate quantiles of ``order_col`` and return the average rows per batch and the batches."""
    sort_key = col(order_col).cast("bigint")
    fractions = lit([i / num_batches for i in range(1, num_batches + 1)])
    row_count, boundaries = df.agg(
        count("*"), percentile_approx(sort_key, fractions)
    ).first()
    batch_index = sum(
        (
            when(sort_key > boundary, 1).otherwise(0)
            for boundary in (boundaries or [])[:-1]
        ),
        lit(0),
    )
    return -(-row_count // num_batches), (
        df.where(batch_index == i) for i in range(num_batches)
    )
