"""Read and write folders of registry CSV exports, where each file has its own header."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_extract, substring_index, xxhash64

from beamledger.operators.lineage import collect_bounded, materialize
from beamledger.session import get_range_bytes
from beamledger.sources import byte_ranges, csv_blocks
from beamledger.sources.files import exists, make_folder, qualified_uri, get_size_bytes

# Schema for a block of complete records from one export, as read by ``csv_blocks``.
BLOCK_SCHEMA = "file_id bigint, file_name string, csv_text string, first_record bigint, header_record string"


def write_export_files(exports_df: DataFrame, folder: str) -> None:
    """Write each ``csv_text`` to ``<folder>/<file_id>.csv`` from the executors.

    Each file is renamed into place only once complete, so the folder can be watched during the write.
    Task retries are idempotent.
    """
    spark = exports_df.sparkSession
    make_folder(spark, folder)
    uri = qualified_uri(spark, folder).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for export in batch.to_pylist():
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(export["csv_text"].encode())
                file_system.move(temp_path, f"{root}/{export['file_id']}.csv")
            yield batch.select(["file_id"])

    written_df = exports_df.select("file_id", "csv_text").mapInArrow(
        write_partition, "file_id bigint"
    )
    written_df.write.format("noop").mode("append").save()


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in the folder as blocks matching ``BLOCK_SCHEMA``."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder of registry exports at {folder}.")
    # Coalesce to limit output files: Spark packs only about 30 files into a task, however small they are,
    # and each task writes its own files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_size_bytes(spark, folder) // get_range_bytes(spark),
    )
    return _add_file_identifiers(
        csv_blocks.read_csv_blocks(spark, [folder], with_empty=True).coalesce(
            num_partitions
        )
    )


def to_file_arrivals(files_df: DataFrame) -> DataFrame:
    """Convert a ``binaryFile`` stream to ``path`` plus ``text`` for small files or ``location`` for large ones."""
    large_files_df = files_df.where(byte_ranges.is_large(files_df.sparkSession))
    locations_df = large_files_df.selectExpr(
        "_metadata.file_path AS path", "path AS location"
    )
    return byte_ranges.read_small_files(files_df).unionByName(
        locations_df, allowMissingColumns=True
    )


def read_export_batch(
    batch_df: DataFrame, paths_df: DataFrame, max_files: int
) -> DataFrame:
    """Read a ``to_file_arrivals`` batch as blocks. ``paths_df`` has the ``path`` of all its files, even empty ones."""
    batch_df = materialize(
        batch_df.coalesce(batch_df.sparkSession.sparkContext.defaultParallelism)
    )
    blocks_df = csv_blocks.build_whole_file_blocks(batch_df.where("text IS NOT NULL"))
    if large_files := collect_bounded(
        batch_df.where("text IS NULL").select("location"), max_files, "files in a batch"
    ):
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.location) for file in large_files
        ]
        blocks_df = blocks_df.unionByName(
            csv_blocks.split_large_files(batch_df.sparkSession, escaped_paths)
        )
    return _add_file_identifiers(
        blocks_df.unionByName(csv_blocks.build_empty_file_blocks(paths_df, batch_df))
    )


def _add_file_identifiers(blocks_df: DataFrame) -> DataFrame:
    """Replace ``path`` with ``file_name`` and ``file_id``: the number in ``<number>.csv``, or a hash of the name."""
    parsed_id = regexp_extract("file_name", r"^(0|-?[1-9][0-9]*)\.csv$", 1).try_cast(
        "bigint"
    )
    file_id = coalesce(parsed_id, xxhash64("file_name")).alias("file_id")
    return (
        blocks_df.withColumn("file_name", substring_index("path", "/", -1))
        .select(file_id, "*")
        .drop("path")
    )
