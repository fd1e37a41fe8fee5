"""Read text files of any size as blocks of complete records, for formats whose records can contain the separator.

A small file is one block. A large file is read in parallel byte ranges and split on the separator into *pieces*.
Whether a separator ends a record depends on all preceding text, so each format first summarizes every range for each
possible initial parser state, and a prefix scan over these few rows resolves the actual states. Leading pieces that
continue an earlier record are then reassigned to the range where that record starts. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from beamledger.functions.text import BYTE_ORDER_MARK
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import materialize
from beamledger.session import get_range_bytes, get_max_task_rows, clone_session

RANGE_KEY = ("path", "range")

_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"

# A task with more blocks than this falls back to sort-based aggregation, which builds one at a time and can spill.
_BLOCKS_IN_MEMORY = 3


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the non-empty files using Spark's ``binaryFile`` format."""
    return spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)


def is_large(spark: SparkSession) -> Column:
    """Return whether a file's text may exceed one range. Uses file metadata only, without reading the contents."""
    return (col("_metadata.file_size") > get_range_bytes(spark)) | col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)


def read_small_files(files: DataFrame) -> DataFrame:
    """Return the ``path`` and full ``text`` of the small files from ``list_files``, stripping any byte-order mark."""
    bom = BYTE_ORDER_MARK.encode()
    bom_length = when(
        substring("content", 1, len(bom)) == lit(bom), len(bom)
    ).otherwise(0)
    text = make_valid_utf8(substr("content", bom_length + 1).cast("string"))
    return files.where(~is_large(files.sparkSession)).select(
        _file_path_column(), text.alias("text")
    )


def read_large_file_pieces(
    spark: SparkSession, paths: Sequence[str], separator: str
) -> DataFrame:
    """Read each ``piece`` of the large files with its ``path``, ``range`` and ``place`` (consecutive within a range).

    Input splits do not depend on the number of executors, so the numbering is stable across passes over the result.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": get_range_bytes(spark),
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": _BLOCKS_IN_MEMORY,
    }
    pieces = clone_session(spark, settings).read.text(
        list(paths), lineSep=separator, recursiveFileLookup=True
    )
    numbered = pieces.where(is_large(spark)).select(
        _file_path_column(),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("piece"),
    )
    # A compressed file is a single split regardless of size, so also cap the number of pieces per range.
    return numbered.selectExpr(
        "path",
        f"struct(start, place DIV {get_max_task_rows(spark)}) AS range",
        "place",
        "piece",
    )


def over_preceding_ranges(aggregate: Column) -> Column:
    """Apply ``aggregate`` over a window of all preceding ranges in the same file."""
    return aggregate.over(
        Window.partitionBy("path")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def over_following_ranges(aggregate: Column) -> Column:
    """Apply ``aggregate`` over a window of all following ranges in the same file."""
    descending_window = Window.partitionBy("path").orderBy(desc("range"))
    return aggregate.over(descending_window.rowsBetween(Window.unboundedPreceding, -1))


def assemble_blocks(pieces: DataFrame, ranges: DataFrame, separator: str) -> DataFrame:
    """Concatenate pieces into blocks, returning each block's ``path``, ``block`` metadata struct and ``text``.

    ``ranges`` maps each range to its ``block``; pieces with a ``place`` up to ``handed_to`` are assigned to
    ``earlier_block`` instead. The result is stored in a checkpoint, which unlike Parquet is read row by row.
    """
    target_block = expr("if(place <= handed_to, earlier_block, block) AS block")
    joined = lookup_join(pieces, ranges, RANGE_KEY, spread_by=["place"])
    sorted_pieces = sort_array(collect_list(struct("range.start", "place", "piece")))[
        "piece"
    ]
    text = make_valid_utf8(array_join(sorted_pieces, separator))
    return materialize(joined.groupBy("path", target_block).agg(text.alias("text")))


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("path")
