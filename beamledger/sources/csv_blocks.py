"""Read CSV files of any size in parallel, including those with multiline quoted fields. See ``byte_ranges``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    last,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from beamledger.functions.markup import extract_csv_header, has_unclosed_quote
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import prevent_inlining
from beamledger.sources import byte_ranges
from beamledger.sources.byte_ranges import (
    RANGE_KEY,
    over_preceding_ranges,
    over_following_ranges,
)
from beamledger.sources.files import get_input_files

# Each line's quote state transition is encoded as one letter: always ends open (o), always ends closed (c), preserves
# the state (-) or flips it (f); an empty line (e) has no effect. These patterns match the continuation of an open
# record and a complete record, respectively.
_QUOTE_CONTINUATION_PATTERN = "[-eo]*+"
_RECORD_PATTERN = f"[-c]|[of]{_QUOTE_CONTINUATION_PATTERN}[cf]"


def read_csv_blocks(
    spark: SparkSession, paths: Sequence[str], with_empty: bool = False
) -> DataFrame:
    """Read blocks of complete records: ``path``, ``csv_text``, ``first_record`` index and the file's ``header_record``.

    The header is record 0, and is null for a file without records. Zero-byte files produce a block only if
    ``with_empty`` is set. Small files are not shuffled; large ones are read twice and shuffled once.
    """
    files = byte_ranges.list_files(spark, paths)
    blocks = build_whole_file_blocks(byte_ranges.read_small_files(files))
    if not files.where(byte_ranges.is_large(spark)).isEmpty():
        blocks = blocks.unionByName(split_large_files(spark, paths))
    if with_empty:
        blocks = blocks.unionByName(
            build_empty_file_blocks(
                get_input_files(files), files.selectExpr("_metadata.file_path AS path")
            )
        )
    return blocks


def build_empty_file_blocks(
    listed_files: DataFrame, loaded_files: DataFrame
) -> DataFrame:
    """Build a block for each ``path`` that was listed but not loaded, since readers return no rows for empty files."""
    join_key = regexp_replace("path", "^[^/]*(//[^/]*)?", "").alias("key")
    empty_files = listed_files.select("path", join_key).join(
        loaded_files.select(join_key), "key", "anti"
    )
    return build_whole_file_blocks(empty_files.select("path", lit("").alias("text")))


def build_whole_file_blocks(file_contents: DataFrame) -> DataFrame:
    """Build one block per file from its ``path`` and ``text``."""
    blocks = file_contents.select(
        "path", prevent_inlining(col("text")).alias("csv_text")
    )
    return blocks.withColumns(
        {
            "first_record": lit(0).cast("long"),
            "header_record": extract_csv_header("csv_text"),
        }
    )


def split_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Split the large files under ``paths`` into blocks, checkpointed in the shared folder."""
    lines = byte_ranges.read_large_file_pieces(spark, paths, "\n")
    assembled = byte_ranges.assemble_blocks(
        lines, _prefix_scan_ranges(_summarize_ranges(lines)), "\n"
    )
    blocks = assembled.selectExpr("path", "text AS csv_text", "block.first_record")
    headers = (
        blocks.where("first_record = 0")
        .groupBy("path")
        .agg(F.max(extract_csv_header("csv_text")).alias("header_record"))
    )
    return lookup_join(blocks, headers, "path", spread_by=["first_record"])


def _summarize_ranges(lines: DataFrame) -> DataFrame:
    """Summarize each range for both initial states: ``outside`` quotes, and ``inside`` (skipping ``leading`` lines)."""
    opens_quote = has_unclosed_quote("piece")
    stays_open = has_unclosed_quote(concat(lit('"'), "piece"))
    transition = (
        when(col("piece").isin("", "\r"), "e")
        .when(~col("piece").contains('"'), "-")
        .when(opens_quote, when(stays_open, "o").otherwise("f"))
        .otherwise(when(stays_open, "-").otherwise("c"))
    )

    def count_records(transitions: Column) -> Column:
        """Count the complete records (``whole``) and the non-empty lines of a trailing partial one (``unfinished``)."""
        complete = regexp_extract(transitions, f"^(?:e|{_RECORD_PATTERN})*+", 0)
        remainder = replace(substr(transitions, length(complete) + 1), lit("e"))
        return struct(
            regexp_count(complete, lit(_RECORD_PATTERN)).alias("whole"),
            length(remainder).alias("unfinished"),
        )

    # Pack each line into one integer for the shuffle: its position, then its transition letter in the low seven bits.
    sorted_transitions = transform(
        sort_array(collect_list("mark")), lambda packed: char(packed % 128)
    )
    return (
        lines.withColumn("mark", col("place") * 128 + F.ascii(transition))
        .groupBy(*RANGE_KEY)
        .agg(
            F.min("place").alias("first_place"),
            array_join(sorted_transitions, "").alias("letters"),
        )
        .withColumn(
            "leading",
            length(
                regexp_extract("letters", f"^{_QUOTE_CONTINUATION_PATTERN}[cf]?", 0)
            ),
        )
        .withColumns(
            {
                "can_close": col("letters").rlike("[cf]"),
                "outside": count_records(col("letters")),
                "inside": count_records(substr("letters", col("leading") + 1)),
            }
        )
        .drop("letters")
    )


def _prefix_scan_ranges(summaries: DataFrame) -> DataFrame:
    """Resolve each range's initial quote state with a prefix scan, then derive its block and the lines to reassign.

    A range sets, flips or preserves the state, so the initial state is the last one set with all later flips applied.
    If a record is still open at the end of the file, its lines are not reassigned and each counts as its own record.
    """
    ends_open_if_outside = expr("outside.unfinished > 0")
    ends_open_if_inside = expr("NOT can_close OR inside.unfinished > 0")
    base_state = when(
        ends_open_if_outside == ends_open_if_inside,
        ends_open_if_outside.cast("int") - col("flips"),
    )
    last_base_state = coalesce(
        over_preceding_ranges(last(base_state, ignorenulls=True)), lit(0)
    )
    record_count = expr(
        "own.whole + if(closed_later, least(own.unfinished, 1), own.unfinished)"
    )
    first_record = coalesce(over_preceding_ranges(F.sum(record_count)), lit(0)).alias(
        "first_record"
    )
    return (
        summaries.withColumn(
            "flips",
            over_preceding_ranges(
                count_if(ends_open_if_outside & ~ends_open_if_inside)
            ),
        )
        .withColumn("entered_open", (last_base_state + col("flips")) % 2 != 0)
        .withColumn(
            "closed_later",
            over_following_ranges(count_if(expr("entered_open AND can_close"))) > 0,
        )
        .withColumn("continues", expr("entered_open AND (can_close OR closed_later)"))
        .withColumn("own", expr("if(continues, inside, outside)"))
        .withColumn("block", struct("range", first_record))
        .select(
            *RANGE_KEY,
            "block",
            over_preceding_ranges(
                F.max(expr("if(own.unfinished > 0, block, NULL)"))
            ).alias("earlier_block"),
            expr("if(continues, first_place + `leading` - 1, NULL) AS handed_to"),
        )
    )
