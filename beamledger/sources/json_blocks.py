"""Read a file containing one large JSON object or array in parallel, as many smaller ones. See ``byte_ranges``.

Files are split into pieces on commas, so line breaks do not matter. A block can end at any top-level comma, meaning
one that is outside a string and at nesting depth 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    translate,
    when,
)

from beamledger.sources import byte_ranges
from beamledger.sources.byte_ranges import (
    RANGE_KEY,
    over_preceding_ranges,
    over_following_ranges,
)

_QUOTE_STATES = {"outside": 0, "inside": 1}


def read_json_blocks(
    spark: SparkSession, paths: Sequence[str], brackets: str
) -> DataFrame:
    """Return ``path`` and ``text`` of JSON blocks enclosed in ``brackets`` ('{}' or '[]'). Each member appears once."""
    files_df = byte_ranges.list_files(spark, paths)
    small_files_df = byte_ranges.read_small_files(files_df)
    if files_df.where(byte_ranges.is_large(spark)).isEmpty():
        return small_files_df
    pieces_df = byte_ranges.read_large_file_pieces(spark, paths, ",")
    opening, closing = brackets
    bracketed_expr = f"if(block.is_first, '', '{opening}') || text || if(block.is_last, '', '{closing}')"
    blocks_df = byte_ranges.assemble_blocks(
        pieces_df, _prefix_scan_ranges(_summarize_ranges(pieces_df)), ","
    )
    return small_files_df.union(blocks_df.selectExpr("path", bracketed_expr))


def _summarize_ranges(pieces_df: DataFrame) -> DataFrame:
    """Count each range's ``quotes`` and summarize it for both start states: ``outside`` and ``inside`` a string.

    Each summary has the net depth change (``nesting``) and the comma with the lowest depth (``shallowest``).
    """
    tokens = regexp_replace("piece", r'(?s)\\.|[^"\\\[\]{}]++', "")

    def get_depth_delta(text: Column) -> Column:
        brackets = regexp_replace(text, '"[^"]*+"?', "")
        return length(brackets) - 2 * length(translate(brackets, "[{", ""))

    running_window = (
        Window.partitionBy(*RANGE_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    deltas = array(get_depth_delta(tokens), get_depth_delta(concat(lit('"'), tokens)))
    df = pieces_df.select(
        *RANGE_KEY,
        "place",
        regexp_count(tokens, lit('"')).alias("quotes"),
        deltas.alias("nestings"),
    )
    df = df.withColumn("quotes_so_far", F.sum("quotes").over(running_window))
    state_aggs = []
    for name, state in _QUOTE_STATES.items():
        delta_expr = f"nestings[int((quotes_so_far - quotes + {state}) % 2)]"
        df = df.withColumn(
            f"depth_{name}", F.sum(expr(delta_expr)).over(running_window)
        )
        comma_expr = f"if((quotes_so_far + {state}) % 2 = 0, struct(depth_{name} AS depth, place), NULL)"
        state_aggs.append(
            expr(
                f"struct(sum({delta_expr}) AS nesting, min({comma_expr}) AS shallowest) AS {name}"
            )
        )
    return df.groupBy(*RANGE_KEY).agg(
        F.sum("quotes").alias("quotes"), F.max("place").alias("last_place"), *state_aggs
    )


def _prefix_scan_ranges(summaries_df: DataFrame) -> DataFrame:
    """Find block boundaries with a prefix scan over the range summaries.

    A range's pieces up to its first top-level comma belong to the preceding block. If it has no such comma, all do.
    """
    is_first = col("depth_before").isNull()
    has_split_point = expr(
        "depth_before + own.shallowest.depth = 1 AND own.shallowest.place < last_place"
    )
    is_last = over_following_ranges(count_if(col("opens_block"))) == 0
    return (
        summaries_df.withColumn("quotes_before", over_preceding_ranges(F.sum("quotes")))
        .withColumn("own", expr("if(quotes_before % 2 = 1, inside, outside)"))
        .withColumn("depth_before", over_preceding_ranges(F.sum("own.nesting")))
        .withColumn("opens_block", is_first | has_split_point)
        .withColumn(
            "block",
            struct("range", is_first.alias("is_first"), is_last.alias("is_last")),
        )
        .select(
            *RANGE_KEY,
            "block",
            over_preceding_ranges(F.max(when(col("opens_block"), col("block")))).alias(
                "earlier_block"
            ),
            when(
                ~is_first, expr("if(opens_block, own.shallowest.place, last_place)")
            ).alias("handed_to"),
        )
    )
