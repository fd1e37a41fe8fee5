"""Greedily pack sorted text entries into pages, for lists of any length.

Each page break depends on all earlier pages. To parallelize this, entries get cumulative offsets and are split into
slices by offset. Only an entry near the start of a slice can begin its first page, so each slice precomputes the
outcome for every candidate. A sequential scan of the slices picks the actual starts, then each slice numbers its pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, lit, struct, to_json

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import measure
from beamledger.operators.ranking import with_running_totals
from beamledger.session import get_max_task_rows

_MIN_PAGES_PER_SLICE = 8


def paginate(
    entries: DataFrame, text_col: str, page_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``page_no``, starting at 1 in each group. Texts must be non-null and distinct within their group.

    Entries are sorted by code point and separated by newlines. A page has at most ``page_size`` code points, unless
    it holds a single longer entry.
    """
    if page_size < 1:
        raise ValueError("The page size must be positive.")
    table = measure(entries)
    entry_width = length(text_col) + 1
    slice_width = max(
        get_max_task_rows(entries.sparkSession), _MIN_PAGES_PER_SLICE * (page_size + 1)
    )
    offsets_df = with_running_totals(table, by, [text_col], entry_width).select(
        *entries.columns,
        to_json(struct(lit(0), *by)).alias("_list"),
        (col("running") - entry_width).alias("_begin"),
        col("running").alias("_end"),
    )
    offsets_df = offsets_df.withColumn("_slice", expr(f"_begin DIV {slice_width}"))
    if table.size <= slice_width:
        entries_with_state = offsets_df.withColumns(
            {"_reach": lit(0), "_pages": lit(0)}
        )
    else:
        entries_with_state = lookup_join(
            offsets_df,
            _compute_slice_start_states(offsets_df, page_size),
            ["_list", "_slice"],
            spread_by=["_begin"],
        )

    def assign_page_numbers(rows: pa.Table) -> pa.Table:
        rows, end_offsets, next_page_starts = _in_order(rows, page_size)
        is_page_start = np.zeros(len(rows), np.int64)
        index = np.searchsorted(end_offsets, rows["_reach"][0].as_py(), "right")
        while index < len(rows):
            is_page_start[index], index = 1, next_page_starts[index]
        return rows.select(columns).append_column(
            "page_no", pa.array(rows["_pages"][0].as_py() + np.cumsum(is_page_start))
        )

    columns = entries.columns
    schema = f"{entries.schema.toNullable().toDDL()}, page_no long"
    return entries_with_state.groupBy("_list", "_slice").applyInArrow(
        assign_page_numbers, schema
    )


def _in_order(
    rows: pa.Table, page_size: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the sorted slice, its end offsets, and the next page's start index for a page starting at each entry."""
    rows = rows.sort_by("_begin")
    end_offsets = rows["_end"].to_numpy()
    return (
        rows,
        end_offsets,
        np.maximum(
            np.searchsorted(end_offsets, _page_end_offsets(rows, page_size), "right"),
            np.arange(len(rows)) + 1,
        ),
    )


def _page_end_offsets(rows: pa.Table, page_size: int) -> np.ndarray:
    """Return the maximum end offset of a page starting at each entry. A page's last entry needs no newline."""
    return rows["_begin"].to_numpy() + page_size + 1


def _compute_slice_start_states(offsets_df: DataFrame, page_size: int) -> DataFrame:
    """Return, per slice, the number of earlier pages (``_pages``) and the last one's maximum end offset (``_reach``)."""

    def compute_transitions(rows: pa.Table) -> pa.Table:
        rows, end_offsets, next_page_starts = _in_order(rows, page_size)
        last_page_starts = np.arange(min(next_page_starts[0] + 1, len(rows)))
        page_counts = np.ones_like(last_page_starts)
        while (has_next := next_page_starts[last_page_starts] < len(rows)).any():
            last_page_starts[has_next], page_counts = (
                next_page_starts[last_page_starts[has_next]],
                page_counts + has_next,
            )
        transitions = {
            "ends": [end_offsets[: len(last_page_starts)]],
            "pages": [page_counts],
            "reaches": [_page_end_offsets(rows, page_size)[last_page_starts]],
        }
        return pa.table(
            {"_list": rows["_list"][:1], "_slice": rows["_slice"][:1], **transitions}
        )

    def scan_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_end = page_count = 0
        for batch in batches:
            start_states = []
            for transition in batch.to_pylist():
                if transition["_slice"] == 0:
                    page_end = page_count = 0
                start_states.append((page_end, page_count))
                if (
                    start_index := np.searchsorted(
                        transition["ends"], page_end, "right"
                    )
                ) < len(transition["ends"]):
                    page_end = transition["reaches"][start_index]
                    page_count = page_count + transition["pages"][start_index]
            state_columns = np.array(start_states, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [*batch.columns[:2], *map(pa.array, state_columns)],
                ["_list", "_slice", "_reach", "_pages"],
            )

    key_schema = "_list string, _slice long"
    return (
        offsets_df.select("_list", "_slice", "_begin", "_end")
        .groupBy("_list", "_slice")
        .applyInArrow(
            compute_transitions,
            f"{key_schema}, ends array<long>, pages array<long>, reaches array<long>",
        )
        .repartition("_list")
        .sortWithinPartitions("_list", "_slice")
        .mapInArrow(scan_slices, f"{key_schema}, _reach long, _pages long")
    )
