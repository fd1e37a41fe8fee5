"""Sequence packing: combine tokenized documents into full training sequences with balanced compute cost.

Attention is restricted to each document piece, so a piece of ``n`` tokens costs ``linear * n + quadratic * n**2``, and
sequences of equal length can differ widely in cost. Pieces are assigned greedily, longest first, to the lowest-cost
sequence with enough free space.

Full-length pieces are handled first and each fill a sequence, so they are never shuffled. Document remainders are
hash-partitioned into bounded groups, each a representative sample of the corpus, which are packed independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from beamledger.llm.batches import Ragged, concat_ranges, utf8_bytes
from beamledger.llm.frames import let, stage_dataframe
from beamledger.llm.token_bytes import TOKEN_DTYPE, pack_token_ids
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import write_through

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class CostModel:
    """The compute cost of one transformer layer on a piece. Defaults count multiplications at hidden size 768."""

    linear: float = 12.0 * 768**2
    quadratic: float = 2.0 * 768

    def __call__(self, tokens: int | Column) -> float | Column:
        return self.linear * tokens + self.quadratic * tokens * tokens


@dataclass(frozen=True)
class Packing:
    """Packed sequences of at most ``capacity`` tokens. ``whole`` holds full-length pieces and ``shared`` the rest.

    Both tables have one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``,
    ``sequence_id``, ``offset`` within that sequence, and token ``ids``. Sequence ids are unique but not consecutive.
    """

    whole: DataFrame
    shared: DataFrame
    capacity: int
    cost: CostModel

    @property
    def pieces(self) -> DataFrame:
        """The union of the ``whole`` and ``shared`` pieces."""
        return self.whole.unionByName(self.shared)

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with ``tokens``, ``cost``, ``ids``, and its pieces' ``doc_ids`` and ``lengths``.

        Token ids are padded to capacity unless their count is a power of two, which can be batched without padding.
        """
        piece = struct("offset", "doc_id", "length", "ids")
        shared_sequences = self.shared.groupBy("sequence_id").agg(
            sort_array(collect_list(piece)).alias("pieces")
        )
        padded_ids = rpad(
            "ids",
            self.capacity * TOKEN_DTYPE.itemsize,
            lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
        )
        return (
            shared_sequences.union(self.whole.select("sequence_id", array(piece)))
            .select(
                "sequence_id",
                aggregate(
                    "pieces.length", lit(0).cast("long"), lambda acc, n: acc + n
                ).alias("tokens"),
                aggregate(
                    "pieces.length", lit(0.0), lambda acc, n: acc + self.cost(n)
                ).alias("cost"),
                col("pieces.doc_id").alias("doc_ids"),
                col("pieces.length").alias("lengths"),
                aggregate(
                    "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
                ).alias("ids"),
            )
            .withColumn(
                "ids", when(bit_count("tokens") == 1, col("ids")).otherwise(padded_ids)
            )
        )


def pack_documents(
    tokenized: DataFrame,
    capacity: int = 1_024,
    cost: CostModel = CostModel(),
    min_split_tokens: int = 8,
    group_tokens: int = 1 << 21,
    seed: int = 0,
) -> Packing:
    """Pack ``doc_id`` and ``ids``, as returned by ``tokenize_documents``, so every token is in exactly one piece.

    A piece that fits in no sequence is split to fill the largest gap if that gap holds at least ``min_split_tokens``.
    Set it to ``capacity`` to keep short documents intact at the cost of more padding. Each group holds at most about
    ``group_tokens`` tokens.

    Documents may be of any length; null or empty ``ids`` produce no pieces. Duplicate rows and rows with a null
    ``doc_id`` are packed normally, since a mixture may repeat documents intentionally. Ties on piece length are broken
    by ``doc_id``, and ties on sequence cost go to the first sequence. Other columns are ignored, and empty input
    produces no sequences. If document ids are unique, which pieces share a sequence is independent of partitioning.
    """
    if min(capacity, min_split_tokens) < 1 or min(cost.linear, cost.quadratic) < 0:
        raise ValueError(
            "The capacity and the least cut must be positive, and no cost negative."
        )
    # Materialize the generated piece ids so they survive executor loss. Each sequence uses the id of its first piece.
    pieces = write_through(
        _split_documents(tokenized, capacity).withColumn(
            "sequence_id", monotonically_increasing_id()
        )
    )
    full_pieces = pieces.where(col("length") == capacity).withColumn(
        "offset", lit(0).cast("long")
    )
    remainders = _assign_groups(
        pieces.where(col("length") < capacity), max(group_tokens // capacity, 1), seed
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("sequence_id", "ascending")])
        placements = pack_balanced(
            group["length"].to_pylist(), capacity, cost, min_split_tokens
        )
        rows, item_offsets, lengths, first_rows, sequence_offsets = np.array(
            list(placements), np.int64
        ).T
        id_bytes = utf8_bytes(group["ids"].combine_chunks())
        ids = id_bytes.values.view(TOKEN_DTYPE)[
            concat_ranges(
                id_bytes.offsets[rows] // TOKEN_DTYPE.itemsize + item_offsets, lengths
            )
        ]
        return pa.table(
            {
                "doc_id": group["doc_id"].take(rows),
                "start": group["start"].to_numpy()[rows] + item_offsets,
                "length": lengths,
                "doc_tokens": group["doc_tokens"].take(rows),
                "sequence_id": group["sequence_id"].take(first_rows),
                "offset": sequence_offsets,
                "ids": pack_token_ids(Ragged.from_sizes(ids, lengths)),
            }
        )

    shared_pieces = remainders.groupBy("group", "part").applyInArrow(
        pack_group, _PIECES_SCHEMA
    )
    return Packing(
        full_pieces.select(*shared_pieces.columns), shared_pieces, capacity, cost
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost: CostModel, min_split_tokens: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack items into the fewest sequences that hold their tokens, adding more only if gaps are too small for a split.

    For each piece, yield its item index, offset within the item, length, the index of its sequence's first item, and
    offset within the sequence. Lengths never increase, so a sequence stays in the ``deferred`` heap until the current
    length fits and then moves to the ``available`` heap.
    """
    pending_items = [(-length, item_idx, 0) for item_idx, length in enumerate(lengths)]
    heapify(pending_items)
    num_sequences = -(-sum(lengths) // capacity)
    available = [(0.0, seq_idx, capacity) for seq_idx in range(num_sequences)]
    deferred: list[tuple[int, float, int]] = []
    first_items: dict[int, int] = {}
    while pending_items:
        neg_length, item_idx, item_offset = heappop(pending_items)
        length = -neg_length
        while deferred and -deferred[0][0] >= length:
            neg_free_space, seq_cost, seq_idx = heappop(deferred)
            heappush(available, (seq_cost, seq_idx, -neg_free_space))
        if available:
            seq_cost, seq_idx, free_space = heappop(available)
        elif deferred and -deferred[0][0] >= min_split_tokens:
            neg_free_space, seq_cost, seq_idx = heappop(deferred)
            free_space = -neg_free_space
            heappush(
                pending_items, (free_space - length, item_idx, item_offset + free_space)
            )
            length = free_space
        else:
            seq_cost, seq_idx, free_space, num_sequences = (
                0.0,
                num_sequences,
                capacity,
                num_sequences + 1,
            )
        yield item_idx, item_offset, length, first_items.setdefault(
            seq_idx, item_idx
        ), capacity - free_space
        if free_space > length:
            heappush(deferred, (length - free_space, seq_cost + cost(length), seq_idx))


def _split_documents(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each document into pieces of ``capacity`` tokens, plus any remainder."""
    piece_bytes = capacity * TOKEN_DTYPE.itemsize

    def split_ids(ids: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(ids), lit(piece_bytes)),
            lambda pos: substring(ids, pos, piece_bytes),
        )

    token_count = expr(f"length(ids) DIV {TOKEN_DTYPE.itemsize}")
    return (
        tokenized.where("length(ids) > 0")
        .select(
            col("doc_id").cast("long"),
            token_count.alias("doc_tokens"),
            posexplode(let(col("ids"), split_ids)),
        )
        .selectExpr("doc_id", f"pos * {capacity}L AS start", "doc_tokens", "col AS ids")
        .withColumn("length", token_count)
    )


def _assign_groups(remainders: DataFrame, group_size: int, seed: int) -> DataFrame:
    """Add ``group``, a hash bucket of ``doc_id``, and ``part``, a salt that splits groups skewed by a repeated id."""
    num_groups = max(-(-remainders.count() // group_size), 1)
    bucketed = remainders.withColumn(
        "group", pmod(xxhash64("doc_id", lit(seed)), lit(num_groups))
    )
    skewed_groups = (
        bucketed.groupBy("group")
        .agg(expr(f"count(*) DIV {group_size} AS parts"))
        .where("parts > 1")
    )
    with_part_counts = lookup_join(
        bucketed, stage_dataframe(skewed_groups), "group", spread_by=["sequence_id"]
    )
    return with_part_counts.withColumn(
        "part", pmod(xxhash64("sequence_id"), coalesce("parts", lit(1)))
    ).drop("parts")
