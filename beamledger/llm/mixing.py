"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size token blocks.

A source with ``n`` allocated blocks has the quotient ``weight / (2n + 1)`` for its next block, until it reaches the
epoch limit. Blocks are allocated by descending quotient until the token budget is used up, and fill shards in that
order. Each shard therefore gets a whole number of blocks from each source, and every prefix of the shards is itself
proportional. Only after allocation does the seed determine which tokens the blocks contain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from beamledger.llm.frames import deduplicate_by_id, quoted, stage_dataframe
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured
from beamledger.operators.ranking import with_row_number, with_running_totals

BLOCK_TOKENS = 2_048

# On a small corpus, auto-sized blocks shrink until the lowest-weight source gets this many, keeping rounding below 1%.
_MIN_BLOCKS = 200

# Stop shrinking once blocks outnumber documents by this much, or a single tiny weight would force one block per token.
_SPARE_BLOCKS = 1_000_000

_MIN_ROWS_PER_PARTITION = 5_000

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """A data mixture in blocks of ``block_tokens`` tokens. Only the block that exhausts a source may be shorter.

    - ``documents``: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (sampled
      tokens, including repeats) and ``copies`` (``taken`` in whole documents, rounded to best match the source total).
    - ``quotas``: ``shard``, ``source``, ``blocks`` and ``tokens``.
    - ``placements``: ``shard`` and ``slot`` (the block's position in the mixture), plus the ``doc_id``, ``epoch``,
      ``first_token`` and ``tokens`` of each document span in the block.
    - ``seed`` and ``size``: the arguments passed to ``mix_sources``.
    """

    block_tokens: int
    documents: DataFrame
    quotas: DataFrame
    placements: DataFrame
    seed: int
    size: Column | None


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD)), lit(0))


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code-point order, nulls last."""
    sources = with_row_number(
        stage_dataframe(documents.select("source").distinct()),
        [],
        [asc_nulls_last("source")],
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    block_tokens: int | None = BLOCK_TOKENS,
    shard_blocks: int = 4_096,
    seed: int = 0,
    size: Column | None = None,
) -> Mixture:
    """Sample ``budget_ratio`` times the corpus token count according to ``weights`` (``source`` and ``weight``).

    ``documents`` requires ``doc_id`` and ``source``; ``size`` defaults to the word count of ``text``. Each source is
    read at most ``max_epochs`` times, and any shortfall is redistributed to the others by weight. Every source ends up
    within about one block of its target. Its documents are arranged in a ring in seeded order, and blocks are read
    consecutively from a seeded starting block, so at most two documents per source are partially sampled. With
    ``block_tokens=None``, the block size is reduced from the default as needed for a small corpus to meet its targets.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a source with several
    weights uses the largest. Null and empty texts have size 0 and are never sampled; long texts span multiple blocks.
    Rows with a null id are ignored, and duplicate ids keep the first row by source and size. The seed breaks ties
    between equal quotients. Other columns are ignored, empty input returns an empty mixture, and the result is
    independent of row order and partitioning.
    """
    if (
        budget_ratio < 0
        or min(max_epochs, shard_blocks, 1 if block_tokens is None else block_tokens)
        < 1
    ):
        raise ValueError(
            "The share must not be negative, and epochs, block and shard sizes must be positive."
        )
    staged_sizes = stage_dataframe(_with_sizes(documents, size))
    doc_sizes = staged_sizes.view(lambda df: deduplicate_by_id(df, "doc_id"))
    sources, budget, min_weight_target = _compute_source_targets(
        doc_sizes.frame, weights, budget_ratio, max_epochs
    )
    if block_tokens is None:
        auto_block_tokens = max(
            min_weight_target / _MIN_BLOCKS,
            budget / (staged_sizes.rows + _SPARE_BLOCKS),
            1,
        )
        block_tokens = min(BLOCK_TOKENS, int(auto_block_tokens))
    blocks = _allocate_blocks(sources, budget, block_tokens, seed).withColumn(
        "shard", expr(f"slot DIV {shard_blocks}")
    )
    quotas = blocks.groupBy("shard", col("origin.source").alias("source")).agg(
        count("*").alias("blocks"), F.sum("tokens").alias("tokens")
    )
    placements = (
        _split_into_spans(doc_sizes, max_epochs, block_tokens, seed)
        .join(blocks.drop("tokens"), ["origin", "block"])
        .select("shard", "slot", "doc_id", "epoch", "first_token", "tokens")
    )
    sampled_tokens = placements.groupBy("doc_id").agg(F.sum("tokens").alias("taken"))
    doc_stats = (
        lookup_join(doc_sizes.frame, sources, "origin")
        .join(sampled_tokens, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "origin.source AS source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )
    )
    return Mixture(
        block_tokens,
        doc_stats.withColumn("copies", _round_copies()),
        quotas,
        placements,
        seed,
        size,
    )


def get_mixed_documents(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the full rows of ``documents``, each repeated ``copies`` times. Repeats keep their ``doc_id``.

    ``documents`` must be the table the mixture was built from. Duplicate ids resolve to the row the mixture counted.

    This avoids shuffling texts by id. A source's final, partial epoch splits its ring into at most two ranges, each
    with a uniform copy count, so a row's copy count follows from its ring position and the range bounds.
    """
    position = _ring_position(mixture.seed)
    # A wraparound range's bounds enclose the other range. Sort by descending start so the first match is the right one.
    copy_ranges = (
        mixture.documents.where("size > 0")
        .groupBy(struct("source").alias("origin"), "copies")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .groupBy("origin")
        .agg(
            sort_array(
                collect_list(struct("first", "last", "copies")), asc=False
            ).alias("arcs")
        )
    )
    counted_rows, passthrough_cols = _select_counted_rows(documents, mixture)
    matching_range = get(
        F.filter(
            "arcs", lambda bounds: position.between(bounds["first"], bounds["last"])
        ),
        0,
    )
    return (
        lookup_join(
            counted_rows,
            stage_dataframe(copy_ranges),
            "origin",
            "inner",
            spread_by=["doc_id"],
        )
        .withColumn("repeat", explode(array_repeat(lit(0), matching_range["copies"])))
        .select(*passthrough_cols)
        .toDF(*documents.columns)
    )


def get_ordered_documents(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows of ``get_mixed_documents`` sorted by ``shard`` and ``slot``, adding or replacing both columns.

    Each copy is positioned at its first sampled token, so any contiguous range of the result is proportional and
    copies of a document are one epoch apart. Texts are shuffled once, or twice if the ids cannot be broadcast.
    """
    counted_rows, passthrough_cols = _select_counted_rows(
        documents.drop("shard", "slot"), mixture
    )
    first_block = F.min(struct("slot", "shard")).alias("block")
    doc_epochs = mixture.placements.groupBy("doc_id", "epoch").agg(first_block)
    copy_slots = (
        doc_epochs.join(mixture.documents, "doc_id")
        .where("epoch < copies")
        .select("doc_id", "block.*")
    )
    rows_with_slots = lookup_join(
        counted_rows,
        stage_dataframe(copy_slots),
        "doc_id",
        "inner",
        count_in=documents,
        spread_by=["doc_id"],
    )
    output_cols = (
        col(alias).alias(name)
        for alias, name in zip(
            passthrough_cols, documents.drop("shard", "slot").columns
        )
    )
    return rows_with_slots.select(*output_cols, "shard", "slot").orderBy(
        "slot", "doc_id"
    )


def _select_counted_rows(
    documents: DataFrame, mixture: Mixture
) -> tuple[DataFrame, list[str]]:
    """Return the deduplicated, non-empty rows the mixture counted, and the aliases of their original columns."""
    passthrough_cols = {
        f"_{i}": col(quoted(name)) for i, name in enumerate(documents.columns)
    }
    has_tokens = col("text").rlike(_WORD) if mixture.size is None else mixture.size >= 1
    deduplicated = deduplicate_by_id(
        _with_sizes(documents, mixture.size, has_tokens=has_tokens, **passthrough_cols),
        "doc_id",
    )
    return deduplicated.where("has_tokens"), list(passthrough_cols)


def _round_copies() -> Column:
    """Return copy counts, rounding each source's partial documents (at most two) to minimize its total token error."""
    remainder = coalesce(try_mod("taken", "size"), lit(0))
    partial_window = Window.partitionBy("source", when(remainder == 0, col("doc_id")))
    total_remainder = F.sum(remainder).over(partial_window)
    total_size = F.sum("size").over(partial_window)
    doc_size = col("size")
    is_first = col("doc_id") == F.min("doc_id").over(partial_window)

    def compute_error(tokens: Column, tie_break: Column) -> Column:
        return struct(
            F.abs(tokens - total_remainder).alias("miss"),
            tie_break.cast("int").alias("tie_break"),
        )

    round_up_error = least(
        compute_error(doc_size, ~is_first), compute_error(total_size, lit(2))
    )
    should_round_up = round_up_error < least(
        compute_error(total_size - doc_size, is_first), compute_error(lit(0), lit(3))
    )
    full_copies = coalesce(try_divide(col("taken") - remainder, "size"), lit(0))
    return full_copies.cast("int") + ((remainder > 0) & should_round_up).cast("int")


def _with_sizes(
    documents: DataFrame, size: Column | None, **extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``origin`` (the source as a null-safe join key), ``size`` and any ``extra_cols``."""
    token_count = greatest(word_count() if size is None else size, lit(0)).cast("long")
    columns = {"origin": struct("source"), "size": token_count, **extra_cols}
    return documents.select(
        "doc_id", *(column.alias(name) for name, column in columns.items())
    )


def _ring_position(seed: int) -> Column:
    return struct(xxhash64("doc_id", lit(seed)).alias("lot"), "doc_id")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> tuple[Measured, float, float]:
    """Return per-source ``supply`` and ``target``, the token budget, and the uncapped target for the lowest weight."""
    positive_weights = weights.where("weight > 0 AND weight < double('inf')").groupBy(
        struct("source").alias("origin")
    )
    sources = stage_dataframe(
        doc_sizes.groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            (F.sum("size") * max_epochs).alias("supply"),
        )
        .join(
            positive_weights.agg(F.max("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
    )
    budget = budget_ratio * (sources.frame.agg(F.sum("source_size")).first()[0] or 0)
    # Water-filling: sources are exhausted in order of supply / weight. Assuming all earlier sources are exhausted never
    # overestimates the tokens per unit weight for the rest, and is exact at the first source that is not exhausted.
    sort_keys = [expr("supply / weight"), col("origin")]
    weighted_sources = sources.view(lambda df: df.where("weight IS NOT NULL"))
    cumulative_supply = with_running_totals(
        weighted_sources, [], sort_keys, "supply"
    ).selectExpr("origin", "supply", "weight", "running - supply AS supply_before")
    remaining_weights = with_running_totals(
        weighted_sources.bound(cumulative_supply),
        [],
        [column.desc() for column in sort_keys],
        "weight",
    )
    estimate = (budget - col("supply_before")) / col("running")
    tokens_per_weight, min_weight = (
        value or 0.0
        for value in remaining_weights.agg(F.max(estimate), F.min("weight")).first()
    )
    target = least(
        col("supply").cast("double"), coalesce("weight", lit(0.0)) * tokens_per_weight
    )
    return (
        sources.view(lambda df: df.withColumn("target", target)),
        budget,
        tokens_per_weight * min_weight,
    )


def _allocate_blocks(
    sources: Measured, budget: float, block_tokens: int, seed: int
) -> DataFrame:
    """Allocate blocks by descending quotient, returning ``origin``, zero-based ``block``, ``tokens`` and ``slot``."""
    chunk_size = _MIN_ROWS_PER_PARTITION
    candidate_blocks = stage_dataframe(
        sources.frame.where("weight IS NOT NULL AND supply > 0")
        .withColumn("last", expr(f"(supply - 1) DIV {block_tokens}"))
        .withColumn("first", expr(f"explode(sequence(0L, last, {chunk_size}L))"))
        .repartition(
            sources.frame.sparkSession.sparkContext.defaultParallelism,
            "origin",
            "first",
        )
        .withColumn(
            "block",
            expr(f"explode(sequence(first, least(last, first + {chunk_size - 1})))"),
        )
        .selectExpr(
            "origin",
            "block",
            f"least({block_tokens}, supply - block * {block_tokens}) AS tokens",
            "weight / (2 * block + 1) AS quotient",
        )
    )
    sort_keys = [desc("quotient"), xxhash64("origin", "block", lit(seed)), "origin"]
    cumulative_tokens = with_running_totals(
        candidate_blocks,
        [],
        sort_keys,
        "tokens",
        _choose_num_partitions(candidate_blocks),
    )
    selected_blocks = cumulative_tokens.where(
        col("running") - col("tokens") / 2 <= budget
    ).select(*candidate_blocks.frame.columns)
    ranked_blocks = with_running_totals(
        stage_dataframe(selected_blocks),
        [],
        sort_keys,
        lit(1),
        _choose_num_partitions(candidate_blocks),
    )
    return ranked_blocks.selectExpr("origin", "block", "tokens", "running - 1 AS slot")


def _split_into_spans(
    doc_sizes: Measured, max_epochs: int, block_tokens: int, seed: int
) -> DataFrame:
    """Split each document into one span per ``block`` of its ``origin`` that it overlaps, across all epochs."""
    sort_keys = [_ring_position(seed)["lot"], "doc_id"]
    cumulative_sizes = with_running_totals(
        doc_sizes.view(lambda df: df.where("size > 0")),
        ["origin"],
        sort_keys,
        "size",
        _choose_num_partitions(doc_sizes),
    )
    start_offset = (
        pmod(xxhash64("origin", lit(seed)), ceil(col("total") / block_tokens))
        * block_tokens
    )
    # ``start`` is the document's offset in its source's token stream. Tokens before the starting block wrap around
    # to the end of the epoch.
    return (
        cumulative_sizes.withColumn(
            "epoch", expr(f"explode(sequence(0, {max_epochs - 1}))")
        )
        .withColumn("lap", expr("explode(array(epoch, epoch + 1))"))
        .withColumn("start", expr("running - size + lap * total") - start_offset)
        .selectExpr(
            "*",
            "greatest(start, epoch * total) AS low",
            "least(start + size, (epoch + 1) * total) AS high",
        )
        .where("low < high")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(low DIV {block_tokens}, (high - 1) DIV {block_tokens}))"
            ),
        )
        .withColumn("low", expr(f"greatest(low, block * {block_tokens})"))
        .selectExpr(
            "origin",
            "block",
            "doc_id",
            "epoch",
            "low - start AS first_token",
            f"least(high, (block + 1) * {block_tokens}) - low AS tokens",
        )
    )


def _choose_num_partitions(table: Measured) -> int:
    """Choose enough sort partitions to keep the cores busy, so that a large source is split at any scale."""
    return min(
        table.frame.sparkSession.sparkContext.defaultParallelism,
        1 + table.rows // _MIN_ROWS_PER_PARTITION,
    )
