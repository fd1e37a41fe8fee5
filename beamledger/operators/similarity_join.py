"""String similarity joins that avoid comparing all pairs.

Two keys can reach a score threshold only if their indel distance (single-character insertions and deletions) is
within a known edit budget. Signatures are generated so that keys within the budget are guaranteed to share
one, and an equi-join on signatures therefore finds all matching pairs:

* Small budgets. The alphabet is partitioned into ``budget + 3`` classes. An edit affects one class, so for some
  choice of three classes both keys are equal once all other characters are removed. Each signature
  samples the whole key, which separates the many names that share a word such as "hospital".
* Large budgets. One key is split into ``budget + 1`` chunks, and the other must contain one of them unchanged at
  a nearby position. A signature combines a chunk with a length band and a position band, so keys that merely
  share a syllable or a word somewhere do not become candidates.

Only fixed-width ids go through the signature join. Candidates are then filtered in order of increasing cost: length,
character counters, exact chunk shift, number of matching chunks, letter counts, bounded edit distance and score.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    when,
    xxhash64,
)

from beamledger.functions.similarity import (
    max_indel_distance,
    passes_similarity_prefilter,
    score,
)
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, materialize, measure
from beamledger.session import get_max_task_rows

_MIN_THRESHOLD = 70
# Letters in approximate order of frequency in names.
_LETTERS = "enatiorslhcdumpgfbvkywzxjq"
_KEPT_CLASSES = 3
_LONG_KEY_LENGTH = 64
_ID_AND_COUNT_BYTES = 272
_SIGNATURE_BYTES = 80
_MIN_KEY_BYTES_PER_CORE = 400_000
_MAX_TO_TYPICAL_SIGNATURE_RATIO = 20

# A 2-bit Gray code counter for each of 32 character classes, with one bit in each half of a 64-bit word.
_CHAR_COUNTERS_SQL = """aggregate(split(key, ''), 0L, (bits, c) ->
    bits ^ shiftleft(1L, ascii(c) % 32 + 32 * getbit(bits ^ shiftright(bits, 32), ascii(c) % 32)))"""

_SIGNATURE_SQL = "struct(xxhash64({}) AS signature, int({}) AS place)"

# The width of length and position bands is a power of two, between an eighth and a quarter of the key length.
_BAND_WIDTH_SQL = "shiftleft(1, greatest(length(bin({})) - 3, 0))"


class KeyIndex:
    """A signature index on a table's ``key`` column, built once and reusable across similarity joins."""

    def __init__(self, keys: DataFrame | Measured, threshold: int) -> None:
        self._threshold = threshold
        self._keys = _with_key_ids(keys, ())
        self._signatures = measure(_signatures(self._keys, threshold, ["chunks"]))

    def pairs_with(self, keys: DataFrame | Measured) -> DataFrame:
        """Return the same pairs as ``join_similar_keys``, with the indexed table as ``other_keys``."""
        probes = _with_key_ids(keys, ())
        return _verify_candidates(
            self._candidates(probes), probes, self._keys, self._threshold, ()
        )

    def count_candidates(self, keys: DataFrame | Measured) -> int:
        """Count the pairs that share a signature, a measure of the cost of searching for these keys."""
        return (
            self._candidates(_with_key_ids(keys, ()))
            .select("id", "other_id")
            .distinct()
            .count()
        )

    def _candidates(self, probes: Measured) -> DataFrame:
        return _candidates(
            _signatures(probes, self._threshold, ["grams"]).frame, self._signatures
        )


def join_similar_keys(
    keys: DataFrame | Measured, other_keys: DataFrame | Measured, threshold: int
) -> DataFrame:
    """Return all row pairs from two tables whose ``key`` values have a similarity score of at least ``threshold``.

    The result has the columns of ``keys``, those of ``other_keys`` with the prefix ``other_``, and ``score``.
    Keys should be unique within each table. Empty keys never match.
    """
    return KeyIndex(other_keys, threshold).pairs_with(keys)


def self_join_similar_keys(
    keys: DataFrame | Measured, threshold: int, blocking_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``join_similar_keys``, but match distinct keys of one table that agree on ``blocking_cols``.

    Each unordered pair is returned once, with either key on the left.
    """
    table = _with_key_ids(keys, blocking_cols)
    signatures = measure(
        _signatures(table, threshold, ["grams", "chunks"], blocking_cols)
    )
    candidates = _candidates(signatures.frame, signatures).where("id < other_id")
    return _verify_candidates(candidates, table, table, threshold, blocking_cols)


def _with_key_ids(keys: DataFrame | Measured, blocking_cols: Sequence[str]) -> Measured:
    table = measure(keys)
    letter_counts = f"transform(split('{_LETTERS}', ''), letter -> octet_length(key) - octet_length(replace(key, letter)))"
    keys_with_ids = table.frame.where("key != ''").withColumns(
        {
            "id": xxhash64(*blocking_cols, "key"),
            "counts": expr(
                f"if(length(key) > {_LONG_KEY_LENGTH}, {letter_counts}, NULL)"
            ),
        }
    )
    return replace(
        table.bound(keys_with_ids, wider_by=_ID_AND_COUNT_BYTES),
        computed=table.computed,
    )


def _signatures(
    keys: Measured,
    threshold: int,
    long_key_kinds: Sequence[str],
    blocking_cols: Sequence[str] = (),
) -> Measured:
    """Return one row per key and signature: 'grams' for the probe side, 'chunks' for the index, 'classes' for both."""
    if not _MIN_THRESHOLD <= threshold <= 100:
        raise ValueError(
            f"The threshold must lie between {_MIN_THRESHOLD} and 100, not {threshold}."
        )
    positional_sql = {
        "grams": _gram_signatures(threshold),
        "chunks": _chunk_signatures(threshold),
    }
    class_budget = _max_class_budget(threshold)
    signature_cols = {"classes": _class_signatures(class_budget)} | {
        kind: expr(f"if(budget > {class_budget}, {positional_sql[kind]}, NULL)")
        for kind in long_key_kinds
    }
    map_entries = ", ".join(f"'{kind}', {kind}" for kind in signature_cols)
    budget_factor = 2 * (100 - threshold)
    # Upper bound per key: all class signatures, plus two n-grams and a share of one chunk's bands per byte of its row.
    signatures_per_byte = 2 + (
        3 + 16 * budget_factor // threshold
    ) ** 2 // _chunk_width(threshold)
    signatures_per_key = sum(map(len, _class_removals(class_budget)))
    max_signatures = signatures_per_key * keys.rows + signatures_per_byte * (
        keys.size - keys.rows * _ID_AND_COUNT_BYTES
    )
    passthrough_cols = [*blocking_cols, "id", "length", "counters"]
    signatures = (
        keys.frame.select(*blocking_cols, "id", "key")
        .repartition(_signature_task_count(keys, max_signatures), "id")
        .selectExpr(
            "*",
            "length(key) AS length",
            f"int((length(key) * {threshold}L + {199 - threshold}) DIV {200 - threshold}) AS shortest_partner",
            f"int(length(key) * {budget_factor}L DIV {threshold}) AS budget",
            f"int(shortest_partner * {budget_factor}L DIV {threshold}) AS least_budget",
            "concat('^', key, '$') AS anchored",
            # Map other scripts, digits and spaces to a-z. This never increases the edit distance between two keys.
            "array_join(transform(split(key, ''), c -> chr(97 + pmod(ascii(c) - 97, 26))), '') AS letters",
            # Every edit flips exactly one bit of the counters.
            f"{_CHAR_COUNTERS_SQL} AS counters",
        )
        .withColumns(signature_cols)
        .selectExpr(
            *passthrough_cols, f"explode(map({map_entries})) AS (kind, signatures)"
        )
        .selectExpr(
            *passthrough_cols, "kind", "inline(signatures) AS (signature, place)"
        )
        .select(
            xxhash64("signature", *blocking_cols).alias("signature"),
            "kind",
            "id",
            "length",
            "counters",
            "place",
        )
    )
    return Measured(
        signatures,
        max_signatures,
        max_signatures * _SIGNATURE_BYTES,
        _SIGNATURE_BYTES,
        computed=False,
    )


def _signature_task_count(keys: Measured, max_signatures: int) -> int:
    """Return the task count for generating signatures, allowing for each key exploding into many rows."""
    spark = keys.frame.sparkSession
    tasks_for_parallelism = min(
        1 + keys.size // _MIN_KEY_BYTES_PER_CORE, spark.sparkContext.defaultParallelism
    )
    tasks_for_size = min(
        keys.rows,
        max_signatures // (_MAX_TO_TYPICAL_SIGNATURE_RATIO * get_max_task_rows(spark)),
    )
    return max(tasks_for_parallelism, tasks_for_size)


def _max_class_budget(threshold: int) -> int:
    """Return the largest edit budget that uses class signatures.

    Their number grows with the budget, so a higher limit pays off only at low thresholds, where chunks are very short.
    """
    return 6 if threshold >= 89 else 10


def _class_signatures(largest_budget: int) -> Column:
    """Build class signatures for the budgets of a key and its shorter matches, as a pair uses its shorter key's budget."""
    removals_by_budget = f"from_json('{json.dumps(_class_removals(largest_budget))}', 'array<array<string>>')"
    applicable_removals = f"flatten(slice({removals_by_budget}, least_budget + 1, budget - least_budget + 1))"
    signature = _SIGNATURE_SQL.format(
        "removed, translate(letters, removed, '')", "NULL"
    )
    return expr(f"transform({applicable_removals}, removed -> {signature})")


@cache
def _class_removals(largest_budget: int) -> list[list[str]]:
    """Return, for each budget up to ``largest_budget``, the letters to remove for every combination of that many classes."""
    removals = []
    for budget in range(largest_budget + 1):
        # Assign letters in snake order so that the classes have roughly equal frequency.
        stride = 2 * (budget + _KEPT_CLASSES)
        classes = [
            _LETTERS[offset::stride] + _LETTERS[stride - 1 - offset :: stride]
            for offset in range(stride // 2)
        ]
        removals.append(
            [
                "".join(edited_classes)
                for edited_classes in combinations(classes, budget)
            ]
        )
    return removals


def _chunk_width(threshold: int) -> int:
    """Return the minimum chunk width. Chunks are truncated to at most one character more."""
    budget = _max_class_budget(threshold) + 1
    characters_per_edit = threshold / (2 * max(100 - threshold, 1))
    return int(
        min(characters_per_edit, (budget * characters_per_edit + 2) / (budget + 1))
    )


def _chunk_signatures(threshold: int) -> str:
    """Build SQL for one signature per chunk and per length band and position band possible in a matching key."""
    start, end = (
        f"int({boundary} * (length + 2L) DIV (budget + 1))"
        for boundary in ("i", "(i + 1)")
    )
    chunk_text = f"substr(anchored, {start} + 1, least({end} - {start}, {_chunk_width(threshold) + 1}))"
    chunks = f"transform(sequence(0, budget), i -> struct({start} AS start, {chunk_text} AS text))"
    band_width = _BAND_WIDTH_SQL.format("n")
    length_bands = f"""array_distinct(transform(sequence(shortest_partner, length + budget),
        n -> struct(n - n % {band_width} AS low, {band_width} AS width)))"""
    # Deletions shift a chunk left in the matching key, and insertions shift it right.
    min_common_length = f"((length + {{}}) * {threshold}L + 199) DIV 200"
    min_length = "greatest(band.low, shortest_partner)"
    max_length = "least(band.low + band.width - 1, length + budget)"
    max_left_shift = f"(length - {min_common_length.format(min_length)})"
    max_right_shift = f"({max_length} - {min_common_length.format(max_length)})"
    position_bands = f"sequence(greatest(chunk.start - {max_left_shift}, 0) DIV band.width, (chunk.start + {max_right_shift}) DIV band.width)"
    signature = _SIGNATURE_SQL.format("chunk.text, band.low, place", "chunk.start")
    return f"""flatten(transform({length_bands}, band ->
        flatten(transform({chunks}, chunk -> transform({position_bands}, place -> {signature})))))"""


def _gram_signatures(threshold: int) -> str:
    """Build SQL for one signature per chunk-sized n-gram, with the key's length band and the n-gram's position band."""
    band_width = _BAND_WIDTH_SQL.format("length")
    min_width = _chunk_width(threshold)
    signature = _SIGNATURE_SQL.format(
        f"gram, length - length % {band_width}, place DIV {band_width}", "place"
    )
    ngram_arrays = (
        f"regexp_extract_all(anchored, '(?s)(?=(.{{{width}}})).', 1)"
        for width in (min_width, min_width + 1)
    )
    return "concat({}, {})".format(
        *(
            f"transform({ngrams}, (gram, place) -> {signature})"
            for ngrams in ngram_arrays
        )
    )


def _candidates(probes: DataFrame, targets: Measured) -> DataFrame:
    index_signatures = targets.view(
        lambda df: df.where("kind != 'grams'").selectExpr(
            "signature",
            *(
                f"{name} AS other_{name}"
                for name in ("id", "length", "counters", "place")
            ),
        )
    )
    return lookup_join(
        probes.where("kind != 'chunks'").drop("kind"),
        index_signatures,
        "signature",
        "inner",
        fans_out=True,
    )


def _verify_candidates(
    candidates: DataFrame,
    keys: Measured,
    other_keys: Measured,
    threshold: int,
    blocking_cols: Sequence[str],
) -> DataFrame:
    max_edits = max_indel_distance(col("length"), col("other_length"), threshold)
    alignment_edits = (
        "abs(place - other_place) + abs(length - other_length - place + other_place)"
    )
    counter_distance = "bit_count(counters ^ other_counters)"
    min_edits = expr(
        f"greatest(abs(length - other_length), {counter_distance}, {alignment_edits})"
    )
    # An edit changes at most one chunk, and most pairs allow fewer edits than the budget used for chunking.
    num_chunks = expr(f"other_length * {2 * (100 - threshold)}L DIV {threshold} + 1")
    id_pairs = (
        candidates.where(min_edits <= max_edits)
        .groupBy("id", "other_id")
        .agg(
            (
                count("*")
                >= F.min(
                    when(col("place").isNull(), 1).otherwise(num_chunks - max_edits)
                )
            ).alias("enough")
        )
        .where("enough")
        .drop("enough")
    )
    if not (keys.broadcastable and other_keys.broadcastable):
        id_pairs = materialize(id_pairs)
    prefixed_cols = [
        name if name in blocking_cols else f"other_{name}"
        for name in other_keys.frame.columns
    ]
    prefixed_keys = other_keys.view(lambda df: df.toDF(*prefixed_cols))
    letter_count_distance = expr(
        "aggregate(zip_with(counts, other_counts, (a, b) -> abs(a - b)), 0, (sum, n) -> sum + n)"
    )
    return (
        lookup_join(
            lookup_join(id_pairs, keys, "id", "inner"),
            prefixed_keys,
            [*blocking_cols, "other_id"],
            "inner",
        )
        .where(
            coalesce(letter_count_distance, lit(0))
            <= max_indel_distance(length("key"), length("other_key"), threshold)
        )
        .drop("id", "other_id", "counts", "other_counts")
        .where(passes_similarity_prefilter("key", "other_key", threshold))
        .withColumn("score", score("key", "other_key"))
        .where(col("score") >= threshold)
    )
