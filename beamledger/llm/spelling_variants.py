"""Group rare spellings in a corpus under frequent words at edit distance 1.

The vocabulary is indexed as a frequency-vector trie whose sorted leaves are range-partitioned into equal-sized shards
at sampled boundary vectors (splitters). The same bounded search runs twice: on the small trie of splitters to route
each word to the shards it must probe, and within each shard to find candidate words to verify.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from beamledger.llm.batches import Ragged, concat_ranges
from beamledger.llm.frames import stage_dataframe
from beamledger.llm.frequency_trie import (
    FrequencyTrie,
    WordTrie,
    code_points,
    frequency_vectors,
)
from beamledger.operators.graphs import find_chain_ends
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured
from beamledger.session import get_max_task_rows

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MIN_WORDS_PER_SHARD = 10_000
_SAMPLES_PER_SHARD = 64

# Cost of indexing and searching for one word, including probes from other shards, relative to an ordinary row.
_COST_PER_WORD = 20

# Caps the sample size, which also bounds the splitter trie sent to every task.
_MAX_SAMPLES = 250_000


def extract_word_occurrences(
    documents: DataFrame, min_length: int = 6, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Texts are never truncated. Null and empty texts produce no words, and duplicate rows are not deduplicated.
    """
    words = regexp_extract_all("text", lit(f"{letters}{{{max(min_length, 1)},}}+"), 0)
    # Spark's lower() is much faster than translate(), but it also lowercases non-ASCII characters.
    is_ascii = octet_length("word") == length("word")
    lowered = when(is_ascii, lower("word")).otherwise(
        translate("word", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return documents.select("doc_id", explode(words).alias("word")).withColumn(
        "word", lowered
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    groups: int = 32,
) -> DataFrame:
    """Map each vocabulary word to its canonical spelling.

    Returns one row per ``word`` with at least ``min_length`` code points and ``min_count`` rows in ``occurrences``.
    ``n`` is its count and ``n_near`` is the number of vocabulary words at edit distance 1 (one code point inserted,
    deleted or substituted). The most frequent neighbor, with ties broken by code point order, becomes its ``form`` if
    that neighbor's count, ``form_n``, is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the last
    word in the chain of forms.

    Null words and other columns are ignored, word length is unlimited, and empty input returns no rows. The
    number of letter ``groups`` affects only performance, not the result.
    """
    if ratio <= 1:
        raise ValueError("The ratio must exceed 1, or forms could lead in a circle.")
    counts = (
        occurrences.where(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = stage_dataframe(counts.where(col("n") >= min_count))
    symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    dominant_neighbor = when(-col("best.negated_n") >= ratio * col("n"), col("best"))
    forms = stage_dataframe(
        find_one_edit_pairs(vocabulary, groups)
        .selectExpr(symmetric_pairs_expr)
        .unionByName(vocabulary.frame, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            expr("count(other) AS n_near"),
            expr(
                "min(if(other IS NULL, NULL, struct(-other_n AS negated_n, other))) AS best"
            ),
        )
        .withColumns(
            {
                "form": dominant_neighbor["other"],
                "form_n": -dominant_neighbor["negated_n"],
            }
        )
        .drop("best")
    )
    roots = find_chain_ends(
        forms.frame.where("form IS NOT NULL").selectExpr(
            "word AS node", "form AS target"
        )
    )
    return lookup_join(
        forms.frame, roots.selectExpr("node AS word", "end"), "word"
    ).selectExpr("word", "form", "coalesce(end, word) AS root", "n", "n_near", "form_n")


def find_one_edit_pairs(vocabulary: Measured, groups: int = 32) -> DataFrame:
    """Return one row of ``word``, ``n``, ``other`` and ``other_n`` per pair of words at edit distance 1.

    The words in ``vocabulary`` must be distinct. Each task indexes one shard and streams probe words from other shards
    against it. A leaf too large for one shard is split across several.
    """
    spark = vocabulary.frame.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, vocabulary.rows // _MIN_WORDS_PER_SHARD
    )
    num_shards = max(
        vocabulary.tasks,
        parallelism,
        _COST_PER_WORD * vocabulary.rows // get_max_task_rows(spark),
    )
    route = partial(
        _route_to_shards,
        splitters=_compute_shard_boundaries(vocabulary, num_shards, groups),
    )
    return (
        vocabulary.frame.select("word", "n", xxhash64("word").alias("lot"))
        .mapInArrow(route, "word string, n long, shard int, visitor boolean")
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("visitor")
        .mapInArrow(
            partial(_search_shard, groups=groups),
            "word string, n long, other string, other_n long",
        )
    )


def _compute_shard_boundaries(
    vocabulary: Measured, num_shards: int, groups: int
) -> np.ndarray:
    """Return the frequency vectors that range-partition the trie. They affect load balancing, not the result."""
    if num_shards == 1:
        return np.zeros((0, groups), np.int32)

    @arrow_udf("array<int>")
    def vectorize_words(words: pa.Array) -> pa.Array:
        counts = frequency_vectors(code_points(words), groups)
        return Ragged.from_sizes(counts.ravel(), np.full(len(words), groups)).to_arrow()

    sample_modulus = -(
        -vocabulary.rows // min(num_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLES)
    )
    sample = (
        vocabulary.frame.where(xxhash64("word") % sample_modulus == 0)
        .select(vectorize_words("word"))
        .toArrow()
    )
    vectors = Ragged.from_arrow(sample.column(0)).values.reshape(-1, groups)
    boundary_indices = np.arange(1, num_shards) * len(vectors) // num_shards
    return vectors[np.lexsort(vectors.T[::-1])][
        boundary_indices[boundary_indices < len(vectors)]
    ]


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Route each word to its primary ``shard``, and as a probe (``visitor``) to any other shard its search reaches."""
    splitter_trie = FrequencyTrie(splitters)
    num_shards = len(splitters) + 1
    for batch in filter(len, batches):
        vectors = frequency_vectors(code_points(batch["word"]), splitters.shape[1])
        primary_shards = np.zeros(len(batch), np.int64)
        salts = batch["lot"].to_numpy()
        for rows, first, last in splitter_trie.search(
            vectors, spend=False, dead_ends=True
        ):
            primary_shards[rows] = first + salts[rows] % (last - first + 1)
        route_keys = [
            np.repeat(rows, last - first + 1) * num_shards
            + concat_ranges(first, last - first + 1)
            for rows, first, last in splitter_trie.search(vectors, dead_ends=True)
        ]
        rows, target_shards = np.divmod(
            np.unique(np.concatenate(route_keys)), num_shards
        )
        routes = {
            "shard": target_shards.astype(np.int32),
            "visitor": target_shards != primary_shards[rows],
        }
        yield pa.record_batch(
            {"word": batch["word"].take(rows), "n": batch["n"].take(rows), **routes}
        )


def _search_shard(
    batches: Iterator[pa.RecordBatch], groups: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs at edit distance 1 in one shard. The shard's own words must precede its ``visitor`` rows."""
    buffered_batches = []
    for batch in filter(len, batches):
        buffered_batches.append(batch)
        if batch["visitor"][-1].as_py():
            break
    if not buffered_batches:
        return
    indexed_words = pa.concat_batches(
        [batch.filter(pc.invert(batch["visitor"])) for batch in buffered_batches]
    )
    trie = WordTrie(code_points(indexed_words["word"]), groups)
    for batch in chain(buffered_batches, batches):
        for probe_indices, match_indices, is_mutual in trie.near(
            code_points(batch["word"])
        ):
            probes = batch.take(probe_indices)
            matches = indexed_words.take(match_indices)
            pairs = {
                "word": probes["word"],
                "n": probes["n"],
                "other": matches["word"],
                "other_n": matches["n"],
            }
            dedup_mask = ~is_mutual | pc.less(probes["word"], matches["word"]).to_numpy(
                zero_copy_only=False
            )
            if dedup_mask.any():
                yield pa.record_batch(pairs).filter(dedup_mask)
