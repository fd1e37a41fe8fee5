"""Frequency models of hashed words and hashed byte trigrams in high- and low-quality documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamledger.llm.batches import Ragged, dictionary_encode_words, utf8_bytes

BUCKETS = 1 << 16

# Fraction of the probability mass distributed uniformly, so that no n-gram has zero probability.
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class NgramModel:
    """``lifts[label, kind, bucket]`` is the log ratio of an n-gram's probability under a label to the uniform one."""

    lifts: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean good-vs-bad log-likelihood ratio per n-gram kind, and its good-vs-noise log ratio."""
        ngrams_by_kind, (bad, good) = hash_ngrams(texts), self.lifts
        means = [
            _sum_weights(good[kind] - bad[kind], ngrams) / np.maximum(ngrams.sizes, 1)
            for kind, ngrams in enumerate(ngrams_by_kind)
        ]
        # Divide by 3 because each byte appears in three overlapping trigrams.
        return np.column_stack(means), _sum_weights(good[0], ngrams_by_kind[0]) / 3


def hash_ngrams(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the hash buckets of all byte trigrams and of all words in each text."""
    data = utf8_bytes(texts)
    padded = np.append(data.values, np.zeros(2, np.uint8)).astype(np.uint32)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> 16
    in_bounds = np.ones(len(trigrams), bool)
    for end_offset in (1, 2):
        in_bounds[data.offsets[1:][data.sizes >= end_offset] - end_offset] = False
    words, vocabulary = dictionary_encode_words(texts)
    buckets = (
        np.fromiter(
            map(xxhash.xxh32_intdigest, vocabulary.cast(pa.binary()).to_pylist()),
            np.uint32,
        )
        % BUCKETS
    )
    return Ragged.from_sizes(
        trigrams[in_bounds], np.maximum(data.sizes - 2, 0)
    ), Ragged(buckets[words.values], words.offsets)


def train_ngram_model(examples: DataFrame) -> NgramModel:
    """Train a model on the ``text`` and ``label`` (0 to 1) columns. Only per-bucket counts leave the executors."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, BUCKETS), np.int64)
        for batch in batches:
            is_good = batch["label"].to_numpy() >= 0.5
            for label, mask in enumerate((~is_good, is_good)):
                for kind, ngrams in enumerate(hash_ngrams(batch["text"].filter(mask))):
                    counts[label, kind] += np.bincount(ngrams.values, minlength=BUCKETS)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = examples.select("text", "label").mapInArrow(
        count_ngrams, "cell long, count long"
    )
    flat_indices, sums = (
        partial_counts.groupBy("cell").agg(F.sum("count")).toArrow().columns
    )
    counts = (
        np.bincount(flat_indices.to_numpy(), sums.to_numpy(), 4 * BUCKETS).reshape(
            2, 2, BUCKETS
        )
        + 1e-9
    )
    probabilities = counts / counts.sum(axis=2, keepdims=True)
    return NgramModel(
        np.log(
            (1 - _SMOOTHING_WEIGHT) * probabilities * BUCKETS + _SMOOTHING_WEIGHT
        ).astype(np.float32)
    )


def _sum_weights(weights: np.ndarray, ngrams: Ragged) -> np.ndarray:
    sums = np.zeros(len(ngrams))
    non_empty = ngrams.sizes > 0
    sums[non_empty] = np.add.reduceat(
        weights[ngrams.values], ngrams.offsets[:-1][non_empty], dtype=np.float64
    )
    return sums
