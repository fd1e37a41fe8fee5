"""Similarity scoring for match keys: 200 * longest common subsequence (LCS) length / sum of key lengths."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, call_function, floor, when
from pyspark.sql.types import DoubleType

_WORD_BITS = 64

# Memory budget per batch. Each character needs at most one bitmask, plus several words in intermediate arrays.
_MASK_WORDS_AT_ONCE = 1 << 24
_MIN_WORDS = 16

# Above this many edits, the Levenshtein prefilter costs more than the scoring it is meant to avoid.
_MAX_PREFILTER_EDITS = 12


def score(key: Column | str, other_key: Column | str) -> Column:
    """Return a similarity score from 0 to 100, or 0 if either key is empty or null.

    Spark has no built-in LCS function, so unequal keys are scored with NumPy in an Arrow UDF. The UDF is marked
    non-deterministic only to stop Spark from evaluating it twice when filtering on the score.
    """
    key, other_key = (
        F.col(col) if isinstance(col, str) else col for col in (key, other_key)
    )
    is_exact_match = (key == other_key) & (key != "")
    udf_inputs = [when(~is_exact_match, col) for col in (key, other_key)]
    return when(is_exact_match, 100.0).otherwise(
        arrow_udf(_similarity_scores, DoubleType()).asNondeterministic()(*udf_inputs)
    )


def max_indel_distance(length: Column, other_length: Column, threshold: int) -> Column:
    """Return the maximum number of character insertions and deletions between two keys that meet the threshold."""
    return floor((length + other_length) * (100 - threshold) / 100).cast("int")


def passes_similarity_prefilter(
    key: Column | str, other_key: Column | str, threshold: int
) -> Column:
    """Prefilter pairs using Spark built-ins, with no false negatives and few false positives for short keys."""
    max_edits = max_indel_distance(F.length(key), F.length(other_key), threshold)
    return (max_edits > _MAX_PREFILTER_EDITS) | (
        call_function("levenshtein", key, other_key, max_edits) >= 0
    )


def lcs_lengths(keys: pa.Array, other_keys: pa.Array) -> np.ndarray:
    """Compute the LCS length of each pair, for keys of any length.

    Pairs are bucketed by length and processed in batches to keep the bitmask tables small.
    """
    lengths, other_lengths = (
        pc.utf8_length(side).to_numpy().astype(np.int64) for side in (keys, other_keys)
    )
    num_words = -(-lengths // _WORD_BITS)
    length_buckets = np.frexp(np.maximum(lengths, other_lengths) // _WORD_BITS)[1]
    result = np.zeros(len(keys), np.int64)
    both_nonempty = np.minimum(lengths, other_lengths) > 0
    for bucket in np.unique(length_buckets[both_nonempty]):
        pair_indices = np.flatnonzero(both_nonempty & (length_buckets == bucket))
        chars_per_batch = max(
            _MASK_WORDS_AT_ONCE // max(num_words[pair_indices].max(), _MIN_WORDS), 1
        )
        batch_ids = (
            np.cumsum((lengths + other_lengths)[pair_indices]) // chars_per_batch
        )
        for batch in np.split(pair_indices, np.flatnonzero(np.diff(batch_ids)) + 1):
            result[batch] = _bit_parallel_lcs_lengths(
                _to_padded_code_points(keys.take(batch)),
                _to_padded_code_points(other_keys.take(batch)),
            )
    return result


def _similarity_scores(keys: pa.Array, other_keys: pa.Array) -> pa.Array:
    keys = keys.fill_null("")
    other_keys = other_keys.fill_null("")
    total_lengths = pc.add(pc.utf8_length(keys), pc.utf8_length(other_keys)).to_numpy()
    return pa.array(200 * lcs_lengths(keys, other_keys) / np.maximum(total_lengths, 1))


def _to_padded_code_points(keys: pa.Array) -> np.ndarray:
    """Encode each key as a row of its code points plus 1, right-padded with zeros."""
    lengths = pc.utf8_length(keys).to_numpy()
    padded = np.zeros((len(keys), lengths.max()), np.int64)
    code_points = np.frombuffer("".join(keys.to_pylist()).encode("utf-32-le"), "<i4")
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = code_points + 1
    return padded


def _bit_parallel_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute LCS lengths for all pairs at once with the bit-vector algorithm of Crochemore et al. (2001).

    Bit vectors span as many 64-bit words as needed, and addition carries from each word into the next. Word ``w``
    therefore lags the first by ``w`` characters and uses the previous step's carry, so that each step advances
    all words of all pairs together.
    """
    num_words = -(-left.shape[1] // _WORD_BITS)
    masks, mask_rows = _build_match_masks(left, right, num_words)
    mask_offsets = np.pad(
        mask_rows.T * num_words, ((num_words - 1, num_words - 1), (0, 0))
    )
    unmatched = ~np.zeros((num_words, len(left)), np.uint64)
    carries = np.zeros_like(unmatched)
    word_indices = np.arange(num_words)[:, None]
    for step in range(right.shape[1] + num_words - 1):
        matches = unmatched & masks.take(
            mask_offsets[step : step + num_words][::-1] + word_indices
        )
        sums = unmatched + matches + carries
        carries[1:] = (matches | unmatched & ~sums)[:-1] >> np.uint64(_WORD_BITS - 1)
        unmatched = sums | unmatched ^ matches
    return np.bitwise_count(~unmatched).sum(axis=0)


def _build_match_masks(
    left: np.ndarray, right: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a position bitmask per distinct character of each left key, and the mask row for each right character.

    Row 0 is all zeros and is used for padding and for characters missing from the left key.
    """
    pair_indices, positions = np.nonzero(left)
    encoded_chars = pa.array(
        pair_indices << 21 | left[pair_indices, positions]
    ).dictionary_encode()
    masks = np.zeros((len(encoded_chars.dictionary) + 1) * num_words, np.uint64)
    flat_indices = (
        encoded_chars.indices.to_numpy().astype(np.int64) + 1
    ) * num_words + positions // _WORD_BITS
    np.add.at(
        masks, flat_indices, np.uint64(1) << (positions % _WORD_BITS).astype(np.uint64)
    )
    lookup_keys = np.arange(len(right))[:, None] << 21 | right
    mask_rows = (
        pc.index_in(lookup_keys.ravel(), encoded_chars.dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        + 1
    )
    return masks, mask_rows.reshape(right.shape)
