"""Word shingle sets and their parity sketches, computed per batch of texts.

Each shingle toggles the bit indexed by its hash in a 2^64-bit sketch. Shared shingles cancel when two sketches are
XORed, so their Hamming distance is a lower bound on the size of the symmetric difference. The bound still holds after
folding a sketch to fewer bits, and for the number of differing blocks after splitting it into blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from beamledger.llm.batches import Ragged, dictionary_encode_words, concat_ranges

_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class JaccardConfig:
    """The minimum Jaccard similarity for a match and the number of words per shingle."""

    threshold: Fraction
    shingle_words: int

    def allowance(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference at which two sets with combined size ``total_sizes`` match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_sizes * (denominator - numerator) // (denominator + numerator)


@dataclass(frozen=True)
class BandedSketches:
    """One sketch per size band in which a set can have a match, split into that band's blocks.

    Band ``b`` covers pairs whose larger set has more than ``2^(b-1)`` and at most ``2^b`` shingles. For each sketch,
    ``rows`` holds the set index and ``blocks`` holds a fingerprint of each nonzero block. Matching sketches differ in
    so few blocks that they still share one after each drops its last ``spare`` blocks, under any common ordering
    (prefix filtering). If ``spare`` is negative for both, they may share only all-zero blocks.
    """

    rows: np.ndarray
    bands: np.ndarray
    blocks: Ragged
    spare: np.ndarray


class ShingleSets:
    """Shingle sets for a batch of texts. A text with too few words yields one shingle, or none if it has no words."""

    def __init__(self, texts: pa.Array, jaccard: JaccardConfig) -> None:
        self._jaccard = jaccard
        words, self._vocabulary = dictionary_encode_words(texts)
        width = jaccard.shingle_words
        # Store all texts in one array, separated by zeros that also pad the shingle of a short text.
        text_starts = words.offsets[:-1] + width * np.arange(len(words))
        self._codes = np.zeros(len(words.values) + width * (len(words) + 1), np.int32)
        self._codes[concat_ranges(text_starts, words.sizes)] = words.values + 1
        shingle_counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
        self._starts = Ragged.from_sizes(
            concat_ranges(text_starts, shingle_counts), shingle_counts
        )

    @cached_property
    def hashed(self) -> Ragged:
        """The sets as sorted 64-bit hashes, comparable across batches."""
        vocab_bytes = self._vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.array(
            [0, *map(xxhash.xxh3_64_intdigest, vocab_bytes)], np.uint64
        )[self._codes]
        hashes = np.zeros(len(word_hashes) - self._jaccard.shingle_words + 1, np.uint64)
        for shift in range(self._jaccard.shingle_words):
            hashes = _splitmix64_finalize(
                hashes + word_hashes[shift : shift + len(hashes)]
            )
        return Ragged(hashes[self._starts.values], self._starts.offsets).as_sets()

    @cached_property
    def exact(self) -> Ragged:
        """The sets as collision-free dictionary codes, comparable only within this batch."""
        shingles = sliding_window_view(self._codes, self._jaccard.shingle_words)[
            self._starts.values
        ]
        shingle_type = pa.binary(4 * self._jaccard.shingle_words)
        packed = pa.Array.from_buffers(
            shingle_type, len(shingles), [None, pa.py_buffer(shingles.tobytes())]
        )
        return Ragged(
            packed.dictionary_encode().indices.to_numpy(), self._starts.offsets
        ).as_sets()

    def banded(self) -> BandedSketches:
        """Build the banded sketches for the pigeonhole join."""
        sets, (numerator, denominator) = (
            self.hashed,
            self._jaccard.threshold.as_integer_ratio(),
        )
        max_match_sizes = sets.sizes * denominator // numerator
        first_bands, last_bands = (
            np.frexp(sizes - 1)[1].astype(np.int64)
            for sizes in (sets.sizes, max_match_sizes)
        )
        band_counts = np.where(sets.sizes > 0, last_bands - first_bands + 1, 0)
        rows = np.repeat(np.arange(len(sets)), band_counts)
        bands = concat_ranges(first_bands, band_counts)
        sizes = sets.sizes[rows]
        # Use well over one block per allowed difference, so that a sketch can drop high-frequency blocks.
        num_blocks = self._jaccard.allowance(2 << bands) * 7 // 4 + 64
        hashes = sets.values[concat_ranges(sets.offsets[rows], sizes)]
        block_ids = Ragged.from_sizes(
            (hashes >> 32) * np.repeat(num_blocks.astype(np.uint64), sizes) >> 32, sizes
        )
        starts = np.flatnonzero(block_ids.run_starts())
        blocks = Ragged(
            np.bitwise_xor.reduceat(hashes, starts),
            np.searchsorted(starts, block_ids.offsets),
        )
        fingerprints = _splitmix64_finalize(
            blocks.values + np.repeat(bands.astype(np.uint64), blocks.sizes)
        )
        max_diffs = self._jaccard.allowance(
            sizes + np.minimum(1 << bands, max_match_sizes[rows])
        )
        return BandedSketches(
            rows,
            bands,
            Ragged(fingerprints, blocks.offsets),
            blocks.sizes - max_diffs - 1,
        )

    def folded(self) -> np.ndarray:
        """Return the sketches folded to about two bits per shingle of the largest set, as rows of 64-bit words."""
        sets = self.hashed
        sketches = np.zeros((len(sets), 2 + sets.sizes.max() // 32), np.uint64)
        word_idx = ((sets.values >> 6) % np.uint64(sketches.shape[1])).astype(np.int64)
        np.bitwise_xor.at(
            sketches.reshape(-1),
            sets.owners * sketches.shape[1] + word_idx,
            1 << (sets.values & 63),
        )
        return sketches

    def screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a left-by-right mask of candidate pairs whose sketches are within the allowed Hamming distance."""
        sketches, sizes = self.folded(), self.hashed.sizes
        right_sketches = sketches[right]
        step = max(1, _WORDS_PER_BATCH // right_sketches.size)
        distances = [
            np.bitwise_count(
                sketches[left[start : start + step], None] ^ right_sketches
            ).sum(axis=2, dtype=np.int64)
            for start in range(0, len(left), step)
        ]
        return np.concatenate(distances) <= self._jaccard.allowance(
            sizes[left, None] + sizes[right]
        )

    def linked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's exact Jaccard similarity meets the threshold."""
        sizes = self.exact.sizes
        return self._differences(left, right) <= self._jaccard.allowance(
            sizes[left] + sizes[right]
        )

    def close(self, members: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return whether each member's distance to its centre is within its share of any pair's allowed difference."""
        return self._differences(members, centres) <= self._jaccard.allowance(
            self.exact.sizes[members]
        )

    def _differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self.exact.sizes[left]
            + self.exact.sizes[right]
            - 2 * self.exact.overlaps(left, right)
        )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
