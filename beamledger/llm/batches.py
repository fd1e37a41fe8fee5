"""Utilities for processing Arrow batches as ragged NumPy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless the session already sets a limit.

    Worker memory usage is a multiple of the batch size, and Spark's default is tuned for short rows.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * 1024 * 1024)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Ragged:
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build a ragged array from an Arrow list column. Null lists become empty rows."""
        return cls.from_sizes(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def run_starts(self) -> np.ndarray:
        """Return a boolean mask of the values that start a row or differ from the previous value."""
        is_start = np.ones(len(self.values) + 1, bool)
        is_start[1:-1] = self.values[1:] != self.values[:-1]
        is_start[self.offsets] = True
        return is_start[:-1]

    def as_sets(self) -> Ragged:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in np.flatnonzero(self.sizes > 1):
            sorted_rows[row].sort()
        return sorted_rows.keep(sorted_rows.run_starts())

    def overlaps(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of rows ``left_rows[i]`` and ``right_rows[i]`` for each ``i``.

        Rows must be sets of small non-negative integers. Runs fastest when equal ``left_rows`` are adjacent.
        """
        counts = np.zeros(len(left_rows), np.int64)
        if not len(self.values):
            return counts
        in_left_row = np.zeros(self.values.max() + 1, bool)
        sizes = self.sizes
        boundaries = np.flatnonzero(np.diff(left_rows, prepend=-1, append=-1))
        for start, end in zip(boundaries, boundaries[1:]):
            pair_indices = start + np.flatnonzero(sizes[right_rows[start:end]])
            lengths = sizes[right_rows[pair_indices]]
            in_left_row[self[left_rows[start]]] = True
            matches = in_left_row[
                self.values[
                    concat_ranges(self.offsets[right_rows[pair_indices]], lengths)
                ]
            ]
            counts[pair_indices] = np.add.reduceat(
                matches, np.cumsum(lengths) - lengths, dtype=np.int32
            )
            in_left_row[self[left_rows[start]]] = False
        return counts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of roughly ``target_bytes`` each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    return starmap(
        slice,
        pairwise(np.flatnonzero(np.diff(ends // target_bytes, prepend=-1, append=-1))),
    )


def dictionary_encode_parts(parts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode lists of strings, dropping empty strings. Return the rows of codes and the dictionary."""
    encoded = pc.list_flatten(parts).dictionary_encode()
    codes = Ragged.from_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(parts).fill_null(0).to_numpy()
    )
    return (
        codes.keep(pc.binary_length(encoded.dictionary).to_numpy()[codes.values] > 0),
        encoded.dictionary,
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Lowercase ASCII letters, split on ASCII whitespace, and encode the words with ``dictionary_encode_parts``."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text as a row. Null texts become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
