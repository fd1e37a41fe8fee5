"""A trie over the letter-group frequency vectors of words, with vectorized batch search.

The frequency vector of a word counts its letters in each group of the alphabet. A single edit decrements at most one
count and increments at most one other, so a search may take one step below the query's count (the deficit) and one
step above it (the surplus); see Kahveci and Singh, 2001. From the lexicographically greater vector, the deficit comes
first. The search enforces that order, so each pair of vectors is visited once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beamledger.llm.batches import Ragged, concat_ranges

# Remaining edit budget of a search branch.
_NOTHING, _SURPLUS, _BOTH = 0, 1, 2

_BRANCHES_AT_ONCE = 32_768
_LETTERS_PER_BATCH = 1_000_000
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def code_points(words: pa.Array) -> Ragged:
    """Return the Unicode code points of each word."""
    chars = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    return Ragged.from_sizes(chars, pc.utf8_length(words).to_numpy())


def frequency_vectors(words: Ragged, groups: int) -> np.ndarray:
    """Return one row of letter-group counts per word. A letter's group is its code point modulo ``groups``."""
    flat_indices = words.owners * groups + words.values % groups
    return (
        np.bincount(flat_indices, minlength=len(words) * groups)
        .astype(np.int32)
        .reshape(-1, groups)
    )


class FrequencyTrie:
    """A trie whose level ``i`` branches on the count of group ``i``. Each node is a range of the sorted ``order``."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = np.lexsort(vectors.T[::-1])
        self._levels = []
        parents = np.zeros(len(vectors), np.int64)
        for counts in vectors[self.order].T:
            edges = parents << 32 | counts
            is_node_start = np.diff(edges, prepend=-1) > 0
            starts = np.append(np.flatnonzero(is_node_start), len(vectors))
            self._levels.append(
                (np.append(edges[is_node_start], np.iinfo(np.int64).max), starts)
            )
            parents = np.cumsum(is_node_start) - 1

    def search(
        self, vectors: np.ndarray, spend: bool = True, dead_ends: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of reachable leaves: the row in ``vectors``, and the leaf's start and end in ``order``.

        The search is depth-first, so at most a few batches of branches per level are in memory. If ``spend`` is
        false, the edit budget is zero and only exact matches are followed. With ``dead_ends``, a branch missing
        from the trie is also reported, as an empty range at its insertion point.
        """
        counts = np.ascontiguousarray(vectors.T)
        queries = np.lexsort(counts[::-1])
        stack = [
            (
                0,
                queries,
                np.zeros_like(queries),
                np.full(len(queries), _BOTH if spend else _NOTHING, np.int8),
            )
        ]
        while stack:
            level, *branches = stack.pop()
            if len(branches[0]) > _BRANCHES_AT_ONCE:
                stack.append(
                    (level, *(column[_BRANCHES_AT_ONCE:] for column in branches))
                )
            queries, nodes, budgets = (
                column[:_BRANCHES_AT_ONCE] for column in branches
            )
            exact_edges = nodes << 32 | counts[level][queries]
            deficit_rows = np.flatnonzero(
                (budgets == _BOTH) & (exact_edges > nodes << 32)
            )
            surplus_rows = np.flatnonzero(budgets == _SURPLUS)
            target_edges = np.concatenate(
                [
                    exact_edges,
                    exact_edges[deficit_rows] - 1,
                    exact_edges[surplus_rows] + 1,
                ]
            )
            queries = np.concatenate(
                [queries, queries[deficit_rows], queries[surplus_rows]]
            )
            budgets = np.concatenate(
                [budgets, budgets[deficit_rows] - 1, budgets[surplus_rows] - 1]
            )

            edges, starts = self._levels[level]
            nodes = np.searchsorted(edges, target_edges)
            matched = edges[nodes] == target_edges
            if dead_ends:
                yield queries[~matched], starts[nodes[~matched]], starts[
                    nodes[~matched]
                ]
            if level + 1 == len(self._levels):
                yield queries[matched], starts[nodes[matched]], starts[
                    nodes[matched] + 1
                ]
            elif matched.any():
                stack.append(
                    (level + 1, queries[matched], nodes[matched], budgets[matched])
                )


class WordTrie:
    """An index of words stored in the leaves of a ``FrequencyTrie``.

    A single edit leaves either the first or the second half of a word unchanged. Each leaf indexes its words by the
    hash of each half, so only a few candidates need verification even when it holds many anagrams.
    """

    def __init__(self, words: Ragged, groups: int) -> None:
        self._words, self._groups = words, groups
        vectors = frequency_vectors(words, groups)
        self._trie = FrequencyTrie(vectors)
        self._leaves = self._own_leaves(vectors)
        self._halves = []
        for from_end in (False, True):
            keys = _half_keys(
                _half_hashes(words, words.sizes // 2, from_end), self._leaves
            )
            order = np.argsort(keys)
            self._halves.append((keys[order], order))

    def near(
        self, queries: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query and word indices at edit distance 1, where the word's vector is at most the query's.

        The third array flags pairs with equal vectors, which are also found when searching from the other word.
        """
        vectors = frequency_vectors(queries, self._groups)
        query_sizes = queries.sizes
        word_sizes = self._words.sizes
        query_leaves = self._own_leaves(vectors)
        # The words in a leaf are either all the same length as the query or all one letter shorter.
        hashes = [
            np.stack(
                [
                    _half_hashes(
                        queries, np.maximum(query_sizes - deletions, 0) // 2, from_end
                    )
                    for deletions in (0, 1)
                ]
            )
            for from_end in (False, True)
        ]
        for rows, leaves, _ in self._trie.search(vectors):
            deletions = query_sizes[rows] - word_sizes[self._trie.order[leaves]]
            for from_end, (keys, order) in enumerate(self._halves):
                probe_keys = _half_keys(hashes[from_end][deletions, rows], leaves)
                starts = np.searchsorted(keys, probe_keys)
                hits = np.flatnonzero(keys.take(starts, mode="clip") == probe_keys)
                counts = np.searchsorted(keys, probe_keys[hits], "right") - starts[hits]
                splits = (
                    np.flatnonzero(
                        np.diff(
                            np.cumsum(counts * query_sizes[rows[hits]])
                            // _LETTERS_PER_BATCH
                        )
                    )
                    + 1
                )
                for batch, batch_counts in zip(
                    np.split(hits, splits), np.split(counts, splits)
                ):
                    query_ids = np.repeat(rows[batch], batch_counts)
                    word_ids = order[concat_ranges(starts[batch], batch_counts)]
                    edit_positions = _find_edit_positions(
                        queries, query_ids, self._words, word_ids
                    )
                    matched = (edit_positions >= 0) & (
                        (edit_positions < word_sizes[word_ids] // 2) == from_end
                    )
                    yield query_ids[matched], word_ids[matched], query_leaves[
                        query_ids[matched]
                    ] == self._leaves[word_ids[matched]]

    def _own_leaves(self, vectors: np.ndarray) -> np.ndarray:
        leaves = np.full(len(vectors), -1)
        for rows, starts, _ in self._trie.search(vectors, spend=False):
            leaves[rows] = starts
        return leaves


def _half_hashes(words: Ragged, lengths: np.ndarray, from_end: bool) -> np.ndarray:
    """Hash the first or last ``lengths`` letters of each word."""
    starts = words.offsets[1:] - lengths if from_end else words.offsets[:-1]
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    terms = (positions << 21 | words.values[concat_ranges(starts, lengths)]).astype(
        np.uint64
    ) * _ODD_MULTIPLIER
    prefix_sums = np.append(
        np.uint64(0), np.cumsum((terms ^ terms >> np.uint64(32)) * _ODD_MULTIPLIER)
    )
    return np.diff(prefix_sums[np.append(0, np.cumsum(lengths))])


def _half_keys(hashes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    return leaves << 32 | (hashes >> np.uint64(32)).astype(np.int64)


def _find_edit_positions(
    longer: Ragged, longer_ids: np.ndarray, shorter: Ragged, shorter_ids: np.ndarray
) -> np.ndarray:
    """Locate the one substitution or deletion from ``longer[longer_ids[i]]`` to ``shorter[shorter_ids[i]]``; -1 if none."""
    starts = longer.offsets[longer_ids]
    shorter_starts = shorter.offsets[shorter_ids]
    lengths = shorter.offsets[shorter_ids + 1] - shorter_starts
    deletions = longer.offsets[longer_ids + 1] - starts - lengths
    chars = shorter.values[concat_ranges(shorter_starts, lengths)]
    bounds = np.append(0, np.cumsum(lengths))
    prefix_diffs = np.append(
        np.flatnonzero(longer.values[concat_ranges(starts, lengths)] != chars),
        bounds[-1],
    )
    suffix_diffs = np.append(
        -1,
        np.flatnonzero(
            longer.values[concat_ranges(starts + deletions, lengths)] != chars
        ),
    )
    prefix_len = np.minimum(
        prefix_diffs[np.searchsorted(prefix_diffs, bounds[:-1])] - bounds[:-1], lengths
    )
    suffix_len = np.minimum(
        bounds[1:] - 1 - suffix_diffs[np.searchsorted(suffix_diffs, bounds[1:]) - 1],
        lengths,
    )
    return np.where(
        np.where(
            deletions == 1,
            prefix_len + suffix_len >= lengths,
            prefix_len + suffix_len == lengths - 1,
        ),
        prefix_len,
        -1,
    )
