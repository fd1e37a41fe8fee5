"""Near-duplicate detection for embeddings using spherical-cap filters over a random product code.

A filter is a direction, and a vector passes it if their cosine similarity exceeds a bound, that is, if it lies in a
cap around the direction. Similar vectors collide in some filters and unrelated ones almost never do. The directions
are the Cartesian product of a few small codebooks, so a vector's filters can be list-decoded from a billion
candidates without an exhaustive search (Becker, Ducas, Gama and Laarhoven, 2016).

Real embeddings often share a dominant direction and would all pass the filters around it. Such vectors are recentred
on an origin shifted towards their mean. This preserves distances but spreads out the directions. Vectors close to the
new origin have their caps widened in proportion to the increased angle to their near-duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    expr,
    lit,
    min_by,
    mode,
    xxhash64,
)

from beamledger.llm.batches import Ragged, limit_arrow_batches, concat_ranges
from beamledger.llm.frames import (
    is_sample_candidate,
    deduplicate_by_id,
    stage_dataframe,
    is_valid_vector,
)
from beamledger.llm.linking import link_items, with_representatives
from beamledger.operators.joins import lookup_join

_COSINES_PER_BATCH = 1 << 18

_DIRECTIONS_PER_VECTOR = 128

# (origin shift, codebook size divisor) pairs to try. Smaller codebooks compensate for the wider caps.
# With the origin any closer to the unit sphere, a linked pair could have any angle and no cap would be wide enough.
_TUNING_STEPS = ((0.35, 4), (0.55, 4), (0.7, 4), (0.7, 3), (0.7, 2))

# Tuning stops once dissimilar pairs collide at this rate or less, or filter lists would grow by more than this factor.
_LOW_COLLISION_RATE = 0.002
_LIST_GROWTH = 4

# Tolerance that exceeds the rounding error of any cosine.
_EPSILON = 1e-9


@dataclass(frozen=True)
class ProductCode:
    """``words ** blocks`` filter directions, with caps at least wide enough for about ``filters`` matches per vector.

    Each vector's cosine bound is at most ``reach`` times its best cosine, so no filter list is too short. The
    defaults give about 110 filters per vector and about 99% recall at a cosine of 0.93 (95% or more with a shifted
    origin), and near-perfect recall from 0.95 up. Lower thresholds need more filters or fewer blocks.
    """

    blocks: int = 3
    words: int = 1_024
    filters: int = 24
    reach: float = 0.92
    seed: int = 0

    def enlarged_for(self, num_vectors: int) -> ProductCode:
        """Return a copy with the codebook size doubled until there are at least 128 directions per vector.

        With a fixed code size, random collisions grow quadratically with the number of vectors. Larger codebooks
        do not reduce recall, since ``reach`` lengthens the filter lists accordingly.
        """
        num_words = self.words
        while num_words**self.blocks < _DIRECTIONS_PER_VECTOR * num_vectors:
            num_words *= 2
        return replace(self, words=num_words)

    def fitted_to(
        self, sample: np.ndarray, threshold: float
    ) -> tuple[ProductCode, np.ndarray] | None:
        """Tune a code and origin to reduce false positives on sampled unit vectors. Return None if nothing improves."""
        mean = sample.mean(axis=0)
        mean_norm = np.linalg.norm(mean)
        dissimilar_pairs = np.nonzero(np.triu(sample @ sample.T < threshold, 1))
        if mean_norm < _TUNING_STEPS[0][0] or not len(dissimilar_pairs[0]):
            return None
        baseline = self.decode(sample)
        best_params = None
        best_rate = collision_rate(baseline, *dissimilar_pairs)
        for shift, divisor in _TUNING_STEPS:
            if best_rate <= _LOW_COLLISION_RATE:
                break
            code = replace(self, words=max(2, self.words // divisor))
            origin = mean * min(1, shift / mean_norm)
            filter_lists = code.decode(sample, origin)
            if filter_lists.sizes.sum() > _LIST_GROWTH * baseline.sizes.sum():
                break
            if (rate := collision_rate(filter_lists, *dissimilar_pairs)) < best_rate:
                best_params, best_rate = (code, origin), rate
        return best_params

    def decode(self, vectors: np.ndarray, origin: np.ndarray | float = 0.0) -> Ragged:
        """Return the ids of the filters that each vector passes. Expects unit vectors of equal dimension.

        Vectors are centred on ``origin``, which is either a single point or one row per vector.
        """
        centred = vectors - origin
        norms = np.linalg.norm(centred, axis=1)
        padded_dim = max(128, 1 << (vectors.shape[1] - 1).bit_length())
        signs, codebooks = self.parts(padded_dim)
        # Vectors near the origin have long filter lists, so they need smaller batches.
        batch_size = max(
            1,
            int(_COSINES_PER_BATCH * min(norms.min(), 1) ** 3)
            // max(self.words, padded_dim),
        )
        results = [
            self._search(
                self.block_cosines(centred[rows] / norms[rows, None], signs, codebooks),
                padded_dim,
                norms[rows],
            )
            for rows in (
                slice(start, start + batch_size)
                for start in range(0, len(vectors), batch_size)
            )
        ]
        return Ragged.from_sizes(*map(np.concatenate, zip(*results)))

    def parts(self, padded_dim: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Generate the signs of three random Hadamard rotations and a codebook per block, with codewords as columns."""
        rng = np.random.default_rng([self.seed, padded_dim])
        signs = rng.choice([-1.0, 1.0], (3, padded_dim))
        codebooks = np.array_split(
            rng.normal(size=(padded_dim, self.words)), self.blocks
        )
        return signs, [
            codebook / np.linalg.norm(codebook, axis=0) / math.sqrt(self.blocks)
            for codebook in codebooks
        ]

    def block_cosines(
        self, vectors: np.ndarray, signs: np.ndarray, codebooks: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return, per block, each codeword's contribution to a vector's cosine with the directions that use it."""
        padded_dim = signs.shape[1]
        rotated = np.pad(vectors.T, ((0, padded_dim - vectors.shape[1]), (0, 0)))
        for sign_flips in signs:
            rotated = rotated * sign_flips[:, None] / math.sqrt(padded_dim)
            for level in range(padded_dim.bit_length() - 1):
                left, right = rotated.reshape(1 << level, 2, -1).swapaxes(0, 1)
                rotated = np.stack([left + right, left - right], axis=1).reshape(
                    padded_dim, -1
                )
        return [
            block.T @ codebook
            for block, codebook in zip(np.array_split(rotated, self.blocks), codebooks)
        ]

    def bounds(
        self, max_cosines: np.ndarray, padded_dim: int, norms: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Return each vector's minimum cosine for passing a filter, given its cosine with the nearest direction.

        The angle of a linked pair varies inversely with distance from the origin (``norms``), so the margin does too.
        """
        z_score = NormalDist().inv_cdf(min(0.5, self.filters / self.words**self.blocks))
        adjusted_reach = 1 - (1 - self.reach) / np.minimum(norms, 1)
        return np.minimum(
            math.sqrt(1 - math.exp(-(z_score**2) / (padded_dim - 1.5))),
            adjusted_reach * max_cosines,
        )

    def _search(
        self, cosines: list[np.ndarray], padded_dim: int, norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate codeword combinations block by block, pruning those that can no longer meet the cosine bound."""
        block_maxima = [block.max(axis=1) for block in cosines]
        margins = sum(block_maxima) - self.bounds(sum(block_maxima), padded_dim, norms)
        row_ids = np.arange(len(margins))
        filter_ids = np.zeros(len(margins), np.int64)
        slack = margins
        for block, block_max in zip(cosines, block_maxima):
            rows, codewords = np.nonzero(block >= (block_max - margins)[:, None])
            losses = block_max[rows] - block[rows, codewords]
            offsets = np.searchsorted(rows, np.arange(len(margins) + 1))
            counts = np.diff(offsets)[row_ids]
            paths = np.repeat(np.arange(len(row_ids)), counts)
            choices = concat_ranges(offsets[row_ids], counts)
            within_margin = losses[choices] <= slack[paths]
            paths = paths[within_margin]
            choices = choices[within_margin]
            row_ids = row_ids[paths]
            filter_ids = filter_ids[paths] * self.words + codewords[choices]
            slack = slack[paths] - losses[choices]
        return filter_ids, np.bincount(row_ids, minlength=len(margins))


def collision_rate(filter_lists: Ragged, left: np.ndarray, right: np.ndarray) -> float:
    """Return the fraction of the given pairs of filter lists that have a filter in common."""
    _, inverse, counts = np.unique(
        filter_lists.values, return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    incidence = np.zeros((len(filter_lists), np.count_nonzero(counts > 1)), np.float32)
    incidence[
        np.repeat(np.arange(len(filter_lists)), filter_lists.sizes)[is_shared],
        np.cumsum(counts > 1)[inverse[is_shared]] - 1,
    ] = 1
    return float(np.mean((incidence @ incidence.T)[left, right] > 0))


def link_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    code: ProductCode | None = None,
    sample_size: int = 256,
) -> DataFrame:
    """Link vectors that share a filter and have a cosine similarity of at least ``threshold``.

    Expects an integer ``vec_id`` and an ``embedding`` column. If ``within`` names a blocking column, only rows with
    the same value in it are compared; other columns are ignored. Returns one row per vector with ``vec_id``,
    ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the two ids are
    equal). If ``code`` is omitted, the default code is enlarged for the largest comparison group. Each group's origin
    is fitted on ``sample_size`` of its distinct vectors and then used to assign filters to the whole group.

    Pairs below the threshold are never linked, and identical vectors always are. A vector stays unlinked if it is
    null, empty or zero, has a null or non-finite component, or has a null in ``within``. Vectors of different
    dimensions are never linked. Rows with a null id are dropped, and duplicate ids are resolved by keeping the row
    that sorts first. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    if sample_size < 1:
        raise ValueError("The sample must hold at least one vector.")
    limit_arrow_batches(embeddings_df.sparkSession)
    blocking_key = lit(0) if within is None else col(within)
    deduped_df = deduplicate_by_id(
        embeddings_df.select(
            expr("bigint(vec_id) AS id"),
            col("embedding").alias("content"),
            blocking_key.alias("part"),
        ),
        "id",
    )
    if code is None:
        max_group_size = (
            deduped_df.where("part IS NOT NULL")
            .groupBy("part")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        code = ProductCode().enlarged_for(max_group_size or 0)
    is_valid = is_valid_vector("content") & col("part").isNotNull()
    scoped_df = deduped_df.where(is_valid).selectExpr(
        "id", "content", "struct(part, size(content) AS dimension) AS scope"
    )
    items_df = with_representatives(scoped_df, ["scope", "content"])
    distinct_df = items_df.where("id = representative")
    keyed_df = distinct_df.select("id", "content", xxhash64("scope").alias("scope"))
    with_params_df = lookup_join(
        keyed_df,
        stage_dataframe(_fit_scope_params(keyed_df, code, threshold, sample_size)),
        "scope",
        spread_by=["id"],
    )
    candidates_df = distinct_df.join(
        _assign_cells(with_params_df, code), "id"
    ).selectExpr(
        "id", "copies", "content", "scope.dimension AS size", "scope", "cells", "centre"
    )
    linked_df = link_items(
        items_df.drop("scope", "content"),
        stage_dataframe(candidates_df),
        partial(_CosineComparator, threshold=threshold),
    )
    return (
        linked_df.selectExpr("id AS vec_id", "n_links", "component_id")
        .union(deduped_df.where(~is_valid).selectExpr("id", "0", "id"))
        .withColumn("kept", expr("vec_id = component_id"))
    )


def _fit_scope_params(
    vectors_df: DataFrame, code: ProductCode, threshold: float, sample_size: int
) -> DataFrame:
    """Fit ``words`` and ``origin`` for each ``scope`` that benefits. Only a bounded sample per scope is shuffled."""
    schema = pa.schema(
        {"scope": pa.int64(), "words": pa.int32(), "origin": pa.list_(pa.float64())}
    )

    def fit_scope(candidates: pa.Table) -> pa.Table:
        sample = candidates.sort_by("lot").slice(0, sample_size)
        params = code.fitted_to(
            _CosineComparator(sample["content"].combine_chunks()).units(), threshold
        )
        if params is None:
            return schema.empty_table()
        fitted_code, origin = params
        return pa.table(
            [sample["scope"][:1], [fitted_code.words], [origin]], schema=schema
        )

    scope_counts_df = (
        vectors_df.groupBy("scope").agg(count("*").alias("rows")).where("rows > 2")
    )
    return (
        lookup_join(
            vectors_df,
            stage_dataframe(scope_counts_df),
            "scope",
            "inner",
            spread_by=["id"],
        )
        .withColumn("lot", xxhash64("id"))
        .where(is_sample_candidate(col("lot"), sample_size, col("rows")))
        .groupBy("scope")
        .applyInArrow(fit_scope, "scope long, words int, origin array<double>")
    )


def _assign_cells(vectors_df: DataFrame, code: ProductCode) -> DataFrame:
    """Return each vector's shared filters within its scope (``cells``) and their most frequent leader (``centre``)."""

    @arrow_udf("array<long>")
    def decode_filters(
        embeddings: pa.Array, codebook_sizes: pa.Array, origins: pa.Array
    ) -> pa.Array:
        shapes = np.column_stack(
            [embeddings.value_lengths(), codebook_sizes.fill_null(0)]
        )
        groups, filter_lists = [], []
        for dimension, fitted_words in np.unique(shapes, axis=0).tolist():
            group = np.flatnonzero((shapes == (dimension, fitted_words)).all(axis=1))
            origin = (
                origins.take(group).flatten().to_numpy().reshape(-1, dimension)
                if fitted_words
                else 0.0
            )
            group_code = replace(code, words=fitted_words or code.words)
            groups.append(group)
            filter_lists.append(
                group_code.decode(
                    _CosineComparator(embeddings.take(group)).units(), origin
                ).to_arrow()
            )
        return pa.concat_arrays(filter_lists).take(np.argsort(np.concatenate(groups)))

    decoded = stage_dataframe(
        vectors_df.select(
            "id", "scope", decode_filters("content", "words", "origin").alias("filters")
        )
    )
    postings_df = decoded.frame.selectExpr(
        "id", "explode(transform(filters, number -> xxhash64(scope, number))) AS cell"
    )
    shared_cells_df = (
        postings_df.groupBy("cell")
        .agg(count("*").alias("holders"), min_by("id", xxhash64("id")).alias("leader"))
        .where("holders > 1")
        .drop("holders")
    )
    return (
        lookup_join(
            postings_df,
            stage_dataframe(shared_cells_df),
            "cell",
            "inner",
            spread_by=["id"],
        )
        .groupBy("id")
        .agg(
            collect_set("cell").alias("cells"),
            mode("leader", deterministic=True).alias("centre"),
        )
    )


class _CosineComparator:
    """Compares valid vectors by cosine similarity."""

    def __init__(self, embeddings: pa.Array, threshold: float = 1.0) -> None:
        vectors = Ragged.from_arrow(embeddings)
        matrix = np.zeros((len(vectors), vectors.sizes.max()))
        matrix[np.arange(matrix.shape[1]) < vectors.sizes[:, None]] = vectors.values
        # Scaling by a power of two preserves cosines and prevents overflow or underflow when squaring.
        self._matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self._squares = np.einsum("ij,ij->i", self._matrix, self._matrix)
        self._threshold = threshold

    def units(self) -> np.ndarray:
        return self._matrix / np.sqrt(self._squares)[:, None]

    def screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unit_vectors = self.units()
        return unit_vectors[left] @ unit_vectors[right].T >= self._threshold - _EPSILON

    def linked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._cosines(left, right) >= self._threshold

    def close(self, members: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return whether each member is within half the threshold angle of its centre."""
        return (
            self._cosines(members, centres)
            >= math.sqrt((1 + self._threshold) / 2) + _EPSILON
        )

    def _cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = np.empty(len(left))
        batch_size = 1 + 65_536 // self._matrix.shape[1]
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            dot_products[batch] = np.einsum(
                "ij,ij->i", self._matrix[left[batch]], self._matrix[right[batch]]
            )
        return dot_products / np.sqrt(self._squares[left] * self._squares[right])
