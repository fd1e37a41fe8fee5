"""Nearest neighbours by Euclidean distance, with one vantage-point tree per shard.

A top-level tree, built on a bounded sample, partitions the space into *regions*. Within a region, vectors are sharded
by a hash of their id, so duplicates and clusters do not skew shard sizes. A query searches its own region first, and
then only the regions that the same relaxed triangle inequality cannot prune. Each task searches a run of a region's
shards for one block of queries, using the results from earlier shards to prune later ones. The per-task results are
then merged into a global top k. Vectors are serialized in single precision when that is lossless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    size,
    xxhash64,
)

from beamledger.llm.batches import Ragged
from beamledger.llm.frames import deduplicate_by_id, stage_dataframe, is_valid_vector
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import prevent_inlining, materialize, write_through
from beamledger.operators.ranking import top_k
from beamledger.session import get_shuffle_partitions

# Exceeds the relative rounding error of any computed distance.
_DISTANCE_TOLERANCE = 1e-9

# Maximum shards per run. Also the number of runs created before any run gets a second shard.
_SHARDS_PER_RUN = 16

# Total vector components per batch of queries traversing a tree. Bounds the memory used by a search.
_BATCH_VALUES = 1 << 18

_SAMPLES_PER_REGION = 32
_MAX_TOP_TREES = 64

# Sentinel region id for index rows that hold a top-level tree.
_TOP_TREE_ID = -1

_TREE_SCHEMA = "dimension int, region int, shard long, ids binary, points binary, vantages binary, radii binary"
_QUERY_BLOCK_SCHEMA = "dimension int, region int, block long, query_ids binary, queries binary, reaches binary"

Neighbours = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VantageTree:
    """A balanced vantage-point tree whose leaves are contiguous, equal-sized slices of ``points``.

    Internal node ``n`` has two children: ``2n + 1`` for the points within ``radii[n]`` of point ``vantages[n]``, and
    ``2n + 2`` for those at least that far away.
    """

    ids: np.ndarray
    points: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> VantageTree:
        """Split at the median distance from the point farthest from the centroid, until leaves fit ``leaf_size``."""
        order = np.arange(len(ids))
        vantages = []
        radii = []
        for level in range(((len(ids) - 1) // leaf_size).bit_length()):
            offsets = _split_offsets(len(ids), 2 << level)
            for low, middle, high in zip(offsets[::2], offsets[1::2], offsets[2::2]):
                node_points = points[order[low:high]]
                vantage = _euclidean_distances(
                    node_points, node_points.mean(axis=0)
                ).argmax()
                distances = _euclidean_distances(node_points, node_points[vantage])
                distance_order = np.argsort(distances, kind="stable")
                vantages.append(order[low + vantage])
                radii.append(distances[distance_order[middle - low]])
                order[low:high] = order[low:high][distance_order]
        return cls(
            ids[order],
            points[order],
            np.argsort(order)[vantages],
            np.array(radii, np.float64),
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        factor: float,
        known: Neighbours | None = None,
    ) -> Neighbours:
        """Return the ids and distances of each query's ``k`` nearest neighbours, merged with ``known`` results.

        All queries traverse the tree as one batch. Each scans its own leaf first, and then enters a branch only if the
        triangle inequality's lower bound for it, times ``factor``, is within the query's current ``k``-th distance.
        Missing neighbours have infinite distance.
        """
        offsets = _split_offsets(len(self.ids), len(self.radii) + 1)
        best_ids, best_dists = known or (
            np.zeros((len(queries), k), np.int64),
            np.full((len(queries), k), np.inf),
        )
        query_sq_norms, point_sq_norms = (
            np.einsum("ij,ij->i", matrix, matrix) for matrix in (queries, self.points)
        )

        def scan_leaf(leaf_id: int, query_idx: np.ndarray) -> None:
            leaf = slice(offsets[leaf_id], offsets[leaf_id + 1])
            sq_sums = query_sq_norms[query_idx, None] + point_sq_norms[leaf]
            is_candidate = (
                sq_sums * (1 - _DISTANCE_TOLERANCE)
                - 2 * queries[query_idx] @ self.points[leaf].T
                <= best_dists[query_idx, -1:] ** 2
            )
            query_idx = query_idx[is_candidate.any(axis=1)]
            is_candidate = is_candidate[is_candidate.any(axis=1)]
            rows, columns = np.nonzero(is_candidate)
            leaf_dists = np.full(is_candidate.shape, np.inf)
            leaf_dists[rows, columns] = _euclidean_distances(
                queries[query_idx[rows]], self.points[leaf][columns]
            )
            distances = np.hstack([best_dists[query_idx], leaf_dists])
            ids = np.hstack(
                [best_ids[query_idx], np.broadcast_to(self.ids[leaf], leaf_dists.shape)]
            )
            nearest = np.lexsort((ids, distances))[:, :k]
            best_ids[query_idx], best_dists[query_idx] = (
                np.take_along_axis(arr, nearest, 1) for arr in (ids, distances)
            )

        query_leaves = self.homes(queries)
        for leaf in np.unique(query_leaves):
            scan_leaf(leaf, np.flatnonzero(query_leaves == leaf))
        for leaf, query_idx in self.other_leaves(
            queries, query_leaves, best_dists[:, -1], factor
        ):
            scan_leaf(leaf, query_idx)
        return best_ids, best_dists

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf that each query falls into."""
        nodes = np.zeros(len(queries), np.int64)
        for _ in range(len(self.radii).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    _euclidean_distances(queries, self.points[self.vantages[nodes]])
                    > self.radii[nodes]
                )
            )
        return nodes - len(self.radii)

    def other_leaves(
        self,
        queries: np.ndarray,
        query_leaves: np.ndarray,
        reaches: np.ndarray,
        factor: float,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries from other leaves that must also scan it.

        The caller may shrink the search radii in ``reaches`` during iteration.
        """
        num_internal = len(self.radii)
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_idx, lower_bounds = stack.pop()
            must_visit = (lower_bounds * factor <= reaches[query_idx]) & (
                query_leaves[query_idx] != node - num_internal
            )
            query_idx = query_idx[must_visit]
            lower_bounds = lower_bounds[must_visit]
            if not len(query_idx):
                continue
            if node >= num_internal:
                yield node - num_internal, query_idx
                continue
            distances = _euclidean_distances(
                queries[query_idx], self.points[self.vantages[node]]
            )
            radius = self.radii[node]
            tolerance = _DISTANCE_TOLERANCE * (distances + radius)
            stack.append(
                (
                    2 * node + 2,
                    query_idx,
                    np.maximum(lower_bounds, radius - distances - tolerance),
                )
            )
            stack.append(
                (
                    2 * node + 1,
                    query_idx,
                    np.maximum(lower_bounds, distances - radius - tolerance),
                )
            )


def build_index(
    embeddings: DataFrame,
    shard_values: int = 1 << 19,
    leaf_size: int = 32,
    sample_values: int = 1 << 22,
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``, with one row per tree. It can be saved and searched later.

    Every valid vector is indexed, in shards of about ``shard_values`` components. Only the top-level tree is fitted on
    a sample, of about ``sample_values`` components. Vectors that are null, empty or zero, or have a null or non-finite
    component, are excluded. Rows with a null id are dropped, duplicate ids keep the smallest row, and other columns
    are ignored.
    """
    if leaf_size < 2:
        raise ValueError("A leaf must have room for two vectors.")
    vectors = _filter_valid_vectors(embeddings)
    sizes = stage_dataframe(
        vectors.groupBy("dimension").agg(F.sum("dimension").alias("values"))
    )
    sample = lookup_join(vectors, sizes, "dimension", spread_by=["id"]).where(
        (xxhash64("id", lit(_TOP_TREE_ID)) / 2.0**64 + 0.5) * col("values")
        <= sample_values
    )
    top_trees = materialize(
        sample.groupBy("dimension").applyInArrow(
            lambda rows: _build_top_tree_row(rows, shard_values), _TREE_SCHEMA
        )
    )
    shards = _partition_vectors(
        vectors.withColumn("region", prevent_inlining(_build_router(top_trees)()[0])),
        shard_values,
    )
    return materialize(
        shards.applyInArrow(lambda rows: _build_tree_row(rows, leaf_size), _TREE_SCHEMA)
    ).union(top_trees)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = 2.0,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the distance. A ``factor`` of 1 gives an exact search. Larger values prune more, and return neighbours
    at most ``factor`` times as far as the true ones. Queries follow the schema and validation rules of ``build_index``
    and are shuffled in blocks of about ``block_values`` components. A query is compared with vectors of the same
    dimension, excluding the one with its own id, and gets all of them if there are fewer than ``k``. Ties are broken
    by the smaller id. The result is empty if either input is empty.
    """
    if k < 1 or factor < 1:
        raise ValueError("Both k and the factor must be at least 1.")

    def select_nearest(found: DataFrame) -> DataFrame:
        return top_k(found, ["query_id"], ["score", "vec_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    valid_queries = _filter_valid_vectors(queries)
    route = _build_router(index.where(col("region") == _TOP_TREE_ID))
    initial_probes = valid_queries.withColumns(
        {"region": prevent_inlining(route()[0]), "reach": lit(np.inf)}
    )
    initial_results = write_through(
        select_nearest(_visit_regions(index, initial_probes, k, factor, block_values))
    )
    search_radii = initial_results.where(col("rank") == k).selectExpr(
        "query_id AS id", "score AS reach"
    )
    bounded_queries = valid_queries.join(search_radii, "id", "left").withColumn(
        "reach", coalesce("reach", lit(np.inf))
    )
    extra_probes = bounded_queries.withColumn("region", explode(route(factor)))
    return select_nearest(
        initial_results.drop("rank").union(
            _visit_regions(index, extra_probes, k, factor, block_values)
        )
    )


def compute_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the ``exact`` neighbours (from a search with factor 1) that appear in ``found``."""
    hits = exact.join(
        found.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_id(
        vectors.selectExpr("bigint(vec_id) AS id", "embedding"), "id"
    )
    return deduplicated.where(is_valid_vector("embedding")).withColumn(
        "dimension", size("embedding")
    )


def _build_router(top_trees: DataFrame) -> Callable[..., Column]:
    """Return a function that lists an ``embedding``'s own region or, given a factor, the others within its ``reach``.

    Each vector dimension has one top-level tree, holding a small subset of its sample. Only the largest trees are sent
    to every task; vectors of any other dimension fall into a single region.
    """
    rows = (
        top_trees.orderBy(desc(length("radii")), "dimension")
        .limit(_MAX_TOP_TREES)
        .collect()
    )
    trees = {row.dimension: _deserialize_tree(row) for row in rows}
    single_region_tree = VantageTree(*[np.zeros(0)] * 4)

    def route(factor: float | None = None) -> Column:
        @arrow_udf("array<int>")
        def list_regions(embeddings: pa.Array, reaches: pa.Array) -> pa.Array:
            dimensions = embeddings.value_lengths().to_numpy()
            assignments = [np.zeros((2, 0), np.int64)]
            for dimension in np.unique(dimensions):
                positions = np.flatnonzero(dimensions == dimension)
                tree = trees.get(dimension, single_region_tree)
                points = _matrix(embeddings.take(positions))
                primary_regions = tree.homes(points)
                if factor is None:
                    assignments.append([positions, primary_regions])
                    continue
                for region, query_idx in tree.other_leaves(
                    points, primary_regions, reaches.to_numpy()[positions], factor
                ):
                    assignments.append(
                        [positions[query_idx], np.full(len(query_idx), region)]
                    )
            row_idx, region_ids = np.hstack(assignments)
            regions_by_row = region_ids[np.argsort(row_idx)].astype(np.int32)
            return Ragged.from_sizes(
                regions_by_row, np.bincount(row_idx, minlength=len(embeddings))
            ).to_arrow()

        return list_regions("embedding", "dimension" if factor is None else "reach")

    return route


def _partition_vectors(vectors: DataFrame, part_values: int) -> GroupedData:
    """Group vectors by ``dimension``, ``region`` and ``part``, a hash bucket of about ``part_values`` components."""
    part_counts = vectors.groupBy("dimension", "region").agg(
        ceil(F.sum("dimension") / part_values).alias("parts")
    )
    with_counts = lookup_join(
        vectors, stage_dataframe(part_counts), ["dimension", "region"], spread_by=["id"]
    )
    return with_counts.withColumn("part", expr("pmod(xxhash64(id), parts)")).groupBy(
        "dimension", "region", "part"
    )


def _visit_regions(
    index: DataFrame, visits: DataFrame, k: int, factor: float, block_values: int
) -> DataFrame:
    """Return each query's nearest neighbours within ``reach`` from every run of shards in its target ``region``."""
    blocks = materialize(
        _partition_vectors(visits, block_values).applyInArrow(
            _build_query_block_row, _QUERY_BLOCK_SCHEMA
        )
    )
    region_keys = ["dimension", "region"]
    counts = stage_dataframe(
        index.groupBy(*region_keys)
        .agg(expr(f"max(shard) DIV {_SHARDS_PER_RUN} + 1 AS runs"))
        .join(
            blocks.groupBy(*region_keys).agg(expr("max(block) + 1 AS blocks")),
            region_keys,
        )
    )

    def group_by_task(df: DataFrame, *task_exprs: str) -> GroupedData:
        task_keys = [*region_keys, "block", "run"]
        keyed_df = (
            lookup_join(df, counts, region_keys, "inner")
            .selectExpr("*", *task_exprs)
            .drop("runs", "blocks")
        )
        return keyed_df.repartition(
            get_shuffle_partitions(df.sparkSession), *task_keys
        ).groupBy(*task_keys)

    return (
        group_by_task(
            index, "shard % runs AS run", "explode(sequence(0L, blocks - 1)) AS block"
        )
        .cogroup(group_by_task(blocks, "explode(sequence(0L, runs - 1)) AS run"))
        .applyInArrow(
            lambda trees, block: _search_trees(trees, block, k, factor),
            "query_id long, vec_id long, score double",
        )
    )


def _matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        Ragged.from_arrow(embeddings)
        .values.astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _partition_key_columns(
    rows: pa.Table, part_column: str
) -> dict[str, pa.ChunkedArray]:
    return {
        "dimension": rows["dimension"][:1],
        "region": rows["region"][:1],
        part_column: rows["part"][:1],
    }


def _packed(place: dict, arrays: dict[str, np.ndarray]) -> pa.Table:
    return pa.table(
        place | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _build_top_tree_row(sample: pa.Table, shard_values: int) -> pa.Table:
    """Build a tree without leaf points, with about one region per run of shards, or per shard if there are few."""
    points = _matrix(sample.sort_by("id")["embedding"])
    num_shards = -(-sample["values"][0].as_py() // shard_values)
    target_regions = min(
        max(num_shards // _SHARDS_PER_RUN, min(num_shards, _SHARDS_PER_RUN)),
        len(points) // _SAMPLES_PER_REGION,
    )
    num_regions = 1 << max(target_regions.bit_length() - 1, 0)
    tree = VantageTree.build(
        np.arange(len(points)), points, -(-len(points) // num_regions)
    )
    retained_idx = np.append(tree.vantages, 0)
    top_tree = VantageTree(
        retained_idx, tree.points[retained_idx], np.arange(len(tree.radii)), tree.radii
    )
    return _packed(
        {
            "dimension": sample["dimension"][:1],
            "region": np.int32([_TOP_TREE_ID]),
            "shard": [0],
        },
        vars(top_tree),
    )


def _build_tree_row(rows: pa.Table, leaf_size: int) -> pa.Table:
    rows = rows.sort_by("id")
    tree = VantageTree.build(
        rows["id"].to_numpy(), _matrix(rows["embedding"]), leaf_size
    )
    return _packed(
        _partition_key_columns(rows, "shard"),
        vars(tree) | {"points": _downcast_if_lossless(tree.points)},
    )


def _build_query_block_row(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    search_radii = rows["reach"].to_numpy()
    points = _downcast_if_lossless(_matrix(rows["embedding"]))
    return _packed(
        _partition_key_columns(rows, "block"),
        {"query_ids": ids, "queries": points, "reaches": search_radii},
    )


def _downcast_if_lossless(points: np.ndarray) -> np.ndarray:
    """Cast the points to float32, unless that would change any value."""
    with np.errstate(over="ignore"):
        downcast = points.astype(np.float32)
    return downcast if (downcast == points).all() else points


def _unpack_points(packed: bytes, count: int, dimension: int) -> np.ndarray:
    """Deserialize float32 or float64 points into a float64 matrix."""
    return (
        np.frombuffer(packed, f"f{len(packed) // (count * dimension)}")
        .astype(np.float64)
        .reshape(count, dimension)
    )


def _deserialize_tree(row: dict) -> VantageTree:
    ids, vantages = (np.frombuffer(row[name], np.int64) for name in ("ids", "vantages"))
    return VantageTree(
        ids,
        _unpack_points(row["points"], len(ids), row["dimension"]),
        vantages,
        np.frombuffer(row["radii"]),
    )


def _search_trees(trees: pa.Table, block: pa.Table, k: int, factor: float) -> pa.Table:
    if not (len(trees) and len(block)):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    (block_row,) = block.to_pylist()
    query_ids = np.frombuffer(block_row["query_ids"], np.int64)
    queries = _unpack_points(
        block_row["queries"], len(query_ids), block_row["dimension"]
    )
    batch_indices = np.array_split(
        np.arange(len(queries)), min(len(queries), 1 + queries.size // _BATCH_VALUES)
    )
    # Seed each query's results with its own id just beyond its search radius. These sentinels prune like real
    # neighbours at that distance and are filtered out at the end.
    sentinel_dists = np.nextafter(np.frombuffer(block_row["reaches"]), np.inf)
    sentinels = [np.tile(arr[:, None], k + 1) for arr in (query_ids, sentinel_dists)]
    batches, results = [queries[idx] for idx in batch_indices], [
        tuple(arr[idx] for arr in sentinels) for idx in batch_indices
    ]
    for row_idx in np.argsort(trees["shard"]):
        tree = _deserialize_tree(*trees.slice(row_idx, 1).to_pylist())
        results = [
            tree.search(batch, k + 1, factor, previous)
            for batch, previous in zip(batches, results)
        ]
    neighbours, distances = map(np.concatenate, zip(*results))
    valid_idx = np.nonzero(np.isfinite(distances) & (neighbours != query_ids[:, None]))
    return pa.table(
        {
            "query_id": query_ids[valid_idx[0]],
            "vec_id": neighbours[valid_idx],
            "score": distances[valid_idx],
        }
    )


def _split_offsets(count: int, num_parts: int) -> np.ndarray:
    return np.arange(num_parts + 1) * count // num_parts


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
