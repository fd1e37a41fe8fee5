"""Build a trie of conversation prefixes, with the prefix cache savings for each subtree.

Conversations are encoded as paths of turn digests and range-partitioned on sampled splitters. A node's members form a
contiguous range of the sorted paths, so only nodes on a splitter's path can span shards. The trie of the splitters is
broadcast. Each shard emits partial aggregates for the splitter trie nodes it touches and computes all its other nodes
in full; the partial aggregates are then merged. This avoids skew: a prefix shared by a third of all conversations is
spread over a third of the shards.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    lpad,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from beamledger.llm.batches import Ragged, concat_ranges, utf8_bytes
from beamledger.llm.frames import stage_dataframe
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, write_through
from beamledger.operators.ranking import with_running_totals
from beamledger.session import broadcast_bytes, get_max_task_rows

# A path step encodes one turn: 128 bits of the SHA-256 of its role and text, plus its size. The root is all zeros.
_STEP_DTYPE = np.dtype([("digest", "V16"), ("size", ">u4")])

_MIN_STEPS_PER_SHARD = 2_000
_SAMPLES_PER_SHARD = 64

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS)
_PARTIAL_NODES_SCHEMA = (
    ", ".join(
        f"{name} long" for name in (*_NODE_COLUMNS, "joint", "parent_joint", "shard")
    )
    + ", ends array<long>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a prefix of turns, whose members are the conversations that start with it.

    - ``nodes``: keyed by ``conv_id`` (the minimum member id) and ``depth``, with ``parent_conv_id`` (null for the
      root); ``n_convs`` (member count); ``n_children``; ``n_leaves`` and ``saved_tokens`` over the subtree including
      the node itself, where each node saves the size of its last turn times ``n_convs - 1``; and ``ends_sha256``, the
      digest of the ascending, comma-separated ids of the conversations that end at the node.
    - ``endings``: one row per conversation (``member``), with the ``conv_id`` and ``depth`` of its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are compared by role and text, with nulls treated as empty strings. ``size`` defaults to the text length in
    code points. Turns are ordered by ``turn``, nulls first, with ties broken by role and text; duplicate rows count as
    repeated turns. A ``conv_id`` in ``conversations`` with no turns belongs only to the root. Rows with a null id and
    extra columns are ignored. If there are no conversations, the trie has no nodes.

    Texts are never truncated, but only 20 bytes per turn are shuffled and grouped by conversation.
    """
    paths = _build_paths(turns, conversations, length("text") if size is None else size)
    splitter_trie = _build_splitter_trie(paths)
    num_shards = len(splitter_trie.splitters) + 1
    broadcast_trie = turns.sparkSession.sparkContext.broadcast(splitter_trie)

    @arrow_udf("int")
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array(
            map(
                broadcast_trie.value.shard_of,
                zip(path.to_pylist(), conv_id.to_pylist()),
            ),
            pa.int32(),
        )

    def build_nodes(shard: pa.Table) -> pa.Table:
        return _build_shard_nodes(shard, broadcast_trie.value)

    sharded = paths.frame.withColumn(
        "shard", assign_shard("path", "conv_id")
    ).repartitionById(num_shards, "shard")
    shard_nodes = write_through(
        sharded.groupBy("shard").applyInArrow(build_nodes, _PARTIAL_NODES_SCHEMA)
    )
    merged = stage_dataframe(
        _merge_partial_nodes(shard_nodes.where("joint IS NOT NULL"))
    )
    local_nodes = shard_nodes.where("joint IS NULL").withColumn(
        "ends_sha256", sha2(_concat_ids("ends"), 256)
    )
    nodes = _with_min_conv_id(
        local_nodes.unionByName(merged.frame, allowMissingColumns=True),
        merged,
        "parent_",
    )
    endings = _with_min_conv_id(
        shard_nodes.select(
            explode("ends").alias("member"), "conv_id", "depth", "joint"
        ),
        merged,
    )
    return PrefixTrie(
        nodes.select(*_NODE_COLUMNS, "ends_sha256"),
        endings.select("member", "conv_id", "depth"),
    )


class SplitterTrie:
    """A trie of the splitters, the ``(path, conv_id)`` lower bounds of the shards.

    Its nodes are *boundary nodes*, identified by the ``joint`` column. Each is owned by the shard of the last splitter
    that passes through it. That shard holds the node's last member, so it can determine whether the node has children,
    and it is the only shard that counts the node itself.
    """

    def __init__(self, splitters: Iterable[tuple[bytes, float]]) -> None:
        self.splitters = sorted(set(splitters))
        self.owners: dict[int, int] = {}
        self._children: dict[tuple[int, bytes], int] = {}
        for shard_id, (path, _) in enumerate(self.splitters, 1):
            node_id = -1
            for step in _iter_steps(path):
                node_id = self._children.setdefault(
                    (node_id, step), len(self._children)
                )
                self.owners[node_id] = shard_id

    def shard_of(self, key: tuple[bytes, int]) -> int:
        """Return the shard id for a ``(path, conv_id)`` key."""
        return bisect_right(self.splitters, key)

    def joints_on(self, path: bytes) -> Iterator[int]:
        """Yield the boundary node ids along a path, from the root until the path leaves the splitter trie."""
        node_id = -1
        for step in _iter_steps(path):
            if (node_id := self._children.get((node_id, step))) is None:
                return
            yield node_id


def _iter_steps(path: bytes) -> Iterator[bytes]:
    return (
        path[start : start + _STEP_DTYPE.itemsize]
        for start in range(0, len(path), _STEP_DTYPE.itemsize)
    )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> Measured:
    """Build one ``path`` per ``conv_id``. Texts are needed for sorting only in conversations with tied turns."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = sha2(concat_ws(":", length(role), role, text), 256)
    size_hex = lpad(F.hex(greatest(size.cast("int"), lit(0))), 8, "0")
    step = concat(substring(digest, 1, 32), size_hex)
    conv_id = col("conv_id").cast("long").alias("conv_id")
    steps = turns.select(
        conv_id, "turn", role.alias("role"), text.alias("text"), step.alias("step")
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )

    def aggregate_paths(df: DataFrame, *sort_cols: str) -> DataFrame:
        sorted_steps = sort_array(
            collect_list(when(col("role").isNotNull(), struct(*sort_cols, "step")))
        )
        path = unhex(
            concat(
                lit("00" * _STEP_DTYPE.itemsize), array_join(sorted_steps["step"], "")
            )
        )
        has_ties = F.size(array_distinct(sorted_steps["turn"])) < F.size(sorted_steps)
        return (
            df.where("conv_id IS NOT NULL")
            .groupBy("conv_id")
            .agg(path.alias("path"), has_ties.alias("tied"))
        )

    paths = stage_dataframe(aggregate_paths(steps, "turn"))
    tied_ids = paths.view(lambda df: df.where("tied").select("conv_id"))
    if tied_ids.frame.isEmpty():
        return paths.view(lambda df: df.drop("tied"))
    resolved = write_through(
        aggregate_paths(
            lookup_join(steps, tied_ids, "conv_id", "semi"), "turn", "role", "text"
        )
    )
    return paths.view(lambda df: df.where("NOT tied").union(resolved).drop("tied"))


def _build_splitter_trie(paths: Measured) -> SplitterTrie:
    """Build a splitter trie that roughly balances the number of steps per shard."""
    spark = paths.frame.sparkSession
    steps_per_task = (
        paths.size
        // _STEP_DTYPE.itemsize
        // (2 * spark.sparkContext.defaultParallelism)
    )
    steps_per_shard = min(
        get_max_task_rows(spark), max(steps_per_task, _MIN_STEPS_PER_SHARD)
    )
    # Sample paths with probability proportional to their length, and weight them to represent the unsampled paths.
    num_steps = length("path") / _STEP_DTYPE.itemsize
    stride = steps_per_shard / _SAMPLES_PER_SHARD
    sample = paths.frame.where(
        (xxhash64("conv_id") / 2.0**64 + 0.5) * stride < num_steps
    )
    weighted = paths.bound(
        sample.withColumn("weight", greatest(num_steps, lit(stride))), wider_by=8
    )
    splitters = stage_dataframe(
        with_running_totals(weighted, [], ["path", "conv_id"], "weight")
        .where(
            f"floor(running / {steps_per_shard}) > floor((running - weight) / {steps_per_shard})"
        )
        .select("path", "conv_id")
    )
    # Any prefix of a path is also a valid splitter, so truncate paths to keep the trie within the broadcast limit.
    max_bytes = (
        splitters.widest
        if splitters.broadcastable
        else broadcast_bytes(spark) // splitters.rows
    )
    prefix_len = max(max_bytes // _STEP_DTYPE.itemsize, 2) * _STEP_DTYPE.itemsize
    rows = splitters.frame.select(
        substring("path", 1, prefix_len), "conv_id", length("path") > prefix_len
    ).collect()
    return SplitterTrie(
        (bytes(path), math.inf if truncated else conv_id)
        for path, conv_id, truncated in rows
    )


def _build_shard_nodes(shard: pa.Table, splitter_trie: SplitterTrie) -> pa.Table:
    """Return one row per node with a member in the shard. Rows for boundary nodes hold partial aggregates."""
    shard_id = shard["shard"][0].as_py()
    shard = shard.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    conv_ids = shard["conv_id"].to_numpy()
    path_bytes = utf8_bytes(shard["path"].combine_chunks())
    steps = Ragged(
        path_bytes.values.view(_STEP_DTYPE), path_bytes.offsets // _STEP_DTYPE.itemsize
    )
    rows = steps.owners
    depths = concat_ranges(np.zeros(len(steps), np.int64), steps.sizes)

    # Once a path diverges from the previous path, each remaining step starts a new node.
    prev_rows = np.maximum(rows - 1, 0)
    matches = (rows > 0) & (depths < steps.sizes[prev_rows])
    matches[matches] = (
        steps.values[matches]
        == steps.values[(steps.offsets[prev_rows] + depths)[matches]]
    )
    cum_mismatches = np.append(0, np.cumsum(~matches))
    is_new_node = cum_mismatches[1:] > cum_mismatches[steps.offsets[rows]]
    node_starts = np.flatnonzero(is_new_node)

    # Nodes are numbered in preorder. At each depth, a node's steps directly follow the step that starts it.
    by_depth = np.argsort(depths, kind="stable")
    cum_nodes = np.cumsum(is_new_node)
    node_ids = np.empty_like(cum_nodes)
    node_ids[by_depth] = (cum_nodes[by_depth[is_new_node[by_depth]]] - 1)[
        np.cumsum(is_new_node[by_depth]) - 1
    ]
    member_counts = np.bincount(node_ids)
    parents = node_ids[node_starts[1:] - 1]
    min_conv_ids = np.full(len(node_starts), np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, node_ids, conv_ids[rows])

    boundary_ids = np.full(len(node_starts), -1)
    is_owned = np.ones(len(node_starts), bool)
    for row in (0, len(steps) - 1):
        for i, boundary_id in enumerate(
            splitter_trie.joints_on(path_bytes[row].tobytes()), steps.offsets[row]
        ):
            boundary_ids[node_ids[i]], is_owned[node_ids[i]] = (
                boundary_id,
                splitter_trie.owners[boundary_id] == shard_id,
            )

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return (
            prefix_sums[cum_nodes[steps.offsets[rows[node_starts] + member_counts] - 1]]
            - prefix_sums[:-1]
        )

    parent_boundary_ids = np.append(-1, boundary_ids[parents])
    is_root = np.arange(len(node_starts)) == 0
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": depths[node_starts],
            "parent_conv_id": pa.array(
                np.append(0, min_conv_ids[parents]), mask=is_root
            ),
            "n_convs": member_counts,
            "n_children": np.bincount(
                parents[is_owned[1:]], minlength=len(node_starts)
            ),
            "n_leaves": sum_subtrees(
                is_owned & (np.bincount(parents, minlength=len(node_starts)) == 0)
            ),
            "saved_tokens": sum_subtrees(
                (member_counts - is_owned) * steps.values["size"][node_starts]
            ),
            "joint": pa.array(boundary_ids, mask=boundary_ids < 0),
            "parent_joint": pa.array(parent_boundary_ids, mask=parent_boundary_ids < 0),
            "shard": np.full(len(node_starts), shard_id),
            "ends": Ragged.from_sizes(
                conv_ids, np.bincount(node_ids[steps.offsets[1:] - 1])
            ).to_arrow(),
        }
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates into one row per boundary node."""
    totals = partial_nodes.groupBy("joint", "parent_joint", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    digests = (
        partial_nodes.where("size(ends) > 0")
        .select("joint", "shard", _concat_ids("ends").cast("binary").alias("ids"))
        .repartition("joint")
        .sortWithinPartitions("joint", "shard")
        .mapInArrow(_compute_digests, "joint long, ends_sha256 string")
    )
    return totals.join(digests, "joint", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _with_min_conv_id(
    df: DataFrame, boundary_nodes: Measured, prefix: str = ""
) -> DataFrame:
    """Set ``<prefix>conv_id`` to the node's minimum member id across all shards where ``<prefix>joint`` is not null."""
    min_conv_ids = boundary_nodes.view(
        lambda nodes: nodes.selectExpr(f"joint AS {prefix}joint", "conv_id AS least")
    )
    joined = lookup_join(df, min_conv_ids, f"{prefix}joint")
    return joined.withColumn(f"{prefix}conv_id", coalesce("least", f"{prefix}conv_id"))


def _concat_ids(ids_col: str) -> Column:
    return array_join(col(ids_col).cast("array<string>"), ",")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each boundary node's per-shard id lists in ascending order, since SHA-256 digests cannot be merged."""
    id_lists = (
        row
        for batch in batches
        for row in zip(batch["joint"].to_pylist(), batch["ids"])
    )
    for boundary_id, group in groupby(id_lists, lambda row: row[0]):
        digest = hashlib.sha256(next(group)[1].as_py())
        for _, ids in group:
            digest.update(b"," + ids.as_py())
        yield pa.record_batch(
            {"joint": [boundary_id], "ends_sha256": [digest.hexdigest()]}
        )
