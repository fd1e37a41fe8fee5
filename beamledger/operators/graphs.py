"""Pointer chain resolution and connected components, computed in a logarithmic number of passes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure, write_through


def find_chain_ends(pointers: DataFrame) -> DataFrame:
    """Resolve ``node`` -> ``target`` pointers, one per node, to their terminal nodes using pointer jumping.

    A chain ends at a node that has no pointer or points to itself. The result has ``node``, ``end`` and
    ``hops``; the last two are null for a node that is in a cycle or leads into one. Each pass doubles the distance
    covered, and a pass that resolves no chain means that only cycles remain.
    """
    paths = measure(
        pointers.selectExpr(
            "node", "target", "bigint(node != target) AS hops", "node = target AS ended"
        )
    )
    unresolved_count = None
    while unresolved_count != 0:
        successors = paths.view(
            lambda df: df.toDF("target", "next_target", "next_hops", "next_ended")
        )
        extended_paths = lookup_join(
            paths.frame.where("NOT ended"), successors, "target"
        ).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        paths = measure(extended_paths.union(paths.frame.where("ended")), write_through)
        previous_count = unresolved_count
        unresolved_count = paths.frame.where("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return paths.frame.selectExpr(
        "node", "if(ended, target, NULL) AS end", "if(ended, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame | Measured) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id connected to it.

    ``edges`` has string or numeric ids in ``node`` and ``other``. Each task runs union-find on its partition, every
    node is assigned its smallest root, and the edges between different roots form the much smaller contracted graph
    for the next pass.
    """
    graph = measure(
        edges if isinstance(edges, Measured) else edges.select("node", "other")
    )
    if graph.tasks == 1:
        return _find_local_roots(graph.frame.coalesce(1))
    roots = _find_min_roots(graph)
    edges_to_roots = lookup_join(graph.frame, roots, "node").selectExpr(
        "other AS node", "component AS other"
    )
    contracted_edges = (
        lookup_join(edges_to_roots, roots, "node")
        .where("component != other")
        .selectExpr(
            "least(component, other) AS node", "greatest(component, other) AS other"
        )
        .distinct()
    )
    merged = connected_components(write_through(contracted_edges)).toDF(
        "component", "merged"
    )
    return lookup_join(roots.frame, merged, "component").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _find_min_roots(graph: Measured) -> Measured:
    local_roots = _find_local_roots(
        graph.frame.repartitionByRange(graph.tasks, "node", "other")
    )
    chain_ends = find_chain_ends(
        local_roots.groupBy("node").agg(F.min("component").alias("target"))
    )
    return measure(chain_ends.selectExpr("node", "end AS component"))


def _find_local_roots(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()
    return edges.mapInArrow(_union_find, f"node {node_type}, component {node_type}")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[str | int, str | int] = {}

    def find_root(node: str | int) -> str | int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        node_type = batch["node"].type
        for edge in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if nodes := list(parents):
        yield pa.record_batch(
            [nodes, list(map(find_root, nodes))],
            pa.schema({"node": node_type, "component": node_type}),
        )
