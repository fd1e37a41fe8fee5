"""Exact link counts and connected components for similarity joins, without materializing pairs.

A similarity join buckets items into cells so that similar items share a cell. Cells can be heavily skewed, so:

- Exact duplicates are collapsed into one item, weighted by its number of copies.
- Items close enough to a common centre that every pair must be linked form a *clique*. Its link count follows from
  its size, so a large, tight cluster of near-duplicates costs one comparison per member.
- The rest of a cell is split into bounded slices, and each task compares a pair of slices, called a *tile*. It returns
  one row per linked item, with its link count and one item it is connected to.
- Items that share several cells are compared only in the first.
- If only components are needed, adjacent slices of a large cell are compared first. Items connected in that pass are
  not compared again, so a large, loose cluster of near-duplicates also takes linear work, provided its links are dense.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct, xxhash64

from beamledger.llm.batches import Ragged
from beamledger.llm.frames import stage_dataframe
from beamledger.operators.graphs import connected_components
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured
from beamledger.session import get_max_task_rows

# Target items per slice. A slice holds fewer if their total values (shingles, vector components) exceed _SLICE_VALUES.
_SLICE_ITEMS = 1_024
_SLICE_VALUES = 262_144

# Up to this many slices, comparing all slice pairs replicates an item no more than the adjacent-slice pass would.
_SMALL_CELL_SLICES = 3

_LINKS_SCHEMA = pa.schema({"id": pa.int64(), "links": pa.int64(), "root": pa.int64()})


class Comparator(Protocol):
    """Compares items in one batch by their indices in the Arrow array it was built from."""

    def screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix that is false only where a left and a right item cannot be linked."""

    def linked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is linked."""

    def close(self, members: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return whether each member is guaranteed to link to its centre and to all other items close to it."""


def with_representatives(items: DataFrame, content: Sequence[str]) -> DataFrame:
    """Add ``representative`` (minimum ``id``) and ``copies`` (row count) over rows with the same ``content``."""
    groups = items.groupBy(*content).agg(
        F.min("id").alias("representative"), F.count("*").alias("copies")
    )
    return lookup_join(
        items, stage_dataframe(groups.where("copies > 1")), content, spread_by=["id"]
    ).withColumns(
        {
            "representative": coalesce("representative", "id"),
            "copies": coalesce("copies", lit(1)),
        }
    )


def link_items(
    items: DataFrame,
    candidates: Measured,
    compare: Callable[[pa.Array], Comparator],
    count_links: bool = True,
) -> DataFrame:
    """Add ``component_id``, plus ``n_links`` if ``count_links`` is set, to the output of ``with_representatives``.

    ``candidates`` holds the representatives that may have links, with columns ``id``, ``copies``, ``content`` (the
    input to ``compare``), ``size`` (number of values in the content), ``cells`` (distinct cell ids), ``scope`` (items
    are compared only within a scope) and ``centre`` (the id of an item that is likely to be similar).
    """
    cliques = stage_dataframe(_assign_cliques(candidates, compare)).frame
    slice_plan = _plan_cell_slices(cliques)
    large_cells = slice_plan.view(
        lambda df: df.where(col("mixed_slices") > _SMALL_CELL_SLICES)
    )
    if not (count_links or large_cells.frame.isEmpty()):
        _, initial_components = _compare_tiles(
            _assign_tiles(cliques, large_cells, neighbours_only=True),
            cliques,
            candidates,
            compare,
        )
        joined = cliques.join(
            initial_components.withColumnRenamed("node", "id"), "id", "left"
        )
        cliques = stage_dataframe(
            joined.withColumn("clique", coalesce("component", "clique")).drop(
                "component"
            )
        ).frame
        slice_plan = _plan_cell_slices(cliques)
    tile_links, components = _compare_tiles(
        _assign_tiles(cliques, slice_plan), cliques, candidates, compare
    )
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("members"))
    clique_members = lookup_join(
        cliques, stage_dataframe(clique_sizes), "clique", spread_by=["id"]
    )
    link_summary = (
        tile_links.selectExpr("id AS representative", "links", "id AS component")
        .union(clique_members.selectExpr("id", "members - copies", "id"))
        .union(components.selectExpr("node", "0", "component"))
        .groupBy("representative")
        .agg(F.sum("links").alias("links"), F.min("component").alias("component"))
        .where("links > 0")
    )
    return lookup_join(
        items, stage_dataframe(link_summary), "representative", spread_by=["id"]
    ).select(
        *items.columns,
        *([expr("copies - 1 + coalesce(links, 0) AS n_links")] if count_links else []),
        expr("coalesce(component, representative) AS component_id"),
    )


def _assign_cliques(
    candidates: Measured, compare: Callable[[pa.Array], Comparator]
) -> DataFrame:
    """Drop ``content`` and add ``clique``: the centre's id if the candidate is close to it, otherwise its own id."""

    def filter_close_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = np.arange(len(batch))
            comparator = compare(
                pa.concat_arrays([batch["content"], batch["centre_content"]])
            )
            yield batch.select(["id", "centre"]).filter(
                comparator.close(indices, indices + len(batch))
            )

    members = candidates.frame.where("id != centre").select(
        "id", "scope", "centre", "content"
    )
    centres = candidates.frame.selectExpr(
        "id AS centre", "scope", "content AS centre_content"
    ).join(members.select("centre").distinct(), "centre", "semi")
    pairs = lookup_join(
        members,
        stage_dataframe(centres),
        ["centre", "scope"],
        "inner",
        spread_by=["id"],
    ).drop("scope")
    close_members = pairs.mapInArrow(filter_close_members, "id long, centre long")
    return (
        candidates.frame.drop("content", "centre")
        .join(close_members, "id", "left")
        .selectExpr(
            "id", "copies", "size", "scope", "cells", "coalesce(centre, id) AS clique"
        )
    )


def _compare_tiles(
    tiles: DataFrame,
    cliques: DataFrame,
    candidates: Measured,
    compare: Callable[[pa.Array], Comparator],
) -> tuple[DataFrame, DataFrame]:
    """Return each tile's per-item link counts, and the connected components formed by those links and the cliques."""
    tile_groups = tiles.join(candidates.frame.select("id", "content"), "id").groupBy(
        "scope", "cell", "low", "high"
    )
    tile_links = stage_dataframe(
        tile_groups.applyInArrow(
            lambda tile: _settle(tile, compare), "id long, links long, root long"
        )
    ).frame
    edges = (
        tile_links.select("id", "root")
        .union(cliques.select("id", "clique"))
        .toDF("node", "other")
    )
    return tile_links, connected_components(
        stage_dataframe(edges.where("node != other"))
    )


def _explode_cells(cliques: DataFrame) -> DataFrame:
    """Return one row per item and cell it belongs to."""
    items_per_slice = min(_SLICE_ITEMS, get_max_task_rows(cliques.sparkSession))
    return cliques.select("*", explode("cells").alias("cell")).selectExpr(
        "id",
        "copies",
        "clique",
        "scope",
        "cell",
        "filter(cells, other -> other < cell) AS earlier_cells",
        f"least(greatest(size, {_SLICE_VALUES // items_per_slice}), {_SLICE_VALUES}) AS load",
    )


def _plan_cell_slices(cliques: DataFrame) -> Measured:
    """Compute slice counts for multi-clique cells. The largest clique gets dedicated slices if it exceeds one slice."""
    return stage_dataframe(
        _explode_cells(cliques)
        .groupBy("scope", "cell", "clique")
        .agg(F.sum("load").alias("load"))
        .groupBy("scope", "cell")
        .agg(
            F.max(struct("load", "clique")).alias("largest"),
            F.sum("load").alias("total"),
        )
        .where("total > largest.load")
        .withColumn(
            "apart", expr(f"if(largest.load > {_SLICE_VALUES}, largest.load, 0)")
        )
        .selectExpr(
            "scope",
            "cell",
            "if(apart > 0, largest.clique, NULL) AS large_clique",
            f"ceil(apart / {_SLICE_VALUES}) AS clique_slices",
            f"ceil((total - apart) / {_SLICE_VALUES}) AS mixed_slices",
        )
    )


def _assign_tiles(
    cliques: DataFrame, slice_plan: Measured, neighbours_only: bool = False
) -> DataFrame:
    """Return one row per item and tile (slices ``low`` and ``high``), skipping pairs of a clique's dedicated slices."""
    slice_index = "if(clique = large_clique, mixed_slices + pmod(lot, clique_slices), pmod(lot, mixed_slices))"
    last_slice = "mixed_slices - 1 + if(clique = large_clique, 0, clique_slices)"
    adjacent_slices = f"filter(array(place - 1, place + 1), other -> other >= 0 AND other <= {last_slice})"
    paired_slices = (
        adjacent_slices if neighbours_only else f"sequence(0L, {last_slice})"
    )
    return (
        lookup_join(
            _explode_cells(cliques),
            slice_plan,
            ["scope", "cell"],
            "inner",
            spread_by=["id"],
        )
        .withColumn("lot", xxhash64("id"))
        .withColumn("place", expr(slice_index))
        .withColumn("partner", explode(expr(paired_slices)))
        .selectExpr(
            "scope",
            "cell",
            "least(place, partner) AS low",
            "greatest(place, partner) AS high",
            "place <= partner AS on_left",
            "place >= partner AS on_right",
            "id",
            "copies",
            "clique",
            "earlier_cells",
        )
    )


def _settle(tile: pa.Table, compare: Callable[[pa.Array], Comparator]) -> pa.Table:
    ids, copies, cliques, on_left, on_right = (
        tile[name].to_numpy()
        for name in ("id", "copies", "clique", "on_left", "on_right")
    )
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    candidate_mask = (cliques[left, None] != cliques[right]) & (
        (left[:, None] < right) | ~on_left[right]
    )
    if not candidate_mask.any():
        return _LINKS_SCHEMA.empty_table()
    comparator = compare(tile["content"].combine_chunks())
    rows, columns = np.nonzero(candidate_mask & comparator.screen(left, right))
    if not len(rows):
        return _LINKS_SCHEMA.empty_table()
    src, dst = left[rows], right[columns]
    earlier_cells = Ragged.from_arrow(tile["earlier_cells"])
    is_first_shared_cell = (
        Ragged(
            np.unique(earlier_cells.values, return_inverse=True)[1],
            earlier_cells.offsets,
        ).overlaps(src, dst)
        == 0
    )
    src = src[is_first_shared_cell]
    dst = dst[is_first_shared_cell]
    is_linked = comparator.linked(src, dst)
    src, dst = src[is_linked], dst[is_linked]
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = ids[_label_components(len(ids), src, dst)]
    return pa.table(
        [ids, link_counts.astype(np.int64), roots], _LINKS_SCHEMA.names
    ).filter(link_counts > 0)


def _label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest index in its connected component."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
