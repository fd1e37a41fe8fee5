"""An exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Deduplicate texts with identical shingle sets.
2. Build a parity sketch per set and size band, split into more blocks than a matching pair can differ in. By the
   pigeonhole principle, every matching pair shares a block.
3. Find the blocks shared by multiple sketches in one shuffle. Each sketch prunes as many of its most frequent blocks
   as it safely can, which removes boilerplate from the join and leaves most texts with no shared blocks.
4. Group sketches that still share a block into a cell of candidates. Within each cell, filter out most pairs by the
   Hamming distance of their sketches and verify the rest against the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr, lit

from beamledger.llm.batches import Ragged, limit_arrow_batches
from beamledger.llm.frames import deduplicate_by_id, quoted, stage_dataframe
from beamledger.llm.linking import link_items, with_representatives
from beamledger.llm.parity_sketches import JaccardConfig, ShingleSets
from beamledger.operators.joins import lookup_join

# A block's key is its bucket plus 32 hash bits. At this bucket size, fewer than one block in 4,000 collides with
# another, and a collision can only add a candidate.
_SHINGLES_PER_BUCKET = 1_000_000

# Sentinel band value marking a potentially hot block whose rows bypass its bucket.
_DIVERTED = -1


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Expects an integer ``doc_id`` and ``text``; other columns are ignored. Returns one row per document with
    ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``n_links``. If
    ``count_links`` is false, ``n_links`` is omitted and texts already known to be connected need not be compared.

    The full text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. A null or blank text has no shingles and is never linked. The
    threshold is inclusive. Rows with a null id are ignored, and duplicate ids resolve to the text that sorts
    first. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    limit_arrow_batches(documents.sparkSession)
    jaccard = JaccardConfig(
        Fraction(threshold).limit_denominator(1_000_000), shingle_words
    )
    texts = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS id", "string(text) AS content"), "id"
    )
    summary_schema = "id long, size long, digest binary, sketches array<struct<band: tinyint, spare: long>>"
    sets = stage_dataframe(
        texts.mapInArrow(partial(_summarize_shingle_sets, jaccard), summary_schema)
    ).frame
    items = with_representatives(sets.where("size > 0"), ["digest"])
    distinct_sets = items.where("id = representative")
    distinct_texts = lookup_join(
        texts,
        stage_dataframe(items.where("id != representative").select("id")),
        "id",
        "anti",
    )
    buckets = 1 + (sets.agg(F.sum("size")).first()[0] or 0) // _SHINGLES_PER_BUCKET
    cells = _assign_cells(
        _find_shared_blocks(distinct_texts, jaccard, buckets), distinct_sets
    )
    candidates = stage_dataframe(
        lookup_join(texts, stage_dataframe(cells), "id", "inner").withColumn(
            "scope", lit(0)
        )
    )
    make_comparator = partial(ShingleSets, jaccard=jaccard)
    linked = link_items(
        items.drop("digest", "sketches"), candidates, make_comparator, count_links
    )
    return linked.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", *["n_links"] * count_links
    ).union(sets.where("size = 0").selectExpr("id", "size", "id", *["0"] * count_links))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` component, preserving all columns of ``documents``.

    Rows with a null id are dropped, and duplicate ids resolve to the row that sorts first.
    """
    unique_docs = deduplicate_by_id(documents, "doc_id")
    duplicates = jaccard_join(
        unique_docs, threshold, shingle_words, count_links=False
    ).where("doc_id != component_id")
    duplicate_ids = duplicates.select(
        col("doc_id").cast(documents.schema["doc_id"].dataType)
    )
    return lookup_join(
        unique_docs, stage_dataframe(duplicate_ids), "doc_id", "anti"
    ).select(*map(quoted, documents.columns))


def _find_shared_blocks(
    texts: DataFrame, jaccard: JaccardConfig, buckets: int
) -> DataFrame:
    """Count shared ``blocks`` per sketch (``id``, ``band``), by frequency (``holders``) and minimum id (``leader``).

    Blocks are packed into arrays and shuffled by bucket. A block that repeats within a batch may be a hot key, so
    its bucket receives only a marker. Its rows are routed to a per-batch task and counted by partial aggregation.
    """
    packed_schema = "route long, bucket long, keys array<int>, ids array<long>, bands array<tinyint>"
    block_counts = stage_dataframe(
        # Sort so that a retried task produces the same batches.
        texts.sortWithinPartitions("id")
        .mapInArrow(partial(_pack_blocks, jaccard, buckets), packed_schema)
        .groupBy("route")
        .applyInArrow(
            _count_shared_blocks,
            "id long, band tinyint, holders long, leader long, open_block long",
        )
    ).frame
    hot_blocks = block_counts.where("open_block IS NOT NULL").drop("holders", "leader")
    hot_counts = hot_blocks.groupBy("open_block").agg(
        count("*").alias("holders"), F.min("id").alias("leader")
    )
    return (
        block_counts.where("open_block IS NULL")
        .unionByName(
            lookup_join(
                hot_blocks, stage_dataframe(hot_counts), "open_block", spread_by=["id"]
            )
        )
        .groupBy("id", "band", "holders", "leader")
        .agg(count("*").alias("blocks"))
    )


def _assign_cells(shared_blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``id``, ``copies``, ``size``, ``centre`` and ``cells`` for each set that may have a match.

    A set's centre is the most frequent leader among its shared blocks. A block's cell is the centre of its leader,
    which puts the many blocks of a near-duplicate cluster in one cell. Sparse sketches that cannot skip their
    all-zero blocks (a tiny fraction of the shortest texts) share one additional cell per band.
    """
    sketches = sets.selectExpr("id", "copies", "size", "inline(sketches)")
    frequency_window = Window.partitionBy("id", "band").orderBy(
        desc("holders"), desc("leader")
    )
    leaders = stage_dataframe(
        shared_blocks.unionByName(sketches, allowMissingColumns=True)
        .repartition("id")
        .withColumn("spare", F.max("spare").over(Window.partitionBy("id", "band")))
        .withColumn("needed", F.sum("blocks").over(frequency_window) > col("spare"))
        .where("leader IS NOT NULL")
        .groupBy("id", "leader")
        .agg(F.sum("blocks").alias("blocks"), F.max("needed").alias("needed"))
        .groupBy("id")
        .agg(
            expr("min_by(leader, struct(-blocks, leader)) AS centre"),
            expr("collect_list(if(needed, leader, NULL)) AS leaders"),
        )
    ).frame
    probes = leaders.selectExpr("id", "centre", "explode(leaders) AS leader")
    leader_cells = leaders.selectExpr("id AS leader", "centre AS cell").join(
        probes.select("leader").distinct(), "leader"
    )
    sparse_cells = sketches.where("spare < 0").selectExpr(
        "id", "xxhash64(band) AS cell"
    )
    return (
        lookup_join(
            probes, stage_dataframe(leader_cells), "leader", "inner", spread_by=["id"]
        )
        .unionByName(sparse_cells, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("centre").alias("centre"), collect_set("cell").alias("cells"))
        .join(sets.select("id", "copies", "size"), "id")
    )


def _summarize_shingle_sets(
    jaccard: JaccardConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = ShingleSets(batch["content"], jaccard)
        sets, sketches = shingles.hashed, shingles.banded()
        digests = pa.array(
            [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))], pa.binary()
        )
        metadata = pa.StructArray.from_arrays(
            [sketches.bands.astype(np.int8), sketches.spare], ["band", "spare"]
        )
        by_set = pa.ListArray.from_arrays(
            np.searchsorted(sketches.rows, range(len(sets) + 1)).astype(np.int32),
            metadata,
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": sets.sizes,
                "digest": digests,
                "sketches": by_set,
            }
        )


def _pack_blocks(
    jaccard: JaccardConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = ShingleSets(batch["content"], jaccard).banded()
        if not len(sketches.rows):
            continue
        fingerprints = sketches.blocks.values
        block_keys = (
            (fingerprints >> 32) % buckets << 32 | fingerprints & 0xFFFFFFFF
        ).astype(np.int64)
        sorted_keys = np.sort(block_keys)
        hot_keys = np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        is_hot = pc.is_in(block_keys, pa.array(hot_keys)).to_numpy(zero_copy_only=False)
        ids = np.repeat(batch["id"].to_numpy()[sketches.rows], sketches.blocks.sizes)
        bands = np.repeat(sketches.bands.astype(np.int8), sketches.blocks.sizes)
        yield _pack_by_bucket(block_keys[~is_hot], ids[~is_hot], bands[~is_hot])
        yield _pack_by_bucket(
            hot_keys,
            np.zeros_like(hot_keys),
            np.full(len(hot_keys), _DIVERTED, np.int8),
        )
        yield _pack_by_bucket(
            block_keys[is_hot],
            ids[is_hot],
            bands[is_hot],
            route=-1 - int(ids[0]) % (1 << 62),
        )


def _pack_by_bucket(
    block_keys: np.ndarray, ids: np.ndarray, bands: np.ndarray, route: int | None = None
) -> pa.RecordBatch:
    """Pack blocks into one row per bucket, preserving document order within each so that the ids compress well."""
    order = np.sort(block_keys >> 32 << 32 | np.arange(len(block_keys))) & 0xFFFFFFFF
    block_keys = block_keys[order]
    offsets = np.flatnonzero(np.diff(block_keys >> 32, prepend=-1, append=-2))
    buckets = block_keys[offsets[:-1]] >> 32
    packed = {
        "keys": block_keys.astype(np.int32),
        "ids": ids[order],
        "bands": bands[order],
    }
    return pa.record_batch(
        {
            "route": buckets if route is None else np.full(len(buckets), route),
            "bucket": buckets,
        }
        | {name: Ragged(values, offsets).to_arrow() for name, values in packed.items()}
    )


def _count_shared_blocks(parcels: pa.Table) -> pa.Table:
    """Return one row per occurrence of a shared block. Hot blocks get an ``open_block`` key to be counted later."""
    keys, ids, bands = (
        Ragged.from_arrow(parcels[name]) for name in ("keys", "ids", "bands")
    )
    block_keys = np.repeat(
        parcels["bucket"].to_numpy() << 32, keys.sizes
    ) | keys.values.view(np.uint32)
    order = np.argsort(block_keys)
    block_keys = block_keys[order]
    ids = ids.values[order]
    bands = bands.values[order]
    starts = np.flatnonzero(np.diff(block_keys, prepend=-1))
    counts = np.diff(starts, append=len(block_keys))
    is_hot = np.repeat(
        (np.minimum.reduceat(bands, starts) == _DIVERTED)
        | (parcels["route"][0].as_py() < 0),
        counts,
    )
    frequencies = np.repeat(counts, counts)
    leaders = np.repeat(np.minimum.reduceat(ids, starts), counts)
    shared_rows = np.flatnonzero((is_hot | (frequencies > 1)) & (bands != _DIVERTED))
    return pa.table(
        {
            "id": ids[shared_rows],
            "band": bands[shared_rows],
            "holders": pa.array(frequencies[shared_rows], mask=is_hot[shared_rows]),
            "leader": pa.array(leaders[shared_rows], mask=is_hot[shared_rows]),
            "open_block": pa.array(block_keys[shared_rows], mask=~is_hot[shared_rows]),
        }
    )
