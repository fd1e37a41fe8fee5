"""License notice detection using MinHash LSH over sliding windows, with built-in Spark functions only.

Templates are bucketed into window classes by length. Each class uses windows at least a third longer than its
templates and a stride of a quarter of the window width, so any occurrence of a template fits entirely in some window.
MinHash bands retrieve candidate templates, which are then verified by exact shingle containment.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from beamledger.llm.frames import let, stage_dataframe
from beamledger.llm.license_notices import NOTICES
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import collect_bounded, prevent_inlining
from beamledger.session import get_shuffle_partitions

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

_WORD = r"[\p{L}\p{N}]++"
_GAP = r"[^\p{L}\p{N}]++"
_NUMBER_CONTEXT = rf"(?<![\p{{L}}\p{{N}}])(?:{_WORD}{_GAP}){{0,2}}?[0-9]++(?:\.[0-9]++)*+\b(?:{_GAP}{_WORD})?"

# Sizing for the Bloom filter that prunes windows before MinHashing. A saturated filter is slower but loses no matches.
_SLOTS_PER_SHINGLE = 32
_MAX_SLOTS = 1 << 20


@dataclass(frozen=True)
class _WindowClass:
    """LSH settings for windows of ``width`` shingles. A match requires at least ``least_known`` template shingles."""

    width: int
    bands: int
    least_known: int


def default_templates(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``notice`` for common open licenses and for "all rights reserved"."""
    notices_json = json.dumps(
        [{"license": name, "notice": notice} for name, notice in NOTICES]
    )
    notices = from_json(
        lit(notices_json), "array<struct<license: string, notice: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(notices))


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read full license texts as templates from files named by license identifier, as in the SPDX list."""
    license_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(str(folder), wholetext=True).select(
        license_id.alias("license"), col("value").alias("notice")
    )


def required_bands(jaccard: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to stay within ``false_negative_rate`` at this Jaccard similarity."""
    return (
        1
        if jaccard >= 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-(jaccard**ROWS_PER_BAND))
        )
    )


def find_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    containment: float = 0.8,
    false_negative_rate: float = 0.001,
) -> DataFrame:
    """Return one row per document and template where some window meets the shingle ``containment`` threshold.

    ``documents`` requires ``doc_id`` and ``text``; ``templates`` requires ``license`` and ``notice``. The result has
    ``doc_id``, ``license``, ``notice``, ``containment``, and the ``first_word`` and ``end_word`` (zero-based, end
    exclusive) of the best occurrence, with ties going to the earliest. All shingles around a template's first number
    (its version) must be present. A match is dropped if its shingles are a subset of another match that has higher
    containment, or equal containment and more shingles.

    The full text is tokenized into lowercase runs of letters and digits. Each window class uses enough bands that the
    least similar matching window is missed with probability at most ``false_negative_rate``. Windows with too few
    template shingles are pruned before MinHashing, which does not affect results. Any number of templates is supported.

    Texts and notices may be of any length; those that are null or shorter than three words never match. Rows with the
    same id, including null, are treated as parts of one document. Other columns are ignored, and empty input returns
    no rows.
    """
    if not (0 < containment <= 1 and 0 < false_negative_rate < 1):
        raise ValueError(
            "The containment and the chance of a miss must lie between 0 and 1."
        )
    templates = (
        default_templates(documents.sparkSession) if templates is None else templates
    )
    catalog = stage_dataframe(_build_catalog(templates, containment))
    window_classes = _build_window_classes(catalog.frame, false_negative_rate)
    template_bands = stage_dataframe(
        catalog.frame.select(
            "template", explode(_band_keys(window_classes)).alias("band_key")
        )
    )
    # Deduplicate windows per document so repeated text is MinHashed once; only the first could be reported anyway.
    candidate_windows = _windows(
        documents, window_classes, _build_width_bloom_filter(catalog.frame)
    )
    unique_windows = candidate_windows.groupBy("doc_id", "width", "shingles").agg(
        F.min("start").alias("start")
    )
    repartitioned = unique_windows.repartition(
        get_shuffle_partitions(documents.sparkSession), "doc_id", "start"
    )
    window_bands = repartitioned.withColumn(
        "band_key", explode(_band_keys(window_classes))
    )
    candidate_pairs = lookup_join(
        window_bands, template_bands, "band_key", "inner"
    ).selectExpr("doc_id", "template", "start", "shingles AS window")
    occurrences = (
        lookup_join(candidate_pairs.distinct(), catalog, "template", "inner")
        .withColumn("shared", sort_array(array_intersect("shingles", "window")))
        .where("size(shared) >= needed AND size(array_except(version, shared)) = 0")
        .withColumn("in_order", array_intersect("window", "shingles"))
        .withColumn(
            "ends", array(get("in_order", 0), try_element_at("in_order", lit(-1)))
        )
        .withColumn(
            "places",
            expr(
                "transform(ends, shingle -> start + array_position(window, shingle) - 1)"
            ),
        )
        .selectExpr(
            "doc_id",
            "template",
            f"""struct(size(shingles) - size(shared) AS missing, array_min(places) AS first_word,
                array_max(places) + {SHINGLE_WORDS} AS end_word, size(shared) / size(shingles) AS containment,
                license, notice, shared) AS occurrence""",
        )
    )
    maximal_matches_sql = """filter(found, one -> NOT exists(found, other ->
        array(other.containment, size(other.shared)) > array(one.containment, size(one.shared))
        AND size(array_except(one.shared, other.shared)) = 0))"""
    return (
        occurrences.groupBy("doc_id", "template")
        .agg(F.min("occurrence").alias("best"))
        .groupBy("doc_id")
        .agg(collect_list("best").alias("found"))
        .selectExpr("doc_id", f"inline({maximal_matches_sql})")
        .select("doc_id", "license", "notice", "containment", "first_word", "end_word")
    )


def _hash_shingles(text: Column | str) -> Column:
    """Return the shingle hashes of a text in order, including duplicates."""

    def hash_ngrams(words: Column) -> Column:
        first_words = F.slice(
            words, 1, greatest(size(words) - SHINGLE_WORDS + 1, lit(0))
        )
        return transform(
            first_words,
            lambda word, i: xxhash64(
                word, *(words[i + offset] for offset in range(1, SHINGLE_WORDS))
            ),
        )

    return let(regexp_extract_all(lower(text), lit(_WORD), 0), hash_ngrams)


def _build_catalog(templates: DataFrame, containment: float) -> DataFrame:
    """Return each template with its distinct ``shingles``, minimum overlap (``needed``) and window ``width``."""
    return (
        templates.selectExpr("string(license) AS license", "string(notice) AS notice")
        .distinct()
        .withColumn("in_order", prevent_inlining(_hash_shingles("notice")))
        .where("size(in_order) > 0")
        .withColumn(
            "version", _hash_shingles(regexp_extract("notice", _NUMBER_CONTEXT, 0))
        )
        .selectExpr(
            "xxhash64(license, notice) AS template",
            "license",
            "notice",
            "version",
            "array_distinct(in_order) AS shingles",
            "int(greatest(4, pow(2, ceil(log2(size(in_order) * 4 / 3))))) AS width",
        )
        .withColumn(
            "needed", greatest(ceil(size("shingles") * containment - 1e-9), lit(1))
        )
    )


def _build_window_classes(
    catalog: DataFrame, false_negative_rate: float
) -> list[_WindowClass]:
    width_thresholds = catalog.groupBy("width").agg(
        F.min("needed").alias("needed"),
        expr("min(needed / (width + size(shingles) - needed)) AS jaccard"),
    )
    return [
        _WindowClass(width, required_bands(jaccard, false_negative_rate), min_overlap)
        for width, min_overlap, jaccard in sorted(
            collect_bounded(width_thresholds, 32, "window widths")
        )
    ]


def _build_width_bloom_filter(catalog: DataFrame) -> Callable[[Column], Column]:
    """Build a Bloom filter mapping a shingle to a bitmask of widths (powers of two) whose templates may contain it."""
    shingles = catalog.selectExpr("width", "explode(shingles) AS shingle")
    num_slots = min(_SLOTS_PER_SHINGLE * shingles.distinct().count() + 1, _MAX_SLOTS)

    def get_slots(shingle: Column) -> list[Column]:
        return [
            pmod(hash_value, lit(num_slots)).cast("int")
            for hash_value in (shingle, shiftright(shingle, 32))
        ]

    width_slots = shingles.select(
        "width", explode(array(*get_slots(col("shingle")))).alias("slot")
    )
    mask_by_slot = dict(width_slots.groupBy("slot").agg(bit_or("width")).collect())
    masks = from_json(
        lit(json.dumps([mask_by_slot.get(slot, 0) for slot in range(num_slots)])),
        "array<int>",
    )

    def get_width_mask(shingle: Column) -> Column:
        first_mask, second_mask = (get(masks, slot) for slot in get_slots(shingle))
        return first_mask.bitwiseAND(second_mask)

    return get_width_mask


def _windows(
    documents: DataFrame,
    window_classes: list[_WindowClass],
    get_width_mask: Callable[[Column], Column],
) -> DataFrame:
    """Return ``doc_id``, ``width``, ``start`` and ``shingles`` for windows that may match a template of their class."""
    if not window_classes:
        return documents.selectExpr(
            "doc_id", "0 AS width", "0 AS start", "array(0L) AS shingles"
        ).limit(0)

    def build_windows_sql(window_class: _WindowClass) -> str:
        stride = window_class.width // 4
        class_hits = f"filter(hits, at -> (known[at] & {window_class.width}) != 0)"
        hit_strides = (
            f"array_distinct(transform({class_hits}, at -> int(at DIV {stride})))"
        )
        starts = f"array_distinct(flatten(transform({hit_strides}, last -> sequence(greatest(last - 3, 0), last))))"
        hit_count = f"size(filter(slice(known, first * {stride} + 1, {window_class.width}), widths -> (widths & {window_class.width}) != 0))"
        return f"""transform(filter({starts}, first -> {hit_count} >= {window_class.least_known}), first -> struct(
            {window_class.width} AS width, first * {stride} AS start,
            slice(shingles, first * {stride} + 1, {window_class.width}) AS shingles))"""

    hits_sql = (
        "array_compact(transform(known, (widths, at) -> if(widths != 0, at, NULL)))"
    )
    return (
        documents.select(
            "doc_id", prevent_inlining(_hash_shingles("text")).alias("shingles")
        )
        .withColumn("known", prevent_inlining(transform("shingles", get_width_mask)))
        .where("array_max(known) > 0")
        .withColumn("hits", prevent_inlining(expr(hits_sql)))
        .selectExpr(
            "doc_id",
            f"inline(concat({', '.join(map(build_windows_sql, window_classes))}))",
        )
    )


def _band_keys(window_classes: list[_WindowClass]) -> Column:
    """Return one LSH key per band of the MinHash signature of ``shingles``, using the band count for ``width``."""
    num_bands = coalesce(
        *(
            when(col("width") == window_class.width, window_class.bands)
            for window_class in window_classes
        ),
        lit(1),
    )

    def compute_minhash(band: Column, row: int) -> Column:
        return array_min(
            transform(
                "shingles",
                lambda shingle: xxhash64(band * ROWS_PER_BAND + row, shingle),
            )
        )

    return transform(
        sequence(lit(1), num_bands),
        lambda band: xxhash64(
            "width", *(compute_minhash(band, row) for row in range(ROWS_PER_BAND))
        ),
    )
