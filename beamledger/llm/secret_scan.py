"""Detect and redact secrets with a trigram index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. The postings for those trigrams narrow the scan to a few
candidate texts, and the regex runs only on those. A rule with no required trigrams runs on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from beamledger.llm.frames import let, stage_dataframe
from beamledger.llm.trigram_queries import TrigramQuery, build_trigram_query
from beamledger.operators.joins import lookup_join

# Index texts in chunks to avoid copying the full text into every exploded trigram row.
_PIECE_BYTES = 256


@dataclass(frozen=True)
class Rule:
    """A detection rule for one ``kind`` of secret, defined by a Java regex ``pattern``.

    A match counts only if its capture ``group`` has at least ``least_length`` characters. Matches are leftmost and
    non-overlapping; a match that is too short is discarded, not retried at a later offset.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    least_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Match a private key through its END marker, regardless of content. If the marker is missing, match the header and
# Base64 lines, which may be separated by JSON-style escapes. Scanning stops at the next marker to stay linear-time.
_KEY_MARKER = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_UNTIL_MARKER = "(?:[^-]++|-(?!----(?:BEGIN|END) ))*+"
_GAP = r"(?:\s|\\[rn])"
_BASE_64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_KEY_LINES = rf"(?:{_GAP}*+(?:(?:Comment|DEK-Info|Proc-Type|Version): [^\r\n\\]*+|{_BASE_64}{{16,}}+))*+"
_SHORT_LAST_LINE = rf"""(?:{_GAP}++{_BASE_64}++(?![^\r\n\\"']))?"""

# Publicly documented key and token formats.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        f"-----BEGIN {_KEY_MARKER}(?:{_UNTIL_MARKER}-----END {_KEY_MARKER}|{_KEY_LINES}{_SHORT_LAST_LINE})",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+",
    ),
    Rule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def text_key() -> Column:
    """Return the join key for postings and spans. It distinguishes texts even if ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def build_trigram_postings(documents: DataFrame) -> DataFrame:
    """Build an inverted index with one (``trigram``, ``text_key``) row per byte trigram of each lowercased text.

    A scan shuffles only the postings its rules need. To persist the full index for future rules, write
    the distinct rows sorted by trigram and pass them to ``find_secrets``.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(_PIECE_BYTES))
        return transform(starts, lambda start: substring(data, start, _PIECE_BYTES + 2))

    return (
        documents.select(
            text_key().alias("text_key"), lower("text").cast("binary").alias("data")
        )
        .select("text_key", explode(split_into_chunks(col("data"))).alias("piece"))
        .where("length(piece) >= 3")
        .selectExpr(
            "text_key", "piece", "explode(sequence(1, length(piece) - 2)) AS place"
        )
        .selectExpr("CAST(substring(piece, place, 3) AS STRING) AS trigram", "text_key")
    )


def find_candidate_texts(
    postings: DataFrame, queries: dict[int, TrigramQuery]
) -> DataFrame:
    """Return the ``text_key`` of each text that satisfies a query, with the matching query ids in ``rules``.

    Postings are grouped by text rather than by trigram, so a very common trigram does not become a hot key.
    """
    query_trigrams = set().union(*(query.trigrams for query in queries.values()))
    matched_rules = [
        when(query.holds(col("present")), rule_id) for rule_id, query in queries.items()
    ]
    return (
        postings.where(col("trigram").isin(sorted(query_trigrams)))
        .groupBy("text_key")
        .agg(collect_set("trigram").alias("present"))
        .select("text_key", array_compact(array(*matched_rules)).alias("rules"))
        .where(size("rules") > 0)
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret in ``documents`` (``doc_id``, ``text``), building ``postings`` if not provided.

    The output columns are ``doc_id``, ``text_key``, ``rule`` (index into ``rules``), ``kind``, ``start`` and ``end``
    (zero-based code point offsets, end exclusive), and ``start_byte`` and ``end_byte``. Spans from different rules may
    overlap. Texts are never truncated. Null and empty texts have no matches, duplicate rows are reported once, other
    columns are ignored, and empty input returns no rows.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)).trigrams
    }
    texts = documents.select(
        text_key().alias("text_key"), col("text").cast("string").alias("text")
    )
    if queries:
        candidates = find_candidate_texts(
            build_trigram_postings(documents) if postings is None else postings, queries
        )
        texts = lookup_join(texts, stage_dataframe(candidates), "text_key")
    match_exprs = [
        when(
            array_contains("rules", rule_id) if rule_id in queries else lit(True),
            _rule_matches(rule, rule_id),
        )
        for rule_id, rule in enumerate(rules)
    ]
    matches = texts.select(
        "text_key", inline(flatten(array_compact(array(*match_exprs))))
    ).distinct()
    running_window = (
        Window.partitionBy("text_key", "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matches.withColumns(
            {
                "end": F.sum("step").over(running_window),
                "end_byte": F.sum("step_bytes").over(running_window),
            }
        )
        .where("long_enough")
        .selectExpr(
            "text_key.doc_id AS doc_id",
            "text_key",
            "rule",
            "kind",
            "end - length AS start",
            "end",
            "end_byte - length_bytes AS start_byte",
            "end_byte",
        )
    )


def with_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    output_col: str = "secrets",
) -> DataFrame:
    """Add the spans from ``find_secrets`` as an array column, sorted by start offset and then by rule.

    All rows are preserved, including duplicates and rows with a null id. An existing ``output_col`` is replaced.
    """
    join_key = _unused_column_name(documents, output_col)
    span = struct("start", "rule", "kind", "end", "start_byte", "end_byte")
    grouped_spans = find_secrets(documents, rules).groupBy(
        col("text_key").alias(join_key)
    )
    spans_by_text = stage_dataframe(
        grouped_spans.agg(sort_array(collect_list(span)).alias(output_col))
    )
    joined = lookup_join(
        documents.drop(output_col).withColumn(join_key, text_key()),
        spans_by_text,
        join_key,
    )
    return joined.withColumn(output_col, coalesce(output_col, array())).drop(join_key)


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows and columns are preserved. Texts without secrets, including null and empty ones, are unchanged.
    """
    spans_col = _unused_column_name(documents)
    spans = col(spans_col)

    def extract_clean_segments(data: Column) -> Column:
        # With starts and ends sorted independently, any positive gap from an end to the next start has no secrets.
        gap_starts = array_prepend(sort_array(spans["end_byte"]), 0)
        gap_ends = array_append(
            sort_array(spans["start_byte"]), length(data).cast("long")
        )
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: array(start + 1, end - start).cast("array<int>"),
        )
        clean_gaps = F.filter(
            gaps,
            lambda gap, index: (gap[1] > 0) | (index == 0) | (index == size(spans)),
        )
        return transform(
            clean_gaps, lambda gap: substring(data, gap[0], gap[1]).cast("string")
        )

    redacted = array_join(let(col("text").cast("binary"), extract_clean_segments), mask)
    scanned = with_secrets(documents, rules, spans_col)
    return scanned.withColumn(
        "text", when(size(spans) > 0, redacted).otherwise(col("text"))
    ).drop(spans_col)


def _rule_matches(rule: Rule, rule_id: int) -> Column:
    """Return a rule's matches in ``text``, or null if none. ``step`` is the distance between consecutive match ends."""

    def extract_group(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def build_match_structs(parts: Column) -> Column:
        matches = parts[0]
        gaps = parts[1]
        captures = parts[2]
        return transform(
            matches,
            lambda match, index: struct(
                lit(rule_id).alias("rule"),
                lit(rule.kind).alias("kind"),
                index.alias("place"),
                (length(gaps[index]) + length(match)).alias("step"),
                (octet_length(gaps[index]) + octet_length(match)).alias("step_bytes"),
                length(match).alias("length"),
                octet_length(match).alias("length_bytes"),
                (length(captures[index]) >= rule.least_length).alias("long_enough"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        parts = array(
            matches,
            split("text", rule.pattern, -1),
            extract_group(rule.group) if rule.group else matches,
        )
        return when(size(matches) > 0, let(parts, build_match_structs))

    return let(extract_group(0), locate_matches)


def _unused_column_name(df: DataFrame, *reserved_names: str) -> str:
    return "_" * (1 + max(map(len, [*df.columns, *reserved_names])))
