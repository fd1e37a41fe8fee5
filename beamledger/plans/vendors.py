"""Resolve manufacturer labels using alias rules, canonical names, stored decisions and validated resolver answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_replace

from beamledger.functions import names
from beamledger.functions.similarity import score
from beamledger.functions.text import stated_value, unquote
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import prevent_inlining, materialize, measure
from beamledger.plans.canon import MATCH_THRESHOLD, Canon
from beamledger.plans.name_groups import find_similar_names
from beamledger.session import run_concurrently

# Minimum similarity score for a resolver to map a label to a canonical name.
MIN_PLAUSIBLE_SCORE = 90

_METHOD_SQL = """CASE WHEN rule_vendor IS NOT NULL THEN 'rule' WHEN match IS NOT NULL THEN 'fuzzy'
    WHEN stored IS NOT NULL THEN 'stored' WHEN proposal IS NOT NULL THEN 'reply' ELSE 'raw' END"""
_VERDICT_SQL = """CASE WHEN method != 'reply' THEN NULL WHEN in_canon AND plausible THEN 'confirmed'
    WHEN in_canon THEN 'rejected' WHEN proposal_match IS NOT NULL THEN 'merged' ELSE 'new' END"""
_VENDOR_SQL = """coalesce(rule_vendor, match.canon, stored,
    CASE verdict WHEN 'rejected' THEN lookup WHEN 'merged' THEN proposal_match.canon ELSE proposal END, lookup)"""

# Columns derived from a resolver answer, with the types of their null placeholders until there is one.
_ANSWER_COLUMNS = {
    "proposal": "string",
    "proposal_key": "string",
    "marked_new": "boolean",
    "in_canon": "boolean",
    "plausible": "boolean",
    "proposal_match": "struct<deficit: double, canon: string>",
}


def count_labels(registry: DataFrame) -> DataFrame:
    """Count ``machines`` per non-empty ``label`` (a cleaned manufacturer name)."""
    manufacturer_counts = registry.groupBy("manufacturer").agg(
        count("*").alias("machines")
    )
    return (
        manufacturer_counts.select(
            prevent_inlining(names.clean_name(stated_value("manufacturer"))).alias(
                "label"
            ),
            "machines",
        )
        .where("label != ''")
        .groupBy("label")
        .agg(F.sum("machines").alias("machines"))
    )


def find_similar_strong_keys(
    labels: DataFrame, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Find similar strong keys, ``key_a`` < ``key_b``, with their ``score`` and each key's label and machine counts."""
    keyed = labels.select(
        prevent_inlining(names.strong_key("label")).alias("name"), "machines"
    ).where("name != ''")
    keys = measure(
        keyed.groupBy("name").agg(
            count("*").alias("labels"), F.sum("machines").alias("machines")
        )
    )
    pairs = find_similar_names(
        keys.frame, threshold, key=names.sort_words("name")
    ).toDF("key_a", "key_b", "score")
    for side in "ab":
        counts = keys.bound(
            keys.frame.toDF(f"key_{side}", f"labels_{side}", f"machines_{side}")
        )
        pairs = lookup_join(
            pairs if keys.broadcastable else materialize(pairs), counts, f"key_{side}"
        )
    return pairs.select(
        "key_a", "key_b", "score", "labels_a", "labels_b", "machines_a", "machines_b"
    )


def apply_alias_rules(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``rule_no`` and ``rule_vendor`` from the first alias rule that matches ``text_col``."""
    return (
        df.withColumns(
            {"_light": names.light_key(text_col), "_strong": names.strong_key(text_col)}
        )
        .select(
            *df.columns,
            prevent_inlining(names.alias_rule_no("_light", "_strong")).alias("rule_no"),
        )
        .withColumn("rule_vendor", names.alias_vendor("rule_no"))
    )


def add_fuzzy_matches(
    labels: DataFrame, canon: Canon, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Add the closest ``canon`` name for each ``label`` and its ``score``; both are null below the threshold."""
    keyed = measure(labels.withColumn("key", names.match_key("label")))
    matched = lookup_join(keyed.frame, canon.best_matches(keyed, threshold), "key")
    return matched.selectExpr(*labels.columns, "match.canon", "-match.deficit AS score")


def resolve_labels(
    labels: DataFrame,
    canon: Canon,
    decisions: DataFrame,
    threshold: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Add ``lookup``, ``vendor``, ``method`` and the intermediate match columns for each ``label``.

    Alias rules take precedence, then the closest canonical name, then a stored decision; otherwise the label
    is kept. Rules and canonical names override stored decisions so that a stale decision cannot mask a correction.
    """
    stored_decisions = decisions.where("cache_name = 'vendor'").selectExpr(
        "cache_key AS lookup", "cache_value AS stored"
    )
    rule_results = apply_alias_rules(
        canon.represent(labels, "label", "lookup"), "lookup"
    )
    keyed = rule_results.withColumn("key", names.match_key("lookup")).join(
        stored_decisions, "lookup", "left"
    )
    measured, _ = run_concurrently(
        labels.sparkSession, lambda: measure(keyed), lambda: canon.index(threshold)
    )
    matches = canon.best_matches(
        measured.view(lambda df: df.where("rule_no IS NULL")), threshold
    )
    matched = lookup_join(measured.frame, matches, "key")
    null_answer_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _ANSWER_COLUMNS.items()
    ]
    return select_vendor(matched.selectExpr("*", *null_answer_exprs), canon)


def apply_answers(
    resolved: DataFrame,
    answers: DataFrame,
    canon: Canon,
    threshold: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Resolve 'raw' labels using the resolver's ``body`` for their ``lookup``; their method becomes 'reply'.

    The ``verdict`` for a canonical name is 'confirmed' if it is similar to the label and 'rejected' otherwise, so
    a resolver cannot merge unrelated vendors. Any other name, or one prefixed with 'NEW:', is 'merged' into its
    canonical match or accepted as 'new'.
    """
    raw_answers = (
        resolved.where("method = 'raw'")
        .select("lookup", "key")
        .distinct()
        .join(answers, "lookup")
    )
    parsed_answers = raw_answers.withColumn("body", unquote("body")).withColumns(
        {
            "marked_new": col("body").startswith("NEW:"),
            "stated": names.clean_name(regexp_replace("body", "^NEW:", "")),
        }
    )
    proposals = measure(
        canon.with_representative(parsed_answers, "stated")
        .withColumn("in_canon", expr("NOT marked_new AND representative IS NOT NULL"))
        .withColumn("proposal", expr("if(in_canon, representative, stated)"))
        .withColumn("proposal_key", names.match_key("proposal"))
        .withColumn("plausible", score("key", "proposal_key") >= MIN_PLAUSIBLE_SCORE)
    )
    matches = canon.best_matches(
        proposals.view(lambda df: df.selectExpr("proposal_key AS key")), threshold
    )
    matched_proposals = lookup_join(
        proposals.frame,
        matches.view(lambda df: df.toDF("proposal_key", "proposal_match")),
        "proposal_key",
    )
    return select_vendor(
        resolved.drop(*_ANSWER_COLUMNS).join(
            matched_proposals.select("lookup", *_ANSWER_COLUMNS), "lookup", "left"
        ),
        canon,
    )


def select_vendor(match_results: DataFrame, canon: Canon) -> DataFrame:
    """Set ``method``, ``verdict`` and ``vendor`` from the rule, fuzzy match, stored decision and resolver answer."""
    resolved = (
        match_results.withColumn("method", expr(_METHOD_SQL))
        .withColumn("verdict", expr(_VERDICT_SQL))
        .withColumn("vendor", expr(_VENDOR_SQL))
    )
    return canon.represent(resolved, "vendor", "vendor")


def sweep_thresholds(
    labels: DataFrame, canon: Canon, min_threshold: int = 85
) -> DataFrame:
    """Count fuzzy matches at each threshold from ``min_threshold`` to 100, for labels that match no alias rule."""
    unmapped_labels = apply_alias_rules(labels, "label").where("rule_no IS NULL")
    keys = measure(
        unmapped_labels.groupBy(names.match_key("label").alias("key")).agg(
            count("*").alias("labels"), F.sum("machines").alias("machines")
        )
    )
    # A best match at the default threshold is also best at any lower one, so only unmatched keys need the costly search.
    close_matches = measure(
        canon.best_matches(keys, max(min_threshold, MATCH_THRESHOLD)).frame
    )
    weak_matches = canon.best_matches(
        keys.bound(lookup_join(keys.frame, close_matches, "key", "anti")), min_threshold
    )
    outcomes = lookup_join(
        keys.frame, close_matches.frame.union(weak_matches.frame), "key"
    ).selectExpr(
        "labels",
        "machines",
        "match",
        f"explode(sequence({min_threshold}, 100)) AS threshold",
    )
    meets_threshold = "coalesce(-match.deficit >= threshold, false)"
    counts = outcomes.groupBy("threshold").agg(
        expr(f"sum(labels) FILTER (WHERE {meets_threshold}) AS labels"),
        expr(f"sum(machines) FILTER (WHERE {meets_threshold}) AS machines"),
        expr(f"count(DISTINCT if({meets_threshold}, match.canon, NULL)) AS vendors"),
        expr(f"sum(labels) FILTER (WHERE NOT {meets_threshold}) AS unmatched_labels"),
    )
    thresholds = labels.sparkSession.range(min_threshold, 101, 1, 1).selectExpr(
        "int(id) AS threshold"
    )
    return thresholds.join(counts, "threshold", "left").fillna(0)
