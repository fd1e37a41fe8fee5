"""Match near-duplicate names and cluster them into families and groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, length, negative, struct

from beamledger.functions.names import match_key, clean_name
from beamledger.operators.claims import AVOIDS, TAKES, resolve_claims
from beamledger.operators.graphs import connected_components
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure
from beamledger.operators.similarity_join import self_join_similar_keys

SAME_NAME_THRESHOLD = 95


def find_similar_names(
    names: DataFrame,
    threshold: int,
    within: Sequence[str] = (),
    key: Column | None = None,
) -> DataFrame:
    """Return all pairs of distinct ``name`` values (``name_a`` < ``name_b``) whose ``score`` meets the threshold.

    Names that share a key are compared once, by that key, and expanded into pairs only at the end.
    ``key`` defaults to the name's match key.
    """
    keyed = _with_match_key(names.select(*within, "name"), key)
    keys = _first_name_per_key(keyed, within)
    similar_keys = self_join_similar_keys(keys, threshold, within).select(
        *within, "key", "other_key", "score"
    )
    key_pairs = similar_keys.union(
        keys.frame.where("spellings > 1").selectExpr(*within, "key", "key", "100D")
    )
    other_names = keyed.view(
        lambda df: df.selectExpr(*within, "key AS other_key", "name AS other_name")
    )
    joined = lookup_join(
        keyed.frame, key_pairs, [*within, "key"], "inner", fans_out=True
    )
    return (
        lookup_join(joined, other_names, [*within, "other_key"], "inner", fans_out=True)
        .where("key != other_key OR name < other_name")
        .selectExpr(
            *within,
            "least(name, other_name) AS name_a",
            "greatest(name, other_name) AS name_b",
            "score",
        )
    )


def cluster_name_families(names: DataFrame, threshold: int) -> DataFrame:
    """Add ``family``, the smallest ``name`` in each connected component of similar names, and per-family totals.

    ``family_names`` counts the family's names and ``family_machines`` sums their ``machines``.
    """
    keyed = _with_match_key(names)
    keys = _first_name_per_key(keyed, ())
    pairs = self_join_similar_keys(keys, threshold)
    components = connected_components(
        pairs.selectExpr("first_name AS node", "other_first_name AS other")
    )
    key_components = keys.frame.join(
        components.withColumnRenamed("node", "first_name"), "first_name", "left"
    )
    key_families = key_components.selectExpr(
        "key", "coalesce(component, first_name) AS family"
    )
    members = lookup_join(keyed.frame, key_families, "key").withColumn(
        "family", coalesce("family", "name")
    )
    totals = members.groupBy("family").agg(
        expr("count(*) AS family_names"), expr("sum(machines) AS family_machines")
    )
    return lookup_join(members, keyed.bound(totals), "family").drop("key")


def group_names(
    names: DataFrame,
    threshold: int = SAME_NAME_THRESHOLD,
    within: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Cluster distinct ``name`` values, adding ``key``, ``leader``, ``representative`` and ``group_size``.

    Uses leader clustering: in code-point order, each name joins the earliest similar leader or starts a new group.
    Unlike families, groups are not transitive, so they cannot drift through chains of small differences. The
    representative is the most informative member, preferring names with parentheses, then the longest. ``group_size``
    counts the members or sums their ``weight``. Names are compared only if their ``within`` columns match.
    """
    keyed = _with_match_key(names)
    leaders = _assign_leaders(_first_name_per_key(keyed, within), threshold, within)
    members = lookup_join(keyed.frame, leaders, [*within, "key"]).withColumn(
        "leader", coalesce("leader", "name")
    )
    lacks_parentheses = expr("NOT (name LIKE '%(%' AND name LIKE '%)%')")
    groups = (
        members.withColumn(
            "preference",
            struct(lacks_parentheses, negative(length(clean_name("name"))), "name"),
        )
        .groupBy(*within, "leader")
        .agg(
            expr("min(preference).name AS representative"),
            expr(f"sum({weight}) AS group_size"),
        )
    )
    return lookup_join(
        members, keyed.bound(groups, wider_by=keyed.widest), [*within, "leader"]
    )


def _with_match_key(names: DataFrame, key: Column | None = None) -> Measured:
    return measure(names.withColumn("key", match_key("name") if key is None else key))


def _first_name_per_key(keyed: Measured, within: Sequence[str]) -> Measured:
    """Deduplicate to the first name per key, since names that share a key have identical similarity scores."""
    keys = (
        keyed.frame.where("key != ''")
        .groupBy(*within, "key")
        .agg(expr("min(name) AS first_name"), expr("count(*) AS spellings"))
    )
    return measure(keyed.bound(keys, wider_by=8))


def _assign_leaders(keys: Measured, threshold: int, within: Sequence[str]) -> Measured:
    """Assign a ``leader`` to each key. A name becomes a leader unless a similar earlier name already is one."""
    scope_prefix = "".join(f"{column}, " for column in within)
    pairs = measure(
        self_join_similar_keys(keys, threshold, within).selectExpr(
            *within,
            f"array({scope_prefix}least(first_name, other_first_name)) AS turn",
            f"array({scope_prefix}greatest(first_name, other_first_name)) AS later_turn",
            "if(first_name > other_first_name, key, other_key) AS later_key",
        )
    )
    constraints = pairs.frame.selectExpr(
        "to_json(turn) AS token",
        f"stack(2, turn, '{TAKES}', later_turn, '{AVOIDS}') AS (claimant, kind)",
    ).withColumnRenamed("claimant", "turn")
    accepted_claims = resolve_claims(
        pairs.bound(constraints, copies=2, wider_by=pairs.widest)
    )
    candidates = lookup_join(pairs.frame, accepted_claims, "turn", "semi")
    leaders = (
        keys.frame.select(*within, "key", "first_name")
        .union(candidates.selectExpr(*within, "later_key", "element_at(turn, -1)"))
        .groupBy(*within, "key")
        .agg(expr("min(first_name) AS leader"))
    )
    return keys.bound(leaders, wider_by=keys.widest)
