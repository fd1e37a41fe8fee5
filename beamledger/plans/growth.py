"""Resolve labels against a growing set of canonical names, where each label's vendor is a candidate for later labels.

The result is equivalent to processing the labels sequentially in code-point order, but is computed in three
distributed steps: build a claim with constraints for every name a label could add, resolve the claims, and match
each label against the names added by earlier labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from beamledger.functions.names import match_key, safe_to_add
from beamledger.operators.claims import AVOIDS, NEEDS, TAKES, resolve_claims
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure
from beamledger.operators.ranking import first_row_per_group
from beamledger.operators.similarity_join import join_similar_keys
from beamledger.plans.canon import MATCH_THRESHOLD, Canon
from beamledger.plans.vendors import select_vendor


def extend_canon(
    resolved: DataFrame, canon: Canon, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Update distinct labels resolved against the fixed ``canon`` as if it had been extended after each label.

    ``added`` is true if the label added its vendor to the canon.
    """
    labels = measure(resolved)
    resolved = labels.frame
    lookups = resolved.where("rule_no IS NULL").selectExpr(
        "label", "stack(2, false, key, true, proposal_key) AS (for_proposal, key)"
    )
    claims = measure(_build_claims(resolved, canon))
    lookup_keys = labels.bound(lookups.select("key").distinct(), copies=2)
    claimed_keys = claims.bound(claims.frame.selectExpr("name_key AS key").distinct())
    similar_keys = measure(join_similar_keys(lookup_keys, claimed_keys, threshold))
    additions = measure(
        lookup_join(
            claims.frame,
            resolve_claims(_build_claim_terms(claims.frame, similar_keys)),
            "turn",
            "semi",
        )
        .groupBy("name", "name_key")
        .agg(F.min("label").alias("added_by"))
    )
    added_proposals = additions.view(
        lambda df: df.selectExpr("name AS proposal", "added_by AS proposal_added_by")
    )
    rematched = resolved.join(
        _match_added_names(lookups, similar_keys, additions), "label", "left"
    )
    updated = lookup_join(rematched, added_proposals, "proposal").withColumns(
        {
            "match": least("match", "added_match"),
            "proposal_match": least("proposal_match", "added_proposal_match"),
            "in_canon": expr(
                "in_canon OR (NOT marked_new AND coalesce(proposal_added_by < label, false))"
            ),
        }
    )
    added_flags = additions.view(
        lambda df: df.selectExpr("added_by AS label", "true AS added")
    )
    return lookup_join(
        select_vendor(updated.select(*resolved.columns), canon), added_flags, "label"
    ).fillna({"added": False})


def _build_claims(resolved: DataFrame, canon: Canon) -> DataFrame:
    """Return the candidate names that labels without a rule or match could add, with their preconditions.

    A label adds its stored decision or its own name. If it has a proposal, it adds its own name only when the proposal
    is rejected, which requires the proposal to already be in the canon (``needs``). Otherwise it adds the proposal.
    """
    unmatched = resolved.where("rule_no IS NULL AND match IS NULL")
    label_claims = unmatched.where(
        "proposal IS NULL OR NOT (marked_new OR plausible)"
    ).selectExpr(
        "label",
        "array(label, '1') AS turn",
        "coalesce(stored, lookup) AS name",
        "array(key) AS unmatched_keys",
        "if(in_canon, NULL, proposal) AS needs",
    )
    proposal_claims = unmatched.where("verdict = 'new'").selectExpr(
        "label", "array(label, '2')", "proposal", "array(key, proposal_key)", "NULL"
    )
    claims = (
        canon.with_representative(label_claims.union(proposal_claims), "name")
        .where(col("representative").isNull() & safe_to_add("name"))
        .withColumn("name_key", match_key("name"))
    )
    # Deduplicate claims with equal constraints on one name, or on variants of their own key: only the first can succeed.
    dedup_key = expr(
        "CASE WHEN needs IS NOT NULL THEN label WHEN name_key != unmatched_keys[0] THEN name END"
    )
    deduplicated = first_row_per_group(
        claims.withColumn("rival", dedup_key),
        ["unmatched_keys", "needs", "rival"],
        ["turn"],
    )
    return deduplicated.drop("representative", "rival")


def _build_claim_terms(claims: DataFrame, similar_keys: Measured) -> DataFrame:
    """Build each claim's constraints: it takes its name and key, needs any prerequisite, and avoids matching keys."""
    stack_args = f"'{TAKES}', 'key ' || name_key, '{TAKES}', 'name ' || name, '{NEEDS}', 'name ' || needs"
    direct_terms = claims.selectExpr(
        "turn", f"stack(3, {stack_args}) AS (kind, token)"
    ).where("token IS NOT NULL")
    lookup_keys = claims.selectExpr("turn", "explode(unmatched_keys) AS key")
    conflicts = lookup_join(lookup_keys, similar_keys, "key", "inner", fans_out=True)
    return direct_terms.union(
        conflicts.selectExpr("turn", f"'{AVOIDS}'", "'key ' || other_key")
    )


def _match_added_names(
    lookups: DataFrame, similar_keys: Measured, additions: Measured
) -> DataFrame:
    """Find the best match for each label, and for its proposal, among the names added by earlier labels."""
    additions_by_key = additions.view(
        lambda df: df.withColumnRenamed("name_key", "other_key")
    )
    candidates = lookup_join(
        similar_keys.frame, additions_by_key, "other_key", "inner", fans_out=True
    )
    best_match_sql = "min(struct(-score AS deficit, name AS canon))"
    return (
        lookup_join(lookups, candidates, "key", "inner", fans_out=True)
        .where("added_by < label")
        .groupBy("label")
        .agg(
            expr(f"{best_match_sql} FILTER (WHERE NOT for_proposal) AS added_match"),
            expr(
                f"{best_match_sql} FILTER (WHERE for_proposal) AS added_proposal_match"
            ),
        )
    )
