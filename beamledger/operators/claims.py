"""Parallel resolution of order-dependent conflicts, such as "the first occurrence of a name wins".

Each claim has a unique sort key, ``turn``, and the result is equivalent to evaluating claims sequentially in that
order. A claim is granted if earlier claims have acquired none of its AVOIDS tokens and all of its NEEDS tokens;
it then acquires its TAKES tokens.

Claims are range-partitioned by ``turn``, one partition per task. Each task evaluates its claims in order and defers
only those that depend on an unresolved claim in an earlier partition. The first partition is always fully resolved,
dependency chains within a partition add no cost, and each subsequent pass processes only the unresolved claims.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure, write_through

AVOIDS, NEEDS, TAKES = "avoids", "needs", "takes"

_DECISION_SCHEMA = "turn array<string>, granted boolean"


def resolve_claims(terms: DataFrame | Measured) -> Measured:
    """Return the ``turn`` of every granted claim, given the (``turn``, ``kind``, ``token``) rows of all claims.

    ``turn`` is an array of non-null strings, and claims are evaluated in ascending ``turn`` order.
    """
    terms = measure(terms)
    pending = terms.view(
        lambda df: df.selectExpr("turn", "kind", "token", "false AS taken_earlier")
    )
    decision_dfs = []
    while pending.tasks > 1:
        decisions = write_through(_resolve_by_range(pending))
        decision_dfs.append(decisions)
        pending = measure(_get_pending_terms(pending.frame, decisions), write_through)
    final_partition = pending.frame.coalesce(1).selectExpr(
        "*", "CAST(NULL AS array<string>) AS first_taker"
    )
    return terms.bound(
        reduce(DataFrame.union, decision_dfs, _resolve_partitions(final_partition))
        .where("granted")
        .select("turn")
    )


def _resolve_by_range(pending: Measured) -> DataFrame:
    with_first_claim = lookup_join(
        pending.frame.distinct(), _first_claim_per_token(pending.frame), "token"
    )
    return _resolve_partitions(
        with_first_claim.repartitionByRange(pending.tasks, "turn")
    )


def _resolve_partitions(partitioned_df: DataFrame) -> DataFrame:
    # Sorting by kind puts a claim's preconditions (AVOIDS, NEEDS) before its TAKES rows.
    return partitioned_df.sortWithinPartitions("turn", "kind").mapInArrow(
        _resolve_claim_batches, _DECISION_SCHEMA
    )


def _first_claim_per_token(terms: DataFrame) -> DataFrame:
    return (
        terms.where(col("kind") == TAKES)
        .groupBy("token")
        .agg(F.min("turn").alias("first_taker"))
    )


def _get_pending_terms(terms: DataFrame, decisions: DataFrame) -> DataFrame:
    acquired_tokens = _first_claim_per_token(
        terms.join(decisions.where("granted"), "turn", "semi")
    )
    return lookup_join(
        terms.join(decisions, "turn", "anti"), acquired_tokens, "token"
    ).selectExpr(
        "turn",
        "kind",
        "token",
        "taken_earlier OR coalesce(first_taker < turn, false) AS taken_earlier",
    )


def _resolve_claim_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    acquired_tokens = set()
    pending_tokens = set()
    decisions = []
    first_turn = None
    for turn, rows in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("turn")
    ):
        first_turn = first_turn or turn
        rejected = deferred = False
        for row in rows:
            token = row["token"]
            if row["kind"] == TAKES:
                if not rejected:
                    (pending_tokens if deferred else acquired_tokens).add(token)
            elif row["taken_earlier"] or token in acquired_tokens:
                rejected |= row["kind"] == AVOIDS
            elif (
                token in pending_tokens
                or (row["first_taker"] or first_turn) < first_turn
            ):
                deferred = True
            else:
                rejected |= row["kind"] == NEEDS
        if rejected or not deferred:
            decisions.append({"turn": turn, "granted": not rejected})
    yield pa.RecordBatch.from_pylist(
        decisions, pa.schema({"turn": pa.list_(pa.string()), "granted": pa.bool_()})
    )
