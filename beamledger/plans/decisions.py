"""The cache of name resolution decisions: new entries, pending resolver requests, and stale entry detection.

A decision is a row of ``cache_name`` ('country' or 'vendor'), ``cache_key`` and ``cache_value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from beamledger.operators.graphs import find_chain_ends
from beamledger.plans.canon import Canon
from beamledger.plans.countries import CountryList, resolve_countries
from beamledger.plans.replies import summarize_call_outcomes
from beamledger.plans.vendors import resolve_labels

_PROMPTS = {
    "country": (
        "A registry of medical cyclotrons gives the text below as a machine's country. "
        "Reply with the short English name of that country and nothing else.\n\n"
    ),
    "vendor": (
        "A registry of medical cyclotrons gives the text below as a machine's manufacturer. If it is a company "
        "among the canon names offered, reply with exactly that one name and nothing else. If not, reply with NEW: "
        "and the company's name.\n\n"
    ),
}


def build_resolver_requests(resolved_df: DataFrame, service: str) -> DataFrame:
    """Build one ``request``, with ``machines`` and ``prompt``, per unresolved country or vendor lookup key."""
    return (
        resolved_df.where("method = 'raw'")
        .groupBy(lit(service).alias("service"), col("lookup").alias("request"))
        .agg(F.sum("machines").alias("machines"))
        .withColumn("prompt", concat(lit(_PROMPTS[service]), "request"))
    )


def find_unanswered_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the requests that have no usable reply, with their ``failed_calls`` count."""
    return (
        requests.join(summarize_call_outcomes(replies), ["service", "request"], "left")
        .where("reply_id IS NULL")
        .selectExpr(
            "service",
            "request",
            "machines",
            "coalesce(calls, 0) AS failed_calls",
            "prompt",
        )
    )


def extract_new_decisions(resolved_df: DataFrame, cache_name: str) -> DataFrame:
    """Extract new decisions from country or vendor resolution results.

    Rejected answers are cached too, to avoid paying for the same request again. Unresolved names with no answer
    are not cached, so they can still be sent to a resolver later.
    """
    new_decisions = resolved_df.where("method IN ('rule', 'fuzzy', 'reply')")
    return new_decisions.selectExpr(
        f"'{cache_name}' AS cache_name",
        "lookup AS cache_key",
        f"{cache_name} AS cache_value",
    ).distinct()


def diff_decisions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each decision in ``after_df`` with its ``old_value`` and ``change``: inserted, updated or unchanged."""
    old_values = before_df.withColumnRenamed("cache_value", "old_value")
    change_sql = """CASE WHEN old_value IS NULL THEN 'inserted'
        WHEN old_value != cache_value THEN 'updated' ELSE 'unchanged' END"""
    return after_df.join(old_values, ["cache_name", "cache_key"], "left").withColumn(
        "change", expr(change_sql)
    )


def stale_decisions(
    decisions: DataFrame, countries: CountryList, canon: Canon
) -> DataFrame:
    """Return the stored decisions that conflict with the current country list, alias rules or canon."""
    empty_decisions = decisions.limit(0)
    spellings = decisions.where("cache_name = 'country'").withColumn(
        "country_raw", col("cache_key")
    )
    labels = decisions.where("cache_name = 'vendor'").withColumn(
        "label", col("cache_key")
    )
    decision_columns = ["cache_name", "cache_key", "cache_value AS stored_value"]
    return (
        resolve_countries(spellings, countries, empty_decisions)
        .selectExpr(*decision_columns, "country AS current_value", "method")
        .union(
            resolve_labels(labels, canon, empty_decisions).selectExpr(
                *decision_columns, "vendor", "method"
            )
        )
        .where("method != 'raw' AND current_value != stored_value")
    )


def decision_chains(decisions: DataFrame) -> DataFrame:
    """Resolve each stored vendor decision transitively to its final name, counting hops and flagging cycles."""
    edges = decisions.where("cache_name = 'vendor'").selectExpr(
        "cache_key AS node", "cache_value AS target"
    )
    return find_chain_ends(edges).selectExpr(
        "node AS cache_key",
        "end AS final_name",
        "int(hops) AS hops",
        "end IS NULL AS circular",
    )
