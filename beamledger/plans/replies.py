"""Parse external service call logs, which hold one row per attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lower, struct, when

from beamledger.functions.markup import extract_json_fields, extract_valid_json
from beamledger.operators.lineage import prevent_inlining
from beamledger.operators.ranking import top_k

GEOCODER_ATTEMPTS = 3

_DECIMAL_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def succeeded(payload_col: str | None = None) -> Column:
    """Check that the HTTP status is below 400 and ``payload_col``, if given, is non-null. Never returns null."""
    payload_filter = f" AND {payload_col} IS NOT NULL" if payload_col else ""
    return expr(f"http_status IS NOT NULL AND http_status < 400{payload_filter}")


def summarize_call_outcomes(replies: DataFrame) -> DataFrame:
    """Return the latest successful reply (null if none) and call counts for each resolver or writer request."""
    is_successful = succeeded("body")
    return (
        replies.where("service != 'geocoder'")
        .groupBy("service", "request")
        .agg(
            F.max(when(is_successful, struct("replied_at", "reply_id", "body"))).alias(
                "newest"
            ),
            count("*").alias("calls"),
            count_if(~is_successful).alias("failed_calls"),
        )
        .select(
            "service",
            "request",
            "newest.reply_id",
            "newest.body",
            "newest.replied_at",
            "calls",
            "failed_calls",
        )
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest successful reply for each request that has one, even if later attempts failed."""
    return summarize_call_outcomes(replies).where("reply_id IS NOT NULL")


def get_latest_answers(replies: DataFrame, key_col: str) -> DataFrame:
    """Return the latest successful ``body`` per request from one service's replies, with the request as ``key_col``."""
    return latest_replies(replies).select(col("request").alias(key_col), "body")


def geocoder_outcomes(replies: DataFrame) -> DataFrame:
    """Resolve each lower-cased geocoder request using the earliest conclusive attempt among its first three.

    An empty result list gives 'none', and a first result with both coordinates gives 'hit'. Errors, timeouts
    and unparseable bodies are inconclusive; without a conclusive attempt, the outcome is 'failed'.
    """
    calls = replies.where("service = 'geocoder'").withColumn(
        "request", lower("request")
    )
    attempts = top_k(
        calls, ["request"], ["replied_at", "reply_id"], GEOCODER_ATTEMPTS, "attempt"
    ).select(
        "request",
        "attempt",
        prevent_inlining(when(succeeded(), extract_valid_json("body", "["))).alias(
            "results"
        ),
    )
    first_result = extract_json_fields(
        expr("substr(results, 2)"), "lat", "lon", "display_name"
    )
    parsed = attempts.withColumn("first", prevent_inlining(first_result)).select(
        "request",
        "attempt",
        col("results").rlike(r"^\[\s*\]$").alias("nothing_found"),
        _parse_coordinate("lat"),
        _parse_coordinate("lon"),
        "first.display_name",
    )
    conclusive_attempt_sql = "if(nothing_found OR lat + lon IS NOT NULL, struct(attempt, lat, lon, display_name), NULL)"
    return (
        parsed.groupBy("request")
        .agg(
            expr(f"min({conclusive_attempt_sql}) AS winner"),
            F.max("attempt").alias("counted"),
        )
        .selectExpr(
            "request",
            "CASE WHEN winner IS NULL THEN 'failed' WHEN winner.lat IS NULL THEN 'none' ELSE 'hit' END AS outcome",
            "coalesce(winner.attempt, counted) AS attempts",
            "winner.lat",
            "winner.lon",
            "winner.display_name",
        )
    )


def _parse_coordinate(name: str) -> Column:
    raw_value = col("first")[name]
    return when(raw_value.rlike(_DECIMAL_PATTERN), raw_value.try_cast("double")).alias(
        name
    )
