"""Approximate aggregates from fixed-size, mergeable sketches, for when exact results need too large a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from beamledger.operators.ranking import with_running_totals
from beamledger.plans.sites import SITE_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small counts are practically exact.
_LOG_REGISTERS = 14


def estimate_distinct_counts(clean_df: DataFrame) -> DataFrame:
    """Return each country's exact ``machines`` and approximate distinct counts of cities, facilities and models."""
    fields_by_alias = {"cities": "city", "facilities": "facility", "models": "model"}
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(field, _LOG_REGISTERS)).alias(name)
        for name, field in fields_by_alias.items()
    ]
    return (
        clean_df.where("country IS NOT NULL")
        .groupBy("country")
        .agg(count("*").alias("machines"), *estimates)
    )


def estimate_energy_quartiles(clean_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return each country's exact energy count, min and max, and quartiles with relative rank error <= 1/accuracy."""
    return (
        clean_df.where("country IS NOT NULL")
        .groupBy("country")
        .agg(
            count("energy_num").alias("energy_count"),
            F.min("energy_num").alias("energy_min"),
            percentile_approx("energy_num", [0.25, 0.5, 0.75], accuracy).alias("q"),
            F.max("energy_num").alias("energy_max"),
        )
        .where("energy_count > 0")
        .selectExpr(
            "country",
            "energy_count",
            "energy_min",
            "q[0] AS q25",
            "q[1] AS q50",
            "q[2] AS q75",
            "energy_max",
        )
    )


def find_frequent_sites(clean_df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return sites whose share of all rows with a site is at least ``min_support``, with counts and ``total_rows``.

    The first pass keeps at most 1/min_support candidates in a heavy-hitter sketch, which has no false negatives.
    The second pass counts only those, so the long tail of sites is never shuffled.
    """
    site_rows = (
        clean_df.select(*SITE_KEY).dropna().withColumn("site_hash", xxhash64(*SITE_KEY))
    )
    candidates = site_rows.freqItems(["site_hash"], min_support).first()[0]
    is_candidate = expr(f"site_hash IN ({', '.join(map(str, candidates)) or 'NULL'})")
    counts = site_rows.groupBy(when(is_candidate, struct(*SITE_KEY)).alias("site")).agg(
        count("*").alias("machines")
    )
    return (
        with_running_totals(counts, [], ["site"], "machines")
        .where(
            col("site").isNotNull() & (col("machines") / col("total") >= min_support)
        )
        .selectExpr("site.*", "machines", "total AS total_rows")
    )
