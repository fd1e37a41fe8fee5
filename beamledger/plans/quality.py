"""Missing-value metrics for a normalized registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from beamledger.operators.lineage import materialize

CHECKED_FIELDS = (
    "city",
    "facility",
    "manufacturer",
    "model",
    "proton_energy",
    "energy_num",
)


def count_missing_values(registry: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``total_rows`` and a null count per checked field, named after the field."""
    null_counts = [
        expr(f"count_if({field} IS NULL) AS {field}") for field in CHECKED_FIELDS
    ]
    return registry.groupBy(*group_cols).agg(
        count("*").alias("total_rows"), *null_counts
    )


def compute_missing_percentages(counts: DataFrame) -> DataFrame:
    """Unpivot ``count_missing_values`` output to ``missing`` and ``missing_pct`` per ``field``; nulls become 0."""
    id_cols = [name for name in counts.columns if name not in CHECKED_FIELDS]
    return (
        counts.fillna(0, ["total_rows", *CHECKED_FIELDS])
        .unpivot(id_cols, list(CHECKED_FIELDS), "field", "missing")
        .withColumn(
            "missing_pct", expr("if(total_rows = 0, 0D, 100D * missing / total_rows)")
        )
    )


def data_quality(clean_df: DataFrame) -> DataFrame:
    """Compute missing-value metrics per field, worldwide and per country, in a single pass."""
    by_country = materialize(count_missing_values(clean_df, ["country"]))
    count_cols = ["total_rows", *CHECKED_FIELDS]
    world = by_country.selectExpr(
        "'world' AS level",
        "'world' AS scope",
        *[f"sum({n}) AS {n}" for n in count_cols],
    )
    countries = by_country.where("country IS NOT NULL").selectExpr(
        "'country' AS level", "country AS scope", *count_cols
    )
    return compute_missing_percentages(world.unionByName(countries)).select(
        "level", "scope", "field", "total_rows", "missing", "missing_pct"
    )
