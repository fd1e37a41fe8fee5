"""Estimating a machine's proton energy from its model and manufacturer.

A model name nearly fixes the energy, so the estimator is a table of the most common energy per model, which
falls back on coarser knowledge for unseen ones. Unlike a mean, the most common value shrugs off keV entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lower, min_by, regexp_replace

from beamledger.functions.names import match_key
from beamledger.operators.joins import lookup_join
from beamledger.operators.ranking import first_row_per_group
from beamledger.plans.cleaning import normalize
from beamledger.sources.workspace import Workspace

HOLDOUT_MODULUS = 5

# Minimum number of supporting machines for a (model, manufacturer) estimate to override the model-level estimate.
_MIN_VARIANT_MACHINES = 3
_INPUT_COLUMNS = ["manufacturer", "model"]


def train(machines: DataFrame) -> DataFrame:
    """Return the most frequent non-null energy as the ``estimate`` for each granularity ``level`` and ``group``."""
    counts = (
        machines.fillna("", _INPUT_COLUMNS)
        .groupBy(*_INPUT_COLUMNS, "energy_num")
        .agg(count("energy_num").alias("machines"))
        .transform(_explode_group_levels)
        .groupBy("level", "group", "energy_num")
        .agg(F.sum("machines").alias("machines"))
        .where(
            f"group IS NOT NULL AND machines >= if(level = 0, {_MIN_VARIANT_MACHINES}, 1)"
        )
    )
    modes = first_row_per_group(
        counts, ["level", "group"], [desc("machines"), "energy_num"]
    )
    return modes.withColumnRenamed("energy_num", "estimate")


def predict(machines: DataFrame, model: DataFrame) -> DataFrame:
    """Add an ``estimate`` column from the most specific matching group in ``model``."""
    machines = machines.fillna("", _INPUT_COLUMNS)
    groups = _explode_group_levels(machines.select(*_INPUT_COLUMNS).distinct())
    estimates = (
        lookup_join(groups, model, ["level", "group"], "inner")
        .groupBy(*_INPUT_COLUMNS)
        .agg(min_by("estimate", "level").alias("estimate"))
    )
    return lookup_join(machines, estimates, _INPUT_COLUMNS)


def impute_energies(workspace: Workspace) -> DataFrame:
    """Estimate energies for machines with a null energy ('fill') and for a 20% holdout of the rest ('test')."""
    machines = normalize(workspace.tables["registry_raw"])
    is_holdout = col("row_seq") % HOLDOUT_MODULUS == 0
    model = workspace.save("energy_model", train(machines.where(~is_holdout)))
    predictions = predict(
        machines.where(is_holdout | col("energy_num").isNull()), model
    )
    estimates = workspace.save(
        "energy_estimates",
        predictions.selectExpr(
            "row_seq",
            "if(energy_num IS NULL, 'fill', 'test') AS role",
            "energy_num",
            "estimate",
        ),
    )
    metrics = estimates.where("role = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(int(abs(estimate - energy_num) <= 0.1 * energy_num)) AS share_within_10_pct",
        "avg(abs(estimate - energy_num)) AS mean_absolute_error",
    )
    workspace.save("energy_model_error", metrics)
    return estimates


def _explode_group_levels(machines: DataFrame) -> DataFrame:
    """Explode each row into one row per ``level`` with its ``group`` key, from most specific to global."""
    keys = {
        "design": regexp_replace(lower("model"), r"[^\p{L}\p{N}]+", ""),
        "vendor": match_key("manufacturer"),
    }
    groups = "array(nullif(design, '') || '|' || nullif(vendor, ''), nullif(design, ''), nullif(vendor, ''), '')"
    return machines.withColumns(keys).selectExpr(
        *machines.columns, f"posexplode({groups}) AS (level, group)"
    )
