"""Queries that train a model on the tables, save it, and apply the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamledger.learning.energy import impute_energies
from beamledger.learning.row_repair import repair_short_rows
from beamledger.learning.vendor_matcher import suggest_vendors
from beamledger.sources.workspace import Workspace


def vendor_match_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest vendors for unresolved labels and held-out decisions using a model trained on cached decisions."""
    return suggest_vendors(Workspace(spark, data_dir))


def energy_fill_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict energy for machines with a missing value and for held-out machines."""
    return impute_energies(Workspace(spark, data_dir))


def short_row_repair_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which field is missing from five-token scraped rows and from held-out rows."""
    return repair_short_rows(Workspace(spark, data_dir))
