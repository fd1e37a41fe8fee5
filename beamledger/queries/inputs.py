"""Shared helpers that load and prepare query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamledger.jobs.cleaning import build_cleaner
from beamledger.plans.vendors import count_labels
from beamledger.sources.export_files import write_export_files
from beamledger.sources.tables import Tables
from beamledger.sources.workspace import Workspace


def load_clean_registry(
    spark: SparkSession, data_dir: str, resolve_vendors: bool = False
) -> DataFrame:
    """Return the clean registry without saving it. Vendor resolution is opt-in, as only some queries need it."""
    workspace = Workspace(spark, data_dir)
    return (
        build_cleaner(workspace)
        .clean(workspace.tables["registry_raw"], resolve_vendors=resolve_vendors)
        .rows
    )


def load_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count machines per manufacturer label in the raw registry."""
    return count_labels(Tables(spark, data_dir)["registry_raw"])


def prepare_export_folder(workspace: Workspace) -> str:
    """Write the ``registry_files`` table as CSV files to a workspace folder and return its path."""
    folder = f"{workspace.folder}/inbox/exports"
    write_export_files(workspace.tables["registry_files"], folder)
    return folder
