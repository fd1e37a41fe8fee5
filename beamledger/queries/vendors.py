"""Queries for manufacturer labels and the canonical vendor list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beamledger.functions import names
from beamledger.jobs import cleaning
from beamledger.plans import name_groups, vendors
from beamledger.plans.canon import MATCH_THRESHOLD, Canon
from beamledger.queries.inputs import load_label_counts
from beamledger.services.recorded import RecordedServices
from beamledger.sources.tables import Tables
from beamledger.sources.workspace import Workspace


def vendor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cleaned manufacturer labels with their counts and lightly normalized match keys."""
    labels_with_keys = load_label_counts(spark, data_dir).withColumn(
        "light_key", names.light_key("label")
    )
    return labels_with_keys.withColumn(
        "acsi_like", col("light_key").rlike(names.ACSI_PATTERN)
    )


def vendor_strong_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each label's match key without legal forms or stop words, and flag labels eligible as canonical names."""
    return load_label_counts(spark, data_dir).select(
        "label",
        names.strong_key("label").alias("strong_key"),
        names.safe_to_add("label").alias("safe_to_add"),
    )


def vendor_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching alias rule and its vendor for each label."""
    return vendors.apply_alias_rules(
        load_label_counts(spark, data_dir), "label"
    ).selectExpr("label", "rule_no", "rule_vendor AS vendor")


def vendor_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate labels."""
    pairs = name_groups.find_similar_names(
        load_label_counts(spark, data_dir).withColumnRenamed("label", "name"),
        MATCH_THRESHOLD,
    )
    return pairs.toDF("label_a", "label_b", "score")


def vendor_similar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of near-duplicate strong keys once, regardless of how many labels share those keys."""
    return vendors.find_similar_strong_keys(load_label_counts(spark, data_dir))


def vendor_label_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels into connected components of fuzzy matches, to audit names the canonical list treats as distinct."""
    clusters = name_groups.cluster_name_families(
        load_label_counts(spark, data_dir).withColumnRenamed("label", "name"),
        MATCH_THRESHOLD,
    )
    return clusters.selectExpr(
        "name AS label", "family", "family_names AS family_labels", "family_machines"
    )


def vendor_canon_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of near-duplicate canonical names and save their representatives as the new canonical list."""
    workspace = Workspace(spark, data_dir)
    canon = Canon(workspace.accepted_names.rows())
    cleaning.save_canon(workspace, canon.representatives)
    return canon.groups.frame.selectExpr(
        "name AS canon", "leader", "representative", "group_size"
    )


def vendor_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each label to the most similar canonical name, if one meets the similarity threshold."""
    canon = Canon(Tables(spark, data_dir)["vendor_canon"])
    return vendors.add_fuzzy_matches(
        load_label_counts(spark, data_dir).select("label"), canon
    )


def vendor_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels and machines that would match a canonical name at each threshold from 85 to 100."""
    return vendors.sweep_thresholds(
        load_label_counts(spark, data_dir),
        Canon(Tables(spark, data_dir)["vendor_canon"]),
    )


def vendor_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each label's vendor by alias rules, then canonical names, then cached decisions, and save the mapping."""
    workspace = Workspace(spark, data_dir)
    resolved = cleaning.build_cleaner(workspace).resolve_vendors(
        load_label_counts(spark, data_dir)
    )
    return workspace.save(
        "vendor_mapping",
        resolved.select("label", "machines", "lookup", "vendor", "method"),
    )


def vendor_reply_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolver's answers for unresolved labels, with their validation results."""
    workspace = Workspace(spark, data_dir)
    cleaner = cleaning.build_cleaner(workspace, RecordedServices(workspace.tables))
    resolved = cleaner.resolve_vendors(load_label_counts(spark, data_dir))
    return resolved.where("method = 'reply'").select(
        "label", "lookup", "proposal", "verdict", "vendor"
    )


def vendor_canon_grow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each label's vendor, adding accepted names to the canonical list so later variants match them."""
    return cleaning.extend_vendor_canon(Workspace(spark, data_dir)).drop(
        "lookup", "verdict"
    )


def vendor_canon_grow_assisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve vendors as in ``vendor_canon_grow``, with the resolver selecting from and extending the canonical list."""
    workspace = Workspace(spark, data_dir)
    return cleaning.extend_vendor_canon(
        workspace, RecordedServices(workspace.tables)
    ).drop("lookup")


def registry_vendors_grown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each normalized registry row a vendor from the extended canonical list, keeping the raw manufacturer."""
    return cleaning.assign_vendors(Workspace(spark, data_dir))
