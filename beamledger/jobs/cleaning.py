"""Jobs that clean a registry and maintain the canonical vendor list and the decision store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from beamledger.functions.text import quoted_name
from beamledger.jobs.ingest import load_exports
from beamledger.operators.lineage import materialize, measure
from beamledger.plans import ballots, decisions
from beamledger.plans.canon import MATCH_THRESHOLD, Canon
from beamledger.plans.cleaning import (
    CLEAN_COLUMNS,
    CleaningResult,
    Cleaner,
    VendorColumns,
    normalize,
    with_extended_canon_vendors,
)
from beamledger.plans.countries import count_country_spellings
from beamledger.plans.growth import extend_canon
from beamledger.plans.name_groups import SAME_NAME_THRESHOLD
from beamledger.plans.replies import get_latest_answers
from beamledger.plans.vendors import count_labels
from beamledger.services import Services
from beamledger.services.calls import CallJournal, CallPolicy, Client
from beamledger.services.knockout import TournamentResolver
from beamledger.session import run_concurrently
from beamledger.sources import json_stores
from beamledger.sources.csv_files import (
    MissingColumnError,
    read_registry_csv,
    standardize_columns,
    write_csv,
)
from beamledger.sources.workspace import Workspace

_BACKUP_COLUMN = "manufacturer_raw"
_DERIVED_COLUMNS = ("country_iso3", "energy_num", "country_method", "vendor_method")


@dataclass(frozen=True)
class Thresholds:
    """Minimum similarity scores for matching a label to a canonical name and for merging two canonical names.

    With ``merge_score=None`` the stored canonical names are used without merging.
    """

    match_score: int = MATCH_THRESHOLD
    merge_score: int | None = SAME_NAME_THRESHOLD


def build_cleaner(
    workspace: Workspace,
    resolver: Services | None = None,
    thresholds: Thresholds = Thresholds(),
) -> Cleaner:
    """Build a cleaner from the workspace's country list and its current canonical names and decisions."""
    store_dfs = workspace.accepted_names.rows(), workspace.decisions.rows()
    return Cleaner(
        workspace.tables["country_names"],
        *store_dfs,
        resolver,
        thresholds.match_score,
        thresholds.merge_score,
    )


def clean_registry(
    workspace: Workspace,
    registry: DataFrame | str,
    resolver: Services | None = None,
    resolve_countries: bool = True,
    resolve_vendors: bool = True,
    partition_by: Sequence[str] = (),
    thresholds: Thresholds = Thresholds(),
    keep_country_as: str | None = None,
) -> DataFrame:
    """Clean a raw registry, given as a DataFrame or a CSV path, and return the saved clean table.

    Headers may use any known alias, and only a country column is required. Extra columns keep their types and follow
    the cleaned columns; only derived columns, such as ``energy_num``, are replaced. An existing ``manufacturer_raw``
    is never overwritten, and ``keep_country_as`` names a column that preserves the original country value. The clean
    table is saved as Parquet and CSV, partitioned by ``partition_by``. The merged canonical names and new decisions
    are also saved.
    """
    if isinstance(registry, str):
        registry = read_registry_csv(workspace.spark, registry, other_columns=True)
    standardized_df = (
        standardize_columns(registry)
        .drop(*_DERIVED_COLUMNS)
        .withColumnsRenamed({name: name for name in ("row_seq", _BACKUP_COLUMN)})
    )
    if keep_country_as:
        standardized_df = standardized_df.withColumn(keep_country_as, col("country"))
    if "row_seq" not in standardized_df.columns:
        standardized_df = materialize(
            standardized_df.withColumn("row_seq", monotonically_increasing_id())
        )
    cleaner = build_cleaner(workspace, resolver, thresholds)
    result = cleaner.clean(standardized_df, resolve_countries, resolve_vendors)
    ordered_columns = dict.fromkeys(
        [*partition_by, "row_seq", *CLEAN_COLUMNS, *result.rows.columns]
    )
    clean_df = result.rows.select(*map(quoted_name, ordered_columns))
    return save_cleaned(
        workspace,
        replace(result, rows=clean_df),
        cleaner.canon if resolve_vendors else None,
        partition_by,
    )


def clean_exports(
    workspace: Workspace,
    folder: str,
    resolver: Services | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Load and clean a folder of CSV exports, then save and return the rows as ``clean_registry`` does.

    Extra columns vary between files, so they are returned in the ``other_names`` and ``other_values`` arrays.
    """
    cleaner = build_cleaner(workspace, resolver, thresholds)
    loaded_df, _ = run_concurrently(
        workspace.spark,
        lambda: load_exports(workspace, folder, other_columns=True),
        lambda: cleaner.canon,
    )
    result = cleaner.clean(loaded_df)
    clean_df = result.rows.select(
        "file_id", "record_no", *CLEAN_COLUMNS, "other_names", "other_values"
    )
    return save_cleaned(workspace, replace(result, rows=clean_df), cleaner.canon)


def resolve_country_column(
    workspace: Workspace,
    df: DataFrame,
    source_column: str,
    output_name: str,
    output_column: str | None = None,
    method: str | None = None,
    resolver: Services | None = None,
) -> DataFrame:
    """Resolve a country column of any DataFrame with ``Cleaner.resolve_column`` and save it as ``output_name``.

    If given, the ``resolver`` is queried once per otherwise unresolved value, and its decisions are stored.
    """
    result = build_cleaner(workspace, resolver).resolve_column(
        df, source_column, output_column, method
    )
    if resolver:
        workspace.decisions.append(result.decisions)
    return workspace.save(output_name, result.rows)


def reclean_registry(
    workspace: Workspace,
    thresholds: Thresholds = Thresholds(),
    keep_previous: bool = True,
) -> DataFrame:
    """Reprocess the saved clean table with the saved canonical names and current decisions, and save the result.

    Resolution runs on the saved country and manufacturer; ``manufacturer_raw`` keeps its original value. ``changed``
    flags rows whose country, country code or manufacturer changed. With ``keep_previous`` the old values are
    included as ``previous_country`` and ``previous_manufacturer``.
    """
    saved_df = workspace.load("clean")
    partition_by = [name for name in ("crawl_no",) if name in saved_df.columns]
    canon_df = json_stores.read_canon(workspace.spark, workspace.location("canon"))
    cleaner = replace(
        build_cleaner(workspace, thresholds=thresholds), accepted_names=canon_df
    )
    resolved_struct = struct("country", "country_iso3", "manufacturer")
    previous_columns = {
        f"previous_{name}": col("_saved")[name] for name in ("country", "manufacturer")
    }
    stale_columns = ["country_method", "vendor_method", "changed", *previous_columns]
    result = cleaner.clean(
        saved_df.drop(*stale_columns).withColumn("_saved", resolved_struct)
    )
    diff_columns = {
        **(previous_columns if keep_previous else {}),
        "changed": resolved_struct != col("_saved"),
    }
    clean_df = result.rows.withColumns(diff_columns).drop("_saved")
    return save_cleaned(
        workspace, replace(result, rows=clean_df), cleaner.canon, partition_by
    )


def save_cleaned(
    workspace: Workspace,
    result: CleaningResult,
    canon: Canon | None,
    partition_by: Sequence[str] = (),
    on_saved: Callable[[DataFrame], Any] = lambda df: df,
) -> Any:
    """Save the clean rows as Parquet and return the result of calling ``on_saved`` on the saved table.

    The CSV copy, decisions and canonical names are saved concurrently.
    """

    def save_rows() -> Any:
        saved_df = workspace.save("clean", result.rows, partition_by)
        publish_csv = partial(
            workspace.publish,
            "clean_csv",
            lambda path: write_csv(saved_df, path, partition_by, saved_df.count()),
            partition_by,
        )
        return run_concurrently(
            workspace.spark, partial(on_saved, saved_df), publish_csv
        )[0]

    steps = [save_rows, lambda: workspace.decisions.append(result.decisions)]
    if canon:
        steps.append(lambda: save_canon(workspace, canon.representatives))
    return run_concurrently(workspace.spark, *steps)[0]


def save_canon(workspace: Workspace, names_df: DataFrame) -> str:
    """Save the ``canon`` column as the workspace's canonical vendor list, in sorted JSON, and return its folder."""
    return workspace.output("canon").publish(
        lambda path: json_stores.write_canon(names_df, path)
    )


def update_decisions(
    workspace: Workspace, resolver: Services | None = None
) -> DataFrame:
    """Store the decisions from cleaning the raw registry and return a diff against the store's previous state."""
    previous_df = workspace.decisions.rows()
    workspace.decisions.append(
        build_cleaner(workspace, resolver)
        .clean(workspace.tables["registry_raw"])
        .decisions
    )
    return decisions.diff_decisions(previous_df, workspace.decisions.rows())


def list_resolver_requests(workspace: Workspace) -> DataFrame:
    """Save the unanswered country and vendor requests, and the canonical names the resolver chooses from."""
    cleaner = build_cleaner(workspace)
    registry_df = workspace.tables["registry_raw"]
    country_requests_df = decisions.build_resolver_requests(
        cleaner.resolve_countries(count_country_spellings(registry_df)), "country"
    )
    vendor_requests_df = decisions.build_resolver_requests(
        cleaner.resolve_vendors(count_labels(registry_df)), "vendor"
    )
    unanswered_df = decisions.find_unanswered_requests(
        country_requests_df.union(vendor_requests_df),
        workspace.tables["service_replies"],
    )
    saved_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save("resolver_requests", unanswered_df),
        lambda: save_canon(workspace, cleaner.canon.representatives),
    )
    return saved_df


def submit_vendor_requests(
    workspace: Workspace,
    page_size: int = ballots.PAGE_SIZE,
    resolver: Client | None = None,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Save each unresolved manufacturer's prompt and the paginated canonical names as ``vendor_request_pages``.

    If a ``resolver`` is given, each prompt is sent with every page, and the final answer per request is saved as
    ``vendor_answers``. Later jobs that use live services reuse these answers from the workspace's call journal.
    """
    cleaner = build_cleaner(workspace)
    resolved_df = cleaner.resolve_vendors(
        count_labels(workspace.tables["registry_raw"])
    )
    unanswered_df = decisions.find_unanswered_requests(
        decisions.build_resolver_requests(resolved_df, "vendor"),
        workspace.tables["service_replies"],
    )
    requests, pages = run_concurrently(
        workspace.spark,
        lambda: measure(unanswered_df.select("request", "prompt")),
        lambda: ballots.paginate_names(cleaner.canon.representatives, page_size),
    )
    request_parts_df = workspace.save(
        "vendor_request_pages", ballots.build_request_parts(requests, pages), ["kind"]
    )
    if resolver:
        tournament = TournamentResolver(
            CallJournal(workspace), resolver, policy, page_size
        )
        attempts_df = tournament.work_off(
            requests.frame, cleaner.canon.representatives, retry_failed=True
        )
        answers_df = requests.frame.select("request").join(
            get_latest_answers(attempts_df, "request"), "request", "left"
        )
        workspace.save("vendor_answers", answers_df)
    return request_parts_df


def extend_vendor_canon(
    workspace: Workspace,
    resolver: Services | None = None,
    thresholds: Thresholds = Thresholds(),
    registry_df: DataFrame | None = None,
    allow_new_vendors: bool = True,
) -> DataFrame:
    """Resolve vendor labels, extending the canonical list, and save the mapping, canonical names and decisions.

    ``registry_df`` defaults to the ``registry_raw`` table. With ``allow_new_vendors=False`` no names are added.
    """
    cleaner = build_cleaner(workspace, resolver, thresholds)
    resolved_df = cleaner.resolve_vendors(
        count_labels(
            workspace.tables["registry_raw"] if registry_df is None else registry_df
        )
    )
    if allow_new_vendors:
        extended_df = extend_canon(resolved_df, cleaner.canon, cleaner.match_score)
    else:
        extended_df = resolved_df.withColumn("added", lit(False))
    mapping_df = workspace.save(
        "vendor_mapping",
        extended_df.select("label", "lookup", "vendor", "method", "verdict", "added"),
    )
    new_names_df = mapping_df.where("added").selectExpr("vendor AS canon")
    run_concurrently(
        workspace.spark,
        lambda: save_canon(
            workspace, cleaner.canon.representatives.select("canon").union(new_names_df)
        ),
        lambda: workspace.accepted_names.append(new_names_df),
        lambda: workspace.decisions.append(
            decisions.extract_new_decisions(mapping_df, "vendor")
        ),
    )
    return mapping_df


def assign_vendors(
    workspace: Workspace,
    registry_df: DataFrame | None = None,
    columns: VendorColumns = VendorColumns(),
    resolver: Services | None = None,
    thresholds: Thresholds = Thresholds(),
    allow_new_vendors: bool = True,
) -> DataFrame:
    """Assign a vendor to every row using ``extend_vendor_canon`` and save the result as ``vendor_rows``.

    Accepts any DataFrame that has the source column; defaults to the normalized ``registry_raw``.
    """
    source_df = (
        normalize(workspace.tables["registry_raw"])
        if registry_df is None
        else registry_df
    )
    if columns.source not in source_df.columns:
        raise MissingColumnError(
            f"There is no column '{columns.source}'. Available columns: {source_df.columns}"
        )
    labels_df = source_df.select(col(columns.source).alias("manufacturer"))
    mapping_df = extend_vendor_canon(
        workspace, resolver, thresholds, labels_df, allow_new_vendors
    )
    return workspace.save(
        "vendor_rows", with_extended_canon_vendors(source_df, mapping_df, columns)
    )
