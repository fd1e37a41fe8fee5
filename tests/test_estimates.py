"""Test approximate queries against their error bounds and ML queries against held-out rows."""

import math
import re

import pytest

from beamledger.learning.energy import impute_energies
from beamledger.learning.row_repair import repair_short_rows
from beamledger.learning.vendor_matcher import (
    MIN_OVERLAP,
    generate_candidate_pairs,
    suggest_vendors,
)
from beamledger.queries import geography, learning, profiles
from beamledger.schemas import FIELDS
from beamledger.sources.workspace import Workspace
from tests.brute_force import ingest, names, registry
from tests.brute_force.basics import InputTables, group_rows, store
from tests.brute_force.geography import density_crop
from tests.comparison import assert_same_rows, collect_dicts
from tests.odd_tables import TABLE_SCHEMAS, generate_edge_case_tables, write_tables
from tests.result_columns import run_and_check_schema


@pytest.fixture(scope="module")
def wide(tmp_path_factory):
    """Edge-case tables with enough distinct cities, sites and energies to force the sketches to compress."""
    tables = generate_edge_case_tables()
    tables["registry_raw"] += [
        (
            10_000 + n,
            "Arland",
            f"City {n % 9_000}",
            f"Site {n if n % 4 else n % 400}",
            None,
            f"M{n % 700}",
            f"{n**2 % 9973}.5",
        )
        for n in range(30_000)
    ]
    return InputTables(write_tables(tmp_path_factory.mktemp("wide"), tables))


def assert_near_quantile(estimate, values, quantile, rank_error):
    ordered = sorted(values)
    min_rank = math.floor((quantile - rank_error) * len(ordered))
    max_rank = math.ceil((quantile + rank_error) * len(ordered))
    assert (
        ordered[max(min_rank, 1) - 1]
        <= estimate
        <= ordered[min(max_rank, len(ordered)) - 1]
    )


def test_distinct_counts_are_within_five_percent(spark, wide):
    rows = collect_dicts(
        run_and_check_schema(profiles.country_distincts_approx, spark, wide.folder)
    )
    estimates = {row["country"]: row for row in rows}
    assert len(estimates) == len(registry.country_totals(wide))
    for exact in registry.country_totals(wide):
        estimate = estimates[exact["country"]]
        assert estimate["machines"] == exact["machines"]
        for column in ("cities", "facilities", "models"):
            assert abs(estimate[column] - exact[column]) <= 0.05 * exact[column]


def test_energy_quartiles_are_within_one_percent_rank_error(spark, wide):
    machines = registry.group_by_country(
        [row for row in registry.registry_clean(wide) if row["energy_num"] is not None]
    )
    estimates = collect_dicts(
        run_and_check_schema(profiles.energy_quantiles_approx, spark, wide.folder)
    )
    assert sorted(row["country"] for row in estimates) == sorted(machines)
    for row in estimates:
        energies = [machine["energy_num"] for machine in machines[row["country"]]]
        assert (row["energy_count"], row["energy_min"], row["energy_max"]) == (
            len(energies),
            min(energies),
            max(energies),
        )
        for percentile in (25, 50, 75):
            assert_near_quantile(
                row[f"q{percentile}"], energies, percentile / 100, 0.01
            )


def test_colour_bounds_are_within_rank_error(spark, odd):
    cells = group_rows(density_crop(odd), "shape_id")
    estimates = collect_dicts(
        run_and_check_schema(geography.density_bounds_approx, spark, odd.folder)
    )
    assert {row["shape_id"]: row["cells"] for row in estimates} == {
        shape: len(group) for shape, group in cells.items()
    }
    for row in estimates:
        densities = [cell["density"] for cell in cells[row["shape_id"]]]
        assert_near_quantile(row["colour_low"], densities, 0.10, 0.002)
        assert_near_quantile(row["colour_high"], densities, 0.99, 0.002)


def test_every_frequent_site_is_found(spark, wide):
    sites = registry.site_profiles(wide)
    total_rows = sum(site["machines"] for site in sites)
    frequent_sites = [
        {**site, "total_rows": total_rows}
        for site in sites
        if 1000 * site["machines"] >= total_rows
    ]
    assert 0 < len(frequent_sites) < 1000 < len(sites)
    assert_same_rows(
        run_and_check_schema(profiles.frequent_sites_approx, spark, wide.folder),
        frequent_sites,
    )


def test_models_meet_accuracy_thresholds_on_sample_tables(spark, samples, tmp_path):
    workspace = Workspace(spark, samples / "sf0.01", tmp_path / "small")
    impute_energies(workspace)
    repair_short_rows(workspace)
    energy_metrics = workspace.load("energy_model_error").first()
    repair_metrics = workspace.load("row_repair_accuracy").first()
    assert (
        energy_metrics.test_rows >= 1000 and energy_metrics.share_within_10_pct >= 0.9
    )
    assert repair_metrics.test_rows >= 500 and repair_metrics.accuracy >= 0.9

    workspace = Workspace(spark, samples / "sf0.1", tmp_path / "large")
    suggest_vendors(workspace)
    vendor_metrics = workspace.load("vendor_matcher_accuracy").first()
    assert vendor_metrics.test_rows >= 100 and vendor_metrics.accuracy >= 0.7


def test_held_out_energies_do_not_leak_into_imputation(spark, tmp_path):
    machines = [
        (n, None, None, None, "Maker", "M-18", "999" if n % 5 == 0 else "18")
        for n in (1, 5, 10, 15)
    ]
    machines += [
        (2, None, None, None, "Maker", "Z9", "9"),
        (3, *[None] * 6),
        (4, None, None, None, None, "z 9", "?"),
    ]
    estimates_df = impute_energies(
        Workspace(spark, write_tables(tmp_path, {"registry_raw": machines}))
    )
    assert sorted(map(tuple, estimates_df.drop("energy_num").collect())) == [
        (3, "fill", 9.0),
        (4, "fill", 9.0),
        *[(n, "test", 18.0) for n in (5, 10, 15)],
    ]


def test_row_repair_preserves_tokens_around_missing_field(workspace, odd):
    predictions = {
        (row.page_id, row.row_no): row for row in repair_short_rows(workspace).collect()
    }
    aligned = {
        (row["page_id"], row["row_no"]): row for row in ingest.cells_aligned(odd)
    }
    held_out = {
        key: 1 + key[1] % 6
        for key, row in aligned.items()
        if row["tokens"] == 6 and row["fingerprint"][0] in "012"
    }
    short_rows = {key: None for key, row in aligned.items() if row["tokens"] == 5}
    assert {
        key: row.removed_field for key, row in predictions.items()
    } == held_out | short_rows
    repaired_rows = workspace.load("repaired_rows").collect()
    assert len(repaired_rows) == len(short_rows) > 0
    for row in repaired_rows:
        fields = [row[field] for field in FIELDS]
        assert (
            fields.pop(predictions[row.page_id, row.row_no].missing_field - 1) is None
        )
        assert fields == [
            token
            for token, _ in ingest.row_tokens(aligned[row.page_id, row.row_no]["cells"])
        ]


def test_vendor_suggestions_do_not_depend_on_held_out_mappings(
    workspace, spark, odd, tmp_path
):
    suggestions = collect_dicts(suggest_vendors(workspace))
    candidates = {value for key, value in store(odd, "vendor").items() if key != value}
    unresolved = {
        row["label"] for row in names.vendor_resolve(odd) if row["method"] == "raw"
    }
    assert {row["label"] for row in suggestions if row["role"] == "open"} == unresolved
    assert any(row["suggestion"] for row in suggestions)
    for row in suggestions:
        assert row["suggestion"] in candidates - {row["label"]} | {None}
        assert (
            row["confidence"] is None
            if row["suggestion"] is None
            else 0 <= row["confidence"] <= 1
        )

    held_out = {
        row["label"]: row["decided"] for row in suggestions if row["role"] == "test"
    }
    labels = sorted(held_out)
    permuted = dict(zip(labels, map(held_out.get, labels[1:] + labels[:1])))
    assert permuted != held_out
    tables = generate_edge_case_tables()
    tables["cache_entries"] = [
        (seq, name, key, permuted.get(key, value))
        for seq, name, key, value in tables["cache_entries"]
    ]
    rerun_df = suggest_vendors(Workspace(spark, write_tables(tmp_path, tables)))
    assert_same_rows(rerun_df.drop("decided"), suggestions)


def test_candidate_pairs_include_matches_on_frequent_ngrams(either, odd):
    long_name = "Quixotic Jabberwock Vexillum Beam Works"
    texts = [
        long_name,
        "Beam Works",
        *(f"Beam Works {letter}" for letter in "abc"),
        *names.label_counts(odd),
    ]
    ngrams = {
        text: set(re.findall("(?=(.[^ ]{2}.))", f" {names.match_key(text)} "))
        for text in texts
    }
    expected = {
        (label, name)
        for label, label_ngrams in ngrams.items()
        for name, name_ngrams in ngrams.items()
        if label != name
        and 100 * len(label_ngrams & name_ngrams)
        >= MIN_OVERLAP * min(len(label_ngrams), len(name_ngrams))
        > 0
    }
    df = either.createDataFrame([(text,) for text in texts], "label string")
    assert ("Beam Works", long_name) in expected
    assert {
        (row.label, row.name)
        for row in generate_candidate_pairs(df, df.toDF("name")).collect()
    } == expected


@pytest.mark.parametrize(
    "query",
    [
        learning.energy_fill_learned,
        learning.short_row_repair_learned,
        learning.vendor_match_learned,
    ],
)
def test_ml_queries_return_no_rows_for_empty_input(spark, tmp_path, query):
    assert run_and_check_schema(
        query, spark, write_tables(tmp_path, dict.fromkeys(TABLE_SCHEMAS, []))
    ).isEmpty()
