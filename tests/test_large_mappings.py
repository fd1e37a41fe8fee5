"""Tests for cleaning with name mappings too large to broadcast. All names are synthetic."""

import pytest

from beamledger.operators import joins
from beamledger.queries import cleaning, reports
from beamledger.session import BROADCAST_BYTES, clone_session
from tests.brute_force import evidence, registry
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a session that can broadcast the edge-case registry's frequent manufacturers, but not the full mapping."""
    return clone_session(
        spark, {BROADCAST_BYTES: 6000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the number of registry rows entering each sort-merge join with a vendor mapping."""
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join

    def spy_join(left_df, other, *args, **kwargs):
        if {"typed_manufacturer", "facility"} <= set(
            left_df.columns
        ) and "vendor" in other.columns:
            if (
                "merge"
                in other._jdf.queryExecution().analyzed().toString().partition("\n")[0]
            ):
                row_counts.append(left_df.count())
        return original_join(left_df, other, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    return row_counts


def max_shuffled_rows(tables):
    """Return the edge-case registry's row count minus its hot manufacturer's 200 rows, which must not be shuffled."""
    return len(registry.registry_clean(tables)) - 200


def test_frequent_rare_unknown_and_null_keys_are_all_joined_once(narrow):
    keys = (
        ["hot"] * 300 + [None] * 200 + ["unknown"] * 100 + [f"k{n}" for n in range(300)]
    )
    df = narrow.createDataFrame(list(enumerate(keys)), "n int, key string")
    lookup_df = narrow.createDataFrame(
        [(key, key.upper()) for key in ["hot", *keys[-250:]]],
        "key string, value string",
    )
    joined_df = joins.counted_lookup_join(
        df, lookup_df, "key", df.groupBy("key").count(), "count"
    )
    assert_same_rows(
        joined_df, [row.asDict() for row in df.join(lookup_df, "key", "left").collect()]
    )


def test_enriched_report_shuffles_only_rows_with_rare_manufacturers(
    narrow, odd, shuffled
):
    assert_same_rows(
        reports.report_run_enriched(narrow, odd.folder),
        evidence.report_run_enriched(odd),
    )
    assert shuffled and max(shuffled) <= max_shuffled_rows(odd)


def test_reclean_shuffles_only_rows_with_rare_manufacturers(narrow, odd, shuffled):
    assert_same_rows(
        cleaning.registry_reclean(narrow, odd.folder), registry.registry_reclean(odd)
    )
    assert shuffled and max(shuffled) <= max_shuffled_rows(odd)


def test_selected_report_shuffles_only_rows_with_rare_manufacturers(
    narrow, odd, shuffled
):
    report_df = reports.report_run_selected(narrow, odd.folder, ["arland"])
    assert_same_rows(report_df, registry.report_run_selected(odd, ["arland"], 0))
    assert shuffled and max(shuffled) <= max_shuffled_rows(odd)


def test_full_report_shuffles_only_rows_with_rare_manufacturers(narrow, odd, shuffled):
    assert_same_rows(reports.report_run(narrow, odd.folder), registry.report_run(odd))
    assert shuffled and max(shuffled) <= max_shuffled_rows(odd)


def test_document_shuffles_only_rows_with_rare_manufacturers(
    spark, narrow, odd, shuffled
):
    expected = [
        row.asDict() for row in reports.report_document(spark, odd.folder).collect()
    ]
    assert_same_rows(reports.report_document(narrow, odd.folder), expected)
    assert shuffled and max(shuffled) <= max_shuffled_rows(odd)
