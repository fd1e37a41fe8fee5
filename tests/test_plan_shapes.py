"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from beamledger.queries import cleaning, evidence, geography, ingest, profiles, vendors


@pytest.fixture
def plan_of(odd, capsys):
    def explain(query, session):
        query(session, odd.folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [cleaning.registry_normalize, evidence.page_text, ingest.csv_header_plan]
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query, spark))


def test_top_countries_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, plan_of
):
    plan = plan_of(profiles.top_countries, spark)
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<country:string>"]
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert "partial_count" in pre_shuffle_plan


def test_filters_are_pushed_down_to_scan(spark, plan_of):
    assert "Not(EqualTo(service,geocoder))" in plan_of(cleaning.latest_replies, spark)


@pytest.mark.parametrize(
    "query", [vendors.vendor_similar_pairs, geography.density_bounds_approx]
)
def test_similarity_and_spatial_queries_use_equi_joins(spark, plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(query, spark))


def test_lookup_table_over_size_limit_is_not_broadcast(cramped, plan_of):
    plan = plan_of(profiles.top_countries, cramped)
    assert re.search(r"SortMergeJoin \[typed_country#\d+, _salt", plan)
    assert not re.search(r"BroadcastHashJoin \[typed_country", plan)
    # The scan reads only the join key and the row ID used to salt hot keys.
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<row_seq:bigint,country:string>"
    ]
