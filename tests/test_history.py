"""Tests for the history table and its daily change feed with late pages, duplicate pages and interrupted merges."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from beamledger.jobs.history import History
from beamledger.plans.history import (
    HISTORY_SCHEMA,
    RecomputeWindow,
    build_daily_runs,
    with_changes,
)
from beamledger.schemas import FIELDS
from beamledger.session import TASK_ROWS, clone_session
from beamledger.sources.partitioned import PartitionedFolder
from beamledger.sources.tables import empty_table
from beamledger.sources.workspace import Workspace
from tests.brute_force import ingest
from tests.brute_force.basics import InputTables
from tests.comparison import assert_same_rows
from tests.odd_tables import START, generate_edge_case_tables, write_tables


@pytest.fixture
def history_of(spark, tmp_path_factory, tmp_path):
    """Return a factory that builds a History over the given scraped rows, reusing one workspace directory."""

    def make_history(rows):
        folder = write_tables(
            tmp_path_factory.mktemp("arrived"), {"scraped_rows": rows}
        )
        return History(Workspace(spark, folder, tmp_path / "work"))

    return make_history


def page(page_id, crawl_no, day_offset, *cities):
    entries = [["Arland", city, "Clinic", "Maker", "M", "18"] for city in cities]
    return [
        (page_id, n, crawl_no, START, START + timedelta(days=day_offset), cells)
        for n, cells in enumerate(entries, 1)
    ]


def test_late_arriving_pages_split_merge_and_update_runs(history_of):
    batches = [
        page(10, 1, 0, "Avel  Old") + page(30, 3, 0, "Avel Old"),
        page(20, 2, 1, "Brin"),
        page(21, 2, 2, "Avel Old"),
        page(9, 1, 3, "Avel Old"),
    ]
    for batch in batches:
        history = history_of(batch).merge()
    changes_df = history.changes().orderBy("load_day", "first_crawl")
    assert changes_df.select(
        "change", "city", "first_crawl", "last_crawl", "crawls"
    ).collect() == [
        ("inserted", "Avel  Old", 1, 3, 2),
        ("updated", "Avel  Old", 1, 1, 1),
        ("inserted", "Brin", 2, 2, 1),
        ("inserted", "Avel Old", 3, 3, 1),
        ("updated", "Avel  Old", 1, 3, 3),
        ("deleted", "Avel Old", 3, 3, 1),
        ("updated", "Avel Old", 1, 3, 3),
    ]
    assert sorted(history.rows().select("city", "crawls", "is_current").collect()) == [
        ("Avel Old", 3, True),
        ("Brin", 1, False),
    ]


def test_out_of_order_loads_match_single_merge_history_and_changes(history_of, odd):
    rows = generate_edge_case_tables()["scraped_rows"]
    page_ids = sorted({row[0] for row in rows})
    random.Random(0).shuffle(page_ids)
    for fraction, publish in ((0.4, True), (0.75, False), (1, True)):
        history = history_of(
            [row for row in rows if row[0] in page_ids[: int(fraction * len(page_ids))]]
        )
        history.merge(publish=publish)
        assert_same_rows(
            history.rows(),
            ingest.registry_history(InputTables(history.workspace.tables.folder)),
        )
    assert_same_rows(history.changes(), ingest.registry_history_feed(odd))


def test_later_loads_preserve_published_changes_after_interruption(
    workspace, odd, monkeypatch
):
    history = History(workspace).merge(through_day=(START + timedelta(days=4)).date())
    published_partitions = history.feed.folders()
    original_save = PartitionedFolder.save

    def fail_on_feed_write(folder, *args, **kwargs):
        if folder.path == history.feed.path:
            raise InterruptedError
        return original_save(folder, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedFolder, "save", fail_on_feed_write)
        history.merge()
    monkeypatch.setattr("beamledger.jobs.history.DAYS_PER_PASS", 3)
    history.merge()
    assert published_partitions.items() < history.feed.folders().items()
    assert_same_rows(history.changes(), ingest.registry_history_feed(odd))
    assert_same_rows(history.rows(), ingest.registry_history(odd))

    latest_before_rerun = history.feed.latest()
    assert history.merge().feed.latest() == latest_before_rerun


def test_runs_per_partition_stay_bounded_as_history_grows(spark):
    session = clone_session(spark, {TASK_ROWS: 600})
    day = START.date()
    window = RecomputeWindow({1: day}, [day], first_crawl=1)
    listing_exprs = [
        f"DATE '{day}' AS load_day",
        "1 AS crawl_no",
        "string(id) AS fingerprint",
        "id AS page_id",
        "1 AS row_no",
    ]
    for num_entries in (500, 2000):
        listings_df = session.range(num_entries).selectExpr(
            *listing_exprs, *(f"'x' AS {field}" for field in FIELDS)
        )
        runs_df = with_changes(
            build_daily_runs(empty_table(session, HISTORY_SCHEMA), listings_df, window),
            window,
        )
        partition_sizes = [
            row["count"]
            for row in runs_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == num_entries and max(partition_sizes) <= 300
