"""Tests for streaming jobs covering restarts, replay of the last micro-batch and out-of-order input."""

import random
import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beamledger.session import RANGE_BYTES, clone_session
from beamledger.sources.workspace import Workspace
from beamledger.streaming import scraped_pages
from beamledger.streaming.country_totals import keep_country_totals
from beamledger.streaming.exports import keep_loaded_exports
from beamledger.streaming.inbox import STATE_DEFAULTS, Inbox
from beamledger.streaming.repeats import deduplicate_within_period
from beamledger.streaming.replies import keep_latest_answers
from tests.brute_force import basics, ingest, registry
from tests.comparison import assert_same_rows
from tests.odd_tables import START, write_tables


def delete_last_commit(workspace):
    """Delete the last checkpoint commit to simulate a failure between the sink write and the batch commit."""
    (commits_dir,) = Path(workspace.folder).glob("streams/*/commits")
    last_batch_no = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_no):
            file.unlink()


@pytest.mark.parametrize(
    ("job", "table", "brute_force", "memory_seconds"),
    [
        (
            scraped_pages.keep_raw_registry,
            "scraped_rows",
            ingest.stream_scrape_dedup,
            Inbox.memory_seconds,
        ),
        (
            scraped_pages.keep_clean_registry,
            "scraped_rows",
            registry.stream_registry_clean,
            1,
        ),
        (
            scraped_pages.keep_entry_sightings,
            "scraped_rows",
            ingest.stream_registry_upsert,
            1,
        ),
        (
            scraped_pages.keep_hourly_counts,
            "scraped_rows",
            ingest.stream_ingest_hours,
            Inbox.memory_seconds,
        ),
        (
            keep_country_totals,
            "registry_raw",
            registry.country_totals,
            Inbox.memory_seconds,
        ),
        (
            keep_latest_answers,
            "service_replies",
            basics.latest_replies,
            Inbox.memory_seconds,
        ),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    workspace, odd, tmp_path, job, table, brute_force, memory_seconds
):
    source_table = pq.read_table(f"{odd.folder}/{table}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(len(source_table)), len(source_table)
    )
    inbox = Inbox(f"{tmp_path}/inbox", files_per_batch=1, memory_seconds=memory_seconds)

    assert job(workspace, inbox).isEmpty()
    pq.write_table(
        source_table.take(shuffled_indices[::2]), f"{inbox.folder}/first.parquet"
    )
    job(workspace, inbox)
    delete_last_commit(workspace)
    pq.write_table(
        source_table.take(shuffled_indices[1::2]), f"{inbox.folder}/second.parquet"
    )
    assert_same_rows(job(workspace, inbox), brute_force(odd))


def test_state_stays_bounded_and_off_heap_while_late_duplicates_are_dropped(
    spark, tmp_path
):
    workspace = Workspace(spark, tmp_path, tmp_path / "work")
    inbox = Inbox(f"{tmp_path}/inbox", memory_seconds=1)
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    state_reader = clone_session(
        spark, {provider_key: STATE_DEFAULTS[provider_key]}
    ).read.format("statestore")
    Path(inbox.folder).mkdir()
    for i, (crawl_no, num_entries) in enumerate(
        [(1, 20), (2, 20), (3, 20), (4, 20), (5, 20), (1, 21)]
    ):
        rows = [
            (i, n, crawl_no, START, START, ["Arland", f"C{n}", *"FVM1"])
            for n in range(num_entries)
        ]
        Path(
            write_tables(tmp_path, {"scraped_rows": rows}), "scraped_rows.parquet"
        ).rename(f"{inbox.folder}/{i}")
        stored_df = scraped_pages.keep_raw_registry(workspace, inbox)
        time.sleep(1)
    assert stored_df.count() == stored_df.distinct().count() == 5 * 20 + 1
    state_df = state_reader.load(f"{workspace.folder}/streams/raw_entries")
    assert {1} <= {row.key.crawl_no for row in state_df.collect()} <= {1, 4, 5}
    assert any(Path(workspace.folder).glob("streams/raw_entries/state/**/*.changelog"))


def test_deduplication_uses_jvm_partial_aggregation_before_shuffle(spark, capsys):
    deduplicated_df = deduplicate_within_period(
        spark.range(0, 5_000, 1, 2).selectExpr("id % 3 AS key"), 60
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan.split("Exchange")[1] and not re.search(
        "Python|Arrow", plan
    )
    assert sorted(row.key for row in deduplicated_df.collect()) == [0, 1, 2]


def test_exports_load_exactly_once_and_malformed_file_does_not_fail_stream(
    spark, odd, tmp_path
):
    workspace = Workspace(
        clone_session(spark, {RANGE_BYTES: 120}), odd.folder, tmp_path / "work space"
    )
    inbox = Inbox(f"{tmp_path}/in box")
    Path(inbox.folder).mkdir()
    for files in (odd.registry_files[::2], odd.registry_files[1::2]):
        for file in files:
            Path(inbox.folder, f"{file['file_id']}.csv").write_bytes(
                file["csv_text"].encode()
            )
        keep_loaded_exports(workspace, inbox)
        delete_last_commit(workspace)
    # Synthetic malformed file with an unclosed quote and invalid UTF-8 bytes.
    Path(inbox.folder, "99.csv").write_bytes(
        b'Country,City\n"Arland,\xff\xfe\nBorvia,Corr'
    )
    stores = keep_loaded_exports(workspace, inbox)

    assert_same_rows(
        stores["export_ledger"].where("file_id != 99"), ingest.csv_header_plan(odd)
    )
    assert_same_rows(
        stores["export_rows"].where("file_id != 99"), ingest.registry_csv_load(odd)
    )
    assert stores["export_ledger"].where("file_id = 99").count() == 1
    assert (
        stores["quarantined_records"].count(),
        stores["rejected_files"].count(),
    ) == (1, 3)
