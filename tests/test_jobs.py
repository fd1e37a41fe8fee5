"""Tests for the outputs jobs write to a workspace and their behavior on reruns."""

import json
import re
from pathlib import Path
from xml.etree import ElementTree

import pytest

from beamledger.cli import main
from beamledger.jobs import cleaning, enrichment, exchange, ingest, mapping
from beamledger.jobs.history import History
from beamledger.jobs.report import ReportOptions, run_report
from beamledger.plans.canon import Canon
from beamledger.plans.geocoding import look_up_cached_points, count_places
from beamledger.plans.sites import aggregate_sites
from beamledger.plans.vendors import add_fuzzy_matches
from beamledger.queries.inputs import load_clean_registry
from beamledger.services.recorded import RecordedServices
from beamledger.sources import json_stores
from beamledger.sources.export_files import write_export_files
from beamledger.sources.workspace import Workspace
from tests.brute_force import evidence, geography, names, registry
from tests.brute_force import ingest as slow_ingest
from tests.comparison import assert_same_rows, collect_dicts
from tests.odd_tables import START, generate_edge_case_tables, write_tables


class SpyServices(RecordedServices):
    """A RecordedServices spy that captures the requests it receives."""

    def __init__(self, tables):
        super().__init__(tables)
        self.asked = []

    def ask(self, service, requests_df, choices=None):
        self.asked += [(service, row.request) for row in requests_df.collect()]
        return super().ask(service, requests_df, choices)

    def search(self, requests_df):
        self.asked += [("search", row.request) for row in requests_df.collect()]
        return super().search(requests_df)


def test_first_run_needs_no_stores_and_only_a_country_column(spark, tmp_path):
    folder = write_tables(
        tmp_path, {"country_names": generate_edge_case_tables()["country_names"]}
    )
    workspace = Workspace(spark, folder, tmp_path / "work")
    raw_df = spark.createDataFrame(
        [("arland", "Siemens", "18"), ("BOR", "ABT", "16-18")],
        ["Nation", "Manufacturer", "Energy (MeV)"],
    )
    columns = (
        "country",
        "country_iso3",
        "city",
        "manufacturer",
        "manufacturer_raw",
        "energy_num",
    )

    assert list(
        map(
            tuple,
            cleaning.clean_registry(workspace, raw_df)
            .orderBy("row_seq")
            .select(*columns)
            .collect(),
        )
    ) == [
        ("Arland", "ARL", None, "Siemens Healthineers", "Siemens", 18.0),
        ("Borvia", "BOR", None, "Best Cyclotron Systems (BCS)", "ABT", 18.0),
    ]
    assert {
        row.canon
        for row in json_stores.read_canon(spark, workspace.location("canon")).collect()
    } == set(names.VENDORS)
    assert {row.cache_key for row in workspace.decisions.rows().collect()} == {
        "Siemens",
        "ABT",
    }

    unresolved_df = cleaning.clean_registry(
        workspace, raw_df, resolve_countries=False, resolve_vendors=False
    )
    assert tuple(unresolved_df.orderBy("row_seq").select(*columns).first()) == (
        "arland",
        None,
        None,
        "Siemens",
        "Siemens",
        18.0,
    )
    assert spark.read.csv(workspace.location("clean_csv"), header=True).count() == 2


def test_resolver_is_called_once_per_unresolved_value_and_responses_are_cached(
    workspace, odd
):
    first_spy = SpyServices(workspace.tables)
    second_spy = SpyServices(workspace.tables)
    stored_rows = collect_dicts(
        cleaning.update_decisions(workspace, first_spy).drop("old_value", "change")
    )
    rerun_df = cleaning.update_decisions(workspace, second_spy)

    resolutions = {
        "country": names.country_resolve(odd),
        "vendor": names.vendor_resolve(odd),
    }
    unresolved = {
        (service, row["lookup"])
        for service in resolutions
        for row in resolutions[service]
        if row["method"] == "raw"
    }
    assert sorted(first_spy.asked) == sorted(unresolved)
    assert set(second_spy.asked) == {
        (row["service"], row["request"]) for row in names.resolver_requests(odd)
    }
    assert_same_rows(
        rerun_df.drop("old_value"),
        [{**row, "change": "unchanged"} for row in stored_rows],
    )


def test_extended_canon_is_saved_with_its_decisions(workspace, odd):
    cleaning.extend_vendor_canon(workspace)
    expected = names.vendor_canon_grow(odd)
    (file,) = Path(workspace.location("canon")).glob("part-*")
    added_vendors = {row["vendor"] for row in expected if row["added"]}
    assert json.loads(file.read_bytes()) == sorted(
        added_vendors | set(names.representatives(odd).values())
    )
    assert added_vendors <= {
        row.canon for row in workspace.accepted_names.rows().collect()
    }
    decisions = {
        (row.cache_key, row.cache_value) for row in workspace.decisions.rows().collect()
    }
    assert {
        (row["lookup"], row["vendor"])
        for row in expected
        if row["method"] in ("rule", "fuzzy")
    } <= decisions


def test_responses_are_validated_against_incrementally_extended_canon(spark, tmp_path):
    # The labels and resolver responses are synthetic.
    responses = {
        "Aurora Works": "Delorin Beamworks",
        "Borealis Labs": "Delorin Beamworks",
        "Delorin Beamworksxyz": "Delorin Beamworks",
        "Eos": "NEW:Borealis Lab",
    }
    tables = {
        "registry_raw": [
            (n, None, None, None, label)
            for n, label in enumerate([*responses, "Labs, Borealis"])
        ],
        "service_replies": [
            (n, "vendor", label, 200, responses[label], START)
            for n, label in enumerate(responses)
        ],
        "country_names": [],
    }
    workspace = Workspace(spark, write_tables(tmp_path, tables))
    resolved_df = cleaning.extend_vendor_canon(
        workspace, RecordedServices(workspace.tables)
    )
    assert resolved_df.orderBy("label").select(
        "vendor", "method", "verdict", "added"
    ).collect() == [
        ("Delorin Beamworks", "reply", "new", True),
        ("Borealis Labs", "reply", "rejected", True),
        ("Delorin Beamworks", "reply", "confirmed", False),
        ("Borealis Labs", "reply", "merged", False),
        ("Borealis Labs", "fuzzy", None, False),
    ]


def test_canon_keeps_variants_distinct_when_merging_is_disabled(spark):
    accepted_df = spark.createDataFrame(
        [("Delorin Works",), ("Delorin Works Ltd",)], "canon string"
    )
    labels_df = spark.createDataFrame([("Works, Delorin",)], "label string")
    assert (
        add_fuzzy_matches(labels_df, Canon(accepted_df)).first().canon
        == "Delorin Works Ltd"
    )
    assert (
        add_fuzzy_matches(labels_df, Canon(accepted_df, merge_score=None)).first().canon
        == "Delorin Works"
    )


def test_reingesting_a_crawl_overwrites_only_its_partition(workspace, odd):
    ingest.ingest_scrape(workspace)
    before = ingest.get_crawl_folders(workspace)
    ingest.ingest_scrape(workspace, crawls=[2])
    assert [
        crawl
        for crawl, folder in ingest.get_crawl_folders(workspace).items()
        if folder != before[crawl]
    ] == [2]
    saved_rows = collect_dicts(
        ingest.read_saved_crawls(workspace)
        .orderBy("crawl_no", "row_seq")
        .drop("row_seq")
    )
    assert saved_rows == [
        {name: row[name] for name in saved_rows[0]}
        for row in slow_ingest.scrape_ingest(odd)
    ]


def test_reingesting_a_crawl_without_entries_clears_its_partition(spark, tmp_path):
    entry = ["Arland", "Avel", "Clinic", "Maker", "M-18", "18"]
    for run, second_crawl in enumerate((entry, entry[:2])):
        rows = [(1, 1, 1, START, START, entry), (2, 1, 2, START, START, second_crawl)]
        (tmp_path / str(run)).mkdir()
        workspace = Workspace(
            spark,
            write_tables(tmp_path / str(run), {"scraped_rows": rows}),
            tmp_path / "work",
        )
        ingest.ingest_scrape(workspace)
        assert sorted(
            row.crawl_no for row in ingest.read_saved_crawls(workspace).collect()
        ) == ([1] if run else [1, 2])


def test_incremental_history_merge_matches_reference_and_is_idempotent(workspace, odd):
    for up_to_crawl in (1, 1, 4, 5, 7):
        History(workspace).merge(up_to_crawl, publish=False)
    assert_same_rows(
        History(workspace).merge().rows(), slow_ingest.registry_history(odd)
    )
    assert_same_rows(
        History(workspace).merge().rows(), slow_ingest.registry_history(odd)
    )


def test_load_exports_reports_quarantined_records_and_rejected_files(
    workspace, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no folder of registry exports"):
        ingest.load_exports(workspace, f"{tmp_path}/ex ports")
    write_export_files(workspace.tables["registry_files"], f"{tmp_path}/ex ports")
    ingest.load_exports(workspace, f"{tmp_path}/ex ports")
    assert collect_dicts(workspace.load("quarantined_records")) == [
        {"file_id": -1, "record_no": 3, "record": "a,b,c,d,e,f,g"}
    ]
    messages = {
        row.file_id: row.message for row in workspace.load("rejected_files").collect()
    }
    assert messages.keys() == {1, 2, 3} and messages[1].endswith('["City","Model"]')


def test_cached_evidence_skips_searches(workspace, spark, odd):
    sites_df = aggregate_sites(load_clean_registry(spark, odd.folder))
    first_spy = SpyServices(workspace.tables)
    second_spy = SpyServices(workspace.tables)
    evidence_rows = collect_dicts(
        enrichment.gather_evidence(workspace, sites_df, first_spy)
    )
    assert_same_rows(
        enrichment.gather_evidence(workspace, sites_df, second_spy),
        [{**row, "origin": "cache"} for row in evidence_rows],
    )
    uncached_keys = {
        row["site_key"] for row in evidence_rows if row["origin"] == "fresh"
    }
    expected = {
        ("search", row["query_text"])
        for row in evidence.site_search_queries(odd)
        if row["site_key"] in uncached_keys
    }
    assert sorted(first_spy.asked) == sorted(expected)
    assert not second_spy.asked


def test_geocode_cache_compaction_preserves_lookup_results(workspace, spark, odd):
    mapping.compact_geocode_cache(workspace)
    compacted_df = workspace.geocodes.rows()
    places_df = count_places(load_clean_registry(spark, odd.folder))
    assert compacted_df.count() < len(odd.geocode_cache)
    assert_same_rows(
        look_up_cached_points(places_df, compacted_df),
        geography.city_points_cached(odd),
    )

    assert (
        not look_up_cached_points(places_df, compacted_df)
        .where("known AND lat IS NULL")
        .isEmpty()
    )
    mapping.compact_geocode_cache(workspace, forget_misses=True)
    assert (
        look_up_cached_points(places_df, workspace.geocodes.rows())
        .where("known AND lat IS NULL")
        .isEmpty()
    )


def test_retry_misses_caches_resolved_locations_and_is_idempotent(spark, tmp_path):
    cities = ["Hidden", "New", "NEW", "Unknown", "Open", "Located"]
    cached_misses = [(n, "ARL", "Arland", city) for n, city in enumerate(cities[:-1])]
    responses = {
        "new, arl": '[{"lat": 3, "lon": 4}]',
        "unknown, arland": "[]",
        "unknown, arl": "[]",
        "open, arl": "[]",
    }
    tables = {
        "country_names": generate_edge_case_tables()["country_names"],
        "registry_raw": [(n, "Arland", city) for n, city in enumerate(cities)],
        "geocode_cache": [
            *cached_misses,
            (8, None, "arland", "hidden", 1.0, 2.0),
            (9, "ARL", None, "Located", 5.0, 6.0),
        ],
        "service_replies": [
            (n, "geocoder", query, 200, responses[query], START)
            for n, query in enumerate(responses)
        ],
    }
    workspace = Workspace(spark, write_tables(tmp_path, tables))
    places_df = count_places(load_clean_registry(spark, workspace.tables.folder))
    replies_df = workspace.tables["service_replies"]

    status_by_city = {
        row.city: row.status
        for row in mapping.retry_misses(workspace, places_df, replies_df).collect()
    }
    assert status_by_city == dict(
        zip(cities, ["hidden_hit", "new_hit", "new_hit", "not_found", "ask_again"])
    )
    assert workspace.load("geocode_retries").select(
        "first_query", "second_query"
    ).collect() == [("Open, Arland", "Open, ARL")]
    lat_by_city = {
        row.city: row.lat
        for row in look_up_cached_points(places_df, workspace.geocodes.rows()).collect()
    }
    assert lat_by_city == dict(zip(cities, [1.0, 3.0, 3.0, None, None, 5.0]))
    mapping.retry_misses(workspace, places_df, replies_df)
    assert sorted(row.entry_seq for row in workspace.geocodes.rows().collect()) == [
        3,
        4,
        8,
        9,
        10,
    ]


def test_stores_can_be_imported_and_exported(workspace, tmp_path):
    files = {
        "vendor": '{"Alcen": "Imported"}',
        "canon": '["Imported"]',
        "geocodes": "Country,City,lat,lon\nMu,Z,1,2\nMu,A,,\n",
    }
    for kind, text in files.items():
        (tmp_path / kind).write_text(text)
    exchange.import_stores(workspace, {kind: f"{tmp_path}/{kind}" for kind in files})
    caches_path, canon_path = exchange.export_stores(workspace)
    assert json_stores.read_caches(workspace.spark, caches_path).where(
        "cache_key = 'Alcen'"
    ).collect() == [("vendor", "Alcen", "Imported")]
    assert ("Imported",) in json_stores.read_canon(
        workspace.spark, canon_path
    ).collect()
    appended_rows = (
        workspace.geocodes.rows().orderBy("entry_seq").drop("entry_seq").tail(2)
    )
    assert appended_rows == [
        (None, "Mu", "Z", 1.0, 2.0, None),
        (None, "Mu", "A", None, None, None),
    ]


def test_full_report_is_idempotent_and_renders_maps_and_sources(workspace, odd):
    options = ReportOptions(maps=True, resolver=True, web_evidence=True, document=True)
    stores = (
        workspace.decisions,
        workspace.geocodes,
        workspace.evidence,
        workspace.blurbs,
    )

    def take_snapshot(report):
        return [
            collect_dicts(df)
            for df in (
                report.tables,
                report.overview,
                report.pages,
                *[s.rows() for s in stores],
            )
        ]

    first_snapshot = take_snapshot(run_report(workspace, options))
    for after, before in zip(
        take_snapshot(run_report(workspace, options)), first_snapshot
    ):
        assert_same_rows(after, before)

    html_by_title = {page["title"]: page["html"] for page in first_snapshot[2]}
    for row in first_snapshot[1]:
        assert ("<svg" in html_by_title[row["country"]]) == (row["points"] > 0)
        assert (
            f"Total cyclotrons (rows): {row['machines']}\n"
            in html_by_title[row["country"]]
        )
        assert all(
            link in html_by_title[row["country"]]
            for link in row["source_links"]
            if link
        )
    layers_by_country = {
        layers["country"]: layers
        for layers in geography.country_map_layers(odd, assisted=True)
    }
    for image in workspace.load("map_pictures").collect():
        shading, _, markers, _ = ElementTree.fromstring(image.svg)
        assert len(shading) == image.shaded_pixels and bool(len(shading)) == bool(
            layers_by_country[image.country]["cells"]
        )
        assert len(markers) == image.city_marks
        assert (
            0
            < image.city_marks + image.stray_points
            <= layers_by_country[image.country]["points"]
        )
        assert all(
            0 <= int(pixel.get(axis)) < 120 and 0.1 <= float(pixel.get("opacity")) <= 1
            for pixel in shading
            for axis in "xy"
        )


def test_report_restarts_from_ingested_crawls(workspace, odd):
    with pytest.raises(FileNotFoundError):
        run_report(workspace, ReportOptions(start="saved_crawls"))
    ingest.ingest_scrape(workspace)
    report = run_report(workspace, ReportOptions(start="saved_crawls", max_sections=2))
    expected = registry.report_run_from_scrape(odd)

    def is_within_section_limit(row):
        countries = {
            other["scope"] for other in expected if other["crawl_no"] == row["crawl_no"]
        } - {"world"}
        return row["scope"] in ("world", *sorted(countries)[:2])

    assert_same_rows(report.tables, list(filter(is_within_section_limit, expected)))


def test_cli_writes_document_in_requested_order(spark, odd, tmp_path, capsys):
    main(
        [
            "--data",
            odd.folder,
            "--out",
            str(tmp_path),
            "report",
            "--countries",
            "borvia",
            "Nowhere",
            "Arland",
        ]
    )
    folder = re.search("^document: (.*)$", capsys.readouterr().out, re.M)[1]
    html = "".join(file.read_text() for file in sorted(Path(folder).glob("part-*")))
    assert re.findall("<h1>(.*?)</h1>", html) == [
        "Medical cyclotrons of the world",
        "borvia",
        "Arland",
    ]
    top_country = registry.top_countries(odd)[0]
    assert (
        f"<tr><td>{top_country['country']}</td><td>{top_country['machines']}</td>"
        in html
    )


def test_cli_reports_missing_raw_csv(spark, odd, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "--data",
                odd.folder,
                "--out",
                str(tmp_path),
                "report",
                "--start",
                "raw_csv",
            ]
        )
    assert "There is no raw registry CSV" in capsys.readouterr().err
