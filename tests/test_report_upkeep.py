"""Test incremental report refresh with new crawls and late-arriving pages. Geocoder responses are synthetic."""

from beamledger.jobs.report import ReportOptions, run_report
from beamledger.jobs.upkeep import IncrementalRefresh
from beamledger.plans.geocoding import build_incremental_worklist
from beamledger.sources.workspace import Workspace
from tests.brute_force import evidence, registry
from tests.brute_force.basics import InputTables
from tests.comparison import assert_same_rows
from tests.odd_tables import (
    TABLE_SCHEMAS,
    START,
    generate_edge_case_tables,
    write_tables,
)

REPORT_COLUMNS = (
    "crawl_no",
    "country",
    "machines",
    "asked_cities",
    "points",
    "map_title",
    "facility",
)


def test_incremental_refresh_recomputes_only_stale_crawls_and_matches_full_run(
    spark, tmp_path
):
    replies = [
        (n, "geocoder", f"{city}, Arland", 200, '[{"lat": 1, "lon": 2}]', START)
        for n, city in enumerate("ABC")
    ]
    seed_tables = {
        "country_names": generate_edge_case_tables()["country_names"],
        "service_replies": replies,
    }
    workspace = Workspace(
        spark,
        write_tables(tmp_path, dict.fromkeys(TABLE_SCHEMAS, []) | seed_tables),
        tmp_path / "work",
    )

    def refresh_and_verify(*crawl_cities):
        rows = [
            (n, 1, crawl, START, START, ["Arland", city, *"FVM1"])
            for n, (crawl, city) in enumerate(crawl_cities)
        ]
        tables = InputTables(write_tables(tmp_path, {"scraped_rows": rows}))
        previous_dirs = workspace.output("clean").folders()
        report = run_report(workspace, ReportOptions(start="scrape", maps=True))
        assert_same_rows(
            report.overview.select(*REPORT_COLUMNS),
            evidence.report_run_successive(tables),
        )
        assert_same_rows(report.tables, registry.report_run_from_scrape(tables))
        assert sorted(
            row.city for row in workspace.geocodes.rows().collect()
        ) == sorted({city for _, city in crawl_cities})
        return sorted(
            int(crawl)
            for crawl, _ in workspace.output("clean").folders().items()
            - previous_dirs.items()
        )

    initial_cities = [(1, "A"), (2, "A"), (2, "Unknown")]
    assert refresh_and_verify(*initial_cities) == [1, 2]
    assert refresh_and_verify(*initial_cities) == []
    assert refresh_and_verify(*initial_cities, (3, "A"), (3, "B"), (3, "Unknown")) == [
        3
    ]
    assert refresh_and_verify(
        *initial_cities, (3, "A"), (3, "B"), (3, "Unknown"), (2, "B")
    ) == [2, 3]


def test_initial_run_writes_each_output_once_regardless_of_crawl_count(spark, tmp_path):
    rows = [
        (crawl, 1, crawl, START, START, ["Arland", f"C{crawl // 2}", *"FVM1"])
        for crawl in range(40)
    ]
    tables = dict.fromkeys(TABLE_SCHEMAS, []) | {"scraped_rows": rows}
    workspace = Workspace(spark, write_tables(tmp_path, tables), tmp_path / "work")
    report = run_report(
        workspace,
        ReportOptions(start="scrape", maps=True, web_evidence=True, document=True),
    )
    assert sorted(report.overview.select("crawl_no", "asked_cities").collect()) == [
        (n, 1 - n % 2) for n in range(40)
    ]
    assert report.pages.count() == 2 * 40 and not any(
        tmp_path.glob("work/**/v000002_*")
    )


def test_incremental_refresh_detects_stale_crawls(spark, tmp_path):
    workspace = Workspace(spark, tmp_path, tmp_path / "work")
    crawls = {1: "a", 2: "b"}
    vendor_df = spark.createDataFrame([("Maker",)], "canon string")

    def find_stale_crawls(settings="", fingerprints=crawls):
        return sorted(
            IncrementalRefresh(workspace, settings, ["vendor_canon"]).outdated(
                fingerprints, ["numbers"], chained=False
            )
        )

    refresh = IncrementalRefresh(workspace, "", ["vendor_canon"])
    scoped_workspace = workspace.for_crawls(
        refresh.outdated(crawls, ["numbers"], chained=False)
    )
    scoped_workspace.save(
        "numbers", spark.range(3).selectExpr("1 AS crawl_no", "id"), ["crawl_no"]
    )
    assert find_stale_crawls() == [1, 2]
    workspace.accepted_names.append(vendor_df)
    refresh.finish(scoped_workspace.crawls)
    assert (
        find_stale_crawls(),
        find_stale_crawls("other options"),
        find_stale_crawls(fingerprints={1: "x", 2: "b", 3: "c"}),
    ) == ([], [1, 2], [1, 3])
    assert (
        workspace.for_crawl(1).load("numbers").count(),
        workspace.for_crawl(2).load("numbers").count(),
    ) == (3, 0)
    for canonical_rows, expected in (([("Maker",)], [1, 2]), ([], [])):
        write_tables(tmp_path, {"vendor_canon": canonical_rows})
        assert find_stale_crawls() == expected
    workspace.accepted_names.append(vendor_df)
    assert find_stale_crawls() == [1, 2]


def test_city_deduplicated_by_one_key_does_not_suppress_requests_for_its_other_key(
    spark,
):
    rows = [
        (1, "Arland", "ARL"),
        (2, "Republic", "ARL"),
        (3, "republic", None),
        (3, "REPUBLIC", None),
    ]
    rows += [
        (4, "Republic ", "XXX"),
        (5, "Other", "XXX"),
        (5, "Another", "XXX"),
        (6, "Last", "xxx"),
    ]
    points_df = spark.createDataFrame(
        rows, "crawl_no int, country string, country_iso3 string"
    )
    worklist_df = build_incremental_worklist(
        points_df.selectExpr("*", "'Avel' AS city", "1 AS machines", "false AS known")
    )
    assert sorted(worklist_df.select("crawl_no", "country", "machines").collect()) == [
        (1, "Arland", 1),
        (3, "REPUBLIC", 2),
        (5, "Another", 1),
        (5, "Other", 1),
    ]
