"""Query plan checks that crawl reports avoid redundant per-row work and shuffles. Place names are synthetic."""

from beamledger.jobs import ingest
from beamledger.plans import geocoding
from beamledger.sources.partitioned import PartitionedFolder


def test_partitions_are_read_without_per_row_regex(spark, tmp_path, capsys):
    folder = PartitionedFolder(spark, f"{tmp_path}/crawl_no=9/table")
    rows = [(-1, "city", "A"), (12, "model", "B")]
    df = spark.createDataFrame(rows, "crawl_no int, section string, item string")
    folder.save({-1: None, 12: None}, df, ["crawl_no", "section"])
    folder.read().explain()
    assert "regexp_extract" not in capsys.readouterr().out
    assert sorted(map(tuple, folder.read().collect())) == rows


def test_crawl_no_is_parsed_from_path_once_per_file(workspace, capsys):
    ingested_df = ingest.ingest_scrape(workspace).frame
    saved_df = ingest.read_saved_crawls(workspace)
    saved_df.explain()
    assert "regexp_extract" not in capsys.readouterr().out
    assert sorted(saved_df.select("crawl_no").collect()) == sorted(
        ingested_df.select("crawl_no").collect()
    )


def test_incremental_worklist_uses_one_shuffle_per_pass(spark, capsys, monkeypatch):
    write_through = geocoding.write_through

    def explain_and_write_through(df):
        df.explain()
        return write_through(df)

    monkeypatch.setattr(geocoding, "write_through", explain_and_write_through)
    points_df = spark.createDataFrame(
        [
            (crawl_no, "Arland", city, "ARL", 1, False)
            for crawl_no, city in [(1, "Avel"), (2, "AVEL"), (2, "Brin")]
        ],
        "crawl_no int, country string, city string, country_iso3 string, machines long, known boolean",
    )
    worklist = geocoding.build_incremental_worklist(points_df).collect()
    assert sorted((row.crawl_no, row.city) for row in worklist) == [
        (1, "Avel"),
        (2, "Brin"),
    ]
    assert capsys.readouterr().out.count("Exchange") == 1
