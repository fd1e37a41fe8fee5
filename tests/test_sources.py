"""Tests for file sources, stores and workspaces: round trips, missing inputs and interrupted writes."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from beamledger.functions.markup import split_csv_records
from beamledger.jobs.ingest import load_exports
from beamledger.plans.exports import parse_records, parse_file_headers
from beamledger.schemas import FIELDS, OPTIONAL_TABLES, TABLES
from beamledger.session import (
    RANGE_BYTES,
    new_scratch_path,
    get_shared_folder,
    clone_session,
)
from beamledger.sources import json_stores
from beamledger.sources.csv_files import (
    MissingColumnError,
    read_registry_csv,
    read_written_registry,
    standardize_columns,
    write_registry_csv,
)
from beamledger.sources.export_files import read_exports
from beamledger.sources.stores import AppendStore, CsvStore, AggregateStore
from beamledger.sources.tables import Tables
from tests.comparison import collect_dicts
from tests.odd_tables import BOM


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def greatest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def content(store):
    return sorted(map(tuple, store.rows().collect()))


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert new_scratch_path(session, "x").startswith(str(tmp_path))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_missing_stores_read_as_empty_and_missing_required_table_raises(
    spark, tmp_path
):
    assert all(Tables(spark, tmp_path)[name].isEmpty() for name in OPTIONAL_TABLES)
    with pytest.raises(FileNotFoundError, match="no table 'registry_raw'"):
        Tables(spark, tmp_path)["registry_raw"]
    assert json_stores.read_caches(spark, f"{tmp_path}/none").isEmpty()
    assert json_stores.read_canon(spark, f"{tmp_path}/none").isEmpty()


def test_raw_csv_round_trip_preserves_values_and_order(cramped, odd, tmp_path):
    write_registry_csv(
        Tables(cramped, odd.folder)["registry_raw"], f"{tmp_path}/raw", ["row_seq"]
    )
    files = sorted(Path(tmp_path, "raw").glob("*.csv"))
    assert len(files) > 5
    assert (
        files[0]
        .read_text()
        .startswith("Country,City,Facility,Manufacturer,Model,Proton energy (MeV)\n")
    )
    result_df = (
        read_registry_csv(cramped, f"{tmp_path}/raw").orderBy("row_seq").drop("row_seq")
    )
    source_rows = sorted(odd.registry_raw, key=lambda row: row["row_seq"])
    assert collect_dicts(result_df) == [
        {field: row[field] for field in FIELDS} for row in source_rows
    ]


@pytest.mark.parametrize("first_city", [" CITY ", "city", ""])
def test_raw_csv_accepts_header_variants(spark, tmp_path, first_city):
    path = tmp_path / "foreign.csv"
    header = f'{BOM}"Member State",{first_city},city,a.b,Energy (MeV)'
    path.write_bytes(f'{header}\r\nArland,x,"Avel, Old",y,18\r\n'.encode())
    (row,) = read_registry_csv(spark, str(path)).collect()
    assert tuple(row) == (1, "Arland", "Avel, Old", None, None, None, "18")


@pytest.mark.parametrize("more", ["", ",Note,Note"])
def test_raw_csv_rejects_mismatched_headers_across_files(spark, tmp_path, more):
    (tmp_path / "a.csv").write_text(f"Country,City{more}\nArland,Avel\n")
    (tmp_path / "b.csv").write_text(f"City,Country{more}\nCorr,Borvia\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|CSV header"):
        read_registry_csv(spark, str(tmp_path)).collect()


def test_both_csv_loaders_preserve_line_breaks_in_headers_and_values(
    workspace, tmp_path
):
    (tmp_path / "csv").mkdir()
    records = [
        '"Note\nx",Country,City',
        'a,Arland,"x\r\ny\n\nz"',
        "",
        "b,Borvia",
        "c,Mu,",
    ]
    for name, ending in (("1.csv", "\r\n"), ("2.csv", "\n")):
        (tmp_path / "csv" / name).write_bytes(
            "".join(record + ending for record in records).encode()
        )
    expected = [("Arland", "x\r\ny\n\nz"), ("Borvia", None), ("Mu", None)] * 2
    raw_df = read_registry_csv(workspace.spark, f"{tmp_path}/csv").orderBy("row_seq")
    exports_df = load_exports(workspace, f"{tmp_path}/csv").orderBy(
        "file_id", "record_no"
    )
    assert (
        raw_df.select("country", "city").collect()
        == exports_df.select("country", "city").collect()
        == expected
    )


def test_raw_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    rows = [
        (row_seq, *[text] * 6)
        for row_seq, text in enumerate(["\uffff", "", None, "x\r", "\r\n", '"', "#x"])
    ]
    write_registry_csv(
        spark.createDataFrame(rows, TABLES["registry_raw"]),
        f"{tmp_path}/raw",
        ["row_seq"],
    )
    for reader in (read_registry_csv, read_written_registry):
        result_df = reader(spark, f"{tmp_path}/raw").orderBy("row_seq")
        assert [row[1:] for row in result_df.collect()] == [row[1:] for row in rows]


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    part_ids = ["09999", "10001", "100000"]
    for part_id in part_ids:
        (tmp_path / f"part-{part_id}.csv").write_text(f"Country\n{part_id}\n")
    assert [
        row.country
        for row in read_registry_csv(spark, str(tmp_path)).orderBy("row_seq").collect()
    ] == part_ids


def test_export_larger_than_split_preserves_record_boundaries(spark, tmp_path):
    (tmp_path / "7.csv").write_text(
        "Country,City\n" + "".join(f'Mu,"a\n{i}"\n' for i in range(1, 20_001))
    )
    df = parse_records(
        parse_file_headers(
            read_exports(clone_session(spark, {RANGE_BYTES: 5_000}), str(tmp_path))
        )
    )
    assert df.where("city = 'a\\n' || record_no").count() == df.count() - 1 == 20_000


def test_unclosed_quote_affects_only_its_own_line(spark):
    (records,) = (
        spark.range(1)
        .select(split_csv_records(lit('a,5" disk\nb,"open\n\nc,d\r')))
        .first()
    )
    assert records == ['a,5" disk', 'b,"open', "c,d"]


def test_registry_requires_country_column(spark):
    with pytest.raises(
        MissingColumnError, match=r"Available columns: \['key', 'value'\]"
    ):
        standardize_columns(make_key_value_df(spark, ("a", 1)))


@pytest.mark.parametrize("kind", [AppendStore, CsvStore])
def test_store_ignores_replayed_batches_and_recovers_from_failed_write(
    spark, tmp_path, kind
):
    store = kind(f"{tmp_path}/store", make_key_value_df(spark, ("a", 1)))
    store.append(make_key_value_df(spark, ("b", 2)), 0)
    store.append(make_key_value_df(spark, ("b", 2)), 0)
    with pytest.raises(Exception, match="stopped"):
        store.append(
            make_key_value_df(spark, ("c", 3)).withColumn(
                "value", raise_error("stopped").cast("int")
            ),
            1,
        )
    assert content(store) == [("a", 1), ("b", 2)]
    store.append(make_key_value_df(spark, ("c", 3)), 1)
    assert content(store) == [("a", 1), ("b", 2), ("c", 3)]


def test_upserts_replace_rows_and_compaction_preserves_data(spark, tmp_path):
    store = AggregateStore(
        f"{tmp_path}/store", make_key_value_df(spark, ("a", 1), ("b", 1)), greatest
    )
    store.append(make_key_value_df(spark, ("b", 2)))
    snapshot_df = store.rows()
    store.append(make_key_value_df(spark, ("b", 3), ("c", 3)))
    store.compact()
    store.append(make_key_value_df(spark, ("b", 2)), 1)
    assert len(store.folder.versions()) == 1
    assert content(store) == [("a", 1), ("b", 3), ("c", 3)]
    assert snapshot_df.count() == 2


def test_aggregate_store_auto_compacts_without_consuming_batch_number(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("beamledger.sources.stores._VERSIONS_BEFORE_COMPACTION", 3)
    store = AggregateStore(f"{tmp_path}/store", make_key_value_df(spark), greatest)
    for batch_no in range(4):
        store.append(
            make_key_value_df(spark, ("latest", batch_no), (str(batch_no), batch_no)),
            batch_no,
        )
    assert list(store.folder.versions()) == [2, 3]
    assert content(store) == [("0", 0), ("1", 1), ("2", 2), ("3", 3), ("latest", 3)]


@pytest.mark.parametrize("sole_writer", [False, True])
def test_append_store_compacts_only_small_versions(
    spark, tmp_path, monkeypatch, sole_writer
):
    monkeypatch.setattr("beamledger.sources.stores._VERSIONS_BEFORE_COMPACTION", 4)
    store = AppendStore(f"{tmp_path}/store", spark.range(-50_000, 0), sole_writer)
    for batch_no in range(7):
        store.append(spark.range(batch_no, batch_no + 1), batch_no)
    reopened = AppendStore(f"{tmp_path}/store", spark.range(0))
    assert (
        list(store.folder.versions()) == list(reopened.folder.versions()) == [0, 5, 6]
    )
    assert reopened.rows().count() == reopened.rows().distinct().count() == 50_007


def test_rerun_overwrites_output(workspace):
    with pytest.raises(FileNotFoundError, match="has not been written"):
        workspace.load("numbers")
    workspace.save("numbers", workspace.spark.range(5))
    workspace.save("numbers", workspace.spark.range(2))
    assert workspace.load("numbers").count() == 2


def test_large_store_is_split_into_sorted_json_files(cramped, tmp_path):
    names = [f"{prefix}{i}" for prefix in ("Z", "a", "ｚ", "𝒳") for i in range(40)]
    names_df = cramped.createDataFrame([(name,) for name in names * 2], "canon string")
    cache_df = names_df.distinct().selectExpr(
        "'vendor' AS cache_name", "canon AS cache_key", "'v' AS cache_value"
    )
    json_stores.write_canon(names_df, f"{tmp_path}/canon", file_bytes=100)
    json_stores.write_caches(cache_df, f"{tmp_path}/caches", file_bytes=100)
    arrays = [
        json.loads(file.read_bytes()) for file in sorted(tmp_path.glob("canon/part-*"))
    ]
    objects = [
        json.loads(file.read_bytes())
        for file in tmp_path.glob("caches/cache=vendor/part-*")
    ]
    assert len(arrays) > 5 and sum(arrays, []) == sorted(names)
    assert len(objects) > 5 and sorted(
        key for members in objects for key in members
    ) == sorted(names)
