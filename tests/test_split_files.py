"""Tests for reading CSV and JSON files in byte ranges. All data is synthetic, and some is deliberately malformed."""

import csv
import gzip
import io
import json
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, posexplode

from beamledger.functions.markup import split_csv_records
from beamledger.jobs.ingest import load_exports
from beamledger.session import RANGE_BYTES, TASK_ROWS, clone_session
from beamledger.sources import byte_ranges, json_stores
from beamledger.sources.csv_blocks import read_csv_blocks
from beamledger.sources.csv_files import read_csv_with_schema, read_registry_csv
from beamledger.sources.export_files import write_export_files
from beamledger.sources.json_blocks import read_json_blocks
from beamledger.sources.workspace import Workspace
from tests.brute_force import ingest
from tests.comparison import assert_same_rows
from tests.odd_tables import BOM


@pytest.fixture(scope="module")
def split(spark):
    """Return a session that splits all but the smallest files into byte ranges."""
    return clone_session(
        spark, {RANGE_BYTES: 100, TASK_ROWS: 25, "spark.sql.files.openCostInBytes": 0}
    )


def read_records_by_file(session, folder):
    blocks_df = read_csv_blocks(session, [str(folder)])
    records_df = blocks_df.select(
        "*", posexplode(split_csv_records("csv_text"))
    ).orderBy(expr("first_record + pos"))
    records_by_file = {}
    for row in records_df.drop("csv_text").collect():
        file_records = records_by_file.setdefault(row.path.rpartition("/")[2], [])
        assert row.first_record + row.pos == len(file_records)
        file_records.append(row.col)
        assert row.header_record == file_records[0]
    return records_by_file


def test_split_and_whole_file_reads_match_for_arbitrary_quoting(spark, split, tmp_path):
    rng = random.Random(0)
    weights = [rng.choices([1, 3, 12], k=7) for _ in range(16)]
    texts = [
        "".join(rng.choices(['"', '""', ",", "\n", "\r\n", "é𝒳", "ab\r"], w, k=300))
        for w in weights
    ]
    texts += [
        'h\n"' + "long\n" * 150 + '",x\ny',
        "\n" * 250 + "late header\nz\n",
        'h\n"a\nb","' + 'c","\n' * 90,
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes((BOM * (i % 2) + text).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(texts[0].encode()))
    expected = {f"{i}.csv": ingest.csv_records(text) for i, text in enumerate(texts)}
    assert read_records_by_file(split, tmp_path) == expected | {
        "packed.csv.gz": expected["0.csv"]
    }
    assert read_records_by_file(spark, tmp_path / "*.csv") == expected


def test_large_file_is_read_in_parallel_without_python_udfs(compiled, tmp_path, capsys):
    rows = [("Mu", f'a "{i}"\r\n' * (i % 3) or None) for i in range(20_000)]
    csv.writer(buffer := io.StringIO()).writerows([("Country", "City"), *rows])
    (tmp_path / "7.csv").write_bytes(buffer.getvalue().encode())
    session = clone_session(compiled, {RANGE_BYTES: 30_000})
    assert (
        byte_ranges.read_large_file_pieces(
            session, [str(tmp_path)], "\n"
        ).rdd.getNumPartitions()
        > 10
    )
    assert (
        read_csv_blocks(session, [str(tmp_path)])
        .agg(F.max(length("csv_text")))
        .first()[0]
        < 30_100
    )
    result_df = read_registry_csv(session, str(tmp_path)).select(
        "row_seq", "country", "city"
    )
    result_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    assert result_df.orderBy("row_seq").collect() == [
        (row_seq, *row) for row_seq, row in enumerate(rows, 1)
    ]


def test_split_exports_match_whole_file_reference(split, odd, tmp_path):
    workspace = Workspace(clone_session(split, {RANGE_BYTES: 20}), odd.folder)
    write_export_files(workspace.tables["registry_files"], str(tmp_path))
    assert_same_rows(
        load_exports(workspace, str(tmp_path)), ingest.registry_csv_load(odd)
    )
    assert sorted(
        row.file_id for row in workspace.load("rejected_files").collect()
    ) == [1, 2, 3]


def test_reads_very_long_quoted_record(spark, tmp_path):
    line, num_lines = "x" * 999_999 + "\n", 68
    (tmp_path / "long.csv").write_text(
        f'Country,City\nMu,"{line * num_lines}"\nLemuria,y\n'
    )
    result_df = read_registry_csv(spark, str(tmp_path)).select(
        "country", length("city")
    )
    assert sorted(result_df.collect()) == [
        ("Lemuria", 1),
        ("Mu", len(line) * num_lines),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_skips_empty_lines_before_header(spark, tmp_path, ending):
    (tmp_path / "a.csv").write_bytes(
        ending.join(["", "Country,City", "Arland,Avel", ""]).encode()
    )
    df = read_registry_csv(spark, str(tmp_path)).select("country", "city")
    assert (
        df.collect()
        == read_csv_with_schema(spark, [str(tmp_path)], df.schema).collect()
        == [("Arland", "Avel")]
    )


def test_reads_large_json_object_regardless_of_formatting(split, tmp_path):
    rng = random.Random(0)

    def fuzz_text():
        return "".join(
            rng.choices([*',,"\\{}[]:\n é𝒳', '", "'], k=rng.choice([0, 3, 9, 90]))
        )

    members = {f"{i}{fuzz_text()}": fuzz_text() for i in range(25)}
    members |= {
        "nested": {
            "list": [fuzz_text() for _ in range(9)],
            "deep": [[1, 2], {"a": [3] * 150}],
        },
        "last": "z",
    }
    for i, options in enumerate(
        [{"separators": ",:"}, {"indent": 2, "ensure_ascii": False}]
    ):
        (tmp_path / f"{i}.json").write_text(
            BOM * i + json.dumps(members, **options) + "\n", encoding="utf-8"
        )
    rows = json_stores.read_cache(split, str(tmp_path), "vendor").collect()
    actual = [
        (key, json.loads(value) if key == "nested" else value) for _, key, value in rows
    ]
    assert sorted(actual, key=lambda member: member[0]) == [
        item for item in sorted(members.items()) for _ in range(2)
    ]


def test_json_array_blocks_are_limited_to_two_byte_ranges(compiled, tmp_path):
    names = [f"Maker {i}, Inc." for i in range(20_000)]
    (tmp_path / "canon.json").write_text(json.dumps(names))
    session = clone_session(compiled, {RANGE_BYTES: 30_000})
    assert (
        read_json_blocks(session, [str(tmp_path)], "[]")
        .agg(F.max(length("text")))
        .first()[0]
        < 60_100
    )
    assert sorted(
        row.canon for row in json_stores.read_canon(session, str(tmp_path)).collect()
    ) == sorted(names)


def test_truncated_json_file_raises(split, tmp_path):
    (tmp_path / "cache.json").write_text(
        json.dumps({str(i): "value" for i in range(40)})[:-1]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        json_stores.read_cache(split, str(tmp_path), "vendor").collect()
