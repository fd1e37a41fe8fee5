"""Test WARC round trips and derived records. All pages and URLs are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json
import time
import uuid
import zlib
from html.parser import HTMLParser
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from beamledger.llm import queries
from beamledger.llm.http_pages import Response
from beamledger.llm.warc import get_header, read_warc, build_record_headers, write_warc
from beamledger.llm.warc_derivatives import build_derivatives, derive_records
from beamledger.session import clone_session

PAGE = (
    '<title>A &amp; B</title><script>"</p>"</script><!-- <a href=no> -->'
    "<p>Grü<b>ße</b>  dir<br><a href='/x?a&amp;b'>on</a>"
).encode()
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n c=3\r\n\r\n"
RECORD_SCHEMA = (
    "headers array<struct<name: string, value: string>>, block binary, damage string"
)


def digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(block, **fields):
    lines = [
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    ]
    return (
        f"WARC/1.0\r\n{''.join(lines)}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_warc_strictly(data):
    """Yield each record's headers and block, parsing strictly and independently of the library under test."""
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, rest[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        yield fields, rest[:length]
        data = rest[length + 4 :]


def extract_block_text(block, *segment_bytes):
    parts = list(Response([block], *segment_bytes).texts())
    return "".join(parts) if parts else None


class ReferencePageParser(HTMLParser):
    """Extract a page's non-whitespace text and links using the standard library's HTML parser."""

    def __init__(self, page):
        super().__init__()
        self.characters, self.links = "", []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.links += [
            value for name, value in attributes if (tag, name) == ("a", "href")
        ]

    def handle_data(self, data):
        self.characters += (
            "" if self.cdata_elem in ("script", "style") else "".join(data.split())
        )


@pytest.mark.parametrize("compress", [True, False])
def test_arbitrary_blocks_round_trip(spark, tmp_path, compress):
    blocks = [
        b"",
        b"\r\n",
        bytes(range(256)),
        make_warc_record(b"inner") * 3,
        b"\nWARC/1.",
        b"x" * 5_000_000,
        b"same",
        b"same",
    ]
    blocks_df = spark.createDataFrame([(block,) for block in blocks], "block binary")
    fields = {
        "WARC-Type": lit("resource"),
        "Note": lit("é\r\nContent-Length: 1"),
        "Absent": lit(None),
    }
    write_warc(
        blocks_df.select(
            build_record_headers(fields, "block").alias("headers"), "block"
        ),
        tmp_path / "warc",
        compress,
    )
    records = (
        read_warc(spark, tmp_path / "warc")
        .withColumn("digest", get_header("warc-block-digest"))
        .collect()
    )
    assert sorted((row.block, row.digest, row.damage) for row in records) == sorted(
        (b, digest(b), None) for b in blocks
    )
    assert records[0].headers[:2] == [
        ("WARC-Type", "resource"),
        ("Note", "é Content-Length: 1"),
    ]


def test_reads_blocks_with_embedded_warc_markers_regardless_of_split_size(
    spark, tmp_path
):
    blocks = [b"%d\r\nWARC/1.0\r\n" % i * i for i in range(200)]
    (tmp_path / "large.warc").write_bytes(
        b"".join(make_warc_record(block, Target_URI="a/1.b/1.c") for block in blocks)
    )
    session = clone_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 9_000,
            "spark.sql.files.openCostInBytes": 0,
        },
    )
    assert [
        (row.block, row.damage) for row in read_warc(session, tmp_path).collect()
    ] == [(b, None) for b in blocks]


def test_truncated_gzip_file_keeps_valid_records_and_reports_truncation(
    spark, tmp_path
):
    members = [gzip.compress(make_warc_record(b"%d " % i + PAGE)) for i in range(3)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members)[:-30])
    (tmp_path / "b.warc.gz").write_bytes(members[0][:-30])
    statuses = (
        read_warc(spark, tmp_path)
        .selectExpr("right(file, 9)", "damage IS NULL", "damage")
        .collect()
    )
    assert sorted(statuses) == [
        ("a.warc.gz", False, "truncated"),
        *[("a.warc.gz", True, None)] * 2,
        ("b.warc.gz", False, "truncated"),
    ]


def test_preserves_full_text_when_body_exceeds_row_and_segment_limits(spark, tmp_path):
    compressed = gzip.compress(
        b"".join(b"<p>line %d &amp; more" % i for i in range(3_000))
    )
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(part), part)
        for part in (compressed[:1_111], compressed[1_111:], b"")
    )
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
        + chunks
    )
    (tmp_path / "a.warc").write_bytes(
        make_warc_record(
            block, Type="response", Record_ID="<a>", Block_Digest=digest(block)
        )
    )
    derived = derive_records(
        read_warc(spark, tmp_path, row_bytes=300), segment_bytes=10_000
    ).collect()
    (metadata,) = (
        json.loads(row.block)["Envelope"]
        for row in derived
        if row.record_type == "metadata"
    )
    segments = [row for row in derived if row.record_type != "metadata"]
    expected_text = b"\n".join(b"line %d & more" % i for i in range(3_000))
    assert (
        b"".join(row.block for row in segments) == expected_text
        and "Damage" not in metadata
    )
    assert metadata["HTTP-Response-Metadata"]["Entity-Digest"] == digest(chunks)
    assert [dict(row.headers)["WARC-Segment-Number"] for row in segments] == list(
        "1234567"
    )
    assert dict(segments[-1].headers)["WARC-Segment-Total-Length"] == str(
        len(expected_text)
    )
    assert (
        dict(segments[-1].headers)["WARC-Segment-Origin-ID"]
        == segments[0].record_id
        == metadata["Conversion-Record-ID"]
    )


def test_extracted_text_is_independent_of_segment_boundaries():
    page = (
        PAGE
        + b" a < b &eacute;<script>"
        + b"1<2 " * 900
        + b'</script> \n <i title="x>y">z</i>'
    )
    assert {extract_block_text(page, size) for size in (*range(1, 40), 10_000)} == {
        "A & B\nGrüße dir\non a < b é\nz"
    }


def test_query_matches_reference_parser_on_sample_pages(spark, samples, tmp_path):
    pages = [
        *pq.read_table(samples / "sf0.001" / "pages.parquet")["html"].to_pylist(),
        '<a title="a>b" href="/x">link',
    ]
    members = (
        make_warc_record(HTTP_HEAD + page.encode(), Type="response", Record_ID=i)
        for i, page in enumerate(pages)
    )
    (tmp_path / "pages.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    derived = queries.archive_derivatives(spark, tmp_path).collect()
    records_by_key = {(int(row.refers_to), row.record_type): row for row in derived}
    assert len(records_by_key) == 2 * len(pages)
    for i, page in enumerate(pages):
        conversion = records_by_key[i, "conversion"]
        metadata = records_by_key[i, "metadata"]
        reference = ReferencePageParser(page)
        html_metadata = json.loads(metadata.content)["Envelope"][
            "HTTP-Response-Metadata"
        ]["HTML-Metadata"]
        assert ("".join(conversion.content.split()), html_metadata["Links"]) == (
            reference.characters,
            reference.links,
        )
        assert (
            conversion.source_digest == metadata.source_digest == digest(page.encode())
        )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    parts = [
        b"junk\n",
        make_warc_record(b"a", Block_Digest=digest(b"b")),
        b"WARC/1.0\r\nno length\r\n\r\n",
        make_warc_record(b"fine"),
    ]
    (tmp_path / "broken.warc").write_bytes(
        b"".join(parts) + make_warc_record(b"cut off here")[:-9]
    )
    records = read_warc(spark, tmp_path).collect()
    assert [row.damage for row in records] == [
        "unreadable",
        "digest",
        "unreadable",
        None,
        "truncated",
    ]
    assert [row.block for row in records[3:]] == [b"fine", b"cut off"]


def test_derived_files_reference_source_and_preserve_headers_and_digests(
    spark, tmp_path
):
    source = {
        "Record_ID": "<urn:example:1>",
        "Date": "2025-03-01T00:00:00Z",
        "Target_URI": "https://site.example/",
    }
    members = [
        make_warc_record(b"GET /", Type="request"),
        make_warc_record(HTTP_HEAD + PAGE, Type="response", **source),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    _, entry = build_derivatives(
        spark, f"{tmp_path}/crawl.warc.gz", f"{tmp_path}/derived"
    ).collect()
    output_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(tmp_path, "derived").glob("*.warc.gz")
    )
    (metadata, envelope), (conversion, text) = parse_warc_strictly(output_bytes)
    member = Path(tmp_path, "derived", entry.file).read_bytes()[
        entry.offset : entry.offset + entry.length
    ]
    assert list(parse_warc_strictly(gzip.decompress(member))) == [(conversion, text)]

    assert text.decode() == "A & B\nGrüße dir\non"
    for record_type, fields, block in (
        ("metadata", metadata, envelope),
        ("conversion", conversion, text),
    ):
        assert fields["WARC-Type"] == record_type
        assert (
            fields["WARC-Record-ID"]
            == f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_type + ':<urn:example:1>').urn}>"
        )
        assert [
            fields[f"WARC-{name}"] for name in ("Refers-To", "Date", "Target-URI")
        ] == list(source.values())
        assert (fields["WARC-Block-Digest"], fields["WARC-Source-Payload-Digest"]) == (
            digest(block),
            digest(PAGE),
        )
    envelope = json.loads(envelope)["Envelope"]
    response = envelope["HTTP-Response-Metadata"]
    assert (
        metadata["WARC-Concurrent-To"]
        == envelope["Conversion-Record-ID"]
        == conversion["WARC-Record-ID"]
    )
    assert [field["value"] for field in envelope["WARC-Header-Metadata"][:4]] == [
        "response",
        *source.values(),
    ]
    assert [field["value"] for field in response["Headers"]] == [
        "text/html",
        "a=1",
        "b=2; c=3",
    ]
    assert (response["Status"], response["Entity-Length"]) == (200, len(PAGE))
    assert response["HTML-Metadata"] == {"Title": "A & B", "Links": ["/x?a&b"]}


@pytest.mark.parametrize(
    ("fields", "body", "text"),
    [
        ("Content-Type: text/plain; charset=latin-1", "<é>".encode("latin-1"), "<é>"),
        ("Content-Type: text/html", '<meta charset="koi8-r">жи'.encode("koi8-r"), "жи"),
        (
            "Content-Type: text/html; charset=nonsense",
            b"a\xff &#" + b"9" * 5_000,
            "a� �",
        ),
        ("Transfer-Encoding: chunked", b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "abc"),
        ("Content-Encoding: gzip", gzip.compress(b"<p>packed", mtime=0), "packed"),
        ("Content-Encoding: gzip", b"not packed", None),
        ("Content-Encoding: deflate", zlib.compress(b"wrapped"), "wrapped"),
        ("Content-Encoding: deflate", zlib.compress(b"bare", wbits=-15), "bare"),
        ("Content-Encoding: br", b"\x0b\x02\x80hello\x03", None),
        ("Transfer-Encoding: chunked", b"joined already", "joined already"),
        ("Content-Type: image/png", b"\x89PNG", None),
    ],
    ids=range(11),
)
def test_handles_http_encodings_and_charsets(fields, body, text):
    assert (
        extract_block_text(f"HTTP/1.1 200 OK\r\n{fields}\r\n\r\n".encode() + body)
        == text
    )


@pytest.mark.parametrize(
    "unclosed",
    [b"<", b"<a ", b"<p", b"<script>", b"<!--", b"<title", b"<a href", b"<a b='", b"&"],
)
def test_unclosed_markup_parses_in_linear_time(unclosed):
    start_time = time.process_time()
    extract_block_text(unclosed * 200_000)
    assert time.process_time() - start_time < 3


def test_handles_edge_case_records(spark):
    headers = [("warc-type", "Response")]
    rows = [
        (headers, None, None),
        *[(headers, b"bare", None)] * 2,
        (headers, b"x", "digest"),
        (None, b"y", None),
    ]
    conflicting_columns = dict.fromkeys(("page", "source", "record_id", "date"), lit(1))
    records_df = spark.createDataFrame(rows, RECORD_SCHEMA).withColumns(
        conflicting_columns
    )
    derived = derive_records(records_df).collect()
    assert sorted(row.block for row in derived if row.record_type == "conversion") == [
        b"",
        b"bare",
        b"bare",
    ]
    assert (len(derived), len({row.record_id for row in derived})) == (7, 5)
    assert not any(
        field.name == "WARC-Refers-To" for row in derived for field in row.headers
    )
    assert derive_records(records_df.limit(0)).collect() == []
