"""Read and write WARC files as DataFrames of records, each with ordered ``headers`` and a binary ``block``."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    instr,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha1,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from beamledger.llm.batches import limit_arrow_batches
from beamledger.llm.frames import let
from beamledger.session import clone_session
from beamledger.sources.files import exists, make_folder, qualified_uri

# WARC files are not splittable: record boundaries depend on declared lengths, so one task must stream each file.
_WHOLE_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": 1 << 38,
    "spark.sql.files.openCostInBytes": 1 << 38,
}

# Spark splits each file into chunks on this delimiter. It occurs inside a record's first line, so a file that Spark
# cannot read completely always ends mid-record, which makes the truncation detectable.
_SPLIT_DELIMITER = b"/1."
_RECORD_START = b"\nWARC/1."
_HEADER_PATTERN = re.compile(rb"[\r\n]*+WARC/1\.\d\r?\n((?:[^\r\n]++\r?\n)*+)\r?\n")
_PARTIAL_HEADER_PATTERN = re.compile(
    rb"[\r\n]*+(?:WARC(?:/1\.\d\r?\n(?:[^\r\n]++\r?\n)*+[^\r\n]*+)?)?"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_FRAME_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "head": pa.string(),
        "block": pa.binary(),
        "damage": pa.string(),
        "continues": pa.bool_(),
    }
)
_BATCH_BYTES = 4 * 1024 * 1024

# The standard URL namespace for name-based UUIDs.
_URL_NAMESPACE = "6ba7b8119dad11d180b400c04fd430c8"


def read_warc(spark: SparkSession, path: str, row_bytes: int = 1 << 26) -> DataFrame:
    """Read plain or ``.gz`` WARC files into ``file``, ``headers``, ``block`` and ``damage``, with one task per file.

    A block larger than ``row_bytes`` is split across consecutive rows, with ``continues`` set on all but the last.
    ``damage`` is null for a valid record. It is ``truncated`` if the file ends or decompression fails mid-record, and
    ``digest`` if a single-row block does not match its declared SHA-1 digest. Bytes that cannot be parsed as a record
    are returned as an ``unreadable`` row, and parsing resumes at the next record.
    """
    session = clone_session(spark, _WHOLE_FILE_CONF)
    limit_arrow_batches(session)
    chunks = session.read.option("ignoreCorruptFiles", True).text(
        str(path), lineSep=_SPLIT_DELIMITER.decode()
    )
    frames = chunks.selectExpr(
        "_metadata.file_path AS file", "CAST(value AS BINARY) AS piece"
    ).mapInArrow(
        lambda batches: _parse_frame_batches(batches, row_bytes),
        "file string, head string, block binary, damage string, continues boolean",
    )
    declared_digest = upper(get_header("WARC-Block-Digest"))
    digest_mismatch = (
        declared_digest.rlike("^SHA1:[A-Z2-7]{32}$")
        & (declared_digest != upper(sha1_digest("block")))
        & (get_header("Content-Length").try_cast("long") == octet_length("block"))
    )
    return frames.select(
        "file", parse_headers("head").alias("headers"), "block", "damage", "continues"
    ).withColumn("damage", coalesce("damage", when(digest_mismatch, "digest")))


def write_warc(records: DataFrame, output_dir: str, compress: bool = True) -> DataFrame:
    """Write ``headers`` and ``block`` as WARC 1.1, one file per partition, to a directory that must not exist yet.

    With ``compress``, each record is a separate gzip member. The returned index, also saved in ``<output_dir>/_index``,
    has each record's ``record_id``, ``file``, ``offset`` and ``length`` for random access. A file becomes visible only
    once it is complete, and a retried task overwrites its own output.
    """
    spark = records.sparkSession
    output_dir = str(output_dir)
    if exists(spark, output_dir):
        raise FileExistsError(f"There is a folder at {output_dir} already.")
    limit_arrow_batches(spark)
    make_folder(spark, output_dir)
    uri = qualified_uri(spark, output_dir).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        name = f"part-{TaskContext.get().partitionId():05d}.warc" + ".gz" * compress
        temp_name = f".{uuid.uuid4().hex}"
        with file_system.open_output_stream(f"{root}/{temp_name}") as file:
            for batch in batches:
                members = [
                    gzip.compress(data, 1, mtime=0) if compress else data
                    for data in batch["data"].to_pylist()
                ]
                lengths = np.fromiter(map(len, members), np.int64)
                byte_ranges = {
                    "offset": file.tell() + np.cumsum(lengths) - lengths,
                    "length": lengths,
                }
                file.write(b"".join(members))
                yield pa.record_batch(
                    {
                        "record_id": batch["record_id"],
                        "file": pa.repeat(name, len(batch)),
                        **byte_ranges,
                    }
                )
        file_system.move(f"{root}/{temp_name}", f"{root}/{name}")

    lines = transform(
        "headers",
        lambda field: concat(field["name"], lit(": "), field["value"], lit("\r\n")),
    )
    header_text = concat(lit("WARC/1.1\r\n"), array_join(lines, ""), lit("\r\n"))
    data = concat(header_text.cast("binary"), "block", lit(b"\r\n\r\n"))
    index_schema = "record_id string, file string, offset long, length long"
    index = records.select(
        get_header("WARC-Record-ID").alias("record_id"), data.alias("data")
    ).mapInArrow(write_partition, index_schema)
    index.write.parquet(f"{output_dir}/_index/records")
    return spark.read.schema(index_schema).parquet(f"{output_dir}/_index/records")


def build_record_headers(fields: Mapping[str, Column], block: Column | str) -> Column:
    """Build the headers of a new record: the non-null fields, followed by the block's digest and length.

    Line breaks in values are replaced with a space to prevent header injection.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": octet_length(block),
    }
    pairs = [
        struct(
            lit(name).alias("name"),
            regexp_replace(value.cast("string"), r"[\r\n]+", " ").alias("value"),
        )
        for name, value in fields.items()
    ]
    return F.filter(array(*pairs), lambda field: field["value"].isNotNull())


def get_header(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the first header matching ``name`` case-insensitively, or null if there is none."""
    return get(
        F.filter(headers, lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def parse_headers(header_text: Column | str) -> Column:
    """Parse ``Name: value`` lines into an array of ``name`` and ``value`` structs.

    Order and duplicates are preserved, and folded lines are unfolded.
    """

    def parse_field(line: Column) -> Column:
        value = substr(line, instr(line, ":") + 1)
        return struct(
            substring_index(line, ":", 1).alias("name"),
            btrim(value, lit(" \t\r")).alias("value"),
        )

    lines = split(regexp_replace(header_text, r"\r?\n[ \t]+", " "), "\n")
    return transform(F.filter(lines, lambda line: line.contains(":")), parse_field)


def sha1_digest(data: Column | str) -> Column:
    """Return the Base32 SHA-1 digest with a ``sha1:`` prefix, as is conventional in web archives."""
    return format_sha1_digest(sha1(data))


def format_sha1_digest(hex_digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the format returned by ``sha1_digest``."""

    def to_base32(digits: Column) -> Column:
        chunks = [
            lpad(conv(substring(digits, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        ]
        return translate(
            concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), let(hex_digest, to_base32))


def record_id(name: Column) -> Column:
    """Derive a deterministic record id (UUIDv5) from ``name``, so that ids are stable across reruns and retries."""

    def format_uuid(digits: Column) -> Column:
        variant = translate(substring(digits, 17, 1), "0123456789abcdef", "89ab" * 4)
        parts = [
            substring(digits, start, length)
            for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        groups = [
            *parts[:2],
            concat(lit("5"), parts[2]),
            concat(variant, parts[3]),
            parts[4],
        ]
        return concat(lit("<urn:uuid:"), concat_ws("-", *groups), lit(">"))

    return let(
        sha1(concat(unhex(lit(_URL_NAMESPACE)), name.cast("binary"))), format_uuid
    )


def _parse_frame_batches(
    batches: Iterator[pa.RecordBatch], row_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    frames, buffered_bytes = [], 0
    for file, file_rows in groupby(rows, key=lambda row: row[0]):
        for header, block, *flags in _parse_frames(
            (chunk for _, chunk in file_rows), row_bytes
        ):
            frames.append((file, header.decode(errors="replace"), block, *flags))
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*frames))), _FRAME_SCHEMA)
                frames, buffered_bytes = [], 0
    if frames:
        yield pa.record_batch(list(map(list, zip(*frames))), _FRAME_SCHEMA)


def _parse_frames(
    chunks: Iterable[bytes], row_bytes: int
) -> Iterator[tuple[bytes, bytes, str | None, bool]]:
    """Parse a file's chunks, yielding ``(header, block, damage, continues)`` for each output row."""
    buffer, header, remaining = bytearray(), None, 0
    for chunk_idx, chunk in enumerate(chunks):
        buffer += _SPLIT_DELIMITER + chunk if chunk_idx else chunk
        while True:
            if header is not None:
                if len(buffer) < (consumed := min(remaining, row_bytes)):
                    break
                remaining -= consumed
                yield header, bytes(buffer[:consumed]), None, remaining > 0
                header = header if remaining else None
            elif (header_match := _HEADER_PATTERN.match(buffer)) and (
                length_match := _CONTENT_LENGTH_PATTERN.search(header_match[1])
            ):
                header = bytes(header_match[1])
                remaining = int(length_match[1])
                consumed = header_match.end()
            elif _PARTIAL_HEADER_PATTERN.fullmatch(buffer):
                break
            else:
                consumed = buffer.find(
                    _RECORD_START, len(buffer) - len(buffer.lstrip(b"\r\n"))
                )
                if consumed < 0:
                    consumed = len(
                        buffer.removesuffix(
                            _RECORD_START.removesuffix(_SPLIT_DELIMITER)
                        )
                    )
                yield b"", bytes(buffer[:consumed].strip(b"\r\n")), "unreadable", False
            del buffer[:consumed]
    if header is not None or buffer.strip(b"\r\n"):
        yield header or b"", bytes(buffer), "truncated", False
