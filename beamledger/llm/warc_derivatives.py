"""Metadata and plain-text records derived from the responses in a web archive."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    lower,
    regexp_extract,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beamledger.llm.batches import limit_arrow_batches
from beamledger.llm.http_pages import SEGMENT_BYTES, Response
from beamledger.llm.warc import (
    get_header,
    format_sha1_digest,
    parse_headers,
    read_warc,
    build_record_headers,
    record_id,
    write_warc,
)
from beamledger.operators.lineage import prevent_inlining

# One row per segment of a response's text. The last segment, whose text may be null, also has the ``page`` metadata.
_SEGMENT_SCHEMA = """headers string, refers_to string, target_uri string, date string, declared_digest string,
    block_sha1 string, segment long, text string, page struct<head: string, damage: string, body_bytes: long,
    body_sha1: string, text_bytes: long, title: string, links: array<string>>"""
_SOURCE_HEADERS = {
    "refers_to": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "declared_digest": "WARC-Payload-Digest",
}
_BATCH_BYTES = 2 * 1024 * 1024


def derive_records(records: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Derive a ``metadata`` record for every response in ``records``, plus a ``conversion`` record if it has text.

    ``records`` must have ``headers``, ``block`` and ``damage``, and multi-row records must still be in ``read_warc``
    order. The result has ``record_type``, ``record_id``, ``refers_to`` (the response's id), ``target_uri``,
    ``source_digest`` (its payload digest), ``headers`` and ``block``, and can be passed to ``write_warc``. No shuffle
    is performed.

    The metadata block is JSON with all WARC and HTTP headers of the response (order and duplicates preserved), its
    status, digests, title and links, and the id of the conversion record. The conversion block is the page's full text
    in UTF-8, and is empty for an empty page. A body that decompresses to more than ``segment_bytes`` is streamed, and
    its remaining text goes into ``continuation`` records. Ids are derived from the response's id, so duplicate
    responses produce duplicate records.

    A corrupt or non-text response gets only a metadata record; an unknown or invalid content encoding is reported as
    damage ``coding``. Headers missing from a response are omitted from the new records, and a null block is treated as
    empty. Other record types and columns are ignored, and empty input produces no records.
    """
    limit_arrow_batches(records.sparkSession)
    continues = (
        col("continues") if ("continues", "boolean") in records.dtypes else lit(False)
    )
    source = struct(
        "headers",
        coalesce("block", lit(b"")).alias("block"),
        "damage",
        continues.alias("continues"),
    )
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    segments = (
        records.select(prevent_inlining(source).alias("source"))
        .select("source.*")
        .where(lower(get_header("WARC-Type")) == "response")
        .withColumns(
            {"headers": to_json("headers")}
            | {name: get_header(key) for name, key in _SOURCE_HEADERS.items()}
        )
        .mapInArrow(
            partial(
                _segment_batches,
                segment_bytes=segment_bytes,
                schema=to_arrow_schema(schema),
            ),
            schema,
        )
        .withColumn(
            "source_digest",
            coalesce("declared_digest", format_sha1_digest(col("page.body_sha1"))),
        )
        .withColumn(
            "conversion_id",
            when(col("text").isNotNull(), _derived_record_id(lit("conversion"))),
        )
    )
    is_first = col("segment") == 1
    is_last = col("page").isNotNull()
    continuation_id = when(
        ~is_first, _derived_record_id(concat(lit("continuation"), "segment"))
    )
    derivatives = array(
        _build_derived_record(
            "metadata",
            when(is_last, _derived_record_id(lit("metadata"))),
            _build_envelope_json(),
        ),
        _build_derived_record(
            "conversion", when(is_first, col("conversion_id")), col("text")
        ),
        _build_derived_record("continuation", continuation_id, col("text")),
    )

    def when_type(record_type: str, value: Column) -> Column:
        return when(col("record_type") == record_type, value)

    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": when_type("metadata", col("conversion_id")),
        "WARC-Source-Payload-Digest": col("source_digest"),
        "WARC-Segment-Number": when(
            (col("record_type") != "metadata") & ~(is_first & is_last), col("segment")
        ),
        "WARC-Segment-Origin-ID": when_type("continuation", col("conversion_id")),
        "WARC-Segment-Total-Length": when_type("continuation", col("page.text_bytes")),
        "Content-Type": when_type("metadata", lit("application/json")).otherwise(
            "text/plain; charset=utf-8"
        ),
    }
    return (
        segments.select("*", inline(derivatives))
        .where("record_id IS NOT NULL")
        .withColumn("headers", build_record_headers(fields, "block"))
        .select(
            "record_type",
            "record_id",
            "refers_to",
            "target_uri",
            "source_digest",
            "headers",
            "block",
        )
    )


def build_derivatives(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write the records derived from the WARC files at ``input_path`` to a new directory, and return their index."""
    return write_warc(derive_records(read_warc(spark, input_path)), output_dir)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], segment_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in _iter_segments(
        (row for batch in batches for row in batch.to_pylist()), segment_bytes
    ):
        rows.append(row)
        # Each segment has about 1 KB of overhead in addition to its text.
        if (
            buffered_bytes := buffered_bytes + 1_024 + len(row["text"] or "")
        ) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_segments(rows: Iterator[dict], segment_bytes: int) -> Iterator[dict]:
    def iter_block_chunks() -> Iterator[bytes]:
        nonlocal row
        yield row["block"]
        while row["continues"] and (next_row := next(rows, None)):
            row = next_row
            yield row["block"]

    for row in rows:
        source = {name: row[name] for name in ("headers", *_SOURCE_HEADERS)}
        if row["refers_to"] is None:
            source["block_sha1"] = hashlib.sha1(row["block"]).hexdigest()
        response, segment_num, text, text_bytes = (
            Response(iter_block_chunks(), segment_bytes),
            1,
            None,
            0,
        )
        for segment_num, next_text in enumerate(response.texts(), 1):
            if text is not None:
                yield {**source, "segment": segment_num - 1, "text": text}
            text, text_bytes = next_text, text_bytes + len(next_text.encode())
        damage = row["damage"] or ("coding" if response.unreadable else None)
        page = {
            name: getattr(response, name)
            for name in ("head", "body_bytes", "title", "links")
        }
        page |= {
            "damage": damage,
            "body_sha1": response.body_sha1.hexdigest(),
            "text_bytes": text_bytes,
        }
        yield {
            **source,
            "segment": segment_num,
            "text": None if damage and segment_num == 1 else text,
            "page": page,
        }


def _derived_record_id(prefix: Column) -> Column:
    source_key = coalesce(
        "refers_to", concat_ws(" ", "target_uri", "date", "block_sha1")
    )
    return record_id(concat_ws(":", prefix, source_key))


def _build_derived_record(
    record_type: str, identifier: Column, content: Column
) -> Column:
    return struct(
        lit(record_type).alias("record_type"),
        identifier.alias("record_id"),
        content.cast("binary").alias("block"),
    )


def _build_envelope_json() -> Column:
    header_text = col("page.head")
    response = struct(
        regexp_extract(header_text, r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("Status"),
        parse_headers(regexp_extract(header_text, r"(?s)\n(.*)", 1)).alias("Headers"),
        col("page.body_bytes").alias("Entity-Length"),
        col("source_digest").alias("Entity-Digest"),
        struct(
            col("page.title").alias("Title"), col("page.links").alias("Links")
        ).alias("HTML-Metadata"),
    )
    metadata = struct(
        col("page.damage").alias("Damage"),
        col("conversion_id").alias("Conversion-Record-ID"),
        response.alias("HTTP-Response-Metadata"),
    )
    json_members = substr(to_json(metadata, {"ignoreNullFields": "true"}), lit(2))
    return concat(
        lit('{"Envelope":{"WARC-Header-Metadata":'),
        "headers",
        lit(","),
        json_members,
        lit("}"),
    )
