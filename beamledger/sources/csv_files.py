"""Read and write registry CSV: header row, comma delimiter, doubled-quote escaping and multiline quoted fields."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from beamledger.functions.markup import (
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    csv_value,
)
from beamledger.functions.text import WHITE_SPACE, quoted_name
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import prevent_inlining
from beamledger.operators.ranking import with_row_number
from beamledger.schemas import FIELD_HEADERS, FIELDS, HEADER_ALIASES
from beamledger.session import (
    get_max_plain_csv_rows,
    get_shuffle_partitions,
    get_max_task_rows,
)
from beamledger.sources.byte_ranges import list_files
from beamledger.sources.csv_blocks import read_csv_blocks
from beamledger.sources.files import exists

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a nullValue that never occurs in the data, only unquoted empty fields read as null and "" stays an empty string.
# lineSep is explicit because Spark's CRLF detection would also rewrite line endings inside quoted fields.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": uuid.uuid4().hex,
}
# Level 3 compresses a registry to under a third of its size. The default saves little more and takes twice as long.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Matches the per-partition ID range of monotonically_increasing_id.
_ROWS_PER_FILE = 1 << 33


class MissingColumnError(ValueError):
    """Raised when a registry is missing a required column."""


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rows: int = 0
) -> None:
    """Write CSV files small enough for one task to read, keeping strings as is and serializing nested columns as JSON.

    The files are gzipped if the known row count ``rows`` exceeds ``get_max_plain_csv_rows``.
    """
    spark = df.sparkSession
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    serialized_df = df.withColumns(
        {name: to_json(quoted_name(name)) for name in nested_cols}
    )
    compression = _GZIP_OPTIONS if rows > get_max_plain_csv_rows(spark) else {}
    writer = serialized_df.write.options(
        **_WRITE_OPTIONS, **compression, maxRecordsPerFile=get_max_task_rows(spark)
    )
    writer.partitionBy(*partition_by).csv(path)


def write_registry_csv(
    registry_df: DataFrame,
    path: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    rows: int = 0,
) -> None:
    """Write the six registry fields with standard headers, globally sorted by ``order_by`` in file name order.

    If ``rows`` is too large for the session's shuffle partitions, the sort uses more partitions to avoid spilling.
    """
    sort_keys = [*partition_by, *order_by]
    num_partitions = -(-rows // get_max_task_rows(registry_df.sparkSession))
    if num_partitions > get_shuffle_partitions(registry_df.sparkSession):
        sorted_df = registry_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = registry_df.orderBy(*sort_keys)
    output_cols = [col(field).alias(header) for field, header in FIELD_HEADERS.items()]
    write_csv(sorted_df.select(*partition_by, *output_cols), path, partition_by, rows)


def read_csv_with_schema(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    numbered: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` by case-insensitive header name. Missing columns are null.

    If ``numbered`` is set, add a ``row_seq`` column as in ``read_registry_csv``.
    """
    header, raw_df = _read_as_text(spark, paths, (), numbered)
    positions = find_field_positions(
        header, {field.name: [field.name] for field in schema}
    )
    columns = [
        _string_column_at(positions[field.name])
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return raw_df.select(*columns, *(["row_seq"] if numbered else []))


def read_registry_csv(
    spark: SparkSession, *paths: str, other_columns: bool = False
) -> DataFrame:
    """Read a raw registry from CSV files or folders of any size. Their shared header may use any known aliases.

    ``row_seq`` increases, with gaps, across files in natural sort order of their names. If ``other_columns`` is set,
    extra columns are kept as strings and named as in ``standardize_columns``.
    """
    for path in paths:
        if not exists(spark, path):
            raise FileNotFoundError(f"There is no raw registry CSV at {path}.")
    header, df = _read_as_text(
        spark, paths, list(FIELD_HEADERS.values()), numbered=True
    )
    return df.select(
        "row_seq",
        *_build_standard_columns(header, ["row_seq"])[
            : None if other_columns else len(FIELDS)
        ],
    )


def read_written_registry(
    spark: SparkSession, *paths: str, from_path: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read ``write_registry_csv`` output like ``read_registry_csv``, skipping the unneeded validation and splitting.

    ``from_path`` maps extra column names to expressions over each file's ``path``, evaluated once per file.
    """
    raw_df = (
        spark.read.schema(", ".join(f"{name} string" for name in FIELDS))
        .options(**_READ_OPTIONS)
        .csv(list(paths))
    )
    record_no = monotonically_increasing_id() % _ROWS_PER_FILE + 1
    indexed_df = raw_df.select(
        *FIELDS, col("_metadata.file_path").alias("path"), record_no.alias("record_no")
    )
    return _add_row_seq(indexed_df, paths, from_path).select(
        *(from_path or ()), "row_seq", *FIELDS
    )


def standardize_columns(df: DataFrame) -> DataFrame:
    """Select the six standard fields by their known header aliases (null if missing), followed by all other columns.

    Other columns keep their types and names. Empty or duplicate names (case-insensitive) get a position suffix.
    """
    return df.toDF(*_get_positional_names(df.columns)).select(
        *_build_standard_columns(df.columns)
    )


def find_field_positions(
    header: Sequence[str], aliases: Mapping[str, Sequence[str]]
) -> dict[str, int | None]:
    """Return the 1-based position of each field's first matching alias, using the last of any duplicate headers."""
    positions = {
        name.strip(WHITE_SPACE).lower(): position
        for position, name in enumerate(header, 1)
    }
    return {
        field: next((positions[name] for name in names if name in positions), None)
        for field, names in aliases.items()
    }


def _build_standard_columns(
    header: Sequence[str], reserved: Sequence[str] = ()
) -> list[Column]:
    positions = find_field_positions(
        header, {field: (*aliases, field) for field, aliases in HEADER_ALIASES.items()}
    )
    if positions["country"] is None:
        raise MissingColumnError(
            f"The registry has no country column. Available columns: {list(header)}"
        )
    columns = [_string_column_at(pos).alias(field) for field, pos in positions.items()]
    used_names = {"", *FIELDS, *reserved}
    for pos, name in enumerate(header, 1):
        if pos not in positions.values():
            while name.lower() in used_names:
                name = f"{name or 'column'}_{pos}"
            used_names.add(name.lower())
            columns.append(col(f"_c{pos}").alias(name))
    return columns


def _get_positional_names(header: Sequence[str]) -> list[str]:
    return [f"_c{position}" for position in range(1, len(header) + 1)]


def _string_column_at(position: int | None) -> Column:
    return (col(f"_c{position}") if position else lit(None)).cast("string")


def _read_as_text(
    spark: SparkSession,
    paths: Sequence[str],
    default_header: Sequence[str],
    numbered: bool,
) -> tuple[Sequence[str], DataFrame]:
    """Return the original header and the rows, using positional column names to tolerate odd or duplicate headers.

    ``default_header`` is used if there are no records at all. Only unquoted empty fields are null, and fields beyond
    the header are ignored.
    """
    blocks_df = read_csv_blocks(spark, paths).where("header_record IS NOT NULL")
    headers_df = blocks_df.groupBy(
        parse_csv_header("header_record").alias("names")
    ).agg(F.min("path").alias("path"))
    first_header, *mismatched_headers = headers_df.orderBy("path").head(2) or [None]
    if mismatched_headers:
        raise ValueError(
            f"The CSV header of {mismatched_headers[0].path} differs from that of the files beside it."
        )
    header = first_header.names if first_header else default_header
    records_df = (
        blocks_df.select(
            "path",
            "first_record",
            posexplode(split_csv_records("csv_text")).alias("place", "record"),
        )
        .withColumn("record_no", col("first_record") + col("place"))
        .where("record_no > 0")
        .select(
            "path",
            "record_no",
            prevent_inlining(split_csv_fields("record")).alias("fields"),
        )
    )
    raw_fields = {
        name: get("fields", index)
        for index, name in enumerate(_get_positional_names(header))
    }
    df = records_df.withColumns(
        {
            name: when(field != "", csv_value(field))
            for name, field in raw_fields.items()
        }
    )
    return header, _add_row_seq(df, paths) if numbered else df


def _add_row_seq(
    rows: DataFrame, paths: Sequence[str], from_path: Mapping[str, Column] | None = None
) -> DataFrame:
    """Derive ``row_seq`` from ``path`` and ``record_no``, and add the ``from_path`` columns. Only files are ranked."""
    files_df = list_files(rows.sparkSession, paths).selectExpr(
        "_metadata.file_path AS path"
    )
    padded_path = regexp_replace(
        regexp_replace("path", r"\d+", "0" * 20 + "$0"), r"0*(\d{20,})", "$1"
    )
    ranked_files_df = with_row_number(
        files_df, [], [padded_path, "path"], "file_no"
    ).withColumns(dict(from_path or {}))
    joined_df = lookup_join(rows, ranked_files_df, "path", spread_by=["record_no"])
    return joined_df.withColumn(
        "row_seq", expr(f"(file_no - 1) * {_ROWS_PER_FILE} + record_no")
    )
