"""Load CSV exports whose headers vary between files.

The input is either blocks of records read from files, or rows of ``file_id``, ``file_name`` and the full ``csv_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    lit,
    ltrim,
    posexplode_outer,
    reverse,
    size,
    transform,
    try_element_at,
    when,
)

from beamledger.functions.markup import (
    split_csv_fields,
    extract_csv_header,
    parse_csv_header,
    split_csv_records,
    csv_value,
)
from beamledger.functions.text import BYTE_ORDER_MARK, fold, strip
from beamledger.operators.lineage import prevent_inlining
from beamledger.plans.cleaning import normalize
from beamledger.plans.quality import count_missing_values, compute_missing_percentages
from beamledger.schemas import FIELDS, HEADER_ALIASES

POSITION_COLUMNS = {
    field: "energy_col" if field == "proton_energy" else f"{field}_col"
    for field in FIELDS
}

_OUTCOME_SQL = """CASE WHEN NOT accepted THEN 'rejected' WHEN record_no = 0 THEN 'header'
    WHEN size(written) > header_fields THEN 'quarantined' ELSE 'loaded' END"""


def as_blocks(exports: DataFrame) -> DataFrame:
    """Convert whole-file rows to the block format produced by the file reader."""
    without_bom = exports.withColumn(
        "csv_text", ltrim("csv_text", lit(BYTE_ORDER_MARK))
    )
    return without_bom.withColumns(
        {"first_record": lit(0), "header_record": extract_csv_header("csv_text")}
    )


def parse_file_headers(blocks: DataFrame) -> DataFrame:
    """Add the file's parsed ``header``, the 1-based position of each field, and an ``accepted`` flag."""
    return (
        blocks.select(
            "*", prevent_inlining(parse_csv_header("header_record")).alias("header")
        )
        .withColumns(
            {
                "header_fields": size("header"),
                "names_backwards": reverse(transform("header", fold)),
            }
        )
        .withColumns(
            {
                POSITION_COLUMNS[field]: _last_alias_position(aliases)
                for field, aliases in HEADER_ALIASES.items()
            }
        )
        .withColumn("accepted", col("country_col").isNotNull())
        .drop("names_backwards")
    )


def parse_records(blocks: DataFrame, include_unmapped: bool = False) -> DataFrame:
    """Parse the output of ``parse_file_headers`` into records with normalized fields and an ``outcome``, in one pass.

    The outcome is 'header', 'loaded', or 'quarantined' if the record has more fields than its header. All records in
    a file without a country column are 'rejected', and an empty file yields one rejected row. Rejected and quarantined
    records keep their raw ``text``. With ``include_unmapped``, the arrays ``other_names`` and ``other_values`` hold
    the columns that map to no field, in header order; empty or missing values are null.
    """
    positions = {field: col("places")[index] for index, field in enumerate(FIELDS)}
    blocks = blocks.withColumn("places", array(*POSITION_COLUMNS.values()))
    extra_columns = []
    if include_unmapped:
        blocks = blocks.withColumn(
            "unused", expr("array_except(transform(header, (_, at) -> at + 1), places)")
        )
        blocks = blocks.withColumn(
            "other_names",
            transform("unused", lambda pos: strip(element_at("header", pos))),
        )
        values = transform(
            "unused", lambda pos: csv_value(try_element_at("written", pos))
        )
        extra_columns = [
            "other_names",
            transform(values, lambda value: when(value != "", value)).alias(
                "other_values"
            ),
        ]
    records = (
        blocks.select(
            "*",
            posexplode_outer(split_csv_records("csv_text")).alias("place", "record"),
        )
        .where("place IS NOT NULL OR header_record IS NULL")
        .withColumn("record_no", expr("int(first_record + coalesce(place, 0))"))
    )
    return normalize(
        records.withColumn("written", when(col("accepted"), split_csv_fields("record")))
        .withColumn("outcome", prevent_inlining(expr(_OUTCOME_SQL)))
        .withColumns(
            {field: try_element_at("written", pos) for field, pos in positions.items()}
        )
        .select(
            "file_id",
            "record_no",
            "outcome",
            expr("if(outcome IN ('rejected', 'quarantined'), record, NULL) AS text"),
            expr(
                "if(accepted OR record_no > 0, NULL, struct(file_name, header)) AS rejection"
            ),
            *[csv_value(col(field)).alias(field) for field in FIELDS],
            *extra_columns,
        )
    )


def loaded_rows(records: DataFrame) -> DataFrame:
    """Return the parsed records that were loaded as registry rows."""
    return records.where("outcome = 'loaded'").drop("outcome", "text", "rejection")


def quarantined_records(records: DataFrame) -> DataFrame:
    """Return the raw records that have more fields than their header."""
    return records.where("outcome = 'quarantined'").selectExpr(
        "file_id", "record_no", "text AS record"
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records of files without a country column. The header is record 0."""
    return records.where("outcome = 'rejected'").selectExpr(
        "file_id", "record_no", "text AS record"
    )


def rejected_files(records: DataFrame) -> DataFrame:
    """Return the files without a country column, each with a message listing its available columns."""
    message = "'No country column. Available columns: ' || to_json(rejection.header) AS message"
    rejected = records.where("outcome = 'rejected' AND record_no = 0")
    return rejected.selectExpr("file_id", "rejection.file_name", message)


def build_load_ledger(records: DataFrame) -> DataFrame:
    """Return each file's load status and its counts of loaded and quarantined records."""
    return records.groupBy("file_id").agg(
        expr("if(bool_or(outcome = 'rejected'), 'rejected', 'loaded') AS status"),
        expr("count_if(outcome = 'loaded') AS loaded_rows"),
        expr("count_if(outcome = 'quarantined') AS quarantined_rows"),
    )


def file_quality(blocks: DataFrame) -> DataFrame:
    """Report missing values and column presence for each accepted file and field."""
    counts = count_missing_values(loaded_rows(parse_records(blocks)), ["file_id"])
    files = blocks.where("accepted").select("file_id", *POSITION_COLUMNS.values())
    position_columns = {
        **POSITION_COLUMNS,
        "energy_num": POSITION_COLUMNS["proton_energy"],
    }
    when_clauses = " ".join(
        f"WHEN '{field}' THEN {column}" for field, column in position_columns.items()
    )
    present_sql = f"CASE field {when_clauses} END IS NOT NULL AS column_present"
    percentages = compute_missing_percentages(files.join(counts, "file_id", "left"))
    return percentages.selectExpr(
        "file_id", "field", present_sql, "total_rows", "missing", "missing_pct"
    )


def _last_alias_position(aliases: tuple[str, ...]) -> Column:
    positions_from_end = ", ".join(
        f"nullif(array_position(names_backwards, '{alias}'), 0)" for alias in aliases
    )
    return expr(f"int(header_fields + 1 - coalesce({positions_from_end}))")
