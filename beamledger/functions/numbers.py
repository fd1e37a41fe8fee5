"""Parse numbers from free text and format them for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    concat,
    concat_ws,
    count,
    format_string,
    get,
    greatest,
    length,
    lit,
    overlay,
    printf,
    regexp_extract_all,
    repeat,
    replace,
    rpad,
    sequence,
    substring_index,
    transform,
    when,
)


def extract_max_number(text: Column | str) -> Column:
    """Extract the largest unsigned decimal number in a string (e.g. a range's upper bound), or null if none."""
    numbers = regexp_extract_all(text, lit(r"[0-9]+(?:\.[0-9]+)?"), 0)
    return array_max(numbers.cast("array<double>"))


def format_decimal(number: Column) -> Column:
    """Format a non-negative double as the shortest decimal that round-trips, with no exponent: 18.0, 0.0001."""
    candidates = transform(
        sequence(lit(0), lit(17)),
        lambda precision: printf(format_string("%%.%de", precision), number),
    )
    shortest = F.slice(
        F.filter(candidates, lambda text: text.try_cast("double") == number), 1, 1
    )
    return when(number == float("inf"), "inf").otherwise(
        get(transform(shortest, _expand_scientific_notation), 0)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    point_pos = substring_index(scientific, "e", -1).try_cast("int") + 1
    padded = rpad(digits, greatest(length(digits), point_pos + 1), "0")
    fractional_form = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    return when(point_pos > 0, overlay(padded, lit("."), point_pos + 1, 0)).otherwise(
        fractional_form
    )


def order_independent_digest(row_hash: Column) -> Column:
    """Aggregate 64-bit row hashes into an order-independent checksum that detects inserts, updates and deletes."""
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(28)")))
