"""Column expressions for HTML, JSON and CSV stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    lit,
    md5,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    to_json,
    transform,
    trim,
    try_element_at,
    when,
)

from beamledger.functions.text import SPACE, collapse_whitespace

# Markup replaced with spaces, in order: scripts and styles, line breaks and paragraph ends, other tags.
# If a tag is never closed, no later tag of that type is either, so the whole ``rest`` is captured and restored to
# avoid rescanning it from each one. Styles can still be closed after an unclosed script, and vice versa.
_REST = "(?<=(?<bracket><))(?<rest>.*)"
_PUT_BACK = "${bracket}${rest} "
_HTML_REPLACEMENTS = (
    *(
        (rf"(?is)<(?:({tag_names})[^>]*+>.*?</\1>|(?={tag_names}){_REST})", _PUT_BACK)
        for tag_names in ("script|style", "script", "style")
    ),
    (rf"(?i)<(?:br{SPACE}*+/?|/p{SPACE}*+)>", " "),
    (rf"(?s)<(?:[^>]*+>|{_REST})", _PUT_BACK),
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A quote opens a quoted string only at the start of a field. A record is valid if all its quoted strings are closed;
# most records have none. Java runs an atomic group around a greedy quantifier much faster than a possessive one.
_QUOTED_PREFIX = r'"(?:(?>[^"]+)|"")*+'
_UNQUOTED = r"(?>[^,\r\n]*)(?:\r(?!\n)(?>[^,\r\n]*))*+"
_CSV_FIELD = rf'(?:{_QUOTED_PREFIX}")?+{_UNQUOTED}'
_VALID_FIELD = rf'(?:{_QUOTED_PREFIX}"|(?!")){_UNQUOTED}'
_VALID_RECORD = rf'(?:(?>[^"\r\n]+)|{_VALID_FIELD}(?:,{_VALID_FIELD})*+)(?=\r?\n)'
_LINE = r"(?:[^\r\n]++|\r(?!\n))++"


def html_to_text(html: Column | str) -> Column:
    """Extract a page's visible text as a single line, in linear time. HTML entities are not decoded.

    Removes scripts and styles, then line breaks and paragraph ends, then other tags. Unclosed markup is kept.
    """
    for pattern, replacement in _HTML_REPLACEMENTS:
        html = regexp_replace(html, pattern, replacement)
    return trim(collapse_whitespace(html))


def escape_html(text: Column | str) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text


def extract_valid_json(text: Column | str, opening_bracket: str) -> Column:
    """Return the trimmed text if it is exactly one well-formed JSON object ('{') or array ('['), otherwise null.

    Duplicate keys are allowed. Spark's parser ignores anything after the first value, so the text is parsed inside
    an array, followed by its own digest as a sentinel, to detect trailing content.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), digest, lit('"]'))
    is_single_value = (
        get(from_json(wrapped, "array<string>", _STRICT_JSON), 1) == digest
    )
    trimmed = btrim(text, lit(" \t\r\n"))
    return when(is_single_value & trimmed.startswith(opening_bracket), trimmed)


def extract_json_fields(text: Column | str, *field_names: str) -> Column:
    """Extract the named fields of the leading JSON object as strings. Duplicate keys take the last value."""
    return from_json(text, ", ".join(f"{name} string" for name in field_names))


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as one JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping empty lines.

    Falls back to one record per line from the first record with an unclosed quote, so it cannot consume the rest.
    """

    def split_remainder_into_lines(matches: Column) -> Column:
        remainder = try_element_at(matches, lit(-1))
        lines = regexp_extract_all(remainder, lit(_LINE), 0)
        return when(
            remainder.endswith("\n"),
            concat(F.slice(matches, 1, size(matches) - 1), lines),
        ).otherwise(matches)

    matches = regexp_extract_all(
        concat(text, lit("\n")), lit(rf"(?s)(?!\r?\n)(?:{_VALID_RECORD}|.+)"), 0
    )
    return transform(array(matches), split_remainder_into_lines)[0]


def extract_csv_header(text: Column | str) -> Column:
    """Return the first record that ``split_csv_records`` would produce, or null if there is none."""
    return regexp_substr(
        concat(text, lit("\n")), lit(rf"(?!\r?\n)(?:{_VALID_RECORD}|{_LINE})")
    )


def has_unclosed_quote(line: Column | str) -> Column:
    """Check whether a record's first line ends inside a quoted field, so the record continues on the next line."""
    return regexp_like(line, lit(rf"\A(?:{_VALID_FIELD},)*+{_QUOTED_PREFIX}\z"))


def parse_csv_header(record: Column | str) -> Column:
    """Parse a header record into unquoted column names. Null input returns an empty array."""
    return coalesce(transform(split_csv_fields(record), csv_value), array())


def split_csv_fields(record: Column | str) -> Column:
    """Split a CSV record into raw fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CSV_FIELD}),"), 1
    )
    return when(contains(record, lit('"')), quote_aware_fields).otherwise(
        split(record, ",")
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a raw CSV field."""
    unquoted = replace(regexp_replace(field, r'(?s)^"(.*)"', "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
