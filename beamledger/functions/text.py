"""String helpers for whitespace, missing values and truncation. Whitespace always means Unicode whitespace."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    right,
    substring,
    when,
)

# Characters with the Unicode White_Space property, as a string and as a regex pattern.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
BYTE_ORDER_MARK = "\ufeff"

# Lowercase placeholder strings that represent a missing value.
PLACEHOLDERS = ("", "nan", "none", "unspecified", "n/a", "na")

_COLLAPSIBLE_WHITESPACE = f"{SPACE}(?:{SPACE}+|(?<! ))"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, _COLLAPSIBLE_WHITESPACE, " ")


def fold(text: Column | str) -> Column:
    """Trim and lowercase text for comparisons that ignore padding and case."""
    return lower(strip(text))


@cache
def stated_value(text: str) -> Column:
    """Return the trimmed text, or null if it is blank or a placeholder such as 'N/A'."""
    # Fast path: this runs on every registry value, and most need neither trimming nor lowercasing.
    has_visible_ascii_ends = F.ascii(text).between(33, 126) & F.ascii(
        right(text, lit(1))
    ).between(33, 126)
    stripped = when(has_visible_ascii_ends, col(text)).otherwise(strip(text))
    exceeds_placeholder_length = octet_length(stripped) > max(map(len, PLACEHOLDERS))
    return when(
        exceeds_placeholder_length | ~lower(stripped).isin(*PLACEHOLDERS), stripped
    )


def unquote(response: Column | str) -> Column:
    """Trim whitespace, then double quotes, then single quotes from both ends of a service response."""
    return btrim(btrim(strip(response), lit('"')), lit("'"))


def truncate_text(text: Column, limit: int) -> Column:
    """Truncate text longer than ``limit`` characters at the last space within the limit and append an ellipsis."""
    truncated = regexp_replace(substring(text, 1, limit), r" [^ ]*+\z", "")
    return when(length(text) > limit, concat(truncated, lit("…"))).otherwise(text)


def quoted_name(name: str) -> str:
    """Quote a column name with backticks so Spark does not treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"
