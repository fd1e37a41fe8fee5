"""Tokenize the ragged cells of a scraped table row and select the best token window."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    concat_ws,
    lit,
    md5,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from beamledger.functions.text import SPACE, collapse_whitespace

# Column labels of the scraped list. They appear as header cells and as value prefixes.
# Each label must precede any shorter label that is a prefix of it.
LABELS = (
    "country",
    "city",
    "facility",
    "manufacturer",
    "model",
    "proton energy (mev)",
    "proton energy",
)

# Tabs and line breaks delimit the pieces of a row; other whitespace does not split a piece.
_INLINE_SPACE = rf"[{SPACE}&&[^\t\r\n]]"
_PIECE_START = rf"(?<![^\t\r\n]){_INLINE_SPACE}*+"
_PIECE_END = rf"{_INLINE_SPACE}*+(?![^\t\r\n])"
_LABEL = "|".join(map(re.escape, LABELS))
_LOOSELY_SPACED_LABEL = _LABEL.replace(r"\ ", f"{_INLINE_SPACE}+")
_PREFIX = rf"(?:{_LABEL}){_INLINE_SPACE}*[:-]?{_INLINE_SPACE}+"
_LABEL_ONLY = rf"(?:{_PREFIX})?(?:{_LOOSELY_SPACED_LABEL}){_PIECE_END}"
_PREFIX_AND_TOKEN = rf"(?i){_PIECE_START}(?!{_LABEL_ONLY})({_PREFIX})?([^{SPACE}](?:[^\t\r\n]*[^{SPACE}])?)"
_SUSPECT_TOKEN = rf"(?i)^(?:\p{{Nd}}+\z|(?:{_LOOSELY_SPACED_LABEL}){_INLINE_SPACE})"
_SUSPECT_TOKEN_PENALTY = 10


def tokenize_cells(cells: Column | str) -> Column:
    """Split a scraped row into value tokens, in reading order.

    Cells are split on tabs and line breaks, then trimmed. Label-only pieces are dropped, and a leading
    label is removed from the rest: 'City: Graz' and 'City Graz' both become 'Graz'.
    """
    return regexp_extract_all(concat_ws("\n", cells), lit(_PREFIX_AND_TOKEN), 2)


def extract_label_prefixes(cells: Column | str) -> Column:
    """Return the label prefix that ``tokenize_cells`` removes from each token, or an empty string if none."""
    return regexp_extract_all(concat_ws("\n", cells), lit(_PREFIX_AND_TOKEN), 1)


def find_best_window(row_tokens: Column, window_size: int) -> Column:
    """Return the penalty (``badness``) and start (``first_token``) of the best ``window_size`` consecutive tokens.

    Digit-only tokens and tokens that still start with a label are penalized. Ties go to the earliest
    window. Returns null if there are too few tokens.
    """

    def score_window(start: Column) -> Column:
        suspect_tokens = F.filter(
            F.slice(row_tokens, start, window_size),
            lambda token: token.rlike(_SUSPECT_TOKEN),
        )
        return struct(
            (size(suspect_tokens) * _SUSPECT_TOKEN_PENALTY).alias("badness"),
            start.alias("first_token"),
        )

    num_windows = size(row_tokens) - (window_size - 1)
    return when(
        num_windows > 0,
        array_min(transform(sequence(lit(1), num_windows), score_window)),
    )


def fingerprint(fields: Column | str) -> Column:
    """Return a registry entry's hash key: the MD5 of its trimmed fields with whitespace collapsed."""
    return md5(collapse_whitespace(array_join(fields, " | ")))
