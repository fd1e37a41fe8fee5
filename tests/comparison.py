"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from datetime import datetime


def collect_dicts(df):
    """Collect the rows as dicts of native Python values."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match, including duplicates. Expected rows may have extra columns; floats use rel_tol=1e-9."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    columns = list(actual[0]) if actual else []
    actual_rows = sorted(
        ([_normalize_value(row[name]) for name in columns] for row in actual),
        key=_sort_key,
    )
    expected_rows = sorted(
        ([_normalize_value(row[name]) for name in columns] for row in expected),
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}\nfound    {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.isoformat()
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list, dict))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9)
    return one == other
