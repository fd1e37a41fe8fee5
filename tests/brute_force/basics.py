"""Input tables loaded as lists of dicts, and text helpers shared by the reference implementations."""

import re
from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq

FIELDS = ("country", "city", "facility", "manufacturer", "model", "proton_energy")
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


class InputTables:
    """Lazily loaded input tables exposed as attributes, e.g. ``data.registry_raw`` is that table's list of rows."""

    match_score = 93

    def __init__(self, folder):
        self.folder = folder

    def but(self, **overrides):
        """Return a copy with the given tables or settings overridden."""
        updated = InputTables(self.folder)
        vars(updated).update(vars(self), **overrides)
        return updated

    def __getattr__(self, table_name):
        if table_name.startswith("_"):
            raise AttributeError(table_name)
        rows = pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()
        setattr(self, table_name, rows)
        return rows


def strip(text):
    return text.strip(WHITESPACE)


def collapse(text):
    return re.sub(f"[{WHITESPACE}]+", " ", text)


def unquote(text):
    return strip(text).strip('"').strip("'")


def normalize_row(row):
    values = {field: strip(row[field] or "") for field in FIELDS}
    values = {
        f: None if v.lower() in ("", "nan", "none", "unspecified", "n/a", "na") else v
        for f, v in values.items()
    }
    numbers = re.findall(r"[0-9]+(?:\.[0-9]+)?", values["proton_energy"] or "")
    return {**row, **values, "energy_num": max(map(float, numbers), default=None)}


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(columns) > 1 else key[0]].append(row)
    return dict(groups)


def pick(row, *columns):
    return {column: row[column] for column in columns}


def ok(row):
    return row["http_status"] is not None and row["http_status"] < 400


@cache
def store(data, name):
    entries = sorted(data.cache_entries, key=lambda entry: entry["entry_seq"])
    return {
        entry["cache_key"]: entry["cache_value"]
        for entry in entries
        if entry["cache_name"] == name
    }


@cache
def latest_replies(data):
    replies = []
    for (service, _), calls in group_rows(
        data.service_replies, "service", "request"
    ).items():
        successful_calls = [
            call for call in calls if ok(call) and call["body"] is not None
        ]
        if successful_calls and service != "geocoder":
            latest_reply = max(
                successful_calls,
                key=lambda call: (call["replied_at"], call["reply_id"]),
            )
            replies.append(
                {
                    **latest_reply,
                    "calls": len(calls),
                    "failed_calls": len(calls) - len(successful_calls),
                }
            )
    return replies


@cache
def answers(data, service):
    return {
        reply["request"]: reply["body"]
        for reply in latest_replies(data)
        if reply["service"] == service
    }
