"""Brute-force reference for ingesting scraped rows, crawls and CSV exports."""

import csv
import hashlib
import io
import re
from datetime import timedelta
from functools import cache
from itertools import groupby, pairwise

from tests.brute_force.basics import (
    FIELDS,
    WHITESPACE,
    collapse,
    group_rows,
    normalize_row,
    pick,
    strip,
)

HEADER_LABELS = (
    "country",
    "city",
    "facility",
    "manufacturer",
    "model",
    "proton energy",
    "proton energy (mev)",
)
HEADER_ALIASES = {
    "country_col": [
        "country",
        "member state",
        "state",
        "country/region",
        "country region",
        "nation",
        "country name",
    ],
    "city_col": ["city"],
    "facility_col": ["facility"],
    "manufacturer_col": ["manufacturer"],
    "model_col": ["model"],
    "energy_col": [
        "proton energy (mev)",
        "proton energy",
        "energy (mev)",
        "proton energy mev",
        "proton energy/mev",
    ],
}


def row_tokens(cells):
    """Tokenize cells into (token, had_prefix) pairs, where had_prefix means a header label was stripped."""
    tokens = []
    for raw in (
        strip(part) for cell in cells or [] for part in re.split("[\t\r\n]", cell or "")
    ):
        prefixes = [
            re.match(
                f"{re.escape(label)}[{WHITESPACE}]*[:-]?[{WHITESPACE}]+",
                raw,
                re.I | re.A,
            )
            for label in HEADER_LABELS
        ]
        token = raw[max((prefix.end() for prefix in prefixes if prefix), default=0) :]
        if (
            raw
            and collapse(raw.lower()) not in HEADER_LABELS
            and collapse(token.lower()) not in HEADER_LABELS
        ):
            tokens.append((token, token != raw))
    return tokens


def align_row(cells):
    tokens = [token for token, _ in row_tokens(cells)]
    status = (
        "empty"
        if not tokens
        else "short" if len(tokens) < 6 else "exact" if len(tokens) == 6 else "trimmed"
    )
    row = {
        "tokens": len(tokens),
        "status": status,
        **dict.fromkeys(("first_token", "badness", "fingerprint", *FIELDS)),
    }
    label_prefixes = tuple(label + " " for label in HEADER_LABELS)
    penalties = [
        10 * (token.isdecimal() or collapse(token.lower()).startswith(label_prefixes))
        for token in tokens
    ]
    if len(tokens) >= 6:
        min_penalty, start = min(
            (sum(penalties[start : start + 6]), start)
            for start in range(len(tokens) - 5)
        )
        fields = tokens[start : start + 6]
        digest = hashlib.md5(" | ".join(map(collapse, fields)).encode()).hexdigest()
        row.update(
            zip(FIELDS, fields),
            first_token=start + 1,
            badness=min_penalty,
            fingerprint=digest,
        )
    return row


@cache
def cells_aligned(data):
    rows_by_key = group_rows(data.scraped_rows, "page_id", "row_no")
    return [
        {**rows_by_key[key][0], **align_row(rows_by_key[key][0]["cells"])}
        for key in sorted(rows_by_key)
    ]


def cell_tokens(data):
    return [
        {**row, "token_no": token_no, "token": token, "had_prefix": had_prefix}
        for row in cells_aligned(data)
        for token_no, (token, had_prefix) in enumerate(row_tokens(row["cells"]), 1)
    ]


@cache
def crawls(data):
    """Return each crawl's entries keyed by fingerprint, keeping the first of any duplicates."""
    entries = {
        crawl: {} for crawl in sorted({row["crawl_no"] for row in data.scraped_rows})
    }
    for row in cells_aligned(data):
        if row["fingerprint"]:
            entries[row["crawl_no"]].setdefault(row["fingerprint"], row)
    return entries


def scrape_ingest(data):
    return [
        {**row, "sort_no": sort_no}
        for entries in crawls(data).values()
        for sort_no, row in enumerate(
            sorted(entries.values(), key=lambda row: (row["country"], row["city"])), 1
        )
    ]


def page_ingest_audit(data):
    delivered = group_rows(data.scraped_rows, "crawl_no", "page_id")
    audit, previous_fingerprints = [], {}
    for (crawl, page), rows in sorted(
        group_rows(cells_aligned(data), "crawl_no", "page_id").items()
    ):
        fingerprints = [row["fingerprint"] for row in rows if row["fingerprint"]]
        retained_count = sum(
            crawls(data)[crawl].get(row["fingerprint"]) is row for row in rows
        )
        audit.append(
            {
                "crawl_no": crawl,
                "page_id": page,
                "delivered": len(delivered[crawl, page]),
                "empty_rows": sum(row["status"] == "empty" for row in rows),
                "short_rows": sum(row["status"] == "short" for row in rows),
                "repeat_rows": len(fingerprints) - retained_count,
                "kept_rows": retained_count,
                "stalled": bool(fingerprints)
                and fingerprints == previous_fingerprints.get(crawl),
            }
        )
        previous_fingerprints[crawl] = fingerprints
    return audit


def crawl_changes(data):
    return [
        {
            **source[fingerprint],
            "crawl_no": crawl,
            "previous_crawl": previous,
            "change": change,
        }
        for (previous, old), (crawl, new) in pairwise(crawls(data).items())
        for change, source, other in (("added", new, old), ("removed", old, new))
        for fingerprint in source.keys() - other.keys()
    ]


def registry_history(data):
    entries, history = crawls(data), []
    for fingerprint in {
        fingerprint for snapshot in entries.values() for fingerprint in snapshot
    }:
        for is_present, run in groupby(
            entries, lambda crawl: fingerprint in entries[crawl]
        ):
            run = list(run)
            if is_present:
                interval = {
                    "first_crawl": run[0],
                    "last_crawl": run[-1],
                    "crawls": len(run),
                }
                history.append(
                    {
                        **entries[run[0]][fingerprint],
                        **interval,
                        "is_current": run[-1] == max(entries),
                    }
                )
    return history


def registry_history_feed(data):
    changes, before = [], {}
    for day in sorted({row["received_at"].date() for row in data.scraped_rows}):
        snapshot = data.but(
            scraped_rows=[
                row for row in data.scraped_rows if row["received_at"].date() <= day
            ]
        )
        columns = (
            "fingerprint",
            "first_crawl",
            "last_crawl",
            "crawls",
            "is_current",
            *FIELDS,
        )
        after = {
            (row["fingerprint"], row["first_crawl"]): pick(row, *columns)
            for row in registry_history(snapshot)
        }
        for key, row in (before | after).items():
            if before.get(key) != after.get(key):
                change = (
                    "inserted"
                    if key not in before
                    else "deleted" if key not in after else "updated"
                )
                changes.append({**row, "load_day": day, "change": change})
        before = after
    return changes


def stream_scrape_dedup(data):
    return [
        {**row, **{field: collapse(row[field]) for field in FIELDS}}
        for row in scrape_ingest(data)
    ]


def stream_registry_upsert(data):
    return [
        {
            **min(
                rows, key=lambda row: (row["fetched_at"], row["page_id"], row["row_no"])
            ),
            "first_seen": min(row["fetched_at"] for row in rows),
            "last_seen": max(row["fetched_at"] for row in rows),
            "sightings": len(rows),
            "crawls": len({row["crawl_no"] for row in rows}),
        }
        for fingerprint, rows in group_rows(cells_aligned(data), "fingerprint").items()
        if fingerprint
    ]


def stream_ingest_hours(data):
    hourly = [
        {**r, "hour": r["fetched_at"].replace(minute=0, second=0, microsecond=0)}
        for r in cells_aligned(data)
    ]
    return [
        {
            "crawl_no": crawl,
            "hour_start": hour,
            "aligned_rows": sum(row["tokens"] >= 6 for row in rows),
            "short_rows": sum(row["status"] == "short" for row in rows),
            "empty_rows": sum(row["status"] == "empty" for row in rows),
            "late_rows": sum(
                row["received_at"] - row["fetched_at"] > timedelta(hours=1)
                for row in rows
            ),
        }
        for (crawl, hour), rows in group_rows(hourly, "crawl_no", "hour").items()
    ]


def csv_records(text):
    """Split CSV text into raw records, character by character. After an unclosed quote, each line is one record."""
    records, record, state = [], "", "start"
    for char in text + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char == "\n":
            records, record, state = [*records, record], "", "start"
            continue
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            state = "start" if char == "," else "plain"
        record += char
    return [
        raw_record
        for line in records + record.split("\n")
        if (raw_record := line.removesuffix("\r"))
    ]


@cache
def csv_header_plan(data):
    """Return each file's column mapping, with its loaded ``rows`` and the row counts recorded in the load ledger."""
    plans = []
    for file in data.registry_files:
        text = file["csv_text"].removeprefix(chr(0xFEFF))
        header, *records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ] or [[]]
        positions = {strip(name).lower(): pos for pos, name in enumerate(header, 1)}
        plan = {
            column: next((positions[a] for a in aliases if a in positions), None)
            for column, aliases in HEADER_ALIASES.items()
        }
        accepted = plan["country_col"] is not None
        rows, unmapped_positions = [], [
            pos for pos in range(1, len(header) + 1) if pos not in plan.values()
        ]
        for record_no, record in enumerate(records if accepted else [], 1):
            values = {
                field: dict(enumerate(record, 1)).get(pos)
                for field, pos in zip(FIELDS, plan.values())
            }
            values["other_names"] = [
                strip(header[pos - 1]) for pos in unmapped_positions
            ]
            values["other_values"] = [
                dict(enumerate(record, 1)).get(pos) or None
                for pos in unmapped_positions
            ]
            if len(record) <= len(header):
                rows.append(
                    normalize_row(
                        {"file_id": file["file_id"], "record_no": record_no, **values}
                    )
                )
        plans.append(
            {
                "file_id": file["file_id"],
                "header_fields": len(header),
                **plan,
                "accepted": accepted,
                "rows": rows,
                "status": "loaded" if accepted else "rejected",
                "loaded_rows": len(rows),
                "quarantined_rows": len(records) - len(rows) if accepted else 0,
            }
        )
    return plans


def registry_csv_load(data):
    return [row for plan in csv_header_plan(data) for row in plan["rows"]]


def count_missing_values(rows):
    for field in (*FIELDS[1:], "energy_num"):
        missing_count = sum(row[field] is None for row in rows)
        missing_pct = 100 * missing_count / len(rows) if rows else 0.0
        yield {
            "field": field,
            "total_rows": len(rows),
            "missing": missing_count,
            "missing_pct": missing_pct,
        }


def file_quality(data):
    return [
        {
            **pick(plan, "file_id"),
            **counts,
            "column_present": bool(
                plan.get(f"{counts['field']}_col", plan["energy_col"])
            ),
        }
        for plan in csv_header_plan(data)
        if plan["accepted"]
        for counts in count_missing_values(plan["rows"])
    ]
