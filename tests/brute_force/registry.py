"""Reference implementations of the cleaned registry, profiles and reports, computed country by country."""

import math
import statistics
from collections import Counter
from decimal import Decimal
from functools import cache
from itertools import accumulate, combinations, zip_longest

from tests.brute_force import ingest, names
from tests.brute_force.basics import group_rows, normalize_row, pick, strip

FIELD_PLURALS = {
    "city": "cities",
    "facility": "facilities",
    "manufacturer": "manufacturers",
    "model": "models",
}
ENERGY_COLUMNS = ("energy_count", "energy_min", "energy_median", "energy_max")
NULL_STATS = dict.fromkeys(("machines", "cities", "facilities", *ENERGY_COLUMNS))


def clean_row(data, raw_row, assisted=False):
    row = normalize_row(raw_row)
    country = (
        names.resolve_country(data, row["country"], assisted) if row["country"] else {}
    )
    label = row["manufacturer"] and names.tidy(row["manufacturer"])
    vendor = (
        names.fixed_canon_vendor(data, label, assisted) if label else {"vendor": label}
    )
    return {
        **row,
        "country": country.get("country"),
        "country_iso3": country.get("country_iso3"),
        "manufacturer": vendor["vendor"],
        "manufacturer_raw": row["manufacturer"],
        "country_method": country.get("method"),
        "vendor_method": vendor.get("method"),
    }


@cache
def clean_rows(data, assisted):
    return [
        clean_row(data, row, assisted)
        for row in sorted(data.registry_raw, key=lambda row: row["row_seq"])
    ]


def registry_clean(data):
    return clean_rows(data, False)


def registry_clean_assisted(data):
    return clean_rows(data, True)


def exports_clean_all_columns(data):
    return [clean_row(data, row) for row in ingest.registry_csv_load(data)]


def registry_reclean(data, match_score=90):
    updated_data = data.but(
        match_score=match_score,
        vendor_canon=[{"canon": name} for name in names.representatives(data).values()],
        cache_entries=[
            {**row, "entry_seq": 0} for row in names.decision_cache_upsert(data)
        ],
    )
    rows = []
    for saved_row in registry_clean(data):
        recleaned = pick(
            clean_row(updated_data, saved_row),
            "country",
            "country_iso3",
            "manufacturer",
        )
        previous = {
            "previous_country": saved_row["country"],
            "previous_manufacturer": saved_row["manufacturer"],
        }
        rows.append(
            {
                **saved_row,
                **recleaned,
                **previous,
                "changed": recleaned != pick(saved_row, *recleaned),
            }
        )
    return rows


def stream_registry_clean(data):
    return [clean_row(data, row) for row in ingest.stream_scrape_dedup(data)]


def group_by_country(rows):
    return {
        country: group
        for country, group in group_rows(rows, "country").items()
        if country is not None
    }


def rank_values(rows, *fields):
    counts = Counter(tuple(row[field] for field in fields) for row in rows)
    ranked = sorted(
        (-machines, values) for values, machines in counts.items() if None not in values
    )
    return [
        {
            "rank": rank,
            "item": values[0],
            "sub_item": values[1] if len(values) > 1 else None,
            "machines": -neg_count,
        }
        for rank, (neg_count, values) in enumerate(ranked, 1)
    ]


def get_top_items(rows, field, k):
    return [pick(entry, "item", "machines") for entry in rank_values(rows, field)[:k]]


def compute_stats(rows):
    energies = [row["energy_num"] for row in rows if row["energy_num"] is not None]
    summary = (
        (min(energies), statistics.median(energies), max(energies))
        if energies
        else (None, None, None)
    )
    return {
        "country_iso3": next(
            (row["country_iso3"] for row in rows if row["country_iso3"] is not None),
            None,
        ),
        "machines": len(rows),
        **{
            plural: len(rank_values(rows, field))
            for field, plural in FIELD_PLURALS.items()
        },
        **dict(zip(ENERGY_COLUMNS, (len(energies), *summary))),
    }


def compute_totals(rows):
    return [
        {"country": country, **compute_stats(group)}
        for country, group in group_by_country(rows).items()
    ]


def rank_by_energy_stats(rows):
    ranked = sorted(
        compute_totals(rows), key=lambda row: (-row["energy_count"], row["country"])
    )
    return [
        {"rank": rank, "item": row["country"], **pick(row, "country", *ENERGY_COLUMNS)}
        for rank, row in enumerate(ranked, 1)
    ]


def top_countries(data):
    return [
        {**row, "country": row["item"]}
        for row in rank_values(registry_clean(data), "country")[:25]
    ]


def top_manufacturers(data):
    return [
        {**row, "manufacturer": row["item"]}
        for row in rank_values(registry_clean(data), "manufacturer")[:15]
    ]


def energy_by_country(data):
    return rank_by_energy_stats(registry_clean(data))[:25]


@cache
def country_totals(data, assisted=False):
    return compute_totals(clean_rows(data, assisted))


def country_toplists(data):
    return [
        {"country": country, "dimension": dimension, **entry}
        for country, rows in group_by_country(registry_clean(data)).items()
        for dimension in (*FIELD_PLURALS, "manufacturer_model")
        for entry in rank_values(rows, *dimension.split("_"))[
            : None if dimension == "manufacturer" else 15
        ]
    ]


def country_profile(data):
    return [
        {
            "country": country,
            **compute_stats(rows),
            **{
                f"top_{plural}": get_top_items(rows, field, 15)
                for field, plural in FIELD_PLURALS.items()
            },
            "top_pairs": [
                {
                    "manufacturer": entry["item"],
                    "model": entry["sub_item"],
                    "machines": entry["machines"],
                }
                for entry in rank_values(rows, "manufacturer", "model")[:15]
            ],
        }
        for country, rows in group_by_country(registry_clean(data)).items()
    ]


def country_lookup(data, requests):
    countries = group_by_country(registry_clean(data))
    results = []
    for request in requests:
        lookup_key = strip(request).lower()
        machines = sum(
            len(rows)
            for country, rows in countries.items()
            if country.lower() == lookup_key
        )
        suggestions = (
            []
            if machines
            else sorted(
                country for country in countries if lookup_key in country.lower()
            )[:20]
        )
        message = f"No exact match for '{request}'. Did you mean: {', '.join(suggestions) or '(no close matches)'}?"
        outcome = {
            "found": machines > 0,
            "suggestions": suggestions,
            "message": None if machines else message,
        }
        results.append({"request": request, "machines": machines, **outcome})
    return results


def data_quality(data):
    scopes = [("world", "world", registry_clean(data))]
    scopes += [
        ("country", *group) for group in group_by_country(registry_clean(data)).items()
    ]
    return [
        {"level": level, "scope": scope, **counts}
        for level, scope, rows in scopes
        for counts in ingest.count_missing_values(rows)
    ]


def energy_distribution(data):
    bands = []
    for country, rows in group_by_country(registry_clean(data)).items():
        counts = Counter(
            5.0 * math.floor(row["energy_num"] / 5)
            for row in rows
            if row["energy_num"] is not None
        )
        for band, running_total in zip(
            sorted(counts), accumulate(counts[band] for band in sorted(counts))
        ):
            shares = {
                "share": counts[band] / counts.total(),
                "running_share": running_total / counts.total(),
            }
            bands.append(
                {
                    "country": country,
                    "band_low": band,
                    "machines": counts[band],
                    **shares,
                }
            )
    return bands


@cache
def site_profiles(data, assisted=False):
    """Return a profile for each site, with its registry records under ``rows``."""
    sites = []
    for country, rows in group_by_country(clean_rows(data, assisted)).items():
        by_facility = group_rows(rows, "facility")
        for entry in rank_values(rows, "facility"):
            site_rows = by_facility[entry["item"]]
            cities = [city["item"] for city in rank_values(site_rows, "city")]
            city_stats = {
                "cities": len(cities),
                "top_city": cities[0] if cities else None,
            }
            sites.append(
                {
                    "country": country,
                    "facility": entry["item"],
                    **entry,
                    **city_stats,
                    "rows": site_rows,
                }
            )
    return sites


def top_site_context(data):
    example_columns = (
        "facility",
        "city",
        "manufacturer",
        "model",
        "proton_energy",
        "energy_num",
    )
    return [
        {
            **pick(site, "country", "facility", "machines", "top_city"),
            **{
                f"top_{FIELD_PLURALS[field]}": get_top_items(site["rows"], field, 3)
                for field in ("city", "manufacturer", "model")
            },
            "examples": [pick(row, *example_columns) for row in site["rows"][:8]],
        }
        for site in site_profiles(data)
        if site["rank"] == 1
    ]


def facility_name_merge(data):
    merged = []
    for (country, city), rows in group_rows(
        registry_clean(data), "country", "city"
    ).items():
        counts = Counter(
            row["facility"]
            for row in rows
            if None not in (country, city, row["facility"])
        )
        for name, (group, representative) in names.group_similar_names(counts).items():
            machine_counts = {
                "machines": counts[name],
                "group_machines": sum(map(counts.get, group)),
            }
            merged.append(
                {
                    "country": country,
                    "city": city,
                    "facility": name,
                    "representative": representative,
                    **machine_counts,
                }
            )
    return merged


def facility_pairs(data):
    return [
        {"country": country, "facility_a": a, "facility_b": b, "score": score}
        for country, rows in group_by_country(registry_clean(data)).items()
        for a, b in combinations(sorted({row["facility"] for row in rows} - {None}), 2)
        if (score := names.score(a, b, 95))
    ]


def world_tables(rows):
    tables = {
        "top_countries": rank_values(rows, "country"),
        "top_manufacturers": rank_values(rows, "manufacturer"),
        "energy_by_country": rank_by_energy_stats(rows),
    }
    return [
        {**NULL_STATS, "section": name, "scope": "world", **row}
        for name, table in tables.items()
        for row in table[:10]
    ]


def build_section(scope, rows):
    summary = {
        "section": "summary",
        "scope": scope,
        "rank": 1,
        "item": scope,
        **compute_stats(rows),
    }
    top_rows = [
        {**NULL_STATS, "section": field, "scope": scope, **entry}
        for field in FIELD_PLURALS
        for entry in rank_values(rows, field)[:10]
    ]
    return [summary, *top_rows]


def build_report(rows):
    return world_tables(rows) + [
        line
        for group in group_by_country(rows).items()
        for line in build_section(*group)
    ]


def report_run(data):
    return build_report(registry_clean(data))


def report_run_from_scrape(data):
    return [
        {"crawl_no": crawl_no, **line}
        for crawl_no, rows in group_rows(ingest.scrape_ingest(data), "crawl_no").items()
        for line in build_report([clean_row(data, row) for row in rows])
    ]


def report_run_selected(data, countries, max_sections):
    requests = [request for request in dict.fromkeys(map(strip, countries)) if request][
        : max_sections or None
    ]
    lines = []
    for request_no, request in enumerate(requests, 1):
        rows = [
            row
            for row in registry_clean(data)
            if (row["country"] or "").lower() == request.lower()
        ]
        lines += [
            {"request_no": request_no, "request": request, **line}
            for line in build_section(request, rows)
            if rows
        ]
    return lines


def report_two_columns(data):
    def build_cells(side, row):
        count = row and (
            row["energy_count"] if row["machines"] is None else row["machines"]
        )
        energies = {
            f"{side}_{name}": row and row[f"energy_{name}"]
            for name in ("min", "median", "max")
        }
        return {f"{side}_item": row and row["item"], f"{side}_count": count, **energies}

    lines = []
    for section, rows in group_rows(
        world_tables(registry_clean(data)), "section"
    ).items():
        midpoint = math.ceil(len(rows) / 2)
        for line_no, (left, right) in enumerate(
            zip_longest(rows[:midpoint], rows[midpoint:]), 1
        ):
            lines.append(
                {
                    "section": section,
                    "line_no": line_no,
                    **build_cells("left", left),
                    **build_cells("right", right),
                }
            )
    return lines


def printed(number):
    if number is None:
        return "None"
    text = format(Decimal(repr(number)), "f")
    return text if "." in text else text + ".0"


def country_section_text(data):
    summaries = []
    for row in country_totals(data):
        minimum, median, maximum = (printed(row[name]) for name in ENERGY_COLUMNS[1:])
        energy_stats = f"'count_numeric': {row['energy_count']}, 'min': {minimum}, 'median': {median}, 'max': {maximum}"
        lines = [
            f"Total cyclotrons (rows): {row['machines']}",
            f"Energy stats (MeV): {{{energy_stats}}}",
            f"Unique cities: {row['cities']}, Unique facilities: {row['facilities']}",
        ]
        summaries.append({"country": row["country"], "summary": "\n".join(lines)})
    return summaries


def country_text_report(data):
    reports = []
    for country, rows in group_by_country(registry_clean(data)).items():
        stats = compute_stats(rows)
        minimum, median, maximum = (printed(stats[name]) for name in ENERGY_COLUMNS[1:])
        lines = [
            f"Country: {country}",
            f"Total cyclotrons (rows): {stats['machines']}",
            f"Unique cities: {stats['cities']}",
            f"Unique facilities: {stats['facilities']}",
            f"Energy (MeV) numeric count={stats['energy_count']}, min={minimum}, median={median}, max={maximum}",
        ]
        for field, plural in FIELD_PLURALS.items():
            lines += [
                "",
                f"Top 10 {plural}",
                *(
                    f"- {entry['item']}: {entry['machines']}"
                    for entry in get_top_items(rows, field, 10)
                ),
            ]
        reports.append({"country": country, "report": "\n".join(lines)})
    return reports
