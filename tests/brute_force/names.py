"""Brute-force reference for match keys, similarity scores, canonical names and sequential vendor/country resolution."""

import re
import unicodedata
from collections import Counter
from functools import cache
from itertools import combinations

from tests.brute_force.basics import (
    answers,
    collapse,
    group_rows,
    normalize_row,
    store,
    strip,
    unquote,
)

NOISE_WORDS = set(
    "inc incorporated corp co company ltd limited llc plc gmbh ag sa sarl srl spa bv nv kg oy ab as pte pty kk ltda "
    "sas the and group international global holding holdings systems system technology technologies medical health "
    "healthcare".split()
)
VENDORS = (
    "Rosatom",
    "Advanced Cyclotron Systems, Inc. (ACSI)",
    "Siemens Healthineers",
    "Avelion (Alcen)",
    "Best Cyclotron Systems (BCS)",
    "Sichuan Longevous Beamtech Co., Ltd (LBT)",
    "TCC (The Cyclotron Corporation)",
    "Scanditronix",
    "Sumitomo",
)


def tidy(text):
    return strip(collapse(strip(text)).rstrip(",.;:-"))


def words(text, max_parenthetical_len):
    cleaned = re.sub(rf"\([^)]{{1,{max_parenthetical_len}}}\)", " ", tidy(text).lower())
    return "".join(
        c if c == "_" or unicodedata.category(c)[0] in "LN" else " " for c in cleaned
    ).split()


def light_key(text):
    return " ".join(words(text, 20))


def strong_key(text):
    return " ".join(word for word in words(text, 60) if word not in NOISE_WORDS)


@cache
def match_key(text):
    return " ".join(sorted(strong_key(text).split()))


def safe_to_add(text):
    return len(tidy(text)) >= 3 and len(strong_key(text)) >= 3


def common_length(first, second):
    previous = [0] * (len(second) + 1)
    for char in first:
        current = [0]
        for idx, other_char in enumerate(second):
            current.append(
                previous[idx] + 1
                if char == other_char
                else max(previous[idx + 1], current[-1])
            )
        previous = current
    return previous[-1]


@cache
def key_score(first, second):
    return (
        200 * common_length(first, second) / (len(first) + len(second))
        if first and second
        else 0.0
    )


@cache
def _character_multiset(key):
    return frozenset(
        (char, occurrence)
        for char, count in Counter(key).items()
        for occurrence in range(count)
    )


def score(first, second, threshold):
    """Return the similarity score, or 0 if below the threshold. Character overlap gives an upper bound for pruning."""
    first = match_key(first)
    second = match_key(second)
    if 200 * len(
        _character_multiset(first) & _character_multiset(second)
    ) < threshold * (len(first) + len(second)):
        return 0
    return key_score(first, second) if key_score(first, second) >= threshold else 0


def find_best_match(text, canonical_names, threshold=93):
    negated_score, name = min(
        ((-score(text, name, threshold), name) for name in canonical_names),
        default=(0, None),
    )
    return (name, -negated_score) if negated_score else (None, None)


def rule_no(text):
    light, strong = light_key(text), strong_key(text)
    first_word = light.split(" ")[0]
    rules = (
        ["rosatom" in light, "rossatom" in light],
        [
            {first_word, strong} & {"acsi", "asci"},
            "advanced cyclotron systems" in light,
            "advanced cyclotron" in strong,
        ],
        ["siemens" in light, "cti" in (first_word, strong)],
        ["pmb" in light, "alcen" in strong, "avelion" in strong],
        ["abt" in (first_word, strong), "best cyclotron" in strong]
        + [
            part in light
            for part in ("bcs", "advanced beam technologies", "best cyclotron systems")
        ],
        ["longevous" in strong, "lbt" in strong.split()],
        ["tcc" in strong, "cyclotron" in strong and "corporation" in strong],
        ["scanditronix" in strong],
        ["sumitomo" in strong, "sumotomo" in strong],
    )
    return next(
        (rule_no for rule_no, conditions in enumerate(rules, 1) if any(conditions)),
        None,
    )


def group_similar_names(names, threshold=95):
    """Cluster similar names and map each to its group's sorted members and representative."""
    groups = []
    for name in sorted(set(names)):
        group = next(
            (group for group in groups if score(group[0], name, threshold)), None
        )
        if group is None:
            groups.append(group := [])
        group.append(name)
    return {
        name: (
            group,
            min(
                group,
                key=lambda text: (
                    not ("(" in text and ")" in text),
                    -len(tidy(text)),
                    text,
                ),
            ),
        )
        for group in groups
        for name in group
    }


@cache
def vendor_canon_dedup(data):
    groups = group_similar_names(
        [*VENDORS, *(row["canon"] for row in data.vendor_canon)]
    )
    return [
        {
            "canon": name,
            "leader": group[0],
            "representative": representative,
            "group_size": len(group),
        }
        for name, (group, representative) in groups.items()
    ]


@cache
def representatives(data):
    return {row["canon"]: row["representative"] for row in vendor_canon_dedup(data)}


def resolve_label(data, label, canonical_names, assisted):
    def get_representative(text):
        return representatives(data).get(text, text)

    lookup = get_representative(label)
    rule = rule_no(lookup)
    match = find_best_match(lookup, canonical_names, data.match_score)[0]
    candidates = [
        ("rule", rule and VENDORS[rule - 1]),
        ("fuzzy", match),
        ("stored", store(data, "vendor").get(lookup)),
    ]
    method, result = next(
        (candidate for candidate in candidates if candidate[1] is not None),
        ("raw", lookup),
    )
    proposal = verdict = None
    if assisted and method == "raw" and lookup in answers(data, "vendor"):
        method = "reply"
        body = unquote(answers(data, "vendor")[lookup])
        proposal = (
            tidy(body[4:])
            if body.startswith("NEW:")
            else get_representative(tidy(body))
        )
        if proposal in canonical_names and not body.startswith("NEW:"):
            verdict, result = (
                ("confirmed", proposal)
                if score(proposal, lookup, 90)
                else ("rejected", lookup)
            )
        else:
            merge_target = find_best_match(proposal, canonical_names, data.match_score)[
                0
            ]
            verdict, result = (
                ("new", proposal) if merge_target is None else ("merged", merge_target)
            )
    outcome = {
        "vendor": get_representative(result),
        "method": method,
        "proposal": proposal,
        "verdict": verdict,
    }
    return {"label": label, "lookup": lookup, **outcome}


@cache
def fixed_canon_vendor(data, label, assisted=False):
    return resolve_label(data, label, set(representatives(data).values()), assisted)


@cache
def registry_normalize(data):
    return [normalize_row(row) for row in data.registry_raw]


@cache
def label_counts(data):
    counts = Counter(
        tidy(row["manufacturer"] or "") for row in registry_normalize(data)
    )
    return {label: counts[label] for label in sorted(counts) if label}


def vendor_labels(data):
    """Return each vendor label with its machine count and the attributes derived from the label alone."""
    return [
        {
            "label": label,
            "machines": machine_count,
            "light_key": (light := light_key(label)),
            "acsi_like": light.split(" ")[0] in ("acsi", "asci")
            or "advanced cyclotron systems" in light,
            "strong_key": strong_key(label),
            "safe_to_add": safe_to_add(label),
            "rule_no": (rule := rule_no(label)),
            "vendor": rule and VENDORS[rule - 1],
        }
        for label, machine_count in label_counts(data).items()
    ]


@cache
def vendor_similar_pairs(data):
    pairs = combinations(label_counts(data), 2)
    return [
        {"label_a": a, "label_b": b, "score": similarity}
        for a, b in pairs
        if (similarity := score(a, b, 93))
    ]


def vendor_similar_keys(data):
    labels = group_rows(vendor_labels(data), "strong_key")

    def summarize(suffix, key):
        machine_count = sum(label["machines"] for label in labels[key])
        return {
            f"key_{suffix}": key,
            f"labels_{suffix}": len(labels[key]),
            f"machines_{suffix}": machine_count,
        }

    pairs = combinations(sorted(labels), 2)
    return [
        {**summarize("a", a), **summarize("b", b), "score": similarity}
        for a, b in pairs
        if (similarity := score(a, b, 93))
    ]


def vendor_label_families(data):
    counts = label_counts(data)
    families = {label: {label} for label in counts}
    for pair in vendor_similar_pairs(data):
        if pair["label_b"] not in families[pair["label_a"]]:
            merged = families[pair["label_a"]] | families[pair["label_b"]]
            families.update(dict.fromkeys(merged, merged))
    return [
        {
            "label": label,
            "family": min(members),
            "family_labels": len(members),
            "family_machines": sum(map(counts.get, members)),
        }
        for label, members in families.items()
    ]


def vendor_fuzzy_match(data, threshold=93):
    canonical_names = set(representatives(data).values())
    return [
        dict(
            zip(
                ("label", "canon", "score"),
                (text, *find_best_match(text, canonical_names, threshold)),
            )
        )
        for text in label_counts(data)
    ]


def vendor_threshold_sweep(data):
    matches = [
        match for match in vendor_fuzzy_match(data, 85) if not rule_no(match["label"])
    ]
    sweep = []
    for threshold in range(85, 101):
        accepted = [match for match in matches if (match["score"] or 0) >= threshold]
        sweep.append(
            {
                "threshold": threshold,
                "labels": len(accepted),
                "machines": sum(
                    label_counts(data)[match["label"]] for match in accepted
                ),
                "vendors": len({match["canon"] for match in accepted}),
                "unmatched_labels": len(matches) - len(accepted),
            }
        )
    return sweep


def vendor_resolve(data, assisted=False):
    return [
        {**fixed_canon_vendor(data, label, assisted), "machines": n}
        for label, n in label_counts(data).items()
    ]


def vendor_reply_review(data):
    return [
        row for row in vendor_resolve(data, assisted=True) if row["method"] == "reply"
    ]


def vendor_canon_grow(data, assisted=False):
    canonical_names = set(representatives(data).values())
    rows = []
    for label in label_counts(data):
        row = resolve_label(data, label, canonical_names, assisted)
        rows.append(
            {
                **row,
                "added": row["vendor"] not in canonical_names
                and safe_to_add(row["vendor"]),
            }
        )
        if rows[-1]["added"]:
            canonical_names.add(row["vendor"])
    return rows


def vendor_canon_grow_assisted(data):
    return vendor_canon_grow(data, assisted=True)


def registry_vendors_grown(data):
    mapping = {row["label"]: row for row in vendor_canon_grow(data)}
    new_vendors = {row["vendor"] for row in mapping.values() if row["added"]}
    rows = []
    for row in registry_normalize(data):
        label = row["manufacturer"] and tidy(row["manufacturer"])
        vendor, method = (
            (mapping[label]["vendor"], mapping[label]["method"])
            if label
            else (label, None)
        )
        rows.append(
            {
                **row,
                "manufacturer_clean": vendor,
                "vendor_method": method,
                "new_vendor": vendor in new_vendors,
            }
        )
    return rows


def find_country_candidates(data, text):
    def get_name_variants(row):
        return [
            name.lower()
            for name in (row["iso3"], row["name_short"], *(row["aliases"] or []))
            if name is not None
        ]

    regex_rows = [row for row in data.country_names if row["name_regex"] is not None]
    exact_matches = [
        row for row in data.country_names if text.lower() in get_name_variants(row)
    ]
    return exact_matches or [
        row for row in regex_rows if re.search(row["name_regex"], text.lower())
    ]


@cache
def resolve_country(data, spelling, assisted=False):
    def match_country(text):
        candidates = find_country_candidates(data, text)
        return (
            (candidates[0]["name_short"], candidates[0]["iso3"])
            if len(candidates) == 1
            else (None, None)
        )

    lookup = {
        "dubai": "United Arab Emirates",
        "northern ireland": "United Kingdom",
    }.get(spelling.lower(), spelling)
    (country, iso3), method, reply = match_country(lookup), "matched", None
    if iso3 is None and lookup in store(data, "country"):
        country = store(data, "country")[lookup]
        iso3, method = match_country(country)[1], "stored"
    elif iso3 is None and assisted and lookup in answers(data, "country"):
        reply = unquote(answers(data, "country")[lookup])
        (country, iso3), method = match_country(reply), "reply"
    elif iso3 is None:
        method = "raw"
    return {
        "country_raw": spelling,
        "lookup": lookup,
        "candidates": len(find_country_candidates(data, lookup)),
        "country": lookup if country is None else country,
        "country_iso3": iso3,
        "method": method,
        "answer": reply,
        "accepted": iso3 is not None,
    }


def country_resolve(data, assisted=False):
    counts = Counter(
        row["country"] for row in registry_normalize(data) if row["country"]
    )
    return [
        {**resolve_country(data, spelling, assisted), "machines": n}
        for spelling, n in counts.items()
    ]


def country_column_resolve(data):
    columns = [
        ("registry_raw", "row_seq", "country"),
        ("geocode_cache", "entry_seq", "country"),
        ("country_shapes", "shape_id", "shape_name"),
    ]
    null_fields = dict.fromkeys(("country", "country_iso3", "method"))
    return [
        {"source_table": table, "row_id": row[id_col], "typed": row[country_col]}
        | (
            null_fields
            if row[country_col] is None
            else resolve_country(data, strip(row[country_col]))
        )
        for table, id_col, country_col in columns
        for row in getattr(data, table)
    ]


def country_reply_review(data):
    return [
        row for row in country_resolve(data, assisted=True) if row["method"] == "reply"
    ]


def resolver_requests(data):
    calls = group_rows(data.service_replies, "service", "request")
    return [
        {
            "service": service,
            "request": lookup,
            "machines": sum(row["machines"] for row in rows),
            "failed_calls": len(calls.get((service, lookup), [])),
        }
        for service, resolved in (
            ("country", country_resolve(data)),
            ("vendor", vendor_resolve(data)),
        )
        for (lookup, method), rows in group_rows(resolved, "lookup", "method").items()
        if method == "raw" and lookup not in answers(data, service)
    ]


def filled_pages(names, page_size):
    pages = []
    for name in names:
        if not pages or len("\n".join([*pages[-1], f"- {name}"])) > page_size:
            pages.append([])
        pages[-1].append(f"- {name}")
    return pages


def vendor_request_pages(data, page_size=1_000):
    null_fields = dict.fromkeys(("request", "names", "options"))
    labels = sorted(
        row["request"] for row in resolver_requests(data) if row["service"] == "vendor"
    )
    pages = filled_pages(sorted(set(representatives(data).values())), page_size)
    parts = {
        "request": [{"request": label} for label in labels],
        "page": [{"names": len(page), "options": "\n".join(page)} for page in pages],
    }
    return [
        {**null_fields, **row, "kind": kind, "part_no": n}
        for kind in parts
        for n, row in enumerate(parts[kind], 1)
    ]


def decision_cache_upsert(data):
    rows = []
    for name, resolved in (
        ("country", country_resolve(data, True)),
        ("vendor", vendor_resolve(data, True)),
    ):
        updates = {
            row["lookup"]: row[name]
            for row in resolved
            if row["method"] in ("rule", "fuzzy", "reply")
        }
        for key, value in {**store(data, name), **updates}.items():
            old_value = store(data, name).get(key)
            change = (
                "inserted"
                if old_value is None
                else "unchanged" if old_value == value else "updated"
            )
            rows.append(
                {
                    "cache_name": name,
                    "cache_key": key,
                    "cache_value": value,
                    "old_value": old_value,
                    "change": change,
                }
            )
    return rows


def stale_decisions(data):
    return [
        {
            "cache_name": name,
            "cache_key": key,
            "stored_value": value,
            "current_value": current[name],
            "method": current["method"],
        }
        for name, resolve in (
            ("country", resolve_country),
            ("vendor", fixed_canon_vendor),
        )
        for key, value in store(data, name).items()
        if (current := resolve(data, key))["method"] in ("matched", "rule", "fuzzy")
        and current[name] != value
    ]


def resolve_chain(mapping, name):
    """Follow the mapping from a name and return (final name, hop count), or (None, None) if a cycle is detected."""
    visited = set()
    while mapping.get(name, name) != name:
        if name in visited:
            return None, None
        visited.add(name)
        name = mapping[name]
    return name, len(visited)


def decision_chains(data):
    resolved = {
        key: resolve_chain(store(data, "vendor"), key) for key in store(data, "vendor")
    }
    return [
        {"cache_key": k, "final_name": end, "hops": hops, "circular": end is None}
        for k, (end, hops) in resolved.items()
    ]


def stores_json_roundtrip(data):
    entries = [
        ("cache", name, *entry)
        for name in group_rows(data.cache_entries, "cache_name")
        for entry in store(data, name).items()
    ]
    entries += [
        ("canon", "canon", name, None)
        for name in group_rows(data.vendor_canon, "canon")
    ]
    return [
        dict(zip(("kind", "store_name", "entry_key", "entry_value"), entry))
        for entry in entries
    ]
