"""Brute-force reference for geocoding and map layers; every point is tested against every polygon edge."""

import json
import math
from functools import cache

import numpy as np

from tests.brute_force.basics import group_rows, ok, pick, strip
from tests.brute_force.registry import clean_rows, country_totals

NULL_LOCATION = {"lat": None, "lon": None, "display_name": None}


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return None


def cache_keys(row):
    for kind, column in (("iso3", "country_iso3"), ("name", "country")):
        key = (kind, strip(row[column] or "").lower(), strip(row["city"] or "").lower())
        if all(key):
            yield key


@cache
def first_entries(data):
    entries = sorted(data.geocode_cache, key=lambda row: -row["entry_seq"])
    return {key: row for row in entries for key in cache_keys(row)}


def geocode_cache_compact(data):
    compacted = []
    for row in data.geocode_cache:
        kinds = [key[0] for key in cache_keys(row) if first_entries(data)[key] is row]
        if kinds:
            compacted.append(
                {
                    **row,
                    "first_by_iso3": "iso3" in kinds,
                    "first_by_name": "name" in kinds,
                }
            )
    return compacted


@cache
def city_points_cached(data, assisted=False):
    iso3_codes = {
        row["country"]: row["country_iso3"] for row in country_totals(data, assisted)
    }
    points = []
    for (country, city), rows in group_rows(
        clean_rows(data, assisted), "country", "city"
    ).items():
        if country is None or city is None:
            continue
        point = {
            "country": country,
            "city": city,
            "country_iso3": iso3_codes[country],
            "machines": len(rows),
        }
        entries = [
            (key[0], first_entries(data)[key])
            for key in cache_keys(point)
            if key in first_entries(data)
        ]
        hits = [
            {**pick(entry, "lat", "lon"), "matched_by": kind}
            for kind, entry in entries
            if all(
                entry[axis] is not None and not math.isnan(entry[axis])
                for axis in ("lat", "lon")
            )
        ]
        points.append(
            {
                **point,
                **(hits[0] if hits else {**NULL_LOCATION, "matched_by": None}),
                "known": bool(entries),
            }
        )
    return points


def geocode_worklist(data, assisted=False):
    uncached = [
        point
        for point in city_points_cached(data, assisted)
        if not point["known"] and strip(point["country"])
    ]
    keyed_points = [
        {**point, "place": (point["country"].lower(), point["city"].lower())}
        for point in uncached
    ]
    cities = []
    for variants in group_rows(keyed_points, "place").values():
        first = min(variants, key=lambda point: (point["country"], point["city"]))
        queries = {
            "first_query": f"{first['city']}, {first['country']}",
            "second_query": first["country_iso3"]
            and f"{first['city']}, {first['country_iso3']}",
        }
        cities.append(
            {
                **first,
                "machines": sum(point["machines"] for point in variants),
                **queries,
            }
        )
    return sorted(cities, key=lambda city: (city["country"], city["city"]))


def parse_geocoder_reply(call):
    results = parse_strict_json(call["body"]) if ok(call) else None
    if results == []:
        return {"outcome": "none", **NULL_LOCATION}
    try:
        lat, lon = (float(str(results[0][axis])) for axis in ("lat", "lon"))
    except (LookupError, TypeError, ValueError):
        return None
    hit = {
        "outcome": "hit",
        "lat": lat,
        "lon": lon,
        "display_name": results[0].get("display_name"),
    }
    return hit if math.isfinite(lat + lon) else None


def geocoder_outcomes(data):
    calls = [
        {**call, "request": call["request"].lower()}
        for call in data.service_replies
        if call["service"] == "geocoder"
    ]
    outcomes = []
    for request, attempts in group_rows(calls, "request").items():
        replies = [
            parse_geocoder_reply(call)
            for call in sorted(
                attempts, key=lambda call: (call["replied_at"], call["reply_id"])
            )[:3]
        ]
        resolved = (
            {**reply, "attempts": attempt_no}
            for attempt_no, reply in enumerate(replies, 1)
            if reply
        )
        outcomes.append(
            {
                "request": request,
                **next(
                    resolved,
                    {"outcome": "failed", "attempts": len(replies), **NULL_LOCATION},
                ),
            }
        )
    return outcomes


def geocode_cache_append(data, assisted=False):
    hits = {
        row["request"]: pick(row, *NULL_LOCATION)
        for row in geocoder_outcomes(data)
        if row["outcome"] == "hit"
    }
    rows = [{**row, "is_new": False} for row in data.geocode_cache]
    max_seq = max((row["entry_seq"] for row in rows), default=0)
    for entry_seq, city in enumerate(geocode_worklist(data, assisted), max_seq + 1):
        hit = hits.get(city["first_query"].lower()) or hits.get(
            city["second_query"] and city["second_query"].lower()
        )
        rows.append(
            {
                **city,
                **(hit or NULL_LOCATION),
                "entry_seq": entry_seq,
                "country_iso3": city["country_iso3"] or "",
                "is_new": True,
            }
        )
    return rows


def geocode_retry_misses(data):
    outcomes = {row["request"]: row for row in geocoder_outcomes(data)}
    entries = sorted(data.geocode_cache, key=lambda row: row["entry_seq"])
    results = []
    for point in city_points_cached(data):
        if point["lat"] is not None or not point["known"]:
            continue
        cached_rows = [
            row
            for key in cache_keys(point)
            for row in entries
            if key in cache_keys(row)
        ]
        valid_rows = [
            row for row in cached_rows if None not in (row["lat"], row["lon"])
        ]
        valid_rows = [
            row
            for row in valid_rows
            if not (math.isnan(row["lat"]) or math.isnan(row["lon"]))
        ]
        country_terms = [
            term
            for term in (point["country"], point["country_iso3"])
            if term is not None
        ]
        replies = [
            outcomes.get(f"{point['city']}, {term}".lower(), {"outcome": "failed"})
            for term in country_terms
        ]
        hits = [reply for reply in replies if reply["outcome"] == "hit"]
        not_found = all(reply["outcome"] == "none" for reply in replies)
        status = (
            "hidden_hit"
            if valid_rows
            else "new_hit" if hits else "not_found" if not_found else "ask_again"
        )
        coords = pick([*valid_rows, *hits, NULL_LOCATION][0], "lat", "lon")
        results.append(
            {
                **point,
                **coords,
                "miss_seq": min(row["entry_seq"] for row in cached_rows),
                "status": status,
            }
        )
    return results


def geocode_cities(data, assisted=False):
    added = {
        (r["country"].lower(), r["city"].lower()): r
        for r in geocode_cache_append(data, assisted)
        if r["is_new"]
    }
    cities = []
    for point in city_points_cached(data, assisted):
        new_row = added.get((point["country"].lower(), point["city"].lower()))
        if point["lat"] is not None or not new_row:
            cities.append(
                {**point, "origin": "stored_miss" if point["lat"] is None else "cache"}
            )
        else:
            cities.append(
                {
                    **point,
                    **pick(new_row, "lat", "lon"),
                    "origin": "new_miss" if new_row["lat"] is None else "service",
                }
            )
    return cities


def boundary_match(data, assisted=False):
    matches = []
    for row in country_totals(data, assisted):
        by_code = [
            s
            for s in data.country_shapes
            if s["iso_a3"] is not None and s["iso_a3"] == row["country_iso3"]
        ]
        by_name = [
            s
            for s in data.country_shapes
            if s["shape_name"].lower() == strip(row["country"]).lower()
        ]
        ids = [shape["shape_id"] for shape in by_code or by_name]
        matched_by = "iso3" if by_code else "name" if by_name else None
        matches.append(
            {
                **row,
                "shape_id": min(ids, default=None),
                "shapes": len(ids),
                "matched_by": matched_by,
            }
        )
    return matches


def get_rings(shape):
    rings = [
        [(v["lon"], v["lat"]) for v in ring or [] if v and None not in v.values()]
        for ring in shape["rings"]
    ]
    return [
        [vertex for vertex in ring if not math.isnan(sum(vertex))] for ring in rings
    ]


def contains_points(shape, lons, lats):
    """Return a point-in-polygon mask for the coordinate arrays, using eastward ray casting (even-odd rule)."""
    inside = np.zeros(len(lons), dtype=bool)
    for ring in get_rings(shape):
        for (lon1, lat1), (lon2, lat2) in zip(ring, ring[1:] + ring[:1]):
            candidates = np.flatnonzero((lat1 > lats) != (lat2 > lats))
            inside[candidates] ^= lons[candidates] < lon1 + (
                lats[candidates] - lat1
            ) * (lon2 - lon1) / (lat2 - lat1)
    return inside


@cache
def density_crop(data):
    cells = [
        {
            **pick(density_strip, "strip_id", "grid_row"),
            "grid_col": column,
            "density": density,
        }
        for density_strip in data.density_strips
        for column, density in enumerate(
            density_strip["densities"], density_strip["first_col"]
        )
        if density is not None and 0 < density < math.inf
    ]
    lons = np.array([-180 + (cell["grid_col"] + 0.5) / 120 for cell in cells])
    lats = np.array([90 - (cell["grid_row"] + 0.5) / 120 for cell in cells])
    return [
        {**cells[idx], "shape_id": shape["shape_id"]}
        for shape in data.country_shapes
        for idx in np.flatnonzero(contains_points(shape, lons, lats))
    ]


def density_bounds(data):
    bounds = []
    for shape_id, cells in group_rows(density_crop(data), "shape_id").items():
        low, high = np.percentile(
            [cell["density"] for cell in cells], [10, 99]
        ).tolist()
        bounds.append(
            {
                "shape_id": shape_id,
                "cells": len(cells),
                "colour_low": low,
                "colour_high": high,
            }
        )
    return bounds


def points_outside_boundary(data):
    shape_ids = {row["country"]: row["shape_id"] for row in boundary_match(data)}
    points = [
        p
        for p in city_points_cached(data)
        if p["lat"] is not None and shape_ids[p["country"]] is not None
    ]
    lons, lats = (
        np.array([point[axis] for point in points]) for axis in ("lon", "lat")
    )
    inside = {
        shape["shape_id"]: contains_points(shape, lons, lats)
        for shape in data.country_shapes
    }
    inside_swapped = {
        shape["shape_id"]: contains_points(shape, lats, lons)
        for shape in data.country_shapes
    }
    return [
        {
            **point,
            "shape_id": shape_ids[point["country"]],
            "found_in": min(
                (shape_id for shape_id in inside if inside[shape_id][idx]), default=None
            ),
            "swapped": bool(inside_swapped[shape_ids[point["country"]]][idx]),
        }
        for idx, point in enumerate(points)
        if not inside[shape_ids[point["country"]]][idx]
    ]


def country_map_layers(data, assisted=False):
    shape_ids = {
        row["country"]: row["shape_id"] for row in boundary_match(data, assisted)
    }
    vertices = {
        shape["shape_id"]: sum(get_rings(shape), []) for shape in data.country_shapes
    }
    bounds = {row["shape_id"]: row for row in density_bounds(data)}
    geocoded = [
        city for city in geocode_cities(data, assisted) if city["lat"] is not None
    ]
    layers = []
    for country, cities in group_rows(geocoded, "country").items():
        lons, lats = zip(*(vertices.get(shape_ids[country]) or [(None, None)]))
        bbox = {
            "west": min(lons),
            "east": max(lons),
            "south": min(lats),
            "north": max(lats),
        }
        scale = bounds.get(
            shape_ids[country], {"cells": 0, "colour_low": None, "colour_high": None}
        )
        layers.append(
            {
                "country": country,
                "points": len(cities),
                "shape_id": shape_ids[country],
                **bbox,
                **scale,
            }
        )
    return layers


def reach(points, cells):
    """Compute one country's population and nearest-point distance metrics from all cell-to-point central angles."""

    def to_unit_vector(lat, lon):
        lat, lon = np.radians(lat), np.radians(lon)
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
        )

    rows, columns, densities = (
        np.array([cell[key] for cell in cells])
        for key in ("grid_row", "grid_col", "density")
    )
    lats = 90 - (rows + 0.5) / 120
    centres = to_unit_vector(lats, (columns + 0.5) / 120 - 180)
    cities = [to_unit_vector(point["lat"], point["lon"]) for point in points]
    angles = [
        np.arctan2(np.linalg.norm(np.cross(centres, city), axis=1), centres @ city)
        for city in cities
    ]
    km = 6371 * np.min(angles, axis=0)
    population = densities * (6371 * math.pi / 21600) ** 2 * np.cos(np.radians(lats))
    metrics = {
        "population": population.sum(),
        "mean_km": np.average(km, weights=population),
        "max_km": km.max(),
    }
    return {
        "points": len(points),
        "cells": len(cells),
        **{name: float(value) for name, value in metrics.items()},
    }


def population_reach(data):
    shape_ids = {row["country"]: row["shape_id"] for row in boundary_match(data)}
    cells = group_rows(density_crop(data), "shape_id")
    geocoded = [city for city in geocode_cities(data) if city["lat"] is not None]
    points = group_rows(
        [
            city
            for city in geocoded
            if abs(city["lat"]) <= 90 and abs(city["lon"]) <= 180
        ],
        "country",
    )
    return [
        {"country": name, **reach(points[name], cells[shape_ids[name]])}
        for name in points
        if shape_ids[name] in cells
    ]
