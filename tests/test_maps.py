"""Tests for pixel-level map rendering, the report document and nearest-city distances."""

import random
import re
from xml.etree import ElementTree

from beamledger.plans.reach import population_reach
from beamledger.queries import geography, reports
from tests.brute_force import registry
from tests.brute_force.geography import reach
from tests.comparison import assert_same_rows
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.result_columns import run_and_check_schema


def test_map_extent_follows_boundary_and_ignores_out_of_bounds_points(spark, tmp_path):
    corners = [(10.0, 40.0), (22.0, 40.0), (22.0, 52.0), (10.0, 52.0), (10.0, 40.0)]
    cities = {
        "Northwest": (50.95, 11.05),
        "South": (40.55, 16.05),
        "Swapped": (11.05, 50.95),
        "Zero": (0.0, 0.0),
    }
    tables = {
        "country_names": generate_edge_case_tables()["country_names"],
        "registry_raw": [(n, "Arland", city) for n, city in enumerate(cities)],
        "geocode_cache": [
            (n, "ARL", "Arland", city, *cities[city]) for n, city in enumerate(cities)
        ],
        "country_shapes": [
            (1, "ARL", "Arland", [[{"lon": lon, "lat": lat} for lon, lat in corners]])
        ],
        "density_strips": [
            (1, 38 * 120, 202 * 120 - 1, [900.0]),
            (2, 50 * 120 - 1, 190 * 120, [2.0]),
        ],
    }
    (image,) = run_and_check_schema(
        geography.country_map_pictures, spark, write_tables(tmp_path, tables)
    ).collect()
    shading, outline, markers, title = ElementTree.fromstring(image.svg)

    assert (
        outline.get("d")
        == "M0.00 120.00 120.00 120.00 120.00 0.00 0.00 0.00 0.00 120.00Z"
    )
    opacity_by_pixel = {
        (pixel.get("x"), pixel.get("y")): pixel.get("opacity") for pixel in shading
    }
    assert opacity_by_pixel == {("119", "0"): "1.00", ("0", "119"): "0.10"}
    assert {(marker.get("cx"), marker.get("cy")) for marker in markers} == {
        ("10.5", "10.5"),
        ("60.5", "114.5"),
    }
    assert image.stray_points == 2
    assert (
        title.text
        == image.map_title
        == "Arland – cyclotron cities (pop density background)"
    )


def test_document_has_world_page_then_sorted_country_pages(spark, odd):
    world_page, *pages = (
        run_and_check_schema(reports.report_document, spark, odd.folder)
        .orderBy("page_no")
        .collect()
    )
    countries = sorted(registry.country_totals(odd), key=lambda row: row["country"])
    assert re.findall("<h2>(.*?)</h2>", world_page.html) == [
        "Top countries",
        "Top manufacturers",
        "Proton energy in MeV",
    ]
    assert [(page.page_no, page.title) for page in pages] == [
        (n, row["country"]) for n, row in enumerate(countries, 2)
    ]
    assert all(
        f"Total cyclotrons (rows): {row['machines']}\n" in page.html
        for page, row in zip(pages, countries)
    )


def test_finds_nearest_city_across_tiles_antimeridian_and_poles(spark):
    rng = random.Random(0)
    areas = {
        "Dense": (5_000, 22_000, 300),
        "Polar": (0, 42_000, 1_199),
        "Everywhere": (0, 0, 21_599),
    }
    cells, points, expected = [], [], []
    for shape_id, (country, (row, column, side_length)) in enumerate(areas.items()):
        grid_coords = [
            (row + rng.randint(0, side_length), column + rng.randint(0, side_length))
            for _ in range(440)
        ]
        country_cells = [
            {"shape_id": shape_id, "grid_row": r, "grid_col": c, "density": r + 1.0}
            for r, c in grid_coords[40:]
        ]
        country_points = [
            {"country": country, "lat": 90 - r / 120, "lon": c / 120 - 180}
            for r, c in grid_coords[:40]
        ]
        country_points += [{"country": country, "lat": 85.0, "lon": -180.0}] * 2
        country_cells += country_cells[:5]
        expected.append({"country": country, **reach(country_points, country_cells)})
        cells = cells + country_cells
        points = (
            points + country_points + [{"country": country, "lat": 91.0, "lon": 0.0}]
        )
    boundaries_df = spark.createDataFrame(
        list(enumerate(areas)), "shape_id long, country string"
    )
    actual_df = population_reach(
        spark.createDataFrame(points), boundaries_df, spark.createDataFrame(cells)
    )
    assert_same_rows(actual_df, expected)
