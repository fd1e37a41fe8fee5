"""Small input tables covering the edge cases their schemas allow.

All names, addresses, pages and service replies are synthetic, and many are deliberately malformed.
"""

import hashlib
import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.basics import FIELDS

TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
SEARCH_RESULT_TYPE = pa.struct(
    {"title": TEXT, "link": TEXT, "snippet": TEXT, "pos": INT}
)
RINGS_TYPE = pa.list_(pa.list_(pa.struct({"lon": DOUBLE, "lat": DOUBLE})))
TABLE_SCHEMAS = {
    "registry_raw": dict(row_seq=LONG, **dict.fromkeys(FIELDS, TEXT)),
    "scraped_rows": dict(
        page_id=LONG,
        row_no=INT,
        crawl_no=INT,
        fetched_at=TIME,
        received_at=TIME,
        cells=pa.list_(TEXT),
    ),
    "registry_files": dict(
        file_id=LONG, file_name=TEXT, csv_text=TEXT, exported_at=TIME
    ),
    "country_names": dict(
        iso3=TEXT, name_short=TEXT, aliases=pa.list_(TEXT), name_regex=TEXT
    ),
    "vendor_canon": dict(canon=TEXT),
    "cache_entries": dict(
        entry_seq=LONG, cache_name=TEXT, cache_key=TEXT, cache_value=TEXT
    ),
    "geocode_cache": dict(
        entry_seq=LONG,
        country_iso3=TEXT,
        country=TEXT,
        city=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        display_name=TEXT,
    ),
    "service_replies": dict(
        reply_id=LONG,
        service=TEXT,
        request=TEXT,
        http_status=INT,
        body=TEXT,
        replied_at=TIME,
    ),
    "search_replies": dict(
        search_id=LONG,
        query_text=TEXT,
        http_status=INT,
        organic=pa.list_(SEARCH_RESULT_TYPE),
        searched_at=TIME,
    ),
    "site_pages": dict(
        fetch_id=LONG, url=TEXT, http_status=INT, html=TEXT, fetched_at=TIME
    ),
    "country_shapes": dict(
        shape_id=LONG, iso_a3=TEXT, shape_name=TEXT, rings=RINGS_TYPE
    ),
    "density_strips": dict(
        strip_id=LONG, grid_row=INT, first_col=INT, densities=pa.list_(pa.float32())
    ),
}

START = datetime(2025, 3, 3, tzinfo=UTC)
NO_BREAK = chr(0xA0)
EM_SPACE = chr(0x2003)
BOM = chr(0xFEFF)
MISSING_VALUES = [None, "", " N/A ", "nan", f"{NO_BREAK}\t"]
COUNTRIES = [
    "Arland",
    " arland\n",
    "ARL",
    "Borvia",
    "Old Borvia",
    "North Cessia",
    "Cessia",
    "Ünland",
    "DUBAI",
]
COUNTRIES += [
    "northern ireland",
    "Arlnd",
    "Arlnad",
    "Brvia",
    "Lemuria",
    "LEMURIA",
    "Mu",
    "Blankia",
    "𝒳land",
    "ｚone",
]
CITIES = [
    "Avel",
    "AVEL",
    "Port  Brin",
    "Corr",
    "Dessau am See",
    "東京",
    "Esk",
    "Fenn",
    "Garth",
]
FACILITIES = [
    "Central Imaging Hospital",
    "Central Imaging Hospitall",
    "Hospital, Central Imaging (CIH)",
    "A|B",
    "???",
]
FACILITIES += [
    "Centrall Imaging Hospitalll",
    'Clinic "Nord", Unit\r\n2',
    "The Group",
    "𝒳 Lab",
    "ｚ Lab",
    "back\\slash",
]
ENERGIES = [
    "18",
    "16-18.5 MeV",
    "18,5",
    "-5",
    "1e3",
    "variable",
    "0.0001",
    "9.6",
    "9.7",
    "250000000 keV",
    "30/70",
]
LABELS_WITH_RULE = [
    "Rossatom",
    "ASCI",
    "The ACSI",
    "CTI Molecular",
    "Alcen",
    "ABT",
    "Rabcs",
    "Beam LBT",
    "Corporation for Cyclotrons",
]
LABELS_WITH_RULE += [
    "Scanditronix-Negative-Ion",
    "Scanditronx",
    "Sumotomo Heavy Industries, Ltd.",
    "Cyclotron Advancd",
]
LABELS_WITHOUT_RULE = [
    "-",
    "Foo Inc. ,",
    "GE Healthcare",
    "Systems Ltd",
    "Ion (a very long aside of many words) S.A.",
    "Ионотрон",
]
LINKS = [f"https://site{number}.example/" for number in range(9)]
PAGES = [
    "<p>Plain&amp;simple</P >x<BR />y",
    "a<script x>1<2</script>b<STYLE>q</style>c <a <br> d> e < f",
    "<script>never closed <b>bold</b>",
    "<style>a</script>b</style>",
    "",
    f"𝒳{NO_BREAK}{EM_SPACE}word " * 1200,
]
GEOCODER_BODIES = [
    '[{"lat": "5.5", "lon": "-0.25", "display_name": "Some, \\"where\\""}, {"lat": 1, "lon": 1}]',
    '[{"lat": 2, "lon": 8.125}]',
    " [ ] ",
    "[] trailing",
    '{"lat": 1, "lon": 2}',
    '[{"lat": "north", "lon": "2"}]',
    '[{"lat": "NaN", "lon": true}]',
    "[{'lat': 1, 'lon': 2}]",
    '[{"lat": "1.5", "lon": "2.5"}',
    "[null]",
    None,
]


def write_tables(folder, tables):
    """Write each list of row tuples as ``<folder>/<name>.parquet`` and return the folder."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows],
            pa.schema(TABLE_SCHEMAS[name]),
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed=1):
    """Generate all input tables as lists of row tuples, keyed by table name."""
    rng = random.Random(seed)
    vendors = generate_similar_names(
        rng, ["Delorin Beamworks", "Kestrapol Vacuum Labs", "Ostrel Magnetics"], 45
    )
    registry = _make_registry(rng, vendors)
    sites = [
        (country, facility, city)
        for country in ("Arland", "Borvia")
        for facility in FACILITIES
        for city in CITIES
    ]
    return {
        "registry_raw": _add_random_ids(rng, registry),
        "scraped_rows": _make_scraped_rows(rng, registry),
        "registry_files": [
            (file_id, "export.csv", text, START)
            for file_id, text in enumerate(_make_exports(), -1)
        ],
        "country_names": [
            ("ARL", "Arland", ["Republic of Arland", None, "arland"], "arl[aä]nd"),
            ("BOR", "Borvia", None, "borvia$|borvia[ ,]"),
            ("NCE", "North Cessia", ["Cessia"], "north.*cess"),
            ("SCE", "South Cessia", ["Cessia"], "south.*cess"),
            ("UNL", "Ünland", [], None),
            ("ARE", "United Arab Emirates", [], "emirates"),
        ],
        "vendor_canon": [
            (name,)
            for name in [
                *vendors[:24:3],
                vendors[0],
                "Systems Ltd",
                "",
                " SUMITOMO (SHI) Ltd.",
            ]
        ],
        "cache_entries": _add_random_ids(rng, _make_cache_entries(rng, vendors, sites)),
        "geocode_cache": _add_random_ids(rng, _make_geocodes(rng)),
        "service_replies": _make_call_log(rng, _make_replies(rng, vendors, sites)),
        "search_replies": _make_call_log(rng, _make_searches(rng, sites)),
        "site_pages": _make_call_log(
            rng,
            [
                *zip(LINKS, PAGES),
                *[(link, rng.choice([None, *PAGES])) for link in LINKS[:7]],
            ],
        ),
        "country_shapes": _make_shapes(),
        "density_strips": _make_density_strips(rng),
    }


def generate_similar_names(rng, base_names, count):
    """Generate distinct variants of the base names, applying one typo, legal suffix or case change at a time."""
    names = list(base_names)
    while len(names) < count:
        name = names[-len(base_names)]
        pos = rng.randrange(len(name))
        typos = [
            name[:pos] + rng.choice("aeknrsé") + name[pos + skip :] for skip in (0, 1)
        ]
        variant = rng.choice(
            [*typos, name[:pos] + name[pos + 1 :], name + " Ltd", name.swapcase()]
        ).strip()
        if variant not in names:
            names.append(variant)
    return names


def _add_random_ids(rng, rows):
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(1, 3 * len(rows)), len(rows)), rows)
    ]


def _make_call_log(rng, rows):
    statuses = [200] * 9 + [399, 404, 500, None]
    return _add_random_ids(
        rng,
        [
            (
                *row[:-1],
                rng.choice(statuses),
                row[-1],
                START + timedelta(seconds=rng.randrange(3)),
            )
            for row in rows
        ],
    )


def _make_registry(rng, vendors):
    choices = (
        COUNTRIES,
        CITIES,
        FACILITIES,
        [*vendors, *LABELS_WITH_RULE, *LABELS_WITHOUT_RULE],
        ["M-18", "m 18", "Zeta 9", "Q7"],
        ENERGIES,
    )
    rows = [
        tuple(
            rng.choice(MISSING_VALUES if rng.random() < 0.08 else values)
            for values in choices
        )
        for _ in range(400)
    ]
    duplicates = [("Arland", "Avel", FACILITIES[0], "Siemens", "M-18", "18")] * 200
    city_rows = [
        ("Arland", f"Town {i}", f"Post {i}", f"Maker {i * 37}", None, "7")
        for i in range(25)
    ]
    return [
        *rows,
        *duplicates,
        *city_rows,
        ("Voidia", *[None] * 5),
        ("Solo", None, "Outpost", "-", None, "x"),
        (None,) * 6,
    ]


def _make_scraped_rows(rng, registry):
    def make_noisy_cells(fields):
        country, city, *rest = (field or "" for field in fields)
        return rng.choice(
            [list(fields)] * 8
            + [
                [f"Country: {country}", f"CITY {NO_BREAK}- {city}", *rest],
                [
                    f"{country}\r\n{city}\tFacility",
                    None,
                    *[field.replace(" ", "  ") for field in rest],
                ],
                ["7", *fields],
                [
                    "City: Model",
                    "City:X",
                    "Proton  energy 5",
                    *fields,
                    "Proton energy (MeV):9",
                ],
                [
                    "Country",
                    "City",
                    "Facility",
                    "Manufacturer",
                    "Model",
                    "PROTON  ENERGY (MeV)",
                ],
                list(fields[1:]),
                None,
            ]
        )

    rows, page_id = [(999, 1, 5, START, START, [])], 0
    for crawl_no in (1, 2, 4, 7, 8):
        pages = [
            [make_noisy_cells(rng.choice(registry[:30])) for _ in range(12)]
            for _ in range(3)
        ]
        for page in [*pages, pages[-1], pages[-1][::-1], [[]], [[]]]:
            page_id += rng.choice([1, 3])
            fetched_at = START + timedelta(
                days=crawl_no, minutes=rng.randrange(0, 180, 20)
            )
            received_at = fetched_at + rng.choice(
                [
                    timedelta(hours=1),
                    timedelta(hours=1, microseconds=1),
                    timedelta(days=3),
                ]
            )
            rows += [
                (page_id, row_no, crawl_no, fetched_at, received_at, cells)
                for row_no, cells in enumerate(page, 1)
            ]
    return rng.sample(rows, len(rows)) + rng.sample(rows, 30)


def _make_exports():
    header = "Country,City,Facility,Manufacturer,Model,Proton energy (MeV)\n"
    return [
        header + 'Arland,Avel,"Clinic ""Nord"", Unit\r\n2",back\\slash, M-18 ,16-18\n\n'
        "Borvia,N/A\na,b,c,d,e,f,g\n,,,,,\n",
        f'{BOM}"Member State",Nation,"Site, name", CITY{NO_BREAK},city,Energy (MeV)\r\n'
        'Arland,x,y,z,東京,"9,6"\r\n\r\n""\r\n \r\nMu',
        "City,Model\nAvel,Q7\nAvel,Q7,extra\n",
        "",
        BOM,
        header,
        header,
        '\ncountry,"proton energy",PROTON ENERGY (MEV),\n"a\n\nb",1,2,\n"ends with \\",3,4,\n',
    ]


def _make_cache_entries(rng, vendors, sites):
    countries = [
        ("Arlnd", "Borvia"),
        ("Arlnd", "Republic of Arland"),
        ("Arland", "Stale"),
        ("Mu", " Borvia "),
        ("Blankia", " "),
    ]
    entries = [
        ("country", *entry)
        for entry in [*countries, ("dubai", "Dubai"), ("ARL", "Arland")]
    ]
    entries += [("vendor", rng.choice(vendors), rng.choice(vendors)) for _ in range(14)]
    chains = [
        *zip("abcdefg", "bcdefgh"),
        ("x", "y"),
        ("y", "x"),
        ("w", "x"),
        ("s", "s"),
        ("r", "s"),
    ]
    entries += [
        ("vendor", *entry)
        for entry in [*chains, ("Alcen", "Stale"), ("GE Healthcare", "Sumitomo")]
    ]
    entries += [("notes/2 ü", key, 'a "b"\n𝒳') for key in ("", "Key", "key")] + [
        ("", "k", ""),
        ("007", "k", "v"),
    ]
    results = [
        {"title": None, "link": LINKS[0], "snippet": "s", "pos": 1},
        None,
        {"title": "T", "link": None},
    ]
    payload = json.dumps(
        {
            "results": results * 2,
            "page_texts": [{"url": LINKS[8], "text": "kept  as is"}],
        }
    )
    for site in rng.sample(sites, len(sites) // 2):
        value = rng.choice([payload, payload, "{}", payload[:-9], payload + "}", "[]"])
        entries.append(
            (
                "evidence",
                hashlib.sha256("|".join(site).encode()).hexdigest()[:16],
                value,
            )
        )
    blurbs = ["", f" Stored [source: {LINKS[8]}]. "]
    return entries + [
        ("blurb", _blurb_key(site), rng.choice(blurbs))
        for site in rng.sample(sites, len(sites) // 3)
    ]


def _blurb_key(site):
    return "|".join([*site, "web=1", "model=writer-1"])


def _make_geocodes(rng):
    country_keys = [
        ("ARL", "Arland"),
        (" arl ", None),
        ("", "ARLAND"),
        ("BOR", "x"),
        (None, f"{NO_BREAK}borvia"),
        (None, "Lemuria"),
    ]
    points = [
        (1.0, 8.0),
        (5.0, 5.0),
        (25.0, 2.0),
        (2.0, 25.0),
        (None, None),
        (math.nan, 1.0),
        (1.0, None),
        (-95.0, 400.0),
    ]
    cities = [*CITIES[:6], " avel", "", None]
    names = ["", None, ' a, "b"\r\nc ']
    return [
        (
            *rng.choice(country_keys),
            rng.choice(cities),
            *rng.choice(points),
            rng.choice(names),
        )
        for _ in range(40)
    ]


def _make_replies(rng, vendors, sites):
    replies = [
        ("country", *pair)
        for pair in [
            ("Arlnad", " \"'Republic of Arland'\"\n"),
            ("Cessia", "Cessia"),
            ("Brvia", ""),
        ]
        * 2
    ]
    replies += [
        ("country", "Arland", "Borvia"),
        ("country", "Lemuria", None),
        ("vendor", "Foo Inc.", " "),
        ("other", "q", "a"),
    ]
    for i, label in enumerate(vendors):
        answer = rng.choice(
            [
                rng.choice(vendors),
                rng.choice(vendors),
                vendors[i - 3],
                "Sumitomo",
                "Brand New Works.",
            ]
        )
        replies.append(
            (
                "vendor",
                label,
                rng.choice(["{}", "{}", '"{}"', " NEW: {}\n", "new:{}"]).format(answer),
            )
        )
    places = [
        f"{city}, {country}"
        for city in CITIES
        for country in ("Arland", "ARL", "BOR", "north cessia", "Lemuria")
    ]
    replies += [
        ("geocoder", place, rng.choice(GEOCODER_BODIES))
        for place in places
        for _ in range(rng.randrange(5))
    ]
    cited_text = f"It is large [source: {LINKS[0]}]. It is old [source: {LINKS[1]}] [source: {LINKS[1]}] "
    cited_text += "[Source: x] [source: a b]. "
    blurbs = [
        cited_text,
        cited_text * 3,
        cited_text * 30,
        "𝒳" * 1801,
        "y" * 1800,
        f"{EM_SPACE}\n",
    ]
    return replies + [("blurb", _blurb_key(site), rng.choice(blurbs)) for site in sites]


def _make_searches(rng, sites):
    def make_organic_results():
        results = [
            {
                "title": rng.choice([None, "Title"]),
                "link": link,
                "snippet": None,
                "pos": 9,
            }
            for link in [*LINKS, "", None]
        ]
        return rng.choice(
            [None, *[rng.choices([*results, None], k=size) for size in (0, 2, 4, 8)]]
        )

    topics = ("radiopharmacy", "cyclotron", "cyclotron", "PET radiopharmaceuticals")
    return [
        (f'"{facility}" {topic} {city} {country}', make_organic_results())
        for country, facility, city in sites
        for topic in topics
    ]


def _make_shapes():
    def make_ring(*vertices):
        return [
            vertex and {"lon": vertex[0], "lat": vertex[1]}
            for vertex in (*vertices, vertices[0])
        ]

    mainland = make_ring(
        (-0.5, -0.3),
        (10.1, 0.2),
        None,
        (9.7, 10.4),
        (None, 3.0),
        (5.2, 7.9),
        (0.1, 9.6),
    )
    hole = make_ring((4.1, 4.2), (6.3, 4.1), (6.1, 6.2), (4.2, 6.1))
    island = make_ring((12.1, 1.1), (14.3, 1.2), (13.1, 4.4))
    return [
        (3, "ARL", "ARLAND", [mainland, hole, island, None, []]),
        (9, "ARL", "Arland again", [make_ring((3.3, 3.1), (7.2, 3.3), (5.1, 7.7))]),
        (
            5,
            "-99",
            "BORVIA",
            [make_ring((20.2, 0.1), (30.1, 0.3), (30.4, 5.2), (20.1, 5.3))],
        ),
        (7, None, "Lemuria", []),
    ]


def _make_density_strips(rng):
    values = [0.5, 2.25, 2.25, 7.1, 0.0, -9999.0, None, math.nan, math.inf]
    return [
        (
            strip_id,
            rng.randrange(9500, 10900),
            rng.randrange(21400, 25300),
            rng.choices([*values, strip_id + 0.1], k=length),
        )
        for strip_id, length in enumerate([64] * 80 + [0, 1, 5000])
    ]
