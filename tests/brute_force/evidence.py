"""Reference implementations of the web evidence and site description queries, computed one site at a time."""

import hashlib
import re
from collections import Counter
from functools import cache

from tests.brute_force.basics import (
    WHITESPACE,
    answers,
    collapse,
    group_rows,
    ok,
    pick,
    store,
    strip,
)
from tests.brute_force.geography import (
    country_map_layers,
    geocode_cache_append,
    geocode_worklist,
    parse_strict_json,
)
from tests.brute_force.ingest import scrape_ingest
from tests.brute_force.registry import country_totals, site_profiles, top_site_context


def plain_text(html):
    for pattern in (
        r"<script.*?>.*?</script>|<style.*?>.*?</style>",
        rf"<br[{WHITESPACE}]*/?>|</p[{WHITESPACE}]*>",
        r"<.*?>",
    ):
        html = re.sub(pattern, " ", html, flags=re.I | re.S | re.A)
    return strip(collapse(html))


@cache
def page_text(data):
    texts = [
        (page, plain_text(page["html"]))
        for page in data.site_pages
        if ok(page) and page["html"] is not None
    ]
    return [
        {**page, "full_length": len(text), "text": text[:6000]} for page, text in texts
    ]


@cache
def newest_pages(data):
    return {
        page["url"]: page
        for page in sorted(
            page_text(data), key=lambda page: (page["fetched_at"], page["fetch_id"])
        )
    }


@cache
def newest_results(data):
    searches = sorted(
        filter(ok, data.search_replies),
        key=lambda search: (search["searched_at"], search["search_id"]),
    )
    return {search["query_text"]: search["organic"] or [] for search in searches}


def build_search_queries(site):
    country = strip(site["country"])
    facility = site["facility"]
    city = site["top_city"] or ""
    site_key = hashlib.sha256(f"{country}|{facility}|{city}".encode()).hexdigest()[:16]
    return [
        {
            **site,
            "query_no": query_no,
            "site_key": site_key,
            "query_text": f'"{facility}" {topic} {city} {country}',
        }
        for query_no, topic in enumerate(
            ("radiopharmacy", "cyclotron", "PET radiopharmaceuticals"), 1
        )
    ]


def get_site_links(data, site):
    results_by_url = {}
    for query in build_search_queries(site):
        for result in newest_results(data).get(query["query_text"], [])[:5]:
            if result and result["link"]:
                results_by_url.setdefault(result["link"], {**query, **result})
    return [
        {**link, "rank": rank}
        for rank, link in enumerate(list(results_by_url.values())[:5], 1)
    ]


def get_site_pages(data, site):
    pages = newest_pages(data)
    return [
        {**link, **pages[link["link"]]}
        for link in get_site_links(data, site)[:2]
        if link["link"] in pages
    ]


def get_site_evidence(data, site):
    site_key = build_search_queries(site)[0]["site_key"]
    cached = parse_strict_json(store(data, "evidence").get(site_key))
    if isinstance(cached, dict):
        origin = "cache"
        results = cached.get("results") or []
        pages = cached.get("page_texts") or []
    else:
        origin = "fresh"
        results = get_site_links(data, site)
        pages = get_site_pages(data, site)
    column_specs = (
        ("titles", results, "title"),
        ("links", results, "link"),
        ("page_urls", pages, "url"),
        ("page_texts", pages, "text"),
    )
    evidence = {
        name: [(entry or {}).get(field) for entry in entries]
        for name, entries, field in column_specs
    }
    return {
        **pick(site, "country", "facility"),
        "site_key": site_key,
        "origin": origin,
        **evidence,
    }


def get_site_blurb(data, site):
    key = (
        f"{site['country']}|{site['facility']}|{site['top_city']}|web=1|model=writer-1"
    )
    cached = store(data, "blurb").get(key)
    generated = strip(answers(data, "blurb").get(key, ""))
    if len(generated) > 1800:
        truncated = generated[:1800]
        generated = (
            truncated[: truncated.rindex(" ")] if " " in truncated else truncated
        ) + "…"
    origin = "cache" if cached else "reply" if generated else "none"
    return {
        **pick(site, "country", "facility"),
        "blurb_key": key,
        "blurb": cached or generated or None,
        "origin": origin,
    }


def site_search_queries(data):
    return [
        query for site in site_profiles(data) for query in build_search_queries(site)
    ]


def site_links(data):
    return [link for site in site_profiles(data) for link in get_site_links(data, site)]


def site_page_texts(data):
    return [page for site in site_profiles(data) for page in get_site_pages(data, site)]


def site_evidence(data):
    return [get_site_evidence(data, site) for site in site_profiles(data)]


def site_blurbs(data):
    return [get_site_blurb(data, site) for site in site_profiles(data)]


def page_fetch_worklist(data):
    uncached_sites = [
        site
        for site in site_profiles(data)
        if get_site_evidence(data, site)["origin"] == "fresh"
    ]
    site_counts_by_url = Counter(
        link["link"]
        for site in uncached_sites
        for link in get_site_links(data, site)[:2]
    )
    fetches = group_rows(
        sorted(
            data.site_pages, key=lambda page: (page["fetched_at"], page["fetch_id"])
        ),
        "url",
    )
    return [
        {
            "url": url,
            "sites": site_count,
            "failed_fetches": len(fetches.get(url, [])),
            "last_status": fetches[url][-1]["http_status"] if url in fetches else None,
        }
        for url, site_count in site_counts_by_url.items()
        if url not in newest_pages(data)
    ]


def top_site_sources(data):
    return [
        {
            **evidence,
            "source_no": source_no,
            "link": link,
            "line": f"- {'(no title)' if title is None else title}: {link or ''}",
        }
        for evidence in (
            get_site_evidence(data, site)
            for site in site_profiles(data)
            if site["rank"] == 1
        )
        for source_no, (title, link) in enumerate(
            zip(evidence["titles"], evidence["links"][:3]), 1
        )
    ]


def blurb_citation_check(data):
    checks = []
    for site in site_profiles(data):
        evidence = get_site_evidence(data, site)
        citation_counts = Counter(
            re.findall(
                rf"\[source: ([^\]{WHITESPACE}]+)\]",
                get_site_blurb(data, site)["blurb"] or "",
            )
        )
        source_urls = evidence["links"] + evidence["page_urls"]
        checks += [
            {**site, "url": url, "citations": count, "supported": url in source_urls}
            for url, count in citation_counts.items()
        ]
    return checks


def blurb_review(data):
    checks_by_site = group_rows(blurb_citation_check(data), "country", "facility")
    reviews = []
    for site in site_profiles(data):
        evidence = get_site_evidence(data, site)
        blurb = get_site_blurb(data, site)
        if blurb["blurb"] is None:
            continue
        segments = re.split(
            f"(?<=[.!?])(?=[{WHITESPACE}])",
            re.sub(rf"\[source: [^\]{WHITESPACE}]+\]", " ", blurb["blurb"]),
        )
        site_checks = checks_by_site.get((site["country"], site["facility"]), [])
        review = {
            "sentences": sum(any(map(str.isalnum, segment)) for segment in segments),
            "cut_off": blurb["blurb"].endswith("…"),
            "citations": sum(check["citations"] for check in site_checks),
            "unsupported": sum(
                check["citations"] for check in site_checks if not check["supported"]
            ),
            "has_evidence": bool(evidence["links"] or evidence["page_urls"]),
        }
        reviews.append(
            {
                **blurb,
                **review,
                "passed": 6 <= review["sentences"] <= 10 and not review["unsupported"],
            }
        )
    return reviews


def blurb_requests(data):
    """Return requests for top sites without a blurb. ``facts`` holds the expected JSON payload in parsed form."""
    requests = []
    for site in top_site_context(data):
        evidence = get_site_evidence(data, site)
        blurb = get_site_blurb(data, site)
        facts = {
            **site,
            "web_evidence": pick(
                evidence, "titles", "links", "page_urls", "page_texts"
            ),
        }
        if blurb["origin"] == "none":
            requests.append(
                {
                    **blurb,
                    "link_count": len(evidence["links"]),
                    "page_count": len(evidence["page_urls"]),
                    "facts": facts,
                }
            )
    return requests


def report_run_enriched(data):
    map_layers = {
        layer["country"]: layer for layer in country_map_layers(data, assisted=True)
    }
    top_sites = {
        site["country"]: site for site in site_profiles(data, True) if site["rank"] == 1
    }
    empty_layer = {
        "points": 0,
        "shape_id": None,
        "colour_low": None,
        "colour_high": None,
    }
    overview = []
    for row in country_totals(data, True):
        site = top_sites.get(row["country"])
        site_fields = {
            "facility": site and site["facility"],
            "top_city": site and site["top_city"],
            "blurb": site and get_site_blurb(data, site)["blurb"],
            "source_links": get_site_evidence(data, site)["links"][:3] if site else [],
        }
        overview.append(
            {**row, **map_layers.get(row["country"], empty_layer), **site_fields}
        )
    return overview


def report_run_successive(data):
    overview = []
    for crawl_no, entries in sorted(
        group_rows(scrape_ingest(data), "crawl_no").items()
    ):
        crawl_data = data.but(
            registry_raw=[{**entry, "row_seq": entry["sort_no"]} for entry in entries]
        )
        geocode_request_counts = Counter(
            city["country"] for city in geocode_worklist(crawl_data)
        )
        map_layers = {
            layer["country"]: layer for layer in country_map_layers(crawl_data)
        }
        top_sites = {
            site["country"]: site
            for site in site_profiles(crawl_data)
            if site["rank"] == 1
        }
        for row in country_totals(crawl_data):
            layer, site = map_layers.get(row["country"]), top_sites.get(row["country"])
            title_suffix = (
                " (pop density background)" if layer and layer["cells"] else ""
            )
            report_fields = {
                "asked_cities": geocode_request_counts[row["country"]],
                "points": layer["points"] if layer else 0,
                "map_title": layer
                and f"{row['country']} – cyclotron cities{title_suffix}",
                "facility": site and site["facility"],
                "source_links": (
                    get_site_evidence(crawl_data, site)["links"][:3] if site else []
                ),
            }
            overview.append({"crawl_no": crawl_no, **row, **report_fields})
        data = data.but(geocode_cache=geocode_cache_append(crawl_data))
    return overview
