"""Web evidence for sites: search queries, the links they bring, and the text of the leading pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    from_json,
    lit,
    posexplode,
    sha2,
    substring,
)

from beamledger.functions.markup import (
    html_to_text,
    extract_json_fields,
    to_json_object,
    extract_valid_json,
)
from beamledger.functions.text import strip
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import prevent_inlining
from beamledger.operators.ranking import first_row_per_group
from beamledger.plans.replies import succeeded
from beamledger.plans.sites import get_site_key_columns

# What is searched for beside a site's name, in the order in which results are used.
TOPICS = ("radiopharmacy", "cyclotron", "PET radiopharmaceuticals")

LINKS_PER_SITE = 5
PAGES_PER_SITE = 2
PAGE_CHARACTERS = 6_000
PRINTED_SOURCES = 3
EVIDENCE_LISTS = ("titles", "links", "page_urls", "page_texts")
SOURCE_LINE = "'- ' || coalesce({title}, '(no title)') || ': ' || coalesce({link}, '')"

_RESULTS_SCHEMA = (
    "array<struct<title: string, link: string, snippet: string, pos: int>>"
)
_RAW_RESULTS_SCHEMA = (
    "array<struct<title: string, link: string, snippet: string, pos: string>>"
)
_PAGES_SCHEMA = "array<struct<url: string, text: string>>"


@dataclass(frozen=True)
class EvidenceLimits:
    """How much fresh evidence is gathered per site: its ``links``, the ``pages`` read, and their ``characters``."""

    links: int = LINKS_PER_SITE
    pages: int = PAGES_PER_SITE
    characters: int = PAGE_CHARACTERS

    def __post_init__(self) -> None:
        if min(self.links, self.pages, self.characters) < 0:
            raise ValueError(
                "The numbers of links, pages and characters must not be negative."
            )


def with_search_terms(sites: DataFrame) -> DataFrame:
    """Add ``query_key``, its short stable hash ``site_key``, and the site's search ``queries``."""
    country = strip("country")
    city = coalesce("top_city", lit(""))
    query_key = concat_ws("|", country, "facility", city)
    quoted = concat(lit('"'), "facility", lit('"'))
    return sites.withColumns(
        {
            "query_key": query_key,
            "site_key": substring(sha2(query_key, 256), 1, 16),
            "queries": array(
                *[concat_ws(" ", quoted, lit(topic), city, country) for topic in TOPICS]
            ),
        }
    )


def build_search_queries(sites: DataFrame) -> DataFrame:
    """One row per site and topic, with ``query_no``, ``site_key`` and ``query_text``."""
    listed = with_search_terms(sites).select(
        "*", posexplode("queries").alias("place", "query_text")
    )
    return listed.selectExpr(
        *get_site_key_columns(sites), "place + 1 AS query_no", "site_key", "query_text"
    )


def site_links(
    queries: DataFrame, searches: DataFrame, k: int = LINKS_PER_SITE
) -> DataFrame:
    """Each site's first ``k`` distinct links, with ``rank``, from the newest successful search per query."""
    site = get_site_key_columns(queries)
    newest = first_row_per_group(
        searches.where(succeeded()),
        ["query_text"],
        [desc("searched_at"), desc("search_id")],
    )
    results = (
        queries.join(
            newest.select("query_text", F.slice("organic", 1, k).alias("organic")),
            "query_text",
        )
        .select(*site, "query_no", posexplode("organic").alias("place", "result"))
        .where("result.link != ''")
    )
    # A site has at most k results per topic, so this list is short.
    lined_up = results.groupBy(*site).agg(
        expr("sort_array(collect_list(struct(query_no, place, result))) AS found")
    )
    first_mentions = "filter(found, (entry, i) -> array_position(found.result.link, entry.result.link) = i + 1)"
    return lined_up.selectExpr(
        *site, f"posexplode(slice({first_mentions}, 1, {k})) AS (place, entry)"
    ).selectExpr(
        *site,
        "place + 1 AS rank",
        "entry.query_no",
        "entry.result.link",
        "entry.result.title",
        "entry.result.snippet",
    )


def select_links_to_fetch(links: DataFrame, pages: int = PAGES_PER_SITE) -> DataFrame:
    """The ``url`` and ``rank`` of the links whose pages are worth reading."""
    return links.where(col("rank") <= pages).selectExpr(
        *get_site_key_columns(links), "rank", "link AS url"
    )


def page_texts(fetches: DataFrame, characters: int = PAGE_CHARACTERS) -> DataFrame:
    """The successful fetches with the ``full_length`` of their plain text and its first ``characters`` as ``text``."""
    plain = fetches.where(succeeded("html")).withColumn("plain", html_to_text("html"))
    return plain.selectExpr(
        "* EXCEPT (html, plain)",
        "length(plain) AS full_length",
        f"left(plain, {characters}) AS text",
    )


def join_page_texts(
    wanted: DataFrame, fetches: DataFrame, characters: int = PAGE_CHARACTERS
) -> DataFrame:
    """``leading_links`` with the ``text`` of the newest successful fetch; links without one are left out."""
    newest = first_row_per_group(
        page_texts(fetches, characters), ["url"], [desc("fetched_at"), desc("fetch_id")]
    )
    # A page is converted once, however many sites link to it.
    texts = lookup_join(
        wanted, newest.select("url", "fetch_id", "text"), "url", "inner"
    )
    return texts.select(
        *get_site_key_columns(wanted), "rank", "fetch_id", "url", "text"
    )


def find_missing_pages(wanted: DataFrame, fetches: DataFrame) -> DataFrame:
    """The wanted urls without a successful fetch, with the ``sites`` waiting for each and its failures so far."""
    history = (
        fetches.withColumn("good", succeeded("html"))
        .groupBy("url")
        .agg(
            expr("bool_or(good) AS fetched"),
            expr("count(*) AS failed_fetches"),
            expr(
                "max(struct(fetched_at, fetch_id, http_status)).http_status AS last_status"
            ),
        )
    )
    return (
        wanted.groupBy("url")
        .agg(count("*").alias("sites"))
        .join(history, "url", "left")
        .where("fetched IS NOT TRUE")
        .selectExpr(
            "url",
            "sites",
            "coalesce(failed_fetches, 0) AS failed_fetches",
            "last_status",
        )
    )


def with_stored_evidence(sites: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``site_key`` and the stored ``results`` and ``pages``; ``origin`` is 'fresh' without a readable entry."""
    stored = (
        store.withColumnRenamed("cache_key", "site_key")
        .withColumn("entry", prevent_inlining(extract_valid_json("cache_value", "{")))
        .where("entry IS NOT NULL")
        .withColumn(
            "entry",
            prevent_inlining(extract_json_fields("entry", "results", "page_texts")),
        )
        .select(
            "site_key",
            lit("cache").alias("origin"),
            from_json("entry.results", _RAW_RESULTS_SCHEMA)
            .try_cast(_RESULTS_SCHEMA)
            .alias("results"),
            from_json("entry.page_texts", _PAGES_SCHEMA).alias("pages"),
        )
    )
    keyed = with_search_terms(sites).select(
        *get_site_key_columns(sites), "top_city", "site_key"
    )
    return keyed.join(stored, "site_key", "left").fillna({"origin": "fresh"})


def with_fresh_evidence(
    sites: DataFrame, links: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fill the ``results`` and ``pages`` that ``with_stored_evidence`` left null, with empty lists at worst."""
    site = get_site_key_columns(sites)
    in_rank_order = "sort_array(collect_list(struct(rank, struct({}) AS entry))).entry"
    results = links.groupBy(*site).agg(
        expr(in_rank_order.format("title, link, snippet, rank AS pos")).alias("found")
    )
    pages = texts.groupBy(*site).agg(
        expr(in_rank_order.format("url, text")).alias("read")
    )
    return (
        sites.join(results.join(pages, site, "left"), site, "left")
        .withColumns(
            {
                "results": coalesce("results", "found", array()),
                "pages": coalesce("pages", "read", array()),
            }
        )
        .drop("found", "read")
    )


def store_entries(evidence: DataFrame) -> DataFrame:
    """The fresh evidence as entries of the evidence store."""
    value = to_json_object(
        "query_key", "queries", "results", col("pages").alias("page_texts")
    )
    return with_search_terms(evidence.where("origin = 'fresh'")).select(
        lit("evidence").alias("cache_name"),
        col("site_key").alias("cache_key"),
        value.alias("cache_value"),
    )


def build_evidence_lists(evidence: DataFrame) -> DataFrame:
    """Each site's evidence as four lists of texts."""
    return evidence.selectExpr(
        *get_site_key_columns(evidence),
        "site_key",
        "origin",
        "results.title AS titles",
        "results.link AS links",
        "pages.url AS page_urls",
        "pages.text AS page_texts",
    )


def format_source_lines(lists: DataFrame, k: int = PRINTED_SOURCES) -> DataFrame:
    """The first ``k`` links of each site in ``evidence_lists``, with the ``line`` that the report prints."""
    return lists.selectExpr(
        "*", f"posexplode(slice(links, 1, {k})) AS (place, link)"
    ).selectExpr(
        "country",
        "place + 1 AS source_no",
        "facility",
        "link",
        SOURCE_LINE.format(title="get(titles, place)", link="link") + " AS line",
    )
