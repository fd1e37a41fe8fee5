"""Site blurbs (short descriptions): cache keys, writer prompts, and validation of the generated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
)

from beamledger.functions.markup import to_json_object
from beamledger.functions.text import SPACE, truncate_text, strip
from beamledger.plans.editions import crawl_scoped_key
from beamledger.plans.evidence import EVIDENCE_LISTS
from beamledger.plans.sites import SITE_KEY, get_site_key_columns

DEFAULT_WRITER = "writer-1"
BLURB_CHARACTERS = 1_800
FEWEST_SENTENCES, MOST_SENTENCES = 6, 10

_WRITER_INSTRUCTIONS = (
    f"Describe this medical cyclotron site for a report, in {FEWEST_SENTENCES} to {MOST_SENTENCES} sentences. "
    "State only what the JSON below says, and call missing details unknown. Name radiopharmaceuticals only if "
    "the web evidence does. Follow each statement from the web evidence with [source: URL].\n\n"
)
_CITATION_PATTERN = rf"\[source: ([^\]{SPACE}]++)\]"
_SENTENCE_END_PATTERN = rf"[.!?]{SPACE}"


def blurb_key(writer: str, web_evidence: bool) -> Column:
    """Build a site's cache key. Includes the writer and web evidence flag, so changing either regenerates the blurb."""
    settings = lit(f"web={int(web_evidence)}|model={writer}")
    return concat_ws("|", *SITE_KEY, coalesce("top_city", lit("None")), settings)


def with_stored_blurb(
    sites: DataFrame, cache_df: DataFrame, writer: str, web_evidence: bool
) -> DataFrame:
    """Add ``blurb_key`` and the cached ``stored_blurb``, which is null if the cache entry is missing or empty."""
    cached_blurbs = cache_df.where("cache_value != ''").selectExpr(
        "cache_key AS blurb_key", "cache_value AS stored_blurb"
    )
    return sites.withColumn("blurb_key", blurb_key(writer, web_evidence)).join(
        cached_blurbs, "blurb_key", "left"
    )


def with_facts(sites: DataFrame, evidence: DataFrame | None = None) -> DataFrame:
    """Add ``facts``, a JSON object of all site data, and the evidence list columns if ``evidence`` is given."""
    key_columns = get_site_key_columns(sites)
    fact_columns = sites.drop("crawl_no").columns
    if evidence is None:
        return sites.withColumn("facts", to_json_object(*fact_columns))
    facts = to_json_object(*fact_columns, struct(*EVIDENCE_LISTS).alias("web_evidence"))
    return sites.join(
        evidence.select(*key_columns, *EVIDENCE_LISTS), key_columns
    ).withColumn("facts", facts)


def build_writer_requests(sites: DataFrame) -> DataFrame:
    """Build one ``request`` and ``prompt`` per uncached blurb key, using the facts from its earliest crawl."""
    return (
        sites.where("stored_blurb IS NULL")
        .groupBy(col("blurb_key").alias("request"))
        .agg(
            concat(
                lit(_WRITER_INSTRUCTIONS),
                F.min(struct(*crawl_scoped_key(sites, "facts")))["facts"],
            ).alias("prompt")
        )
    )


def with_blurb(sites: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``blurb`` (the cached text, or else the truncated writer answer) and its ``origin``: cache, reply or none."""
    non_empty_answers = answers.withColumn("body", strip("body")).where("body != ''")
    origin_sql = "CASE WHEN stored_blurb IS NOT NULL THEN 'cache' WHEN body IS NOT NULL THEN 'reply' ELSE 'none' END"
    return (
        sites.join(
            non_empty_answers.withColumn(
                "body", truncate_text(col("body"), BLURB_CHARACTERS)
            ),
            "blurb_key",
            "left",
        )
        .withColumns(
            {"blurb": coalesce("stored_blurb", "body"), "origin": expr(origin_sql)}
        )
        .drop("stored_blurb", "body")
    )


def build_store_entries(blurbs: DataFrame) -> DataFrame:
    """Convert newly generated blurbs to blurb cache entries."""
    return blurbs.where("origin = 'reply'").selectExpr(
        "'blurb' AS cache_name", "blurb_key AS cache_key", "blurb AS cache_value"
    )


def extract_cited_urls(blurb: Column | str) -> Column:
    """Extract the URL from every ``[source: URL]`` citation in a blurb."""
    return regexp_extract_all(blurb, lit(_CITATION_PATTERN), 1)


def check_citations(blurbs: DataFrame, evidence: DataFrame) -> DataFrame:
    """Count citations per site and ``url``, and flag URLs that appear in the site's evidence as ``supported``."""
    return (
        blurbs.select(*SITE_KEY, explode(extract_cited_urls("blurb")).alias("url"))
        .groupBy(*SITE_KEY, "url")
        .agg(count("*").cast("int").alias("citations"))
        .join(evidence, SITE_KEY)
        .selectExpr(
            *SITE_KEY,
            "url",
            "citations",
            "array_contains(concat(links, page_urls), url) IS TRUE AS supported",
        )
    )


def validate_blurbs(blurbs: DataFrame, evidence: DataFrame) -> DataFrame:
    """Check that each ``blurb`` has the required number of sentences and cites only URLs from the site's evidence.

    Citations are removed, the text is split at '.', '!' or '?' followed by whitespace, and each segment containing
    a letter or digit counts as a sentence. ``cut_off`` flags truncated blurbs. A blurb without citations can pass.
    """
    segments = split(
        regexp_replace("blurb", _CITATION_PATTERN, " "), _SENTENCE_END_PATTERN
    )
    cited_urls = extract_cited_urls("blurb")
    evidence_urls = concat("links", "page_urls")
    metrics_df = blurbs.join(evidence.drop("origin"), SITE_KEY).select(
        *SITE_KEY,
        "origin",
        size(F.filter(segments, lambda segment: segment.rlike(r"[\p{L}\p{N}]"))).alias(
            "sentences"
        ),
        col("blurb").endswith("…").alias("cut_off"),
        size(cited_urls).alias("citations"),
        size(
            F.filter(cited_urls, lambda url: array_position(evidence_urls, url) == 0)
        ).alias("unsupported"),
        (size(evidence_urls) > 0).alias("has_evidence"),
    )
    passed = col("sentences").between(FEWEST_SENTENCES, MOST_SENTENCES) & (
        col("unsupported") == 0
    )
    return metrics_df.withColumn("passed", passed)
