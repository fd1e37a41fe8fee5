"""Parse scraped table rows into registry entries and compute per-page audit metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    posexplode,
    size,
    xxhash64,
)

from beamledger.functions import cells
from beamledger.functions.numbers import order_independent_digest
from beamledger.operators.lineage import Measured, prevent_inlining, measure
from beamledger.operators.ranking import first_row_per_group, with_row_number, with_lag
from beamledger.schemas import FIELDS

REGISTRY_ORDER = ("country", "city", "page_id", "row_no")

_FIELD_COUNT = len(FIELDS)
_STATUS_SQL = (
    f"CASE WHEN tokens = 0 THEN 'empty' WHEN tokens < {_FIELD_COUNT} THEN 'short' "
    f"WHEN tokens = {_FIELD_COUNT} THEN 'exact' ELSE 'trimmed' END"
)


def cell_tokens(scraped: DataFrame) -> DataFrame:
    """Explode each distinct scraped row into one row per token."""
    tokens = arrays_zip(
        cells.tokenize_cells("cells").alias("token"),
        cells.extract_label_prefixes("cells").alias("prefix"),
    )
    return (
        scraped.select("page_id", "row_no", "cells")
        .distinct()
        .select("page_id", "row_no", posexplode(tokens).alias("place", "piece"))
        .selectExpr(
            "page_id",
            "row_no",
            "place + 1 AS token_no",
            "piece.token",
            "piece.prefix != '' AS had_prefix",
        )
    )


def align_cells(scraped: DataFrame) -> DataFrame:
    """Replace ``cells`` with the six fields, their ``fingerprint`` and alignment metadata.

    ``status`` is 'empty' or 'short' for a row with too few tokens, which gets null fields; 'exact' for six
    tokens; and 'trimmed' where the six most plausible consecutive tokens were chosen. Supports streaming input.
    """
    passthrough_cols = [name for name in scraped.columns if name != "cells"]
    return (
        scraped.select(
            *passthrough_cols,
            prevent_inlining(cells.tokenize_cells("cells")).alias("found"),
        )
        .withColumns(
            {
                "tokens": size("found"),
                "best": cells.find_best_window(col("found"), _FIELD_COUNT),
            }
        )
        .withColumn("fields", F.slice("found", col("best.first_token"), _FIELD_COUNT))
        .withColumn("fingerprint", cells.fingerprint("fields"))
        .selectExpr(
            *passthrough_cols,
            "tokens",
            f"{_STATUS_SQL} AS status",
            "best.first_token",
            "best.badness",
            "fingerprint",
            *[f"fields[{index}] AS {field}" for index, field in enumerate(FIELDS)],
        )
    )


def sightings(aligned: DataFrame) -> DataFrame:
    """Filter ``align_cells`` output to the rows that contain a registry entry."""
    return aligned.where(col("tokens") >= _FIELD_COUNT)


def deduplicate_crawl_entries(aligned: DataFrame) -> DataFrame:
    """Deduplicate entries within each crawl, keeping the first occurrence."""
    return first_row_per_group(
        sightings(aligned), ["crawl_no", "fingerprint"], ["page_id", "row_no"]
    )


def build_raw_registries(scraped: DataFrame) -> DataFrame:
    """Build each crawl's raw registry: its distinct entries with the page and row of their first occurrence."""
    return deduplicate_crawl_entries(align_cells(scraped)).select(
        "crawl_no", "fingerprint", "page_id", "row_no", *FIELDS
    )


def rows_digest(*content_cols: str) -> Column:
    """Return an aggregate ``digest`` of scraped rows, hashing their ids and ``content_cols``."""
    return order_independent_digest(xxhash64("page_id", "row_no", *content_cols)).alias(
        "digest"
    )


def with_sort_no(registries: DataFrame | Measured) -> DataFrame:
    """Add each entry's 1-based sort position within its crawl to ``build_raw_registries`` output."""
    numbered = with_row_number(registries, ["crawl_no"], REGISTRY_ORDER, "sort_no")
    return numbered.select(
        "crawl_no", "fingerprint", "sort_no", "page_id", "row_no", *FIELDS
    )


def audit_pages(scraped: DataFrame) -> DataFrame:
    """Count each page's rows by outcome and flag pages with the same entries as the previous page."""
    page_key = ["crawl_no", "page_id"]
    distinct_rows = scraped.groupBy(*page_key, "row_no", "cells").agg(
        count("*").alias("copies")
    )
    aligned = measure(
        align_cells(distinct_rows).select(
            *page_key, "row_no", "copies", "tokens", "status", "fingerprint"
        )
    )
    row_counts = aligned.frame.groupBy(*page_key).agg(
        expr("sum(copies) AS delivered"),
        expr("count_if(status = 'empty') AS empty_rows"),
        expr("count_if(status = 'short') AS short_rows"),
        expr("count(fingerprint) AS aligned_rows"),
    )
    deduplicated_counts = (
        deduplicate_crawl_entries(aligned.frame)
        .groupBy(*page_key)
        .agg(count("*").alias("kept_rows"))
    )
    # Compare pages by a 128-bit digest of their numbered fingerprints to avoid collecting their rows.
    digests = (
        with_row_number(aligned.view(sightings), page_key, ["row_no"], "place")
        .groupBy(*page_key)
        .agg(
            expr(
                "array(bit_xor(xxhash64(place, fingerprint)), bit_xor(xxhash64(fingerprint, place))) AS digest"
            )
        )
    )
    pages = (
        row_counts.join(deduplicated_counts, page_key, "left")
        .join(digests, page_key, "left")
        .fillna({"kept_rows": 0})
    )
    return with_lag(
        pages, ["crawl_no"], ["page_id"], "digest", "previous_digest"
    ).selectExpr(
        *page_key,
        "delivered",
        "empty_rows",
        "short_rows",
        "aligned_rows - kept_rows AS repeat_rows",
        "kept_rows",
        "coalesce(digest = previous_digest, false) AS stalled",
    )
