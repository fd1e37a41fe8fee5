"""Country name resolution using the country list, then stored decisions, then validated external resolver answers."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    count,
    create_map,
    expr,
    from_json,
    lit,
    lower,
    regexp_like,
    try_element_at,
    when,
)

from beamledger.functions.text import stated_value, unquote
from beamledger.operators.lineage import collect_bounded, prevent_inlining

# Subnational regions that the registry lists as countries.
REGIONS = {"dubai": "United Arab Emirates", "northern ireland": "United Kingdom"}

_MAX_COUNTRIES = 2_000
_COUNTRY_SCHEMA = "struct<name: string, iso3: string>"
_METHOD_SQL = "CASE WHEN listed.candidates = 1 THEN 'matched' WHEN decided IS NOT NULL THEN 'stored' ELSE 'raw' END"


class CountryList:
    """Country reference data (names, codes, aliases and regex patterns) embedded in column expressions.

    The list is small and its size limit is enforced, so matching needs no join and also works on streaming DataFrames.
    """

    def __init__(self, country_names: DataFrame) -> None:
        spellings_sql = (
            "array_compact(concat(array(iso3, name_short), coalesce(aliases, array())))"
        )
        countries_df = country_names.selectExpr(
            "*",
            f"array_distinct(transform({spellings_sql}, s -> lower(s))) AS spellings",
        )
        by_spelling, patterns = defaultdict(list), []
        for row in collect_bounded(
            countries_df, _MAX_COUNTRIES, "countries in the country list"
        ):
            country = {"name": row.name_short, "iso3": row.iso3}
            for spelling in row.spellings:
                by_spelling[spelling].append(country)
            if row.name_regex is not None:
                is_literal = row.name_regex.replace(" ", "").isalnum()
                patterns.append(
                    {"country": country, "pattern": row.name_regex, "plain": is_literal}
                )
        self._by_spelling = from_json(
            lit(json.dumps(by_spelling)), f"map<string, array<{_COUNTRY_SCHEMA}>>"
        )
        self._patterns = from_json(
            lit(json.dumps(patterns)),
            f"array<struct<country: {_COUNTRY_SCHEMA}, pattern: string, plain: boolean>>",
        )

    def candidates(self, lowercase_text: Column) -> Column:
        """Return the countries whose code, name or alias equals ``lowercase_text``, falling back to pattern matches."""

        def matches_pattern(entry: Column) -> Column:
            regex_match = regexp_like(
                lowercase_text, concat(lit("(?d)"), entry.pattern)
            )
            return when(entry.plain, contains(lowercase_text, entry.pattern)).otherwise(
                regex_match
            )

        pattern_matches = F.filter(self._patterns, matches_pattern)["country"]
        return when(
            lowercase_text.isNotNull(),
            coalesce(
                try_element_at(self._by_spelling, lowercase_text), pattern_matches
            ),
        )

    def match(self, df: DataFrame, text: Column | str, output_column: str) -> DataFrame:
        """Add a struct column with the number of ``candidates`` and, for a unique match, its ``name`` and ``iso3``."""
        unique_match_sql = "if(size(_found) = 1, _found[0], NULL)"
        return (
            df.select("*", prevent_inlining(lower(text)).alias("_lowered"))
            .select(
                "*", prevent_inlining(self.candidates(col("_lowered"))).alias("_found")
            )
            .withColumn(
                output_column,
                expr(
                    f"struct(size(_found) AS candidates, {unique_match_sql}.name AS name, {unique_match_sql}.iso3 AS iso3)"
                ),
            )
            .drop("_lowered", "_found")
        )


def count_country_spellings(registry: DataFrame) -> DataFrame:
    """Count ``machines`` per country spelling (``country_raw``) in a raw registry, ignoring nulls and placeholders."""
    raw_counts = registry.groupBy("country").agg(count("*").alias("machines"))
    return (
        raw_counts.select(
            prevent_inlining(stated_value("country")).alias("country_raw"), "machines"
        )
        .where("country_raw IS NOT NULL")
        .groupBy("country_raw")
        .agg(F.sum("machines").alias("machines"))
    )


def resolve_countries(
    spellings: DataFrame, countries: CountryList, decisions: DataFrame
) -> DataFrame:
    """Add ``lookup``, ``candidates``, ``country``, ``country_iso3`` and ``method`` for each ``country_raw``.

    The method is 'matched' if the list has exactly one candidate, 'stored' if there is a stored decision, and 'raw'
    if the spelling remains unresolved.
    """
    region_map = create_map(
        *[lit(text) for region in REGIONS.items() for text in region]
    )
    lookup_key = coalesce(
        try_element_at(region_map, lower("country_raw")), "country_raw"
    )
    stored_decisions = decisions.where("cache_name = 'country'").selectExpr(
        "cache_key AS lookup", "cache_value AS decided"
    )
    matched_df = countries.match(
        spellings.withColumn("lookup", lookup_key), "lookup", "listed"
    )
    return matched_df.join(
        countries.match(stored_decisions, "decided", "as_decided"), "lookup", "left"
    ).selectExpr(
        *spellings.columns,
        "lookup",
        "listed.candidates",
        "coalesce(listed.name, decided, lookup) AS country",
        "coalesce(listed.iso3, as_decided.iso3) AS country_iso3",
        f"{_METHOD_SQL} AS method",
    )


def apply_answers(
    resolved_df: DataFrame, answers: DataFrame, countries: CountryList
) -> DataFrame:
    """Apply resolver answers (``body``, joined on ``lookup``) to 'raw' spellings and set their method to 'reply'.

    The ``answer`` is ``accepted`` only if it matches the country list. Otherwise the spelling is left unchanged.
    """
    answer = when(col("method") == "raw", unquote("body"))
    joined_df = resolved_df.join(answers, "lookup", "left").withColumn("answer", answer)
    return (
        countries.match(joined_df, "answer", "as_answered")
        .withColumns(
            {
                "accepted": expr("as_answered.iso3 IS NOT NULL"),
                "country": coalesce("as_answered.name", "country"),
                "country_iso3": coalesce("as_answered.iso3", "country_iso3"),
                "method": expr("if(answer IS NULL, method, 'reply')"),
            }
        )
        .drop("body", "as_answered")
    )
