"""Build the report's tables and text: three world tables and one section per country.

``group_cols`` lists columns, such as ``crawl_no``, that distinguish multiple registries processed in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    format_string,
    lit,
    lower,
)

from beamledger.functions.numbers import format_decimal
from beamledger.functions.text import WHITE_SPACE
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure
from beamledger.operators.ranking import top_k
from beamledger.plans import profiles
from beamledger.plans.editions import crawl_scoped_key
from beamledger.plans.profiles import ENERGY_FIGURES, SECTION_DIMENSIONS
from beamledger.sources.tables import create_numbered_table

PRINTED_ROWS = 10
REPORT_DIMENSIONS = (*SECTION_DIMENSIONS, "energy")
FIGURES = ("machines", "cities", "facilities", *ENERGY_FIGURES)
PLURALS = {
    "city": "cities",
    "facility": "facilities",
    "manufacturer": "manufacturers",
    "model": "models",
}


def world_tables(
    value_counts: Measured, totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top countries, manufacturers and countries by energy count as ``section``, ``rank``, ``item`` rows."""
    manufacturers = (
        value_counts.frame.where("dimension = 'manufacturer'")
        .groupBy(*group_cols, "item")
        .agg(F.sum("machines").alias("machines"))
    )
    order_by = [desc("machines"), "item"]
    sections = {
        "top_countries": top_k(
            totals.selectExpr(*group_cols, "country AS item", "machines"),
            group_cols,
            order_by,
            PRINTED_ROWS,
        ),
        "top_manufacturers": top_k(manufacturers, group_cols, order_by, PRINTED_ROWS),
        "energy_by_country": profiles.compare_country_energies(
            totals, PRINTED_ROWS, group_cols
        ).withColumnRenamed("country", "item"),
    }
    tables = [
        table.selectExpr("*", f"'{name}' AS section", "'world' AS scope")
        for name, table in sections.items()
    ]
    return _union_tables(tables, group_cols)


def country_sections(
    value_counts: Measured, totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build each country's summary row and four top-k lists, with the country as ``scope``."""
    summaries = totals.selectExpr(
        "*", "'summary' AS section", "1 AS rank", "country AS item"
    )
    top_values = profiles.rank_top_values(
        value_counts, SECTION_DIMENSIONS, PRINTED_ROWS, [*group_cols, "country"]
    )
    tables = [summaries, top_values.withColumnRenamed("dimension", "section")]
    return _union_tables(
        [table.withColumnRenamed("country", "scope") for table in tables], group_cols
    )


def clean_requests(countries: Sequence[str], limit: int = 0) -> list[str]:
    """Trim and deduplicate the requested countries, drop blanks, and keep the first ``limit`` (0 keeps all)."""
    distinct = dict.fromkeys(country.strip(WHITE_SPACE) for country in countries)
    return [country for country in distinct if country][: limit or None]


def select_requested_counts(
    value_counts: Measured, requests: Sequence[str], group_cols: Sequence[str] = ()
) -> Measured:
    """Aggregate value counts per request and ``request_no``, combining the countries that match it ignoring case."""
    requests_df = create_numbered_table(
        value_counts.frame.sparkSession, requests, "request_no", "request"
    )
    return measure(
        value_counts.frame.join(
            broadcast(requests_df), lower("country") == lower("request")
        )
        .groupBy(
            *group_cols,
            "request_no",
            col("request").alias("country"),
            "dimension",
            "item",
            "sub_item",
            "energy_num",
        )
        .agg(F.sum("machines").alias("machines"), F.min("first_row").alias("first_row"))
    )


def limit_countries(
    sections: DataFrame, totals: DataFrame, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the sections of the first ``limit`` countries in code-point order."""
    selected_countries = top_k(
        totals.selectExpr(*group_cols, "country AS scope"), group_cols, ["scope"], limit
    )
    return lookup_join(
        sections, selected_countries, [*group_cols, "scope"], "semi"
    ).select(*sections.columns)


def split_into_two_columns(world_tables: DataFrame) -> DataFrame:
    """Split each world table into two side-by-side halves, with any extra row on the left."""
    table_key = crawl_scoped_key(world_tables, "section")
    half = ceil(F.count("*").over(Window.partitionBy(*table_key)) / 2).cast("int")
    display_exprs = {
        "item": "item",
        "count": "coalesce(machines, energy_count)",
        "min": "energy_min",
        "median": "energy_median",
        "max": "energy_max",
    }
    agg_exprs = [
        expr(f"max({value}) FILTER (WHERE rank {operator} half) AS {side}_{name}")
        for side, operator in (("left", "<="), ("right", ">"))
        for name, value in display_exprs.items()
    ]
    return (
        world_tables.withColumn("half", half)
        .groupBy(*table_key, expr("(rank - 1) % half + 1 AS line_no"))
        .agg(*agg_exprs)
    )


def summary_text() -> Column:
    """Format a country's totals as the three-line header of its section."""
    return format_string(
        "Total cyclotrons (rows): %d\n"
        "Energy stats (MeV): {'count_numeric': %d, 'min': %s, 'median': %s, 'max': %s}\n"
        "Unique cities: %d, Unique facilities: %d",
        "machines",
        *_format_energies(),
        "cities",
        "facilities",
    )


def render_text_reports(value_counts: Measured, k: int = PRINTED_ROWS) -> DataFrame:
    """Render a plain-text ``report`` per country with its totals and top ``k`` values in four dimensions."""
    header = format_string(
        "Country: %s\nTotal cyclotrons (rows): %d\nUnique cities: %d\nUnique facilities: %d\n"
        "Energy (MeV) numeric count=%d, min=%s, median=%s, max=%s",
        "country",
        "machines",
        "cities",
        "facilities",
        *_format_energies(),
    )
    list_cols = {dimension: f"top_{plural}" for dimension, plural in PLURALS.items()}
    lines_template = (
        "transform(top_{}, entry -> '- ' || entry.item || ': ' || entry.machines)"
    )
    blocks = [
        concat_ws("\n", lit(f"Top {k} {name}"), expr(lines_template.format(name)))
        for name in PLURALS.values()
    ]
    nested = profiles.with_nested_lists(
        profiles.compute_totals(value_counts),
        profiles.rank_top_values(value_counts, list(list_cols), k),
        list_cols,
    )
    return nested.select("country", concat_ws("\n\n", header, *blocks).alias("report"))


def _format_energies() -> list[Column]:
    count, *energies = map(col, ENERGY_FIGURES)
    return [
        count,
        *[coalesce(format_decimal(energy), lit("None")) for energy in energies],
    ]


def _union_tables(tables: Sequence[DataFrame], group_cols: Sequence[str]) -> DataFrame:
    """Union the tables, filling missing metric columns with nulls."""

    def align_schema(table: DataFrame) -> DataFrame:
        metric_exprs = [
            name if name in table.columns else f"bigint(NULL) AS {name}"
            for name in FIGURES
        ]
        return table.selectExpr(
            *group_cols, "section", "scope", "rank", "item", *metric_exprs
        )

    return reduce(DataFrame.union, map(align_schema, tables))
