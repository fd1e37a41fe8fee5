"""Report rendering: printable HTML with one world summary page and one page per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from beamledger.functions.markup import escape_html
from beamledger.operators.ranking import first_row_per_group, with_row_number
from beamledger.plans.editions import crawl_scoped_key
from beamledger.plans.evidence import SOURCE_LINE
from beamledger.plans.report import (
    FIGURES,
    PLURALS,
    summary_text,
    split_into_two_columns,
)

TITLE = "Medical cyclotrons of the world"

_HTML_HEAD = (
    f'<!DOCTYPE html><meta charset="utf-8"><title>{TITLE}</title><style>body{{font-family:sans-serif}}'
    "section{break-after:page}p{white-space:pre-line}td,th{padding:0 .6em;text-align:left}svg{max-height:10cm}</style>"
)
# Heading and column headers of each world table. The headers are repeated for the left and right halves.
_WORLD_TABLES = {
    "top_countries": ("Top countries", {"item": "Country", "count": "Machines"}),
    "top_manufacturers": (
        "Top manufacturers",
        {"item": "Manufacturer", "count": "Machines"},
    ),
    "energy_by_country": (
        "Proton energy in MeV",
        {
            "item": "Country",
            "count": "Values",
            "min": "Least",
            "median": "Median",
            "max": "Greatest",
        },
    ),
}


def render_report_pages(
    world_df: DataFrame,
    sections: DataFrame,
    overview: DataFrame | None = None,
    svg_maps: DataFrame | None = None,
) -> DataFrame:
    """Return ``page_no``, ``title`` and ``html`` per page. In order, the pages form one document, or one per crawl.

    Countries are sorted by request number if present, otherwise by name. With ``overview``, each country page
    describes the top site; if ``svg_maps`` is also given, it includes the map.
    """
    partition_columns = crawl_scoped_key(sections)
    sort_columns = [
        name for name in ("request_no", "scope") if name in sections.columns
    ]
    page_key = [*partition_columns, *sort_columns]
    tables = [
        _render_table(
            dimension,
            f"Top {plural}",
            [dimension.capitalize(), "Machines"],
            "rank",
            ["item", "machines"],
        )
        for dimension, plural in PLURALS.items()
    ]
    summary_metrics = [
        expr(f"max({name}) FILTER (WHERE section = 'summary') AS {name}")
        for name in FIGURES
    ]
    countries = sections.groupBy(*page_key).agg(
        concat(*tables).alias("tables"), *summary_metrics
    )
    html_parts = [
        _html_element("h1", escape_html("scope")),
        _html_element("p", summary_text()),
        col("tables"),
    ]
    if overview is not None:
        details_df = (
            overview
            if svg_maps is None
            else overview.join(svg_maps, [*partition_columns, "country"], "left")
        )
        # Requested countries match case-insensitively; the spelling with the most machines supplies the map and top site.
        key_fn = lower if "request_no" in page_key else col
        details_df = first_row_per_group(
            details_df.withColumn("key", key_fn("country")),
            [*partition_columns, "key"],
            [desc("machines"), "country"],
        )
        countries = countries.withColumn("key", key_fn("scope")).join(
            details_df.drop("machines"), [*partition_columns, "key"], "left"
        )
        html_parts += [*([] if svg_maps is None else [col("svg")]), *_render_top_site()]
    # Rank only the keys so that the page content, including the SVG maps, stays distributed across tasks.
    page_numbers = with_row_number(
        sections.select(*page_key).distinct(), partition_columns, sort_columns
    )
    html = _html_element("section", concat_ws("", *html_parts))
    return _render_world_page(world_df).union(
        countries.join(page_numbers, page_key).select(
            *partition_columns, col("rank") + 1, "scope", html
        )
    )


def _render_world_page(world_df: DataFrame) -> DataFrame:
    tables = []
    for section, (heading, column_headers) in _WORLD_TABLES.items():
        columns = [
            f"{side}_{column}"
            for side in ("left", "right")
            for column in column_headers
        ]
        tables.append(
            _render_table(
                section, heading, [*column_headers.values()] * 2, "line_no", columns
            )
        )
    html = concat(
        lit(_HTML_HEAD),
        _html_element("section", concat(_html_element("h1", lit(TITLE)), *tables)),
    )
    grouped_lines = split_into_two_columns(world_df).groupBy(
        *crawl_scoped_key(world_df)
    )
    return grouped_lines.agg(
        expr("1L AS page_no"), lit(TITLE).alias("title"), html.alias("html")
    )


def _render_table(
    section: str, heading: str, headers: list[str], sort_column: str, columns: list[str]
) -> Column:
    """Return an aggregate expression that renders a section's rows (at most ten) as an HTML table."""
    cells = [
        _html_element("td", escape_html(expr(f"coalesce(string({column}), '')")))
        for column in columns
    ]
    row = when(
        col("section") == section,
        struct(sort_column, _html_element("tr", concat(*cells)).alias("html")),
    )
    header_html = (
        f"<h2>{heading}</h2><table><tr>"
        + "".join(f"<th>{header}</th>" for header in headers)
        + "</tr>"
    )
    return concat(
        lit(header_html),
        array_join(sort_array(collect_list(row))["html"], ""),
        lit("</table>"),
    )


def _render_top_site() -> list[Column]:
    line_sql = SOURCE_LINE.format(title="title", link="link")
    sources = expr(
        f"nullif(array_join(zip_with(source_titles, source_links, (title, link) -> {line_sql}), '\\n'), '')"
    )
    return [
        _html_element("h2", concat(lit("Top site: "), escape_html("facility"))),
        _html_element("p", escape_html("blurb")),
        _html_element("p", escape_html(sources)),
    ]


def _html_element(tag: str, content: Column) -> Column:
    """Wrap ``content`` in an HTML element, or return null if the content is null."""
    return concat(lit(f"<{tag}>"), content, lit(f"</{tag}>"))
