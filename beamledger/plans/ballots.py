"""Select from any number of canonical names using a resolver with a limited prompt size.

The canonical names are paginated, and a *ballot* pairs one request's question with one page. The names selected from
different pages are the request's *nominees*. They are paginated and resubmitted until only one remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    md5,
    regexp_replace,
    sort_array,
    when,
)

from beamledger.functions.names import match_key
from beamledger.functions.similarity import score
from beamledger.functions.text import unquote
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured
from beamledger.operators.pagination import paginate
from beamledger.operators.ranking import first_row_per_group, with_row_number
from beamledger.session import get_shuffle_partitions

PAGE_SIZE = 1_000

_PAGES_PER_RUN = 64


def paginate_names(
    names: DataFrame, page_size: int = PAGE_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Pack each group's distinct ``canon`` names, in code-point order, into as few pages as possible.

    Each page has a ``page_no``, a ``names`` array, the rendered ``options`` text, and its MD5 hash ``page_digest``.
    """
    entries = (
        names.select(*by, "canon")
        .distinct()
        .withColumn("entry", concat(lit("- "), "canon"))
    )
    options = array_join(sort_array(collect_list("entry")), "\n")
    return (
        paginate(entries, "entry", page_size, by)
        .groupBy(*by, "page_no")
        .agg(sort_array(collect_list("canon")).alias("names"), options.alias("options"))
        .withColumn("page_digest", md5("options"))
    )


def build_request_parts(requests: Measured, pages: DataFrame) -> DataFrame:
    """Union the questions and pages into one table from which any prompt can be assembled."""
    questions = with_row_number(requests, [], ["request"], "part_no")
    return questions.selectExpr(
        "'request' AS kind", "part_no", "request", "prompt AS question"
    ).unionByName(
        pages.selectExpr(
            "'page' AS kind", "page_no AS part_no", "size(names) AS names", "options"
        ),
        allowMissingColumns=True,
    )


def build_initial_ballots(questions: DataFrame, pages: Measured) -> DataFrame:
    """Pair every ``label`` with every page's ``page_digest``, distributing each label's pages across tasks."""
    page_ranges = questions.select(
        "label",
        expr(f"explode(sequence(1L, {max(pages.rows, 1)}L, {_PAGES_PER_RUN}L)) AS run"),
    )
    label_pages = page_ranges.repartition(
        get_shuffle_partitions(questions.sparkSession), "label", "run"
    ).select(
        "label",
        expr(
            f"explode(sequence(run, run + {min(_PAGES_PER_RUN, max(pages.rows, 1)) - 1})) AS page_no"
        ),
    )
    digests = pages.view(lambda df: df.select("page_no", "page_digest"))
    return lookup_join(label_pages, digests, "page_no", "inner").drop("page_no")


def ballot_key() -> Column:
    """Return a ballot's log key. It uses the page's content hash, so an unchanged page is never resubmitted."""
    return concat_ws(" ", "page_digest", "label")


def with_prompts(ballots: DataFrame, questions: Measured, pages: Measured) -> DataFrame:
    """Return the ``request`` and assembled ``prompt`` for each ballot."""
    prompt_parts = lookup_join(
        lookup_join(ballots, questions, "label"),
        _pages_by_digest(pages, "options"),
        "page_digest",
    )
    return prompt_parts.select(
        "request",
        concat("question", lit("\n\nThe canon:\n"), "options").alias("prompt"),
    )


def parse_votes(ballots: DataFrame, answers: DataFrame, pages: Measured) -> DataFrame:
    """Return each ballot's ``label``, answer ``body`` (null on failure), and ``nominee`` if the answer matches an option.

    Matching ignores surrounding quotes, whitespace and a leading list marker.
    """

    def normalize(text: Column) -> Column:
        return unquote(regexp_replace(unquote(text), "^- ", ""))

    ballots_with_answers = lookup_join(
        ballots.join(answers, "request", "left"),
        _pages_by_digest(pages, "names"),
        "page_digest",
    )
    normalized_match = get(
        F.filter("names", lambda name: normalize(name) == col("stated")), 0
    )
    nominee = when(array_contains("names", col("body")), col("body")).when(
        col("stated") != "", normalized_match
    )
    return ballots_with_answers.withColumn("stated", normalize(col("body"))).select(
        "label", "body", nominee.alias("nominee")
    )


def count_votes(votes: DataFrame) -> DataFrame:
    """Return, per ``label``, whether any ballot ``failed``, the number of ``nominees``, and the top answer ``body``.

    The top answer is a nominee if there is one, otherwise the most frequent proposal. Ties break by code-point order.
    """
    vote_counts = votes.groupBy(
        "label", "nominee", coalesce("nominee", "body").alias("body")
    ).count()
    return vote_counts.groupBy("label").agg(
        expr("bool_or(body IS NULL) AS failed"),
        expr("count(nominee) AS nominees"),
        expr("min(struct(nominee IS NULL, -`count`, body)).body AS body"),
    )


def pick_most_similar(nominees: DataFrame) -> DataFrame:
    """Return the ``canon`` name most similar to each ``label`` as its answer ``body``."""
    scored_df = nominees.withColumn(
        "score", score(match_key("label"), match_key("canon"))
    )
    return first_row_per_group(
        scored_df, ["label"], [desc("score"), "canon"]
    ).selectExpr("label", "canon AS body")


def _pages_by_digest(pages: Measured, column: str) -> Measured:
    """Deduplicate pages by digest, since different labels may have identical pages of nominees."""
    return pages.bound(
        pages.frame.select("page_digest", column).dropDuplicates(["page_digest"])
    )
