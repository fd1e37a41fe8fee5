"""Derive the trigrams a text must contain for a regex to match it."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit

# A subexpression that matches more strings than this is treated as matching anything.
_MAX_EXACT_STRINGS = 16

# Syntax that Spark's Java regex engine and Python's parser both accept but interpret differently.
_AMBIGUOUS_SYNTAX = re.compile(r"&&|\\[v0]|\[(?:\\.|[^\]\\])*\[|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query on a text's lowercased trigrams. ``terms`` are ANDed if ``every`` is true, otherwise ORed."""

    every: bool
    terms: frozenset[TrigramQuery | str]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query; empty if it matches every text."""
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def holds(self, trigrams: Column) -> Column:
        """Build a Spark predicate that evaluates the query against an array of trigrams."""
        terms = sorted(
            self.terms,
            key=lambda term: [term] if isinstance(term, str) else sorted(term.trigrams),
        )
        predicates = [
            (
                array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds(trigrams)
            )
            for term in terms
        ]
        return reduce(and_ if self.every else or_, predicates, lit(self.every))


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query satisfied by every text that contains a match for ``pattern``.

    Returns ``MATCH_ALL`` if the pattern has no required trigrams or uses unsupported syntax.
    Only ASCII characters are used, because their lowercase form does not depend on context.
    """
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a node sequence matches if there are few, otherwise a query that all matches satisfy."""
    strings, conjuncts = {""}, []
    for node in nodes:
        node_result = _analyze_node(*node)
        if isinstance(node_result, TrigramQuery):
            conjuncts, strings = [*conjuncts, _as_query(strings), node_result], {""}
        elif len(strings) * len(node_result) > _MAX_EXACT_STRINGS:
            conjuncts, strings = [*conjuncts, _as_query(strings)], node_result
        else:
            strings = {prefix + suffix for prefix in strings for suffix in node_result}
    return (
        _combine_queries(True, [*conjuncts, _as_query(strings)])
        if conjuncts
        else strings
    )


def _analyze_node(opcode, argument) -> set[str] | TrigramQuery:
    match opcode:
        case syntax.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case syntax.RANGE if argument[1] - argument[0] < 5:
            return _merge_alternatives(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(argument[0], argument[1] + 1)
                ]
            )
        case syntax.IN:
            return _merge_alternatives([_analyze_node(*member) for member in argument])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[3])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{""}, _analyze_sequence(body)])
            prefix = _analyze_sequence(list(body) * min(min_repeats, 3))
            return prefix if min_repeats == max_repeats <= 3 else _as_query(prefix)
    return MATCH_ALL


def _merge_alternatives(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(strings := set().union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return strings
    return _combine_queries(False, map(_as_query, branches))


def _as_query(found: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(found, TrigramQuery):
        return found
    trigram_sets = (
        frozenset(string[i : i + 3] for i in range(len(string) - 2)) for string in found
    )
    return _combine_queries(
        False, (TrigramQuery(True, trigrams) for trigrams in trigram_sets)
    )


def _combine_queries(is_and: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = set(queries)
    if not is_and and MATCH_ALL in queries:
        return MATCH_ALL
    queries.discard(MATCH_ALL)
    if len(queries) == 1:
        return queries.pop()
    return TrigramQuery(
        is_and,
        frozenset().union(
            *(query.terms if query.every == is_and else {query} for query in queries)
        ),
    )
