"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce false
positives but never false negatives: unsupported constructs add no constraint. Trigrams are lowercase
ASCII, so one index serves patterns with and without ``(?i)``.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

# Maximum number of literal strings that a subexpression may expand to.
_MAX_EXPANSIONS = 32
# Java and Python interpret these differently: vertical whitespace, octal escapes, and non-ASCII case folding.
_JAVA_INCOMPATIBLE_PATTERN = re.compile(r"\\[v0]|\(\?[a-z-]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over ``parts``: AND if ``needs_all``, otherwise OR. Each part is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query for a Java regex ``pattern``, or return ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_INCOMPATIBLE_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        # Python warns about nested and intersected character classes, which only Java supports.
        with warnings.catch_warnings(action="error"):
            return _sequence_query(parser.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def _literals_query(literals: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Build an AND query from each run of nodes that expands to literals and from the remaining nodes."""
    clauses, literals = [], {""}
    for node in nodes:
        expansions = _expand_node(*node)
        extended_literals = _concat_expansions(literals, expansions)
        if extended_literals is None:
            clauses.append(_literals_query(literals))
        if expansions is None:
            clauses.append(_node_query(*node))
        literals = extended_literals or expansions or {""}
    return _all_of([*clauses, _literals_query(literals)])


def _node_query(op, argument) -> TrigramQuery:
    if op is ops.SUBPATTERN:
        return _sequence_query(argument[-1])
    if op is ops.BRANCH:
        return _any_of(map(_sequence_query, argument[1]))
    if (
        op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT)
        and argument[0] > 0
    ):
        return _sequence_query(argument[2])
    return MATCH_ALL


def _expand_node(op, argument) -> set[str] | None:
    """Return all strings that a node matches, lowercased, or None if there are too many or any is non-ASCII."""
    if op is ops.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}
    if op is ops.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if op is ops.IN:
        if (ops.LITERAL, ord("[")) in argument:
            raise re.error("in Java this may open a nested class")
        return _union_expansions([_expand_node(*member) for member in argument])
    if op is ops.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in argument[1]])
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if _expand_sequence(body) and max_repeats <= _MAX_EXPANSIONS:
            return _union_expansions(
                [
                    _expand_sequence(list(body) * repeats)
                    for repeats in range(min_repeats, max_repeats + 1)
                ]
            )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        expansions = _concat_expansions(expansions, _expand_node(*node))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_expansions(alternatives: list[set[str] | None]) -> set[str] | None:
    expansions = None if None in alternatives else set().union(*alternatives)
    return expansions if expansions and len(expansions) <= _MAX_EXPANSIONS else None
