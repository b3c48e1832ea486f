"""Trigram indexing of texts, with Boolean index queries derived from regular expressions.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are
lowercased, and queries use only ASCII, so they can return false positives but never false
negatives.
"""

import operator
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as nodes
from re import _parser as regex_parser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ALTERNATIVES = 32
_MAX_CHAR_CLASS_SIZE = 8
_REPEAT_OPCODES = (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT)
# Nested classes, class intersections, \v and octal escapes have different semantics in Java.
_DIALECT_DIFFERENCES = re.compile(r"\[(?:\\.|[^]\\])*\[|&&|\\[v0]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR over ``terms``, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["str | TrigramQuery"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds[T](self, lookup: Callable[[str], T]) -> T:
        """Evaluate the query. ``lookup`` maps a trigram to a Boolean, column or set of ids."""
        terms = sorted(self.terms, key=repr)
        operands = (
            lookup(term) if isinstance(term, str) else term.holds(lookup)
            for term in terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, operands)


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build an inverted index with one row per distinct byte ``trigram`` and ``doc_id``.

    Write the result to storage to reuse it across searches. If it is searched directly, Spark
    pushes the trigram filter down to the scan and builds only the matching postings.
    """
    # Slicing binary is constant time, whereas each string slice would rescan from the start.
    lowercased = docs.select("doc_id", F.lower("text").cast("binary").alias("folded"))
    positions = F.sequence(F.lit(1), F.greatest(F.length("folded") - 2, F.lit(1)))
    exploded = lowercased.select(
        "doc_id", "folded", F.explode(positions).alias("position")
    )
    trigram = F.substring("folded", F.col("position"), 3).cast("string")
    postings = exploded.select(trigram.alias("trigram"), "doc_id").distinct()
    return postings.filter(F.col("trigram").isNotNull())


def search_postings(postings: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with the matching query ids in ``numbers``.

    All posting list intersections and unions run in a single aggregation keyed by document,
    so very common trigrams do not cause skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    matched_postings = postings.filter(F.col("trigram").isin(query_trigrams))
    doc_trigrams = matched_postings.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("trigrams")
    )
    match_exprs = [
        F.when(
            query.holds(lambda trigram: F.array_contains("trigrams", trigram)), query_id
        )
        for query_id, query in queries.items()
    ]
    query_ids = F.array_compact(F.array(*match_exprs).cast("array<int>"))
    return doc_trigrams.select("doc_id", query_ids.alias("numbers")).filter(
        F.size("numbers") > 0
    )


def derive_query(pattern: str) -> TrigramQuery | None:
    """Return a query that all matching texts satisfy, or None if no required trigrams are found."""
    if _DIALECT_DIFFERENCES.search(pattern):
        return None
    try:
        return _sequence_query(regex_parser.parse(pattern))
    except re.error:
        return None


def _sequence_query(sequence: Iterable[tuple]) -> TrigramQuery | None:
    """Expand each run of nodes that has few alternatives, and AND the resulting clauses."""
    clauses, run_strings = [], {""}
    for node in sequence:
        alternatives = _expand_node(node)
        if extended := _bounded_product([run_strings, alternatives]):
            run_strings = extended
            continue
        clauses += [
            _alternatives_query(run_strings),
            None if alternatives else _unexpanded_node_query(*node),
        ]
        run_strings = alternatives or {""}
    terms = frozenset(filter(None, [*clauses, _alternatives_query(run_strings)]))
    return TrigramQuery(True, terms) if terms else None


def _unexpanded_node_query(opcode: object, args: tuple) -> TrigramQuery | None:
    if opcode is nodes.SUBPATTERN or (opcode in _REPEAT_OPCODES and args[0] > 0):
        return _sequence_query(args[-1])
    if opcode is nodes.BRANCH:
        branches = frozenset(map(_sequence_query, args[1]))
        return TrigramQuery(False, branches) if all(branches) else None
    return None


def _alternatives_query(alternatives: set[str]) -> TrigramQuery | None:
    trigram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2))
        for text in alternatives
    }
    if not all(trigram_sets):
        return None
    minimal_sets = (
        trigrams
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    )
    return TrigramQuery(
        False, frozenset(TrigramQuery(True, trigrams) for trigrams in minimal_sets)
    )


def _expand_node(node: tuple) -> set[str] | None:
    """Return all strings a node can match, lowercased, or None if too many or not all ASCII."""
    opcode, args = node
    if opcode is nodes.LITERAL:
        return {chr(args).lower()} if args < 128 else None
    if opcode is nodes.RANGE and args[1] - args[0] < _MAX_CHAR_CLASS_SIZE:
        return _bounded_union(
            _expand_node((nodes.LITERAL, c)) for c in range(args[0], args[1] + 1)
        )
    if opcode is nodes.IN:
        return _bounded_union(map(_expand_node, args), _MAX_CHAR_CLASS_SIZE)
    if opcode in (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT):
        return {""}
    if opcode is nodes.SUBPATTERN:
        return _bounded_product(map(_expand_node, args[-1]))
    if opcode is nodes.BRANCH:
        return _bounded_union(
            _bounded_product(map(_expand_node, branch)) for branch in args[1]
        )
    if opcode in _REPEAT_OPCODES and args[1] <= _MAX_ALTERNATIVES:
        body = _bounded_product(map(_expand_node, args[2]))
        return _bounded_union(
            _bounded_product([body] * n) for n in range(args[0], args[1] + 1)
        )
    return None


def _bounded_union(
    string_sets: Iterable[set[str] | None], max_size: int = _MAX_ALTERNATIVES
) -> set[str] | None:
    string_sets = list(string_sets)
    union = set().union(*string_sets) if all(string_sets) else None
    return union if union and len(union) <= max_size else None


def _bounded_product(parts: Iterable[set[str] | None]) -> set[str] | None:
    product = {""}
    for part in parts:
        if part is None or len(product) * len(part) > _MAX_ALTERNATIVES:
            return None
        product = {prefix + suffix for prefix in product for suffix in part}
    return product
