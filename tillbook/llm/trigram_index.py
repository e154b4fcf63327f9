"""An inverted trigram index for finding the documents that may match a regular expression (Cox, 2012).

Each pattern is compiled to a Boolean trigram query that every matching text satisfies. Posting lists are
stored as one bitmap per block of 64 consecutive ids, so they are intersected 64 documents at a time and
stay distributed across the cluster even when a trigram occurs in every document. ASCII letters are
lowercased in both the index and the query.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    struct,
    try_element_at,
)

from tillbook.llm.pattern_outline import (
    CharacterClass,
    Alternation,
    PatternNode,
    Repeat,
    parse_pattern,
)
from tillbook.llm.support.expressions import ascii_lower, bit_mask

# A subpattern that matches more strings than this is treated as a wildcard, which only broadens the query.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class AllOf:
    terms: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    terms: tuple["Query", ...]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())


def _all_of(terms: Iterable[Query]) -> Query:
    required = tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(terms: Iterable[Query]) -> Query:
    options = tuple(dict.fromkeys(terms))
    if MATCH_ALL in options:
        return MATCH_ALL
    return options[0] if len(options) == 1 else AnyOf(options)


def _as_query(known: set[str] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyze_regex_node(node: PatternNode) -> set[str] | Query:
    if isinstance(node, CharacterClass):
        characters = {member.lower() for member in node.members}
        return characters if len(characters) <= MAX_EXACT_STRINGS // 2 else MATCH_ALL
    if isinstance(node, Alternation):
        options = [_analyze_regex_sequence(option) for option in node.options]
        if (
            all(isinstance(option, set) for option in options)
            and sum(map(len, options)) <= MAX_EXACT_STRINGS
        ):
            return set().union(*options)
        return _any_of(map(_as_query, options))
    if isinstance(node, Repeat):
        operand = _analyze_regex_sequence([node.part])
        if (node.least, node.most) == (0, 1) and isinstance(operand, set):
            return operand | {""}
        return _as_query(_analyze_regex_sequence([node.part] * min(node.least, 3)))
    return MATCH_ALL


def _analyze_regex_sequence(nodes: Iterable[PatternNode]) -> set[str] | Query:
    """Return the exact strings a node sequence matches or, if there are too many, a query that they all satisfy."""
    required, exact_strings = [], {""}
    for node in nodes:
        analysis = _analyze_regex_node(node)
        if not isinstance(analysis, set):
            required += [_as_query(exact_strings), analysis]
            exact_strings = {""}
        elif len(exact_strings) * len(analysis) > MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required.

    The pattern must use only regex syntax common to Java and Python.
    """
    return _as_query(_analyze_regex_node(parse_pattern(pattern)))


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def doc_block_id(doc_id: Column) -> Column:
    return shiftright(coalesce(doc_id, lit(0)), 6)


def doc_bit_mask(doc_id: Column) -> Column:
    return bit_mask(coalesce(doc_id, lit(0)))


def build_postings(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build the index: for each ``trigram`` and ``block``, a ``holders`` bitmap of the documents containing it.

    If ``trigrams`` is omitted, all trigrams are indexed, so the saved index can be reused for any pattern.
    """
    pattern = "..."
    if trigrams is not None:
        by_prefix = groupby(sorted(trigrams), key=lambda trigram: trigram[0])
        suffixes = {
            prefix: "|".join(re.escape(trigram[1:]) for trigram in group)
            for prefix, group in by_prefix
        }
        pattern = "|".join(
            f"{re.escape(prefix)}(?:{options})" for prefix, options in suffixes.items()
        )
    matches = array_distinct(
        regexp_extract_all(
            ascii_lower(col("text")), lit(f"(?s)(?=({pattern}))"), lit(1)
        )
    )
    postings = docs.select(explode(matches).alias("trigram"), "doc_id")
    blocks = postings.groupBy("trigram", doc_block_id(col("doc_id")).alias("block"))
    return blocks.agg(bit_or(doc_bit_mask(col("doc_id"))).alias("holders"))


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that has a match, with one bitmap of matching ids per query in ``candidates``."""

    def evaluate_query(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(try_element_at("holders", lit(query)), lit(0))
        bitmaps = map(evaluate_query, query.terms)
        return reduce(
            lambda a, b: (
                a.bitwiseAND(b) if isinstance(query, AllOf) else a.bitwiseOR(b)
            ),
            bitmaps,
        )

    postings = index.filter(
        col("trigram").isin(sorted(trigrams_in(AnyOf(tuple(queries)))))
    )
    by_trigram = map_from_entries(collect_list(struct("trigram", "holders")))
    blocks = postings.groupBy("block").agg(array(by_trigram).alias("maps"))
    # Exploding a single-element array prevents Spark from rebuilding the map for every trigram lookup.
    results = blocks.select("block", explode("maps").alias("holders")).select(
        "block", array(*map(evaluate_query, queries)).alias("candidates")
    )
    return results.filter(exists("candidates", lambda bitmap: bitmap != 0))
