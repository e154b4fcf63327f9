"""Row-level column expressions for text and the arrays derived from it.

A span is a struct of zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it.

    Spark re-evaluates expressions inside higher-order functions for every element, and its optimiser
    inlines named columns into them. That would make the cost quadratic in the text length.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), lit(0))


def text_digest(text: Column) -> Column:
    """Return a 128-bit hash of the text, wide enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(text, 256), 1, 32))


def bit_mask(position: Column) -> Column:
    """Return a long with a single bit set, indexed by the lowest six bits of ``position``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n); ``combine`` must be associative."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: bit_mask(exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the spans of the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    ``length_fn`` returns the length of a substring, in code points by default.
    """

    def build_spans(lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(lengths))
        ends = prefix_scan(
            zip_with(gaps, lengths, lambda gap, length: length_fn(gap) + length),
            lambda a, b: a + b,
        )
        spans = zip_with(ends, lengths, lambda end, length: span(end - length, end))
        return when(size(lengths) > 0, spans).otherwise(F.array())

    return let(
        transform(
            regexp_extract_all(text, pattern, lit(0)), lambda match: length_fn(match)
        ),
        build_spans,
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        def index_if_run_start(current: Column, index: Column) -> Column:
            return when(
                coalesce(current["start"] > get(max_ends, index - 1), lit(True)), index
            )

        def merge_runs(starts: Column) -> Column:
            def merge_run(first: Column, i: Column) -> Column:
                return span(
                    ordered[first]["start"],
                    max_ends[coalesce(get(starts, i + 1), size(max_ends)) - 1],
                )

            return transform(starts, merge_run)

        return let(array_compact(transform(ordered, index_if_run_start)), merge_runs)

    def merge_sorted(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: merge(ordered, max_ends),
        )

    return let(sort_array(spans), merge_sorted)
