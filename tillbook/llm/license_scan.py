"""Detect license notices with an ordered table of signature rules, in a single pass with no shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.license_rules import LICENSE_RULES, LicenseRule
from tillbook.llm.support.documents import wrap_documents
from tillbook.llm.support.expressions import (
    ascii_lower,
    let,
    match_spans,
    prefix_scan,
    extract_words,
)

# Matches digits, lowercase letters and all non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

RULE_TABLE_TYPE = """array<struct<
    rule: int, label: string, keywords: array<string>, pattern: string,
    evidence: string, priority: int, confidence: double
>>"""


def _rule_table(rules: Sequence[LicenseRule]) -> Column:
    """Encode the rules as one literal. Each pattern consumes its leading space and must end at a word boundary."""
    rows = [
        rule._asdict() | {"rule": index, "pattern": f" (?:{rule.pattern})(?= )"}
        for index, rule in enumerate(rules)
    ]
    return from_json(lit(json.dumps(rows)), RULE_TABLE_TYPE)


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _match_rule(rule: Column, normalized_text: Column) -> Column:
    """Return a rule's detections. The leading fields sort each detection after any that could contain it."""

    def to_detection(match: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            array(-match["end"], -rule["priority"], rule["rule"]).alias("precedence"),
            match["end"].alias("end"),
            *[
                rule[field].alias(field)
                for field in ("rule", "label", "evidence", "priority", "confidence")
            ],
        )

    return transform(
        match_spans(normalized_text, rule["pattern"], _count_spaces), to_detection
    )


def _suppress_at_priority(detections: Column, priority: Column) -> Column:
    """Return the detections of the given priority with a ``suppressed`` flag.

    ``detections`` must be sorted. Running minima and maxima avoid comparing every pair.
    """

    def mask_by_priority(min_priority: Column, field: str) -> Column:
        return transform(
            detections,
            lambda other: when(other["priority"] >= min_priority, other[field]),
        )

    running_bounds = struct(
        prefix_scan(mask_by_priority(priority, "end"), greatest).alias("equal_reach"),
        prefix_scan(mask_by_priority(priority + 1, "end"), greatest).alias(
            "higher_reach"
        ),
        reverse(
            prefix_scan(reverse(mask_by_priority(priority + 1, "start")), least)
        ).alias("higher_onset"),
    )

    def flag_suppressed(span: Column, i: Column, bounds: Column) -> Column:
        is_contained = get(bounds["equal_reach"], i - 1) >= span["end"]
        overlaps_higher = (bounds["higher_reach"][i] > span["start"]) | (
            bounds["higher_onset"][i] < span["end"]
        )
        suppressed = coalesce(is_contained | overlaps_higher, lit(False))
        return when(
            span["priority"] == priority, span.withField("suppressed", suppressed)
        )

    return array_compact(
        let(
            running_bounds,
            lambda bounds: transform(
                detections, lambda span, i: flag_suppressed(span, i, bounds)
            ),
        )
    )


def _detect_licenses(words: Column, candidate_rules: Column) -> Column:
    def match_rules(normalized_text: Column) -> Column:
        return sort_array(
            flatten(
                transform(
                    candidate_rules, lambda rule: _match_rule(rule, normalized_text)
                )
            )
        )

    def resolve_overlaps(detections: Column) -> Column:
        by_priority = transform(
            array_distinct(detections["priority"]),
            lambda priority: _suppress_at_priority(detections, priority),
        )
        return transform(
            sort_array(flatten(by_priority)),
            lambda detection: detection.dropFields("precedence"),
        )

    return let(
        let(concat(lit(" "), array_join(words, " "), lit(" ")), match_rules),
        resolve_overlaps,
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Scan each row for licenses and return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    Patterns match against the lowercased words joined by single spaces, and run only on texts that
    contain one of their keywords. Each detection has ``start`` and ``end`` word offsets and the index and
    properties of its ``rule``. It is ``suppressed`` if it overlaps a higher-priority detection or is contained
    in one of equal priority; for identical spans, the earlier rule wins. ``labels`` holds the sorted, distinct
    labels of the unsuppressed detections, and ``score`` is the highest confidence among those labels, or 0.

    Each row is scanned independently on its full text, so null ids, duplicate rows and extra columns
    have no effect. Null or empty text has no words and no detections. Empty input returns no rows.
    """
    keywords = split(
        lit(" ".join(sorted({keyword for rule in rules for keyword in rule.keywords}))),
        " ",
    )

    def scan_words(words: Column) -> Column:
        def apply_rules(found_keywords: Column) -> Column:
            candidate_rules = F.filter(
                _rule_table(rules),
                lambda rule: arrays_overlap(rule["keywords"], found_keywords),
            )
            return when(
                size(found_keywords) > 0, _detect_licenses(words, candidate_rules)
            ).otherwise(array())

        detections = let(array_intersect(words, keywords), apply_rules)
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    scan_result = let(
        extract_words(ascii_lower(col("text")), LICENSE_WORD_PATTERN), scan_words
    )
    unsuppressed = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )
    summary_columns = {
        "labels": sort_array(array_distinct(unsuppressed["label"])),
        "score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
    }
    return (
        wrap_documents(docs)
        .select("doc_id", inline(array(scan_result)))
        .withColumns(summary_columns)
    )
