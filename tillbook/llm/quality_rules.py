"""Heuristic quality filtering: a table of thresholds, compiled into one Spark projection."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.support.documents import unwrap_documents, wrap_documents
from tillbook.llm.support.expressions import WORD_PATTERN, let, extract_words


class QualityRule(NamedTuple):
    """Inclusive bounds on the metric ``count``, or on the ratio ``count / per`` if ``per`` is set."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("digits", "n_digits", per="word_chars", at_most=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", per="n_lines", at_most=0.3),
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    als auch auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al como con del el es las lo los no para por se su una y
    """.split())

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*+[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+\z"
REPEAT_WINDOW = 3


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting by hash makes duplicate n-grams adjacent."""

    def hash_ngram(word: Column, start: Column) -> Column:
        next_words = [words[start + offset] for offset in range(1, REPEAT_WINDOW)]
        return struct(xxhash64(word, *next_words).alias("hash"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            prev_ngram = get(ngrams, idx - 1)
            next_ngram = get(ngrams, idx + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        covered = flatten(
            transform(starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1))
        )
        return size(array_distinct(covered))

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return let(sort_array(transform(first_words, hash_ngram)), count_covered_words)


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that rules can reference. Line counts exclude lines without a word."""
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts_by_name = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_cut_off_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts_by_name.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def name_if_failed(rule: QualityRule) -> Column:
        count = counts[rule.count]
        denominator = counts[rule.per] if rule.per else lit(1)
        below_min = (
            lit(False) if rule.at_least is None else count < denominator * rule.at_least
        )
        above_max = (
            lit(False) if rule.at_most is None else count > denominator * rule.at_most
        )
        return when(below_min | above_max, rule.name)

    return array_compact(array(*map(name_if_failed, rules)).cast("array<string>"))


def _evaluate_rules(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> Column:
    counts = text_counts(col("text"), stop_words)
    return let(
        counts,
        lambda bound_counts: bound_counts.withField(
            "failed_rules", _failed_rules(bound_counts, rules)
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``text_counts`` fields, ``failed_rules`` and a ``kept`` flag for each row.

    Each row is evaluated independently on its full text, so null ids, duplicate rows and extra columns
    have no effect. Null or empty text has all counts 0 and fails the length rule. Bounds are inclusive,
    and a 0/0 ratio passes. Empty input returns no rows.
    """
    evaluated = wrap_documents(docs).select(
        "doc_id", _evaluate_rules(rules, stop_words).alias("verdict")
    )
    return evaluated.select(
        "doc_id", "verdict.*", (size("verdict.failed_rules") == 0).alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns."""
    return unwrap_documents(
        wrap_documents(docs).filter(
            size(_evaluate_rules(rules, stop_words)["failed_rules"]) == 0
        )
    )
