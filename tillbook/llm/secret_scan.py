"""Scan documents for credentials, using a trigram index as a prefilter to skip most regex evaluations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    flatten,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillbook.llm import trigram_index
from tillbook.llm.secret_rules import SECRET_RULES, SecretRule
from tillbook.llm.support.documents import wrap_documents
from tillbook.llm.support.expressions import let, match_spans
from tillbook.llm.trigram_index import (
    MATCH_ALL,
    AnyOf,
    build_trigram_query,
    trigrams_in,
)
from tillbook.sources.storage import materialize


def _find_rule_matches(rule: SecretRule, rule_idx: int) -> Column:
    text, pattern = col("text"), lit(rule.pattern)

    def build_finding(match: Column, secret: Column) -> Column:
        finding = struct(
            match["start"].alias("start"),
            lit(rule_idx).alias("order"),
            match["end"].alias("end"),
            (match["end"] - length(secret)).alias("secret_start"),
            lit(rule.kind).alias("kind"),
        )
        return when(length(secret) >= rule.min_length, finding)

    def build_findings(matches: Column) -> Column:
        secrets = regexp_extract_all(text, pattern, lit(rule.secret_group))
        return when(
            size(matches) > 0, array_compact(zip_with(matches, secrets, build_finding))
        )

    return let(match_spans(text, pattern), build_findings)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start offset and then rule order.

    A finding has its rule's ``kind``, the ``start`` and ``end`` of the match, and the ``secret_start``
    where redaction should begin. Offsets are in code points. Matches are leftmost and non-overlapping
    within a rule. Each rule runs on the candidates returned by the trigram index, or on every text if
    it has no required trigram. ``index`` may be the full ``trigram_index.build_postings`` output for the
    same documents; by default, only the rules' trigrams are indexed.

    Null or empty text has no findings. Rows with a null or duplicate id share postings, which only
    adds candidates; each row still gets its own result. Texts may be of any length, extra columns
    are ignored, and empty input returns no rows.
    """
    texts = wrap_documents(docs).select("doc_id", "text")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if queries:
        if index is None:
            index = trigram_index.build_postings(
                texts, trigrams_in(AnyOf(tuple(queries.values())))
            )
        candidates = materialize(
            trigram_index.find_candidates(index, list(queries.values()))
        )
        texts = texts.withColumn(
            "block", trigram_index.doc_block_id(col("doc_id"))
        ).join(candidates, "block", "left")

    doc_mask = trigram_index.doc_bit_mask(col("doc_id"))
    prefilters = {
        rule: col("candidates")[query_idx].bitwiseAND(doc_mask) != 0
        for query_idx, rule in enumerate(queries)
    }
    findings_by_rule = [
        when(prefilters.get(rule, lit(True)), _find_rule_matches(rule, rule_idx))
        for rule_idx, rule in enumerate(rules)
    ]
    sorted_findings = sort_array(flatten(array_compact(array(*findings_by_rule))))
    return texts.select(
        "doc_id",
        transform(sorted_findings, lambda finding: finding.dropFields("order")).alias(
            "findings"
        ),
    )
