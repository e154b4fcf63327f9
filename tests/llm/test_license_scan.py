import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    physical_plan,
)
from tillbook.llm import jobs
from tillbook.llm.license_rules import LICENSE_RULES, LicenseRule
from tillbook.llm.license_scan import LICENSE_WORD_PATTERN, scan_licenses

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "GNU Lesser General Public\nLicense, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License or the MIT license": ["agpl", "mit"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "proprietary",
    ],
    "see https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "This code is not licensed under the MIT License.": [],
    "Tous droits réservés.": ["proprietary"],
    "Please submit license plates; Apache licenses no helicopters mit Lizenzgebühr.": [],
}


def _brute_force_detections(text: str | None, rules) -> list[tuple]:
    """Match every rule without the keyword prefilter, then compare detections pairwise to flag suppressed ones."""
    normalized_text = (
        f" {' '.join(re.findall(LICENSE_WORD_PATTERN, brute_force.lower(text)))} "
    )
    detections = [
        (
            normalized_text.count(" ", 0, match.start()),
            normalized_text.count(" ", 0, match.end()),
            rule_index,
            rule.priority,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text)
    ]

    def suppresses(other: tuple, current: tuple) -> bool:
        if other[3] != current[3]:
            return (
                other[3] > current[3]
                and other[0] < current[1]
                and current[0] < other[1]
            )
        return (
            other[2] < current[2]
            if other[:2] == current[:2]
            else other[0] <= current[0] and current[1] <= other[1]
        )

    return sorted(
        (*current[:3], any(suppresses(other, current) for other in detections))
        for current in detections
    )


def _assert_equals_brute_force(spark, rows: list[tuple], rules) -> None:
    result = scan_licenses(create_documents_df(spark, rows), rules).collect()
    actual = [
        (
            row.doc_id,
            sorted((d.start, d.end, d.rule, d.suppressed) for d in row.detections),
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, _brute_force_detections(text, rules)) for doc_id, text in rows
    )


def test_assigns_most_specific_license_labels(spark):
    result = (
        scan_licenses(create_documents_df(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in result] == list(NOTICES.values())
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in result)


def test_detections_match_brute_force_on_edge_cases(spark):
    _assert_equals_brute_force(
        spark,
        [*EDGE_CASE_ROWS, *enumerate(NOTICES), (50, " ".join(NOTICES) * 3)],
        LICENSE_RULES,
    )


def test_suppression_matches_pairwise_comparison(spark):
    rng = random.Random(0)
    phrases = [" ".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(14)]
    rules = [
        LicenseRule(phrase, (phrase[0],), phrase, "name", rng.randrange(3), 1.0)
        for phrase in phrases
    ]
    _assert_equals_brute_force(
        spark, [(n, " ".join(rng.choices("aabbc", k=n))) for n in range(60)], rules
    )


def test_handles_many_notices_per_document_and_empty_input(spark):
    (row,) = scan_licenses(
        create_documents_df(spark, [(1, "The MIT license. " * 20_000)])
    ).collect()
    assert (len(row.detections), row.detections[-1].start, row.labels) == (
        20_000,
        59_998,
        ["mit"],
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("evidence", sorted({rule.evidence for rule in LICENSE_RULES}))
@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_every_pattern_match_contains_a_rule_keyword(evidence, data):
    for rule in (rule for rule in LICENSE_RULES if rule.evidence == evidence):
        assert set(rule.keywords) & set(
            data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
        ), rule


@pytest.mark.usefixtures("without_python")
def test_job_keeps_suppressed_base_phrases_and_avoids_shuffle(spark, tmp_path):
    rows = [(1, "x: Lesser General Public License; MIT_license"), (2, None)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scanned_df = jobs.license_scan(spark, str(tmp_path))
    assert not any(
        operator in physical_plan(scanned_df) for operator in ("Exchange", "Python")
    )
    expected = [
        (1, 7, 2, 2, 5, "gpl,mit", "gpl,lgpl,mit", 0.85),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    assert sort_rows(scanned_df.collect()) == expected
