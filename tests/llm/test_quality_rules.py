import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    physical_plan,
    generate_text,
)
from tillbook.llm import jobs
from tillbook.llm.quality_rules import QualityRule, drop_low_quality, evaluate_quality

LINES = [generate_text(12, seed) for seed in range(10)]

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "length": generate_text(49, 1),
    "word_length": "the " * 5
    + " ".join(
        f"unpronounceable{letter * 2}{suffix}"
        for letter in "abcdefgh"
        for suffix in "stuvwxyz"
    ),
    "symbols": generate_text(80, 2).replace(" ", " | ", 20),
    "digits": " ".join(f"the {number}" for number in range(10_000, 10_040)),
    "stop_words": " ".join(
        f"item{letter}{suffix}" for letter in "abcdefgh" for suffix in "stuvwxyz"
    ),
    "repeated_words": " ".join([generate_text(20, 3)] * 4),
    "repeated_lines": generate_text(80, 4) + "\nmenu" * 6,
    "bullet_lines": "\n".join(f"- {line}" for line in LINES),
    "cut_off_lines": "\n".join(f"{line}..." for line in LINES),
}


def test_counts_match_brute_force_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (20, "a a a a"),
        (21, "a b"),
        (22, "x\n \n \nx\nx \nx"),
    ]
    quality_df = evaluate_quality(create_documents_df(spark, rows))
    counts_df = quality_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sort_rows(counts_df.collect()) == sort_rows(
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows
    )


def test_each_rule_flags_its_low_quality_sample(spark):
    quality_df = evaluate_quality(
        create_documents_df(
            spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(50, 5)]))
        )
    ).orderBy("doc_id")
    expected = [*[([name], False) for name in LOW_QUALITY_TEXTS], ([], True)]
    assert [(row.failed_rules, row.kept) for row in quality_df.collect()] == expected


def test_value_at_threshold_passes(spark):
    docs_df = create_documents_df(spark, [(1, "a b c #"), (2, "a b # #"), (3, None)])
    filtered_df = drop_low_quality(
        docs_df, [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.25)]
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs_df.where("doc_id != 2").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []


@pytest.mark.usefixtures("without_python")
def test_job_is_projection_only_and_matches_labels(spark, medium_dir):
    quality_df = jobs.quality_rules(spark, medium_dir)
    assert not any(
        operator in physical_plan(quality_df)
        for operator in ("Exchange", "Generate", "Python")
    )
    labelled_pdf = quality_df.join(
        jobs.read_table(spark, "labels", medium_dir), "doc_id"
    ).toPandas()
    assert labelled_pdf.base_failed.equals(
        (labelled_pdf.n_words < 50)
        | (2 * labelled_pdf.n_repeat_words > labelled_pdf.n_words)
    )
    assert not labelled_pdf.kept[labelled_pdf.base_failed].any()
    assert (labelled_pdf.kept == (labelled_pdf.quality == 1))[
        ~labelled_pdf.base_failed
    ].mean() == pytest.approx(1, abs=0.01)
