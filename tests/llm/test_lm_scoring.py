import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tillbook.llm import jobs
from tillbook.llm.lm_scoring import score_documents

ROWS = [
    *EDGE_CASE_ROWS,
    *[(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(40)],
    (42, "Q"),
    (45, "KALOMI zq the ÿ"),
]


def _expected_scores(rows: list[tuple], order: int) -> list[tuple]:
    def tokenize(text: str | None) -> list[str | None]:
        return [*brute_force.words(brute_force.lower(text)), None]

    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    model = brute_force.PPMModel(train_texts, order)
    counts = Counter(t for text in train_texts for t in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            doc_id is None or doc_id % 3 == 0,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
            model.score(text),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("order, max_broadcast", [(4, 300), (0, 0), (6, 10**6)])
def test_scores_match_brute_force_across_broadcast_limits(spark, order, max_broadcast):
    scored_rows = score_documents(
        create_documents_df(spark, ROWS), col("doc_id") % 3 != 0, order, max_broadcast
    ).collect()
    assert len(scored_rows) == len(ROWS)
    for actual, expected in zip(
        *(
            sorted(rows, key=lambda row: repr(row[:4]))
            for rows in (scored_rows, _expected_scores(ROWS, order))
        )
    ):
        assert actual[:5] == expected[:5]
        assert actual[5:7] == pytest.approx(expected[5:], rel=1e-9)
        assert actual.bits == pytest.approx(-actual.score / math.log10(2))


def test_brute_force_model_probabilities_sum_to_one():
    model = brute_force.PPMModel([generate_text(200, 1)], order=3)
    for context in (b"the", b"zhe", b"zzz", b"\xff\xff\xff"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


def test_untrained_model_assigns_uniform_byte_probabilities(spark):
    (row,) = score_documents(
        create_documents_df(spark, [(1, "é a")]), lit(False), order=1
    ).collect()
    assert (row.n_known, row.train_tokens, row.bits) == (0, 0, pytest.approx(5 * 8))


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(create_documents_df(spark, []), lit(True), order=1).collect()
        == []
    )


def test_job_compresses_held_out_documents(spark, medium_dir):
    scored_pdf = (
        jobs.lm_scoring(spark, medium_dir)
        .join(jobs.read_table(spark, "documents", medium_dir), "doc_id")
        .toPandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert held_out_pdf.bits.sum() < 3 * sum(
        len(text.encode()) for text in held_out_pdf.text
    )
