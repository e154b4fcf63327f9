import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tillbook.llm import jobs, tokens
from tillbook.llm.packing import (
    SEQUENCE_COSTS,
    best_fit,
    fill_sequences,
    pack_documents,
)
from tillbook.llm.tokens import END_TOKEN, token_count, token_ids

COSTS = {64: 80.0, 128: 130.0, 512: 700.0}


@pytest.fixture(scope="module")
def tokenizer():
    bpe_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer


def _assert_valid_packing(packed_pdf, lengths) -> None:
    """Assert that chunks cover documents and sequences contiguously, using the shortest sequence length that fits."""
    for _, chunks in packed_pdf.sort_values("token_start").groupby(
        ["doc_id", "text_hash", "copy"], dropna=False
    ):
        assert [*chunks.token_start, chunks.doc_tokens.iloc[0]] == [
            0,
            *chunks.n_tokens.cumsum(),
        ]
        assert (chunks.n_tokens.iloc[:-1] == max(lengths)).all()
    for _, chunks in packed_pdf.sort_values("offset").groupby("sequence_id"):
        assert [*chunks.offset, chunks.n_tokens.sum()] == [0, *chunks.n_tokens.cumsum()]
        assert set(chunks.sequence_length) == {
            min(length for length in lengths if length >= chunks.n_tokens.sum())
        }


def test_best_fit_picks_tightest_bin_opens_cheapest_and_shrinks_to_fit():
    assert best_fit([100, 70, 40, 28, 18, 5], COSTS) == (
        [0, 1, 1, 0, 1, 2],
        [0, 0, 70, 100, 110, 0],
        [128, 128, 64],
    )
    assert best_fit([60, 60], COSTS) == ([0, 0], [0, 60], [128])
    assert best_fit([60, 60], {64: 60.0, 128: 130.0}) == ([0, 1], [0, 0], [64, 64])
    assert best_fit([60, 60], {64: 80.0, 100: 100.0}) == ([0, 1], [0, 0], [64, 64])


def test_best_fit_matches_brute_force_and_is_near_optimal():
    rng, cost_ratios = random.Random(0), []
    for n_items in [*range(1, 8)] * 20 + [300] * 5:
        sizes = sorted(
            (rng.randint(1, rng.choice([40, 128, 512])) for _ in range(n_items)),
            reverse=True,
        )
        bins, _, lengths = best_fit(sizes, COSTS)
        assert (bins, lengths) == brute_force.best_fit(sizes, COSTS)
        if n_items < 8:
            cost_ratios.append(
                sum(map(COSTS.get, lengths))
                / brute_force.optimal_packing_cost(sizes, COSTS)
            )
    assert (
        min(cost_ratios) == 1
        and max(cost_ratios) < 1.25
        and sum(cost_ratios) / len(cost_ratios) < 1.02
    )


def test_long_text_token_ids_match_reference_across_separators(spark, tokenizer):
    texts = [
        generate_text(9000, 1).replace(" ", sep)
        for sep in (",", "\t", "", "'s", "  \n", "7")
    ] + ["ab" * 20_001]
    for text, ids in (
        create_documents_df(spark, list(enumerate(texts)))
        .select("text", token_ids(col("text")))
        .collect()
    ):
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert (
        create_documents_df(spark, [(1, " " * 1_500_000)])
        .select(token_count(col("text")))
        .first()[0]
        == 1_500_000
    )


def test_splitting_text_preserves_tokenization(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CHARS_PER_CALL", 1)
    text = "".join(
        random.Random(0).choices(
            [*"ast'' 1²,\n\t\x1c\x85\xa0é\u0301語😀", "ll", "  "], k=20_000
        )
    )
    full_encoding, *part_encodings = tokenizer.encode_batch(
        [text, *tokens._split_text(text)], add_special_tokens=False
    )
    assert (
        len(part_encodings) > 4000
        and [token for part in part_encodings for token in part.ids]
        == full_encoding.ids
    )


def test_packs_edge_cases_identically_regardless_of_partitioning(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, "y" * (doc_id % 50 * 3)) for doc_id in range(300)],
        (1, "z" * 511),
        *[(2, "hot")] * 200,
    ]
    docs_df = create_documents_df(spark, rows)
    packed_df = pack_documents(docs_df, COSTS, F.length, pieces_per_group=100)
    _assert_valid_packing(packed_df.toPandas(), COSTS)
    first_chunks = (
        packed_df.where("token_start = 0").select("doc_id", "doc_tokens").collect()
    )
    assert sort_rows(first_chunks) == sort_rows(
        (doc_id, len(text or "") + 1) for doc_id, text in rows
    )
    assert sort_rows(
        pack_documents(docs_df.repartition(5), COSTS, F.length, 100).collect()
    ) == sort_rows(packed_df.collect())


def test_token_counts_match_reference_tokenizer(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "it's <|endoftext|>"),
        (2, generate_text(9000, 1).replace(" the ", " \n\n  the ")),
    ]
    token_counts = (
        create_documents_df(spark, rows)
        .select("text", token_count(col("text")))
        .collect()
    )
    assert [n for _, n in token_counts] == [
        len(tokenizer.encode(text or "", add_special_tokens=False))
        for text, _ in token_counts
    ]


def test_filled_sequences_round_trip_edge_cases(spark, tokenizer):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    packed_df = pack_documents(docs_df, COSTS)
    sequences = {
        row.sequence_id: row for row in fill_sequences(docs_df, packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.token_start):
        sequence = sequences[chunk.sequence_id]
        assert sequence.token_ids[sequence.n_tokens :] == [END_TOKEN] * (
            chunk.sequence_length - sequence.n_tokens
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
        tokens_by_doc[chunk.doc_id, chunk.text_hash, chunk.copy] += sequence.token_ids[
            chunk.offset :
        ][: chunk.n_tokens]
    assert all(ids.index(END_TOKEN) == len(ids) - 1 for ids in tokens_by_doc.values())
    decoded = [
        (doc_id, tokenizer.decode(ids[:-1]))
        for (doc_id, *_), ids in tokens_by_doc.items()
    ]
    assert sort_rows(decoded) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("text", ["another text", "the packed text"])
def test_rejects_packing_with_mismatched_texts_or_token_counts(spark, text):
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "the packed text")]), COSTS, F.length
    )
    with pytest.raises(PySparkException, match="other texts"):
        fill_sequences(create_documents_df(spark, [(1, text)]), packed_df).collect()


def test_empty_input_returns_no_rows_and_empty_costs_are_rejected(spark):
    packed_df = pack_documents(create_documents_df(spark, []))
    assert (
        packed_df.collect()
        == fill_sequences(create_documents_df(spark, []), packed_df).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack_documents(create_documents_df(spark, []), {})


def test_job_keeps_padding_below_one_percent(spark, medium_dir):
    packed_pdf = jobs.best_fit_packing(spark, medium_dir).toPandas()
    _assert_valid_packing(packed_pdf, SEQUENCE_COSTS)
    assert (
        packed_pdf.doc_id.nunique()
        == jobs.read_table(spark, "documents", medium_dir).count()
    )
    assert (
        packed_pdf.n_tokens.sum()
        > 0.99 * packed_pdf.groupby("sequence_id").sequence_length.first().sum()
    )
