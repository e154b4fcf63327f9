import random

import pytest
from pyspark.sql.functions import lit

from tests.builders import create_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, generate_text
from tests.running import Results
from tillbook.llm import collocations, jobs, jobs_sql, phrase_counting
from tillbook.llm.collocations import top_n_per_language, mine_collocations

MIN_COUNT = 6


def _generate_repetitive_text(seed: int) -> str:
    """Generate text from a small vocabulary so that phrases of every length reach the threshold at every step."""
    rng = random.Random(seed)
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n"]
    return "".join(rng.choice("aAbcdéÉ") + rng.choice(separators) for _ in range(40))


ROWS = [
    *[
        (["en", "en", "fr", None, "und", ""][seed % 6], _generate_repetitive_text(seed))
        for seed in range(600)
    ],
    *[("odd", text) for _, text in EDGE_CASE_ROWS],
    *[
        ("de", f"{generate_text(3, seed)}! one two three four five six seven?{seed}")
        for seed in range(MIN_COUNT)
    ],
    *[("de", f"just too rare {seed}") for seed in range(MIN_COUNT - 1)],
    *[("es", "ha " * 9)] * 2,
    ("mute", None),
]


def _create_corpus_df(spark, rows: list[tuple]):
    extra_columns = {
        name: lit("own")
        for name in ("shard", "salt", "key", "n", "phrase", "words", "rank", "doc_id")
    }
    return create_df(spark, rows, "lang string, text string").withColumns(extra_columns)


def _to_sorted_rows(table) -> list[tuple]:
    return sort_rows(row.values() for row in table.to_pylist())


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    docs = _create_corpus_df(spark, ROWS)
    return Results(
        {
            (5, 100): lambda: mine_collocations(docs.repartition(3), MIN_COUNT),
            (3, 25): lambda: mine_collocations(
                docs, MIN_COUNT, max_words=3, absorbing_percent=25, n_shards=5
            ),
            (4, 100): lambda: mine_collocations(
                docs, MIN_COUNT, max_words=4, n_shards=1
            ),
            "empty": lambda: top_n_per_language(
                mine_collocations(_create_corpus_df(spark, [])), 5
            ),
            "job": lambda: jobs.phrase_collocations(spark, medium_dir),
        }
    )


@pytest.mark.parametrize("settings", [(5, 100), (3, 25), (4, 100)])
def test_collocations_match_brute_force(results, settings):
    expected = brute_force.collocations(ROWS, MIN_COUNT, *settings)
    assert {len(phrase.split()) for _, phrase, *_ in expected} == set(
        range(2, settings[0] + 1)
    )
    assert _to_sorted_rows(results.table(settings)) == sort_rows(expected)


def test_counts_overlapping_occurrences_and_drops_subsumed_phrases(results):
    actual = (
        results[5, 100]
        .query("lang in ('de', 'es')")
        .set_index("phrase")
        .n_phrase.to_dict()
    )
    five_grams = [
        "one two three four five",
        "two three four five six",
        "three four five six seven",
    ]
    overlapping_counts = {
        "ha ha": 16,
        "ha ha ha": 14,
        "ha ha ha ha": 12,
        "ha ha ha ha ha": 10,
    }
    assert actual == dict.fromkeys(five_grams, MIN_COUNT) | overlapping_counts


@pytest.mark.parametrize("n_bits", [3, 11])
def test_counts_are_exact_when_hash_table_is_saturated(spark, monkeypatch, n_bits):
    monkeypatch.setattr(phrase_counting, "TIMETABLE_BITS", (n_bits, n_bits))
    monkeypatch.setattr(phrase_counting, "KEYS_PER_TALLY", 1000)
    actual_df = mine_collocations(_create_corpus_df(spark, ROWS), MIN_COUNT, n_shards=2)
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force.collocations(ROWS, MIN_COUNT, 5)
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    n_words = 3 * 10**13
    n_first = 10**12 + 1
    n_rest = 3 * 10**12 - 3
    n_phrase = 10**12 - 1
    counts = [
        ("en", "", n_words),
        ("en", "a", n_first),
        ("en", "b", n_rest),
        ("en", "a b", n_phrase),
    ]
    counts_df = create_df(spark, counts, "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "count_frequent_phrases", lambda *_: counts_df)
    (row,) = mine_collocations(_create_corpus_df(spark, [])).collect()
    assert row.score == 1000 * n_phrase * n_words // (n_first * n_rest) == 9999


def test_ranks_by_score_then_count_then_byte_order(spark):
    rows = [
        ("en", "z z", 5, 9),
        ("en", "b b", 9, 7),
        ("en", "z a", 8, 7),
        ("en", "￮ a", 8, 7),
        ("en", "😀 a", 8, 7),
    ]
    schema = "lang string, phrase string, n_phrase long, score long"
    scored_df = create_df(spark, [*reversed(rows), ("fr", "a a", 1, 1)], schema)
    expected = [(*row, rank) for rank, row in enumerate(rows[:4], start=1)] + [
        ("fr", "a a", 1, 1, 1)
    ]
    assert sort_rows(top_n_per_language(scored_df, 4).collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(results):
    assert results.table("empty").num_rows == 0


def test_job_matches_reference_sql(results, medium_dir):
    assert results.table("job").num_rows > 0
    assert_same_rows(
        results.table("job"), run_sql(jobs_sql.PHRASE_COLLOCATIONS, medium_dir)
    )
