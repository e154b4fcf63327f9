import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    replace_words,
)
from tests.running import Results
from tillbook.llm import jobs, minhash
from tillbook.llm.minhash import drop_similar_documents, find_similar_documents
from tillbook.llm.shingle_sets import MinHash


def _numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def _variants(n_texts: int, n_words: int, seed: int) -> list[str]:
    """Generate variants of one text with similarities above and below the threshold."""
    rng = random.Random(seed)
    text = generate_text(n_words, seed)
    return [
        replace_words(text, *rng.sample(range(n_words), rng.randint(1, n_words // 12)))
        for _ in range(n_texts)
    ]


THRESHOLD_TEXTS = [
    _numbered_words(0, 81),
    _numbered_words(0, 101),
    _numbered_words(200, 280),
    _numbered_words(200, 301),
]
CHAINED_TEXTS = [_numbered_words(1000 + 10 * i, 1100 + 10 * i) for i in range(30)]
SHORT_TEXTS = [
    "Word",
    "WORD\n",
    "two words",
    "two\twords two words",
    "émile",
    "Émile",
    "a b c d e",
    "a b c d e f",
]
TEXTS = [
    *THRESHOLD_TEXTS,
    *CHAINED_TEXTS,
    *SHORT_TEXTS,
    *_variants(120, 100, 1),
    *_variants(5, 300, 2),
    *[generate_text(30, 3)] * 150,
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(TEXTS),
    (999, replace_words(generate_text(40_000, 910), 7)),
    (None, TEXTS[0]),
]


def _to_sorted_rows(table) -> list[tuple]:
    return sort_rows(row.values() for row in table.to_pylist())


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    docs_df = create_documents_df(spark, ROWS)
    return Results(
        {
            2: lambda: find_similar_documents(docs_df, shingle_words=2),
            5: lambda: find_similar_documents(docs_df.repartition(5)),
            "kept": lambda: drop_similar_documents(docs_df, shingle_words=2),
            "empty": lambda: drop_similar_documents(create_documents_df(spark, [])),
            "job": lambda: jobs.minhash_near_dedup(spark, medium_dir),
        }
    )


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_components_match_brute_force(results, shingle_words):
    assert _to_sorted_rows(results.table(shingle_words)) == sort_rows(
        brute_force.similar_components(ROWS, shingle_words)
    )


def test_links_documents_at_similarity_threshold_but_not_below(results):
    component_by_id = {
        doc_id: component_id
        for doc_id, _, component_id, _ in _to_sorted_rows(results.table(2))
    }
    assert [component_by_id[doc_id] for doc_id in range(4)] == [0, 0, 2, 3]
    assert component_by_id[4 + len(CHAINED_TEXTS) - 1] == 4


def test_splitting_large_buckets_and_candidate_groups_preserves_edges(
    spark, monkeypatch
):
    limits = {
        "SIGNATURES_PER_BLOCK": 8,
        "SHINGLES_PER_BLOCK": 900,
        "SIGNATURES_PER_LOT": 500,
        "MAX_BROADCAST_KEYS": 0,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(minhash, name, limit)
    result_df = find_similar_documents(
        create_documents_df(spark, ROWS), shingle_words=2
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force.similar_components(ROWS, 2)
    )


def test_keeps_one_row_per_component_with_all_columns(spark, results):
    components = brute_force.similar_components(ROWS, 2)
    deduplicated = results.table("kept")
    empty_doc_ids = [doc_id for doc_id, n_shingles, *_ in components if not n_shingles]
    # The two texts with doc_id 905 form separate components.
    representative_ids = [
        *{component_id for _, n_shingles, component_id, _ in components if n_shingles},
        905,
    ]
    assert sorted(deduplicated["doc_id"].to_pylist(), key=repr) == sorted(
        empty_doc_ids + representative_ids, key=repr
    )
    assert set(_to_sorted_rows(deduplicated)) <= set(
        map(tuple, create_documents_df(spark, ROWS).collect())
    )


def test_empty_input_returns_no_rows(results):
    assert results.table("empty").num_rows == 0


@pytest.mark.parametrize("n_bits", [1, 2, 4])
@pytest.mark.parametrize("n_shared, n_own", [(8, 1), (400, 50), (0, 100)])
def test_estimates_and_band_collisions_match_theory_for_small_and_large_sets(
    n_bits, n_shared, n_own
):
    hasher = MinHash(n_bits=n_bits)
    similarity = n_shared / (n_shared + 2 * n_own)
    elements = np.random.default_rng(0).integers(
        0, 2**64, (1000, n_shared + 2 * n_own), np.uint64
    )
    left_minima = hasher.minima(list(elements[:, n_own:]))
    right_minima = hasher.minima(list(elements[:, :-n_own]))
    estimates = hasher.estimate(
        hasher.signatures(left_minima), hasher.signatures(right_minima)
    )
    assert hasher.signatures(left_minima)[0].nbytes == hasher.n_hashes * n_bits // 8
    assert estimates.mean() == pytest.approx(similarity, abs=0.006)
    assert estimates.std() == pytest.approx(
        (similarity - hasher.least_estimate(similarity)) / hasher.safety, rel=0.1
    )
    assert (
        hasher.bands(left_minima) == hasher.bands(right_minima)
    ).mean() == pytest.approx(similarity**6, abs=0.01)


def test_rejects_settings_that_would_miss_similar_pairs(spark):
    with pytest.raises(ValueError, match="would miss"):
        find_similar_documents(create_documents_df(spark, []), min_percent=50)
    with pytest.raises(ValueError, match="multiple of 64"):
        MinHash(n_hashes=100)


def test_job_matches_brute_force(spark, results, medium_dir):
    rows = (
        jobs.read_table(spark, "documents", medium_dir)
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, n, component_id, doc_id == component_id, size)
        for doc_id, n, component_id, size in brute_force.similar_components(rows, 2)
    ]
    assert _to_sorted_rows(results.table("job")) == sort_rows(expected)
