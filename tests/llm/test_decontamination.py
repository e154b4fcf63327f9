from itertools import combinations

import pytest

from tests.builders import create_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    physical_plan,
    generate_text,
    replace_words,
)
from tillbook.llm import jobs
from tillbook.llm.decontamination import (
    WORDS_PER_BLOCK,
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
    find_ignored_items,
)

ITEMS = [generate_text(13, 1), generate_text(40, 2), generate_text(8, 3)]
EDGE_CASE_ITEMS = [(3, None), (4, ""), (5, "the of"), (6, ITEMS[1]), (None, ITEMS[0])]
SHORT_ITEMS = [
    generate_text(n_words, 20 + n_words) for n_words in (3, 4, 5, 6, 7, 11, 12)
]
BENCHMARK = [*enumerate(ITEMS), *EDGE_CASE_ITEMS, *enumerate(SHORT_ITEMS, start=10)]
PLANS = {
    "sparse": SpacedSeeds(),
    "crowded": SpacedSeeds(max_contexts=0),
    "sparse and shuffled": SpacedSeeds(max_broadcast=0),
    "crowded and shuffled": SpacedSeeds(max_contexts=0, max_broadcast=0),
}
ALL_PLANS = pytest.mark.parametrize("seeds", list(PLANS.values()), ids=list(PLANS))


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(spark, BENCHMARK, "item_id long, text string")


@ALL_PLANS
def test_contamination_matches_brute_force_with_word_substitutions(
    spark, benchmark, seeds
):
    passages = [
        replace_words(ITEMS[0], *positions)
        for n in range(4)
        for positions in combinations(range(13), n)
    ]
    passages += [replace_words(ITEMS[1], *range(0, 40, step)) for step in (3, 5, 6, 7)]
    passages += [
        replace_words(ITEMS[1], 18, 19, 20),
        ITEMS[1].replace(" ", ",\n").replace("k", "K"),
    ]
    passages += [ITEMS[2], replace_words(ITEMS[2], 1), replace_words(ITEMS[2], 1, 5)]
    passages += [
        replace_words(item, pos)
        for item in SHORT_ITEMS
        for pos in range(len(item.split()) + 1)
    ]
    texts = [
        f"{generate_text(5, 100 + seed)} {passage} {generate_text(5, 1000 + seed)}"
        for seed, passage in enumerate(passages)
    ]
    texts += [
        ITEMS[1],
        f"{generate_text(WORDS_PER_BLOCK - 6, 4)} {ITEMS[0]}",
        " ".join(ITEMS[1].split()[5:16]),
        generate_text(300, 5),
    ]

    matches = find_contamination(
        create_documents_df(spark, list(enumerate(texts))), benchmark, seeds
    ).collect()
    items = [item for _, item in BENCHMARK]
    expected = {
        doc_id: leaked
        for doc_id, text in enumerate(texts)
        if (leaked := brute_force.contaminated_word_positions(text, items))
    }
    assert {
        row.doc_id: {i for span in row.leaked_spans for i in range(*span)}
        for row in matches
    } == expected
    assert all(row.n_leaked_words == len(expected[row.doc_id]) for row in matches)
    assert set(range(1 + 13 + 78)) < expected.keys() and 1 + 13 + 78 not in expected


def test_detects_short_and_cjk_items_and_reports_ignored_items(spark, caplog):
    # Synthetic questions. The Chinese one asks how many apples are left.
    items = [
        "Who built the red stone bridge?",
        "小明有十五个苹果，他送给朋友七个，请问他还剩下多少个苹果？",
        "Blue whale",
        None,
    ]
    texts = [
        f"Quiz: {items[0]}",
        f"题目一{items[1].replace('七', '八')}答案",
        "A blue whale.",
        "Who built the old bridge?",
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    benchmark_df = create_df(spark, list(enumerate(items)), "item_id long, text string")
    assert dict(
        find_contamination(docs, benchmark_df)
        .select("doc_id", "n_leaked_words")
        .collect()
    ) == {0: 6, 1: 26}
    assert (
        dict(find_ignored_items(benchmark_df).collect()) == {2: 2, 3: 0}
        and "2 benchmark items" in caplog.text
    )
    assert [
        row.doc_id
        for row in drop_contaminated(
            docs, benchmark_df, SpacedSeeds(min_words=1)
        ).collect()
    ] == [3]


def test_shared_template_is_flagged_only_when_a_single_item_matches(spark):
    template = generate_text(8, 7)
    items = [
        f"{template} first{n} second{n} third{n} {generate_text(9, n)}"
        for n in range(60)
    ]
    prefixes = [" ".join(items[41].split()[:n_words]) for n_words in (8, 10, 11)]
    texts = [
        *prefixes,
        f"{template} first1 second2 third3",
        replace_words(items[17], 8, 9),
        items[59],
    ]

    benchmark_df = create_df(spark, list(enumerate(items)), "item_id long, text string")
    matches = find_contamination(
        create_documents_df(spark, list(enumerate(texts))), benchmark_df
    ).collect()
    assert {row.doc_id: row.first_item for row in matches} == {2: 41, 4: 17, 5: 59}
    for row in matches:
        leaked = {i for span in row.leaked_spans for i in range(*span)}
        assert leaked == brute_force.contaminated_word_positions(
            texts[row.doc_id], items
        )


@ALL_PLANS
def test_keeps_edge_case_rows_and_drops_all_contaminated_duplicates(
    spark, benchmark, seeds
):
    contaminated_rows = [
        (1, ITEMS[1]),
        (1, ITEMS[1]),
        (None, ITEMS[0]),
        (905, f"{generate_text(30_000, 6)} {ITEMS[0]}"),
    ]
    docs = create_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    clean_df = drop_contaminated(docs, benchmark, seeds)
    assert sort_rows(clean_df.collect()) == sort_rows(
        create_documents_df(spark, EDGE_CASE_ROWS).collect()
    )
    matches_df = find_contamination(docs, benchmark, seeds).select(
        "doc_id", "first_item", "n_leaked_words"
    )
    assert sort_rows(matches_df.collect()) == sort_rows(
        [(1, 1, 40), (None, 0, 13), (905, 0, 13)]
    )


def test_empty_inputs_return_no_matches(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    assert (
        find_contamination(
            create_documents_df(spark, [(1, ITEMS[0])]), benchmark.limit(0)
        ).collect()
        == []
    )


@pytest.mark.parametrize("masks", [("111111",), ("0111",), ("1x1",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        SpacedSeeds(masks)


@pytest.mark.usefixtures("without_python")
def test_job_finds_all_verbatim_matches_without_python_udfs(spark, medium_dir):
    matches_df = jobs.benchmark_decontamination(spark, medium_dir)
    assert "Python" not in physical_plan(matches_df)
    items = [
        row.text for row in jobs.read_table(spark, "benchmark", medium_dir).collect()
    ]
    docs = jobs.read_table(spark, "documents", medium_dir).collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    matches = matches_df.collect()
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in matches}
    assert len(matches) < 1.5 * len(verbatim_ids)
