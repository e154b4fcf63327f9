import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    replace_words,
)
from tillbook.llm import jobs
from tillbook.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    link_codes,
)
from tillbook.llm.simhash import drop_near_duplicates, find_near_duplicates
from tillbook.llm.support.components import connected_components


def _expected_components(rows: list[tuple]) -> list[tuple]:
    hashed_docs = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    component_by_code = {}
    for component in brute_force.hamming_components(
        {code for _, code in hashed_docs}, 4
    ):
        ids = [doc_id for doc_id, code in hashed_docs if code in component]
        component_by_code |= dict.fromkeys(
            component, (min((i for i in ids if i is not None), default=None), len(ids))
        )
    return sort_rows(
        (doc_id, f"{code:016x}", *component_by_code[code])
        for doc_id, code in hashed_docs
    )


def test_job_matches_brute_force_on_sample_data_and_edge_cases(
    spark, small_dir, tmp_path
):
    rows = list(
        map(
            tuple,
            jobs.read_table(spark, "documents", small_dir)
            .select("doc_id", "text")
            .collect(),
        )
    )
    rows += [*EDGE_CASE_ROWS, (950, "a b c"), (951, "A\tB  C"), (952, "a b c d e")]
    rows += [
        (1000 + position, replace_words(generate_text(300, 1), position))
        for position in range(40)
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_rows(
        jobs.simhash_near_dedup(spark, str(tmp_path)).collect()
    ) == _expected_components(rows)


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(4, 150), (1, 10_000), (9, 10_000)]
)
def test_components_match_brute_force_on_skewed_codes(spark, max_distance, tile_rows):
    rng = random.Random(max_distance)
    codes = [rng.getrandbits(64) | 0xFFFFF for _ in range(200)]
    while len(codes) < 900:
        codes.append(
            rng.choice(codes)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), max_distance + len(codes) % 2)
            )
        )
    codes = sorted(set(codes))
    codes_df = create_df(
        spark,
        [(code - 2**63, node) for node, code in enumerate(codes)],
        "code long, node long",
    )

    actual = defaultdict(set)
    for node, parent in connected_components(
        link_codes(codes_df, max_distance, tile_rows)
    ).collect():
        actual[parent] |= {codes[node], codes[parent]}
    expected = [
        members
        for members in brute_force.hamming_components(set(codes), max_distance)
        if len(members) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_threshold_allocation_minimizes_cost_for_required_total():
    costs = np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1)
    allocations = allocate_thresholds(costs) + 1
    assert (allocations.sum(axis=0) == 5).all()
    for code in range(40):
        candidate_costs = [
            costs[range(3), candidate, code].sum()
            for candidate in product(range(6), repeat=3)
            if sum(candidate) == 5
        ]
        assert costs[range(3), allocations[:, code], code].sum() == pytest.approx(
            min(candidate_costs)
        )


def test_groups_correlated_bits_together():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, [3, 20, 41, 63]] = bits[:, [3]]
    bit_groups = group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(sum(bit_groups, [])) == list(range(64))
    assert set(bit_groups[0][:4]) == {3, 20, 41, 63}


def test_keeps_exactly_one_row_per_component(spark):
    text_a = generate_text(80, 1)
    text_b = generate_text(80, 2)
    text_c = generate_text(80, 3)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
        (8, None),
        (9, ""),
    ]
    expected_df = create_documents_df(
        spark, [(5, text_a), (None, text_b), (5, text_c), (8, None)]
    )
    assert sort_rows(
        drop_near_duplicates(create_documents_df(spark, rows)).collect()
    ) == sort_rows(expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
