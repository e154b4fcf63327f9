import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    replace_words,
)
from tillbook.llm import jobs, shared_passages, substring_dedup
from tillbook.llm.run_length_index import RunLengthIndex, Strings
from tillbook.llm.substring_dedup import (
    SHARD_BYTES,
    drop_repeated_substrings,
    remove_repeated_substrings,
)

STRINGS_IN_CELLS = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.lists(st.sampled_from(b"aaab\x00\xff"), min_size=1, max_size=40).map(bytes),
    ),
    min_size=1,
    max_size=8,
).map(sorted)


def _pack_strings(strings: list[tuple[int, bytes]]) -> tuple[np.ndarray, Strings]:
    cells, contents = zip(*strings)
    lengths = np.array(list(map(len, contents)))
    return np.frombuffer(b"".join(contents), np.uint8), Strings(
        np.cumsum(lengths) - lengths, lengths, np.array(cells)
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(STRINGS_IN_CELLS, STRINGS_IN_CELLS, st.integers(1, 12))
def test_matching_statistics_agree_with_substring_search(indexed, queries, limit):
    def longest_match(cell: int, suffix: bytes) -> int:
        texts = [text for text_cell, text in indexed if text_cell == cell]
        return sum(
            any(suffix[: size + 1] in text for text in texts)
            for size in range(min(limit, len(suffix)))
        )

    queries = queries + indexed
    statistics = RunLengthIndex.build(*_pack_strings(indexed)).matching_statistics(
        *_pack_strings(queries), limit
    )
    assert list(statistics) == [
        longest_match(cell, query[i:])
        for cell, query in queries
        for i in range(len(query))
    ]


def test_duplicate_strings_add_few_index_runs():
    single_index, duplicated_index = (
        RunLengthIndex.build(*_pack_strings([(0, generate_text(200, 1).encode())] * n))
        for n in (1, 50)
    )
    assert len(duplicated_index.first_key) < 1.05 * len(single_index.first_key)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 3000])
def test_kept_bytes_match_brute_force_even_when_groups_exceed_shard_size(
    spark, shard_bytes
):
    passage = generate_text(25, 1)
    original = generate_text(150, 2)
    rows = [
        *EDGE_CASE_ROWS,
        (920, "x" * 3000),
        (921, generate_text(40_000, 910)[100:50_000]),
        (None, passage),
        (905, generate_text(60, 905)[9:]),
    ]
    rows += [
        (
            doc_id,
            f"{generate_text(6, 100 + doc_id)} {passage} {generate_text(6, 500 + doc_id)}",
        )
        for doc_id in range(200)
    ]
    rows += [
        (300 + position, replace_words(original, position))
        for position in range(0, 150, 5)
    ]
    rows += [
        (600, "é" * 25),
        (601, "é" * 24 + "e"),
        (602, "é" * 25),
        (602, "é" * 25),
        (603, "q" * 49 + "é"),
        (604, "q" * 49 + "è"),
    ]
    result = remove_repeated_substrings(
        create_documents_df(spark, rows), shard_bytes=shard_bytes
    ).collect()
    expected = brute_force.remove_duplicate_substrings(rows, 50)
    assert sort_rows(
        (row.doc_id, bytes(row.kept_bytes)) for row in result
    ) == sort_rows(expected)
    assert all(
        sum(end - start for start, end in row.removed_spans)
        == row.n_bytes - len(row.kept_bytes)
        for row in result
    )


def test_index_resolves_high_frequency_template_per_window(spark, monkeypatch):
    # The phrase is slightly shorter than a window, so many distinct windows share its anchors.
    phrase = "this notice is shown on each page of the site:"
    rng = random.Random(0)

    def pad_phrase(alphabet: str) -> str:
        return "".join(
            [*rng.choices(alphabet, k=4), phrase, *rng.choices(alphabet, k=4)]
        )

    rows = [
        (doc_id, pad_phrase("abcdefghijklmnop" if doc_id % 2 else "ab"))
        for doc_id in range(5000)
    ]
    rows += [
        (-1, f"ab{phrase}ab" * 100),
        (5000, f"ab{phrase}ab" * 100),
        (7, pad_phrase("ab")),
        (7, pad_phrase("ab")),
    ]
    original_search = substring_dedup._search
    repeat_counts = []

    def search_spy(*args):
        repeats_df, unresolved = original_search(*args)
        repeat_counts.append(repeats_df.count())
        return repeats_df, unresolved

    monkeypatch.setattr(substring_dedup, "_search", search_spy)
    result = remove_repeated_substrings(
        create_documents_df(spark, rows), shard_bytes=3000
    ).collect()
    expected = brute_force.remove_duplicate_substrings(rows, 50)
    assert sort_rows(
        (row.doc_id, bytes(row.kept_bytes)) for row in result
    ) == sort_rows(expected)
    assert len(repeat_counts) >= 4 and all(repeat_counts)


def test_short_windows_on_small_alphabet_match_brute_force_across_batches_and_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_passages, "BYTES_PER_TALLY", 300)
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    result = remove_repeated_substrings(
        create_documents_df(spark, rows).repartition(4), min_bytes=7
    ).collect()
    expected = brute_force.remove_duplicate_substrings(rows, 7)
    assert sort_rows(
        (row.doc_id, bytes(row.kept_bytes)) for row in result
    ) == sort_rows(expected)
    assert all(
        left.end < right.start
        for row in result
        for left, right in zip(row.removed_spans, row.removed_spans[1:])
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_preserves_texts_shorter_than_window(spark, rows):
    result = remove_repeated_substrings(create_documents_df(spark, rows)).collect()
    assert sort_rows(
        (row.doc_id, bytes(row.kept_bytes)) for row in result
    ) == brute_force.remove_duplicate_substrings(rows, 50)


def test_deduplication_preserves_columns_and_utf8_boundaries(spark):
    # The multibyte characters on either side of the passage share some UTF-8 bytes across documents.
    passage = generate_text(25, 1)
    rows = [
        (1, f"é{passage}😀"),
        (2, f"aĩ{passage}😁b"),
        (3, f"é{passage}😀"),
        (4, f"{passage}x{passage}😀!"),
    ]
    expected = [rows[0], (2, "aĩ😁b"), (3, ""), (4, "x!")]
    result_df = drop_repeated_substrings(
        create_documents_df(spark, EDGE_CASE_ROWS + rows)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        create_documents_df(spark, EDGE_CASE_ROWS + expected).collect()
    )
    assert drop_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_dir):
    rows = (
        jobs.read_table(spark, "documents", medium_dir)
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force.remove_duplicate_substrings(rows, 50)
    result = (
        jobs.substring_dedup(spark, medium_dir)
        .selectExpr("doc_id", "n_bytes - n_removed", "kept_sha256")
        .collect()
    )
    assert sort_rows(result) == sort_rows(
        (doc_id, len(data), hashlib.sha256(data).hexdigest())
        for doc_id, data in expected
    )
