from pathlib import Path

import duckdb
import pytest

from tests.builders import create_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tillbook.llm import jobs, jobs_sql
from tillbook.llm.line_dedup import drop_common_lines, find_common_lines
from tillbook.sources.storage import materialize

pytestmark = pytest.mark.usefixtures("without_python")

FOOTER = "Subscribe to our newsletter"
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"{FOOTER}\nown line\n\t {FOOTER.upper()}\r\n"),
    (2, FOOTER),
    (2, FOOTER),
    (None, f"before\n{FOOTER}"),
    (800, f"{FOOTER}\n{FOOTER}"),
    *[(doc_id, f"{'é' * 19}\n{'é' * 20}") for doc_id in (3, 4, 5)],
    (6, "É" * 20),
    *[(doc_id, "only two documents hold this\n" * 3) for doc_id in (7, 7, 8)],
    (9, "\n".join(FOOTER if i % 2 else generate_text(5, i) for i in range(20_000))),
    *[
        (doc_id, f"{generate_text(8, -doc_id)}!\n{FOOTER}")
        for doc_id in range(100, 400)
    ],
]


def test_deduplicated_texts_match_brute_force(spark):
    result = find_common_lines(create_documents_df(spark, ROWS)).collect()
    assert sort_rows((row.doc_id, row.kept_text) for row in result) == sort_rows(
        brute_force.remove_common_lines(ROWS)
    )
    stats_by_id = {row.doc_id: (row.n_lines, row.dropped_lines) for row in result}
    assert [stats_by_id[doc_id] for doc_id in (1, 2, 3, 800, 900)] == [
        (4, [0, 2]),
        (1, [0]),
        (2, [1]),
        (2, []),
        (1, []),
    ]


def test_preserves_other_columns_and_null_texts(spark):
    docs_df = create_documents_df(
        spark, [(1, f"a\n{FOOTER}"), (2, FOOTER), (3, FOOTER), (4, None)]
    )
    expected_df = create_documents_df(
        spark, [(1, "a"), (2, ""), (3, FOOTER), (4, None)]
    )
    assert sort_rows(drop_common_lines(docs_df).collect()) == sort_rows(
        expected_df.collect()
    )


@pytest.mark.parametrize(
    "operator, n_strings", [(find_common_lines, 1), (drop_common_lines, 2)]
)
def test_join_input_contains_text_once_and_prunes_unused_columns(
    spark, operator, n_strings
):
    docs_df = materialize(
        create_df(
            spark, [(1, FOOTER, "web")], "doc_id long, text string, source string"
        )
    )
    plan_node = operator(docs_df)._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() != "Join":
        plan_node = plan_node.child()
    assert plan_node.left().schema().catalogString().count("string") == n_strings


def test_empty_input_returns_no_rows(spark):
    assert find_common_lines(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(medium_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.LINE_DEDUP).to_arrow_table()
    assert_same_rows(jobs.line_dedup(spark, medium_dir).toArrow(), expected)
