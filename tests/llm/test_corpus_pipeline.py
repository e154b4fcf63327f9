import shutil

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.builders import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.running import Results

ITEM = generate_text(30, 1)
FOOTER = "Subscribe to our newsletter"


def _create_corpus_df(spark, rows: list[tuple]):
    return create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rows = [
        (doc_id, f"{generate_text(80, 10 + doc_id)}\n{FOOTER}") for doc_id in (1, 2, 3)
    ]
    rows += [
        (4, generate_text(200, 4)),
        (5, generate_text(200, 4).replace("ka", "KA").replace(" ", "  ")),
    ]
    rows += [
        (6, f"{generate_text(60, 6)} {ITEM}"),
        (7, None),
        (8, f"too short\n{FOOTER}"),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    _create_corpus_df(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    create_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_run_chains_stages_and_resumes_from_saved_outputs(
    spark, data_dir, tmp_path, monkeypatch
):
    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)).orderBy("doc_id").collect()
        for name, _ in corpus_pipeline.STAGES
    ]
    expected_ids = [
        [1, 2, 3, 4, 5, 6],
        [1, 2, 3, 4, 5, 6],
        [1, 2, 3, 4, 6],
        [1, 2, 3, 4],
        [1, 2, 3, 4],
    ]
    assert [[row.doc_id for row in rows] for rows in stage_outputs] == expected_ids
    assert [row.doc_id for row in stage_outputs[3] if FOOTER in row.text] == [3]
    assert all(
        row.n_chars == len(row.text) and row.document == "own"
        for row in stage_outputs[3]
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert sort_rows(
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    ) == sort_rows(packed)


def test_resume_fails_after_documents_are_appended(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    input_dir = shutil.copytree(data_dir, tmp_path / "corpus")
    out_dir = str(tmp_path / "out")
    corpus_pipeline.run(spark, str(input_dir), out_dir)
    _create_corpus_df(spark, [(9, generate_text(80, 9))]).write.parquet(
        str(input_dir / "documents.parquet"), "append"
    )
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, str(input_dir), out_dir)


def test_line_dedup_does_not_add_missing_n_chars_column(spark, data_dir):
    docs = create_documents_df(spark, [(1, FOOTER)])
    assert (
        corpus_pipeline.remove_common_lines(spark, docs, data_dir).collect()
        == docs.collect()
    )


@pytest.mark.parametrize(
    "rows, n_kept", [([], [0, 0, 0, 0]), (EDGE_CASE_ROWS, [7, 14, 10, 14])]
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, rows, n_kept):
    docs = _create_corpus_df(spark, rows)
    results = Results(
        {
            name: lambda stage=stage: stage(spark, docs, data_dir)
            for name, stage in corpus_pipeline.STAGES
        }
    )
    *filtered, packed = [results.table(name) for name, _ in corpus_pipeline.STAGES]
    assert [table.num_rows for table in filtered] == n_kept
    assert all(table.column_names == docs.columns for table in filtered)
    assert packed["token_start"].to_pylist().count(0) == len(rows)
