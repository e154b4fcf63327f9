"""Corpus pipeline: filter, deduplicate, decontaminate and pack raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages but the
last preserve the input schema: extra columns pass through unchanged, regardless of their names or null
values. Texts are evaluated in full, without truncation, and empty input produces empty output.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook import __version__
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jobs import read_table
from tillbook.llm.line_dedup import drop_common_lines
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality_rules import drop_low_quality
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.tokens import vocabulary_path
from tillbook.sources import files
from tillbook.sources.storage import Output


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass every quality rule. Thresholds are inclusive.

    Null and empty texts fail. Rows are evaluated independently, so duplicates and null ids have no effect.
    """
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text and recompute ``n_chars`` if the column exists.

    No rows are dropped, including duplicates and rows left empty, and null text stays null. Rows with the
    same id, or with a null id, count once toward a line's document frequency.
    """
    updated_columns = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return drop_common_lines(docs).withColumns(updated_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Null, empty and blank texts form one cluster. Exact duplicates are reduced to one row; null ids rank last.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that overlaps an item of the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, and null ids have no effect.
    """
    return drop_contaminated(docs, read_table(spark, "benchmark", sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into training sequences.

    Null or empty text yields only the end token. Duplicate rows and null ids are packed like any other row.
    Long texts match the tokenizer's output exactly; only runs of half a million blanks are tokenized in chunks.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def _validate_run_inputs(output: Output, sf_dir: str) -> None:
    """Pin the run's input fingerprints and settings so that stale stage outputs are never reused."""
    table_paths = [
        files.join(sf_dir, f"{name}.parquet") for name in ("documents", "benchmark")
    ]
    operators = [
        drop_low_quality,
        drop_common_lines,
        drop_near_duplicates,
        drop_contaminated,
        pack_documents,
    ]
    output.pin_settings(
        inputs=[files.get_fingerprint(output.spark, path) for path in table_paths],
        version=__version__,
        settings=[
            setting
            for operator in operators
            for setting in operator.__defaults__
            if not callable(setting)
        ],
        vocabulary=hashlib.sha256(vocabulary_path().read_bytes()).hexdigest(),
    )


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing result.

    Each stage's output is written as Parquet under the stage's name and read back by the next stage.
    Reusing the ``out_dir`` of an interrupted run resumes after its last completed stage. Resuming fails
    if the inputs, operator settings, vocabulary or library version have changed.
    """
    output = Output.for_job(spark, "corpus_pipeline", out_dir)
    if out_dir:
        _validate_run_inputs(output, sf_dir)
    docs = read_table(spark, "documents", sf_dir)
    for name, stage in STAGES:
        docs = (
            output.read(name)
            if output.has(name)
            else output.write(name, stage(spark, docs, sf_dir))
        )
    return docs
