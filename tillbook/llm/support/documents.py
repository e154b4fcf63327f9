"""Convert documents to and from the schema that the operators use internally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def _text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (empty if null), a ``row_key`` and the original row as a ``document`` struct.

    The struct prevents name collisions between caller and operator columns; Spark prunes unused fields.
    ``row_key`` distinguishes rows that share an id and is a null-safe join key.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text = _text_or_empty("text")
    row_key = struct(doc_id, xxhash64(text).alias("text_hash"))
    return docs.select(
        doc_id,
        text.alias("text"),
        row_key.alias("row_key"),
        struct("*").alias("document"),
    )


def join_row_results(wrapped: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` on ``row_key``. Only the copy of the text inside ``document`` goes through the join."""
    return (
        wrapped.drop("text")
        .join(results, "row_key", "left")
        .withColumn("text", _text_or_empty("document.text"))
    )


def replace_text(wrapped: DataFrame, text: Column) -> DataFrame:
    """Return the unwrapped documents with ``text`` replaced, preserving nulls."""
    document = col("document").withField(
        "text", when(col("document.text").isNotNull(), text)
    )
    return unwrap_documents(wrapped.withColumn("document", document))


def unwrap_documents(wrapped: DataFrame) -> DataFrame:
    return wrapped.select("document.*")
