"""Remove boilerplate by deduplicating lines that appear in many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.support.documents import (
    replace_text,
    join_row_results,
    wrap_documents,
)
from tillbook.llm.support.expressions import (
    WHITESPACE_CHARS,
    ascii_lower,
    text_digest,
    let,
)
from tillbook.llm.support.skew import skew_aware_lookup
from tillbook.sources.storage import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _dropped_positions(
    wrapped: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the line positions to drop for each affected row. Shuffles line hashes, never line text."""
    lines = wrapped.select(
        "row_key", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE_CHARS))).filter(
        length("line") >= min_chars
    )
    hashed = materialize(
        trimmed.select(
            "row_key",
            "position",
            text_digest(ascii_lower(col("line"))).alias("line_hash"),
        )
    )

    line_stats = hashed.groupBy("line_hash").agg(
        count_distinct(struct("row_key.doc_id")).alias("n_documents"),
        count("*").alias("n_rows"),
        struct(F.max("row_key.doc_id").alias("doc_id")).alias("keeper"),
    )
    common_lines = materialize(line_stats.filter(col("n_documents") >= min_documents))
    duplicates = skew_aware_lookup(hashed, common_lines, "line_hash", "keeper").filter(
        col("keeper") != struct("row_key.doc_id")
    )
    return materialize(
        duplicates.groupBy("row_key").agg(
            sort_array(collect_set("position")).alias("dropped_lines")
        )
    )


def _reassemble_documents(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    def join_kept_lines(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), "dropped_lines"
        )
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    wrapped = wrap_documents(docs)
    is_unchanged = col("dropped_lines").isNull()
    return join_row_results(
        wrapped, _dropped_positions(wrapped, min_chars, min_documents)
    ).withColumns(
        {
            "kept_text": when(is_unchanged, col("text")).otherwise(
                let(split("text", "\n"), join_kept_lines)
            ),
            "dropped_lines": coalesce("dropped_lines", array()),
        }
    )


def find_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, the ``dropped_lines`` positions and ``kept_text`` for each row.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line with at least
    ``min_chars`` code points that appears in at least ``min_documents`` documents is dropped from all of
    them except the one with the largest ``doc_id``, which keeps every occurrence.

    Null or empty text counts as one empty line. Rows that share an id count as one document, but each gets a
    result; a null id sorts before all others. Texts may be any length, extra columns are ignored,
    and empty input returns no rows.
    """
    n_lines = size(split("text", "\n")).cast("long").alias("n_lines")
    return _reassemble_documents(docs, min_chars, min_documents).select(
        "doc_id", n_lines, "dropped_lines", "kept_text"
    )


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the lines flagged by ``find_common_lines``, preserving all rows and columns. Null text stays null."""
    return replace_text(
        _reassemble_documents(docs, min_chars, min_documents), col("kept_text")
    )
