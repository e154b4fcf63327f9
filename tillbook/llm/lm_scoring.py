"""Score documents with byte-level prediction by partial matching (PPM; Cleary and Witten, 1984).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model applies an escape probability and backs off to the next shorter context, excluding the
bytes the longer one would have predicted. A context's escape count is its number of distinct
successors (method C).

The context trie is stored as one table per depth, keyed by the context bytes and successor byte packed
into a long. A node has at most 256 successors and 256 longer contexts, so joins and windows on the trie
have no hot keys, regardless of its size.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    shiftright,
    struct,
    when,
)

from tillbook.llm.support.batches import flatten_to_bytes
from tillbook.llm.support.documents import wrap_documents
from tillbook.llm.support.skew import replicate_rows
from tillbook.llm.support.unit_sums import (
    MAX_BROADCAST_UNITS,
    UnitExtractor,
    count_units,
    sum_over_units,
)
from tillbook.sources.storage import materialize

ORDER = 4
MAX_ORDER = 6
N_SYMBOLS = 256

# This byte never occurs in UTF-8. It marks the end of a text and pads the context at the start.
BOUNDARY = 0xFF

# Additive smoothing for the unigram baseline model. Its end token cannot collide with a real word.
SMOOTHING = 0.1
END_TOKEN = ""


def _byte_ngrams(order: int) -> UnitExtractor:
    """Build an extractor that emits one n-gram per byte of a text, including the end marker.

    Each n-gram is packed into a long: ``order`` context bytes, then the predicted byte in the lowest bits.
    """

    def extract_ngrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
        symbols = np.concatenate(
            [np.zeros(7, np.uint8), np.insert(data, offsets[1:], BOUNDARY)]
        )
        ngrams = np.ndarray(len(symbols) - 7, ">i8", symbols, strides=1).astype(
            np.int64
        )
        n_symbols = np.diff(offsets) + 1
        starts = offsets[:-1] + np.arange(len(texts))
        for position in range(order):
            ngrams[starts[n_symbols > position] + position] |= -1 << 8 * (position + 1)
        ngrams &= _mask(order)
        return pa.array(ngrams), np.repeat(np.arange(len(texts)), n_symbols)

    return UnitExtractor("long", extract_ngrams)


def _extract_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    tokens = pa.concat_arrays(
        [
            split.flatten().filter(is_word),
            pa.repeat(END_TOKEN, len(texts)).cast(texts.type),
        ]
    )
    return tokens, np.concatenate(
        [
            pc.list_parent_indices(split).filter(is_word).to_numpy(),
            np.arange(len(texts)),
        ]
    )


def _mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _log_probability(
    count: Column, total: Column, n_distinct: Column, after_escape: Column
) -> Column:
    """Return the PPM log10 probability. A context with no successors backs off with no escape penalty."""
    return (
        when(count > 0, log10(count) - log10(total + n_distinct))
        .when(
            n_distinct > 0, log10(n_distinct) - log10(total + n_distinct) + after_escape
        )
        .otherwise(after_escape)
    )


def compute_ngram_log_probabilities(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute ``score``, the log10 probability of each n-gram's last byte, by traversing the trie top-down."""
    count, total, n_distinct, after_escape = map(
        col, ("n_training", "total", "n_distinct", "after_escape")
    )
    context_window = Window.partitionBy(shiftright("unit", 8))
    nodes = None
    for depth in range(order + 1):
        level = ngram_counts.groupBy(col("unit").bitwiseAND(_mask(depth)).alias("unit"))
        level = level.agg(
            F.sum("n_all").alias("n_all"), F.sum(count).alias("n_training")
        )
        context_stats = {
            "total": F.sum(count).over(context_window),
            "n_distinct": count_if(count > 0).over(context_window),
        }
        if nodes is None:
            nodes = level.withColumns(context_stats).withColumn(
                "after_escape", -log10(N_SYMBOLS - n_distinct)
            )
            continue
        node_stats = struct(count, total, n_distinct, after_escape)
        suffix_stats = col("shorter")
        suffixes = nodes.select(
            col("unit").alias("suffix"), node_stats.alias("shorter")
        )
        context_stats["n_excluded"] = F.sum(
            when(count > 0, suffix_stats["n_training"]).otherwise(0)
        ).over(context_window)
        backoff_log_prob = _log_probability(
            suffix_stats["n_training"],
            suffix_stats["total"] - col("n_excluded"),
            suffix_stats["n_distinct"] - n_distinct,
            suffix_stats["after_escape"],
        )
        joined = level.withColumn(
            "suffix", col("unit").bitwiseAND(_mask(depth - 1))
        ).join(suffixes, "suffix")
        nodes = joined.withColumns(context_stats).withColumn(
            "after_escape", backoff_log_prob
        )
    return nodes.select(
        "unit",
        "n_all",
        _log_probability(count, total, n_distinct, after_escape).alias("score"),
    )


def _byte_scores(texts: DataFrame, order: int, max_broadcast: int) -> DataFrame:
    extractor = _byte_ngrams(order)
    model = materialize(
        compute_ngram_log_probabilities(
            materialize(count_units(texts, extractor)), order
        )
    )
    return sum_over_units(texts, extractor, model, ["score"], max_broadcast)


def _word_scores(texts: DataFrame, max_broadcast: int) -> DataFrame:
    extractor = UnitExtractor("string", _extract_tokens)
    count = col("n_training")
    counts = materialize(count_units(texts, extractor))
    n_train_tokens, vocab_size = counts.agg(
        coalesce(F.sum(count), lit(0)), count_if(count > 0)
    ).first()
    metrics = {
        "n_tokens": lit(1.0),
        "n_known": (count > 0).cast("double"),
        "base_score": log10(
            (count + SMOOTHING) / (n_train_tokens + SMOOTHING * (vocab_size + 1))
        ),
    }
    sums = sum_over_units(
        texts, extractor, counts.withColumns(metrics), list(metrics), max_broadcast
    )
    count_columns = [
        F.round(name).cast("long").alias(name) for name in ("n_tokens", "n_known")
    ]
    return sums.select(
        "row_key",
        *count_columns,
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    max_broadcast: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows. ASCII letters are lowercased.

    Returns, for each row, ``doc_id``, ``held_out``, ``score`` (the log10 probability of the text and its end
    marker, given contexts of up to ``order`` bytes) and the equivalent code length in ``bits``. Also returns
    ``base_score`` from a smoothed word unigram model, with the text's ``n_tokens``, its in-vocabulary count
    ``n_known``, and the total ``train_tokens``. ``max_broadcast`` affects only the query plan.

    Null or empty text consists of just the end marker. Rows with a null ``is_training`` are held out. Duplicate
    rows count once per occurrence and each get a result; null ids are treated like any other id. With no training
    rows, every byte has probability 1/256. A task's memory use is proportional to its longest text.
    Extra columns are ignored, and empty input returns no rows.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}, not {order}")
    wrapped = wrap_documents(
        docs.select(
            "doc_id", "text", coalesce(is_training, lit(False)).alias("is_training")
        )
    )
    row_key = col("row_key").withField("held_out", ~col("document.is_training"))
    texts = wrapped.select(row_key.alias("row_key"), "text", "document.is_training")

    word_scores = materialize(_word_scores(texts, max_broadcast))
    scores = replicate_rows(
        _byte_scores(texts, order, max_broadcast).join(word_scores, "row_key"),
        ["row_key"],
        "n_copies",
    )
    bits = (-col("score") * math.log2(10)).alias("bits")
    return scores.select(
        "row_key.doc_id",
        "row_key.held_out",
        *word_scores.drop("row_key").columns,
        "score",
        bits,
    )
