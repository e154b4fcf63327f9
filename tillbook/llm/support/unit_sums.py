"""Count text units, such as words or byte n-grams, and sum lookup values over them.

Both passes pre-aggregate within each task before returning rows to Spark. The lookup table can grow with
the corpus, so only a bounded number of the most frequent units are broadcast and the rest are joined.
This keeps hot units out of the shuffle without dropping any unit.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.support.batches import split_batches_by_bytes

BYTES_PER_BATCH = 2**21

# Only broadcast units that a task is likely to encounter. The count and width limits bound the broadcast size.
MIN_BROADCAST_SHARE = 2**-23
MAX_BROADCAST_UNITS = 2**19
MAX_BROADCAST_WIDTH = 64


class UnitExtractor(NamedTuple):
    """A tokenizer whose ``extract`` returns all units in the texts, as ``sql_type``, and their source row indices."""

    sql_type: str
    extract: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_units(docs: DataFrame, extractor: UnitExtractor) -> DataFrame:
    """Count occurrences of each ``unit`` in all texts (``n_all``) and in ``is_training`` texts (``n_training``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BYTES_PER_BATCH):
            units, row_idx = extractor.extract(batch["text"])
            encoded = units.dictionary_encode()
            codes = encoded.indices.to_numpy()
            is_training = batch["is_training"].to_numpy(zero_copy_only=False)
            n_all = np.bincount(codes)
            n_training = n_all - np.bincount(
                codes[~is_training[row_idx]], minlength=len(n_all)
            )
            yield pa.record_batch(
                {"unit": encoded.dictionary, "n_all": n_all, "n_training": n_training}
            )

    schema = f"unit {extractor.sql_type}, n_all long, n_training long"
    partial_counts = docs.select("text", "is_training").mapInArrow(
        count_batches, schema
    )
    return partial_counts.groupBy("unit").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_training").alias("n_training")
    )


def _select_frequent_units(counts: DataFrame, max_units: int) -> DataFrame:
    """Select up to ``max_units`` frequent units, using a histogram of the counts to avoid a sort."""
    bucket = floor(4 * log2("n_all"))
    histogram = (
        counts.groupBy(bucket).agg(F.min("n_all"), count("*"), F.sum("n_all")).collect()
    )
    threshold = MIN_BROADCAST_SHARE * sum(total for *_, total in histogram)
    n_units = 0
    selected = []
    for bucket_id, min_count, bucket_size, _ in sorted(histogram, reverse=True):
        n_units += bucket_size
        if n_units <= max_units and min_count >= threshold:
            selected.append(bucket_id)
    return counts.where(
        bucket.isin(selected)
        & (octet_length(col("unit").cast("string")) <= MAX_BROADCAST_WIDTH)
    )


def sum_over_units(
    docs: DataFrame,
    extractor: UnitExtractor,
    lookup_df: DataFrame,
    value_cols: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Return each ``row_key`` with its row count, ``n_copies``, and ``value_cols`` summed over one copy's units.

    ``lookup_df`` must be the materialized ``count_units`` of the same documents, with ``value_cols`` added as doubles.
    """
    frequent = (
        _select_frequent_units(lookup_df, max_broadcast)
        .select("unit", *value_cols)
        .toArrow()
    )
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent)

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_index = pd.Index(frequent_bc.value["unit"].to_numpy())
        # Units missing from the broadcast get index -1, which selects the appended 0.
        columns = {
            name: np.append(frequent_bc.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in split_batches_by_bytes(batches, "text", BYTES_PER_BATCH):
            units, row_idx = extractor.extract(batch["text"])
            encoded = units.dictionary_encode()
            indexer = frequent_index.get_indexer(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            codes = encoded.indices.to_numpy()
            sums = {
                name: np.bincount(row_idx, column[indexer][codes], len(batch))
                for name, column in columns.items()
            }
            rare_idx = np.flatnonzero((indexer < 0)[codes])
            rare_idx = rare_idx[np.argsort(row_idx[rare_idx], kind="stable")]
            offsets = np.searchsorted(
                row_idx[rare_idx], np.arange(len(batch) + 1)
            ).astype(np.int32)
            rare_units = pa.ListArray.from_arrays(offsets, units.take(rare_idx))
            yield pa.record_batch(
                {"row_key": batch["row_key"], "rare_units": rare_units, **sums}
            )

    key_type = docs.schema["row_key"].dataType.simpleString()
    value_fields = [f"{name} double" for name in value_cols]
    schema = ", ".join(
        [
            f"row_key {key_type}",
            f"rare_units array<{extractor.sql_type}>",
            *value_fields,
        ]
    )
    partial_sums = docs.select("row_key", "text").mapInArrow(sum_frequent, schema)

    # One null-unit sentinel row per text carries its partial sums through the join, salted by row key to avoid skew.
    terms = partial_sums.withColumn(
        "unit", explode(array_append("rare_units", lit(None)))
    )
    is_sentinel = col("unit").isNull()
    terms = terms.select(
        "row_key",
        "unit",
        when(is_sentinel, xxhash64("row_key"))
        .otherwise(xxhash64("unit"))
        .alias("route"),
        when(is_sentinel, struct(*value_cols)).alias("carried"),
    )
    joined = terms.join(
        lookup_df.select("unit", xxhash64("unit").alias("route"), *value_cols),
        ["route", "unit"],
        "left",
    )
    totals = [
        (F.sum(coalesce(col("carried")[name], name)) / count("carried")).alias(name)
        for name in value_cols
    ]
    return joined.groupBy("row_key").agg(count("carried").alias("n_copies"), *totals)
