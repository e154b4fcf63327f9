"""Joins and row replication that keep partitions balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.sources.storage import materialize

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 2**16
MIN_HOT_ROWS = 100


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Left-join ``value_col`` from ``lookup_df`` on ``key``.

    ``lookup_df`` must be materialized and have one row per key, with ``n_rows``, the number of matching rows.
    Hot keys are resolved by a broadcast join, and their rows are salted to spread them across the partitions
    of the shuffle join. Keys and values must be fixed-width to bound the broadcast size.
    """
    hot_threshold = greatest(
        lookup_df.agg(F.sum("n_rows") / MAX_HOT_KEYS).scalar(), lit(MIN_HOT_ROWS)
    )
    hot_keys = lookup_df.filter(col("n_rows") > hot_threshold).select(
        key, struct(value_col).alias("hot_entry")
    )
    zero_salt = lit(0).cast("long")
    salt = when(col("hot_entry").isNull(), zero_salt).otherwise(xxhash64(*df.columns))
    salted = df.join(broadcast(hot_keys), key, "left").withColumn(
        "salted_key", struct(key, salt.alias("salt"))
    )
    entries = lookup_df.select(
        struct(key, zero_salt.alias("salt")).alias("salted_key"), value_col
    )
    resolved_value = coalesce(col("hot_entry")[value_col], value_col)
    return salted.join(entries, "salted_key", "left").select(
        *df.columns, resolved_value.alias(value_col)
    )


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner-join a materialized ``df`` with a ``lookup_df`` of any size that has a few rows per ``key``.

    Hot keys are salted into buckets within the hot-key threshold, and the matching lookup rows are replicated
    once per salt. Keys must be fixed-width to bound the size of the hot-key broadcast.
    """
    hot_threshold = max(df.count() / MAX_HOT_KEYS, MIN_HOT_ROWS)
    counts = df.groupBy(key).agg(ceil(count("*") / hot_threshold).alias("n_salts"))
    hot_keys = broadcast(materialize(counts.filter(col("n_salts") > 1)))
    n_salts = coalesce("n_salts", lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", pmod(xxhash64(*df.columns), n_salts)
    )
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    # Force a sort-merge join: the planner's size estimate ignores replication, so it could wrongly broadcast.
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts").hint("merge"), [key, "salt"])
        .drop("salt")
    )


def replicate_rows(
    df: DataFrame, key_cols: Sequence[str], count_col: str, block: int = 2**16
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, adding a zero-based ``copy`` index.

    Copies are generated in blocks, repartitioned by ``key_cols`` and block offset to spread a hot row across tasks.
    """
    last_index = col(count_col) - 1
    blocks = df.withColumn("copy", explode(sequence(lit(0), last_index, lit(block))))
    copy_indices = sequence("copy", least(col("copy") + block - 1, last_index))
    return (
        blocks.repartition(*key_cols, "copy")
        .withColumn("copy", explode(copy_indices))
        .drop(count_col)
    )
