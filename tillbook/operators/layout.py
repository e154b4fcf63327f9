"""Partitioning by store, so that a job shuffles its sales data only once.

Cleaning, per-series windows, store-day aggregations and the join with store factors are all keyed
by store. Data that is already partitioned by store needs no further shuffle for these steps.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import MIN_ROWS_PER_TASK, default_setting

Partitioner = Callable[[DataFrame], DataFrame]

# Spark sizes tasks by compressed bytes, and sales rows compress so well that such tasks run out of memory.
ROWS_PER_TASK = 1_000_000

ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def undealt(rows: DataFrame) -> DataFrame:
    """Return ``rows`` without repartitioning, so each downstream step shuffles by its own key."""
    return rows


@contextmanager
def whole_stores(sales: DataFrame) -> Iterator[Partitioner]:
    """Yield a function that repartitions by store, with the partition count sized for the raw or stored ``sales``.

    Within the context, co-partitioned DataFrames are joined without a shuffle. If a store is too large for one
    task, e.g. due to duplicates, the function is a no-op: duplicates are then combined map-side before a shuffle
    on a finer key.
    """
    spark = sales.sparkSession
    n_rows, max_store_rows = (
        sales.groupBy("store").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_rows or max_store_rows > ROWS_PER_TASK:
        yield undealt
        return
    n_usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    # Spark does not treat a single partition as hash-partitioned by store.
    n_partitions = max(math.ceil(n_rows / ROWS_PER_TASK), n_usable_cores, 2)
    with default_setting(spark, ALL_KEYS_SETTING, "false"):
        yield lambda rows: rows.repartition(n_partitions, "store")
