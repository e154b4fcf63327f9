"""Top-N ranking and distributed row numbering for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tillbook.sources.storage import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
ROW_NUMBER_BITS = 33


def top_ranked(
    df: DataFrame, order_by: Sequence[Column | str], top_n: int, rank_col: str
) -> DataFrame:
    """Return the first ``top_n`` rows sorted by ``order_by``, with a 1-based rank in ``rank_col``.

    Each task keeps only its local top N, so the unpartitioned window processes at most ``top_n`` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(top_n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_positions(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``group_size`` and each row's 0-based ``position`` in its ``by`` group, sorted ascending by ``order_by``.

    A window function would sort a whole group in one task. Instead, rows are evenly range-partitioned, numbered
    within each partition and offset by the cumulative partition counts. ``order_by`` must be unique within
    a group. ``df`` is scanned twice, so it should be materialized.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    group_partition_key = struct(
        struct(*by or [lit(0)]).alias("group"), spark_partition_id().alias("range")
    )
    local_index = monotonically_increasing_id() % 2**ROW_NUMBER_BITS
    indexed_df = materialize(
        sorted_df.withColumns({"stretch": group_partition_key, "in_range": local_index})
    )

    counts_df = indexed_df.groupBy("stretch").agg(
        count("*").alias("n_rows"), F.max("in_range").alias("last")
    )
    window = Window.partitionBy("stretch.group")
    offset = F.sum("n_rows").over(window.orderBy("stretch.range")) - col("last") - 1
    offsets_df = counts_df.select(
        "stretch",
        offset.alias("shift"),
        F.sum("n_rows").over(window).alias("group_size"),
    )
    position = (col("in_range") + col("shift")).alias("position")
    return indexed_df.join(materialize(offsets_df), "stretch").select(
        *df.columns, position, "group_size"
    )
