"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` collects all distinct values of a group in one task. That works for a single
series, but does not scale to a store type or the whole chain. This module uses histogram-based
selection instead: it finds the bin containing each target rank, subdivides that bin while it is too
large, and sorts only the remaining values. Each pass is a map-side aggregation, so raw rows are
never shuffled, even when the data is skewed towards one group or value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    floor,
    lit,
    log1p,
    percentile,
    signum,
    struct,
    try_divide,
    when,
)

from tillbook.functions.numbers import finite_or_null
from tillbook.sources.storage import materialize

# The initial histogram uses log-scale buckets, which avoids an extra pass to find the value range.
BUCKETS_PER_LOG_UNIT = 128
BINS_PER_REFINEMENT = 4096
MAX_SORTED_ROWS = 500_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    frequency: str | None = None,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute exact quantiles, returning one row per ``by`` group and one column per named probability.

    Quantiles are interpolated linearly at position p(n - 1) of a group's sorted finite values.
    ``frequency`` names an optional column of frequency weights. No task sorts more than ``max_sorted_rows``
    rows. ``df`` is scanned several times, so it should be materialized or cheap to compute.
    """
    value = col("value")
    values_df = df.select(
        struct(*by or [lit(0)]).alias("group"),
        finite_or_null(col(column).cast("double")).alias("value"),
        (col(frequency) if frequency else lit(1)).cast("long").alias("frequency"),
    ).filter("value IS NOT NULL AND frequency > 0")
    group_cols = [col("group")[name].alias(name) for name in by]

    if df.count() <= max_sorted_rows:
        quantiles = percentile(value, list(probabilities.values()), col("frequency"))
        return values_df.groupBy(*group_cols).agg(
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)]
        )
    order_stats_df = _order_statistics(
        values_df, list(probabilities.values()), max_sorted_rows
    )
    return order_stats_df.groupBy(*group_cols).agg(
        *[_interpolate(p).alias(name) for name, p in probabilities.items()]
    )


def _order_statistics(
    values_df: DataFrame, probabilities: list[float], max_sorted_rows: int
) -> DataFrame:
    """Return each group's values at the floor and ceiling ranks of every quantile position, in column ``low``."""
    value = col("value")
    low = col("low")
    high = col("high")
    values_df = values_df.withColumn(
        "bucket", floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    )
    brackets_df = materialize(_initial_brackets(values_df, probabilities))
    while not brackets_df.filter(
        (col("n_rows") > max_sorted_rows) & (low < high)
    ).isEmpty():
        equal_width_bin = floor(
            try_divide(value - low, high - low) * BINS_PER_REFINEMENT
        )
        brackets_df = materialize(
            _refine_brackets(values_df, brackets_df, equal_width_bin)
        )
    return _refine_brackets(values_df, brackets_df, value)


def _position(probability: float) -> Column:
    return (col("group_size") - 1) * float(probability)


def _histogram(values_df: DataFrame, keys: list[str], bin_col: str) -> DataFrame:
    """Compute each bin's row count and value range, and the cumulative row count of the preceding bins."""
    bins_df = values_df.groupBy(*keys, bin_col).agg(
        F.sum("frequency").alias("n_rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    running_total = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy(bin_col))
    return bins_df.withColumn("n_before", running_total - col("n_rows"))


def _find_rank_brackets(bins_df: DataFrame, first_rank: Column) -> DataFrame:
    """Return the bracket containing each target rank: a bin of ``n_rows`` values between ``low`` and ``high``."""
    matched_df = bins_df.filter(
        (col("rank") >= first_rank) & (col("rank") < first_rank + col("n_rows"))
    )
    return matched_df.select(
        "group",
        "bucket",
        "group_size",
        "rank",
        first_rank.alias("first_rank"),
        "n_rows",
        "low",
        "high",
    )


def _initial_brackets(values_df: DataFrame, probabilities: list[float]) -> DataFrame:
    buckets_df = _histogram(values_df, ["group"], "bucket")
    buckets_df = buckets_df.withColumn(
        "group_size", F.sum("n_rows").over(Window.partitionBy("group"))
    )
    ranks = [
        round_fn(_position(p)) for p in probabilities for round_fn in (floor, ceil)
    ]
    candidates_df = buckets_df.withColumn(
        "rank", explode(array_distinct(array(*ranks)))
    )
    return _find_rank_brackets(candidates_df, col("n_before"))


def _refine_brackets(
    values_df: DataFrame, brackets_df: DataFrame, bin_expr: Column
) -> DataFrame:
    in_range_df = values_df.join(brackets_df, ["group", "bucket"]).filter(
        col("value").between(col("low"), col("high"))
    )
    bracket_keys = ["group", "bucket", "group_size", "rank", "first_rank"]
    bins_df = _histogram(in_range_df.withColumn("bin", bin_expr), bracket_keys, "bin")
    return _find_rank_brackets(bins_df, col("first_rank") + col("n_before"))


def _interpolate(probability: float) -> Column:
    position = _position(probability)
    lower = F.max(when(col("rank") == floor(position), col("low")))
    upper = F.max(when(col("rank") == ceil(position), col("low")))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
