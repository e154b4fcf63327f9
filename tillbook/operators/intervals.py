"""Date interval operators: gaps-and-islands grouping and binned range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    floor,
    greatest,
    least,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from tillbook.functions.dates import DAYS_PER_WEEK

Bounds = tuple[Column, Column]

BIN_DAYS = 28


def run_key(
    partition_cols: Sequence[str], date_col: str, step_days: int = DAYS_PER_WEEK
) -> Column:
    """Return a gaps-and-islands key: a date shared by all rows in a run of dates ``step_days`` apart.

    Dates within a partition must be unique and a multiple of ``step_days`` apart, e.g. Fridays only.
    """
    return date_sub(
        date_col,
        step_days
        * row_number().over(Window.partitionBy(*partition_cols).orderBy(date_col)),
    )


def join_overlapping(
    left: DataFrame,
    left_bounds: Bounds,
    right: DataFrame,
    right_bounds: Bounds,
    on: Sequence[str] = (),
    bin_days: int = BIN_DAYS,
) -> DataFrame:
    """Join rows with matching ``on`` keys and overlapping date intervals, returning each pair once.

    Bounds are inclusive. An interval with a null bound, or that ends before it starts, never matches.
    Spark would compare all pairs of rows for a plain range condition. Instead, each row is exploded into
    the bins of ``bin_days`` that it spans, the bins are equi-joined, and a pair is kept only in the bin
    where its overlap starts. Bins close to the interval length perform best; bin size does not affect the result.
    """
    if bin_days < 1:
        raise ValueError(f"bin_days must be at least 1, not {bin_days}")

    def explode_bins(df: DataFrame, bounds: Bounds, interval_col: str) -> DataFrame:
        first_day, last_day = map(unix_date, bounds)
        bins = when(
            first_day <= last_day,
            sequence(floor(first_day / bin_days), floor(last_day / bin_days)),
        )
        interval = struct(first_day.alias("first"), last_day.alias("last"))
        return df.select("*", interval.alias(interval_col), explode(bins).alias("_bin"))

    pairs = explode_bins(left, left_bounds, "_left").join(
        explode_bins(right, right_bounds, "_right"), [*on, "_bin"]
    )
    start = greatest("_left.first", "_right.first")
    end = least("_left.last", "_right.last")
    return pairs.filter((start <= end) & (floor(start / bin_days) == col("_bin"))).drop(
        "_bin", "_left", "_right"
    )
