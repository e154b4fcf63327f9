"""Changepoint detection by optimal partitioning into constant-mean segments (Jackson et al., 2005).

Each series, whose length is bounded by the calendar, is collected into one row. A task minimises the penalised
cost by dynamic programming from the last week backwards, vectorized over a batch of series. The series are
right-aligned so that different lengths share all steps, and memory use is linear in their length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    date_add,
    exists,
    get,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from tillbook.functions.dates import DAYS_PER_WEEK
from tillbook.functions.numbers import TOLERANCE

MIN_WEEKS = 8
PENALTY_FACTOR = 3.0
RELATIVE_TIE_TOLERANCE = 1e-9
SERIES_PER_BATCH = 256


def _segment_batch(
    series: list[np.ndarray], min_weeks: int, penalty_factor: float
) -> list[list[int]]:
    width = max(map(len, series))
    row_idx = np.arange(len(series))
    values = np.zeros((len(series), width + 1))
    for row, ts in zip(values, series):
        row[-len(ts) :] = (ts - ts.mean()) / ts.std()
    sums = values.cumsum(axis=1)
    squares = (values**2).cumsum(axis=1)
    penalty = penalty_factor * np.log([len(ts) for ts in series])

    # State per start index: the suffix's minimum cost (including a leading breakpoint), its segment count,
    # and the end of its first segment.
    min_cost, n_segments, first_end = np.full(values.shape, np.inf), *np.zeros(
        (2, *values.shape), int
    )
    min_cost[:, width] = 0
    for start in range(width - min_weeks, -1, -1):
        ends = slice(start + min_weeks, None)
        current = slice(start, start + 1)
        explained = (sums[:, ends] - sums[:, current]) ** 2 / np.arange(
            min_weeks, width - start + 1
        )
        costs = (
            np.maximum(squares[:, ends] - squares[:, current] - explained, 0)
            + min_cost[:, ends]
        )
        is_tied = costs <= (1 + RELATIVE_TIE_TOLERANCE) * costs.min(
            axis=1, keepdims=True
        )
        best = np.where(is_tied, n_segments[:, ends], width).argmin(axis=1)
        first_end[:, start] = ends.start + best
        min_cost[:, start], n_segments[:, start] = (
            costs[row_idx, best] + penalty,
            n_segments[row_idx, ends.start + best] + 1,
        )

    def trace_bounds(segment_ends: np.ndarray, offset: int) -> list[int]:
        bounds = [offset]
        while bounds[-1] < width:
            bounds.append(segment_ends[bounds[-1]])
        return [bound - offset for bound in bounds]

    return [trace_bounds(row, width - len(ts)) for row, ts in zip(first_end, series)]


def find_optimal_breakpoints(
    series: list[np.ndarray], min_weeks: int, penalty_factor: float
) -> list[list[int]]:
    """Return the segment start indices of each series, followed by its length."""
    bounds = [[0, len(ts)] for ts in series]
    splittable = [
        idx
        for idx, ts in enumerate(series)
        if len(ts) >= 2 * min_weeks and ts.var() >= TOLERANCE
    ]
    # Bucket series by length so that one long series does not inflate the padding of the others.
    magnitudes = np.array([len(series[idx]).bit_length() for idx in splittable])
    for magnitude in np.unique(magnitudes):
        bucket = np.array(splittable)[magnitudes == magnitude]
        for batch in np.split(
            bucket, range(SERIES_PER_BATCH, len(bucket), SERIES_PER_BATCH)
        ):
            for idx, breakpoints in zip(
                batch,
                _segment_batch(
                    [series[idx] for idx in batch], min_weeks, penalty_factor
                ),
            ):
                bounds[idx] = breakpoints
    return bounds


def find_level_segments(
    weekly: DataFrame,
    by: Sequence[str],
    value: Column,
    min_weeks: int = MIN_WEEKS,
    penalty_factor: float = PENALTY_FACTOR,
) -> DataFrame:
    """Return one row per segment of each gap-free series, with its ``mean_level`` and ``shift`` from the previous one.

    The cost is the sum of squared deviations from the segment means, plus a penalty per breakpoint of
    ``penalty_factor`` times the series' variance times the log of its length. Ties favour fewer breakpoints,
    then earlier ones. A split never creates a segment shorter than ``min_weeks``. A constant series yields one
    segment, and a series containing a null yields none.
    """
    if min_weeks < 1 or penalty_factor <= 0:
        raise ValueError("min_weeks must be at least 1, and penalty_factor positive.")

    @arrow_udf("struct<bounds: array<int>, means: array<double>>")
    def segment_series(batch: pa.Array) -> pa.Array:
        series = [entry.values.to_numpy(zero_copy_only=False) for entry in batch]
        bounds = find_optimal_breakpoints(series, min_weeks, penalty_factor)
        means = [
            np.add.reduceat(ts, breakpoints[:-1]) / np.diff(breakpoints)
            for ts, breakpoints in zip(series, bounds)
        ]
        fields = [
            pa.array(bounds, pa.list_(pa.int32())),
            pa.array(means, pa.list_(pa.float64())),
        ]
        return pa.StructArray.from_arrays(fields, ["bounds", "means"])

    ordered_values = sort_array(
        collect_list(struct("week_date", value.alias("value")))
    )["value"]
    series = weekly.groupBy(*by).agg(
        ordered_values.alias("values"), F.min("week_date").alias("first_week")
    )
    segmented = series.filter(~exists("values", isnull)).withColumn(
        "found", segment_series("values")
    )
    segment_idx = col("place")
    start = col("found.bounds")[segment_idx]
    end = col("found.bounds")[segment_idx + 1]
    return segmented.select(
        "*", posexplode("found.means").alias("place", "mean_level")
    ).select(
        *by,
        (segment_idx + 1).alias("stretch_no"),
        date_add("first_week", start * DAYS_PER_WEEK).alias("start_date"),
        date_add("first_week", (end - 1) * DAYS_PER_WEEK).alias("end_date"),
        (end - start).alias("n_weeks"),
        "mean_level",
        (col("mean_level") - get("found.means", segment_idx - 1)).alias("shift"),
    )
