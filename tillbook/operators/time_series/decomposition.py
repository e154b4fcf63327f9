"""Classical seasonal decomposition of many weekly series at once, using window functions.

Every step operates within a series, so the decomposition needs only one shuffle. Each step is linear in the
length of the series.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lead,
    least,
    regr_intercept,
    regr_slope,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from tillbook.functions.numbers import TOLERANCE, exceeds_threshold

WEEKS_PER_YEAR = 52
RESIDUAL_THRESHOLD = 2.5

# The operator each model uses to remove a component from a series.
_REMOVAL_OPERATORS = {"additive": operator.sub, "multiplicative": try_divide}


def decompose(
    weekly: DataFrame,
    by: Sequence[str],
    period: int = WEEKS_PER_YEAR,
    model: str = "additive",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Decompose gap-free series into ``observed``, ``trend``, ``seasonal`` and ``residual`` columns.

    The components sum or multiply to the observed value, depending on the model. They are null for a series
    that has fewer than two periods, contains a null or, in the multiplicative model, is not strictly
    positive. The ``carried`` columns are passed through unchanged.
    """
    if model not in _REMOVAL_OPERATORS:
        raise ValueError(
            f"model must be one of {', '.join(_REMOVAL_OPERATORS)}, not {model!r}"
        )
    if period < 2:
        raise ValueError(f"period must be at least 2, not {period}")
    remove = _REMOVAL_OPERATORS[model]
    series_window = Window.partitionBy(*by)
    observed = col("observed")
    trend = col("trend")
    week_no = col("week_no")

    df = weekly.select(
        *by, "week_date", col("weekly_sales").alias("observed"), *carried
    )
    df = _with_trend(df, series_window, period)
    df = df.withColumns(
        {"detrended": remove(observed, trend), "phase": week_no % period}
    )
    df = df.withColumn(
        "phase_mean", avg("detrended").over(Window.partitionBy(*by, "phase"))
    )
    mean_of_phases = avg(when(week_no < period, col("phase_mean"))).over(series_window)

    decomposable = (col("n_weeks") >= 2 * period) & (col("n_known") == col("n_weeks"))
    if model == "multiplicative":
        decomposable &= F.min(least(observed, trend)).over(series_window) > 0
    df = df.withColumns(
        {
            "seasonal": remove(col("phase_mean"), mean_of_phases),
            "decomposable": decomposable,
        }
    )

    components = {
        "trend": trend,
        "seasonal": col("seasonal"),
        "residual": remove(col("detrended"), col("seasonal")),
    }
    component_cols = [
        when(col("decomposable"), component).alias(name)
        for name, component in components.items()
    ]
    return df.select(*by, "week_date", observed, *carried, *component_cols)


def _with_trend(df: DataFrame, series_window: WindowSpec, period: int) -> DataFrame:
    """Add ``week_no`` and ``trend``, a centred moving average extrapolated linearly at both ends."""
    by_date = series_window.orderBy("week_date")
    full_window = by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    observed = col("observed")
    running_total = col("running_total")
    week_no = col("week_no")
    df = df.withColumns(
        {
            "week_no": row_number().over(by_date) - 1,
            "n_weeks": count("*").over(full_window),
            "n_known": count(observed).over(full_window),
            "running_total": F.sum(observed).over(running_window),
        }
    )

    # Compute the moving sum as a difference of running totals. For an even period, the window spans
    # period + 1 weeks and the two outermost weeks get half weight.
    half_period = period // 2
    outer_weight = 0.5 if period % 2 == 0 else 1.0
    total_to_end = lead(
        running_total - (1 - outer_weight) * observed, half_period
    ).over(by_date)
    total_before_start = lag(running_total - outer_weight * observed, half_period).over(
        by_date
    )
    df = df.withColumn("centred", (total_to_end - total_before_start) / period)

    def fit_linear_trend(in_fit_range: Column) -> Column:
        y = when(in_fit_range, col("centred"))
        return (
            regr_intercept(y, week_no).over(full_window)
            + regr_slope(y, week_no).over(full_window) * week_no
        )

    # Fit each regression to one period of moving averages, excluding the last average of the series.
    last_centred = col("n_weeks") - 1 - half_period
    head = fit_linear_trend((week_no < last_centred) & (week_no < half_period + period))
    tail = fit_linear_trend(
        (week_no < last_centred) & (week_no >= last_centred - period)
    )
    return df.withColumn(
        "trend", coalesce("centred", when(week_no < half_period, head).otherwise(tail))
    )


def flag_residuals(
    components: DataFrame, by: Sequence[str], threshold: float = RESIDUAL_THRESHOLD
) -> DataFrame:
    """Flag weeks whose residual is more than ``threshold`` standard deviations from the series' mean residual."""
    series_window = Window.partitionBy(*by)
    stddev = stddev_samp("residual").over(series_window)
    z_score = when(
        stddev >= TOLERANCE,
        (col("residual") - avg("residual").over(series_window)) / stddev,
    )
    return components.withColumn("residual_z", z_score).withColumn(
        "is_time_anomaly", exceeds_threshold("residual_z", threshold)
    )
