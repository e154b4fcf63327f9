"""Conformal prediction intervals calibrated on rolling-origin backtests (Lei et al., 2018).

Each series is backtested from several origins within its training period. Each absolute error is normalized by
a scale estimate (``yardstick``) available at its origin, making series of different magnitudes comparable. The
target quantile of these nonconformity scores, pooled across series, is the scaled half-width of the final interval.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    get,
    hypot,
    isnull,
    least,
    lit,
    size,
    struct,
    try_divide,
    zip_with,
)

from tillbook.functions.dates import DAYS_PER_WEEK
from tillbook.functions.numbers import at_least
from tillbook.operators.forecasting.sarima import Sarima, forecast_packed
from tillbook.operators.quantiles import exact_quantiles

COVERAGE = 0.9
N_ORIGINS = 6

# An odd step spreads a chain-wide outlier week across different horizons.
WEEKS_BETWEEN_ORIGINS = 3

# Use a full year so that the scale estimates cover the same seasons at every origin.
RECENT_WEEKS = 52
LEVEL_WEEKS = 4
MIN_RELATIVE_ERROR = 0.01
MIN_ABSOLUTE_ERROR = 0.01

# Quantiles of fewer than MIN_SCORES scores are unreliable. Without a quantile, the scale multiplier is DEFAULT_WIDTH.
MIN_SCORES = 100
DEFAULT_WIDTH = 3.0


def _mean(values: Column) -> Column:
    return try_divide(
        aggregate(values, lit(0.0), lambda total, value: total + value), size(values)
    )


def backtest_rolling_origins(
    series: DataFrame, horizon: int, model: Sarima, n_origins: int = N_ORIGINS
) -> DataFrame:
    """Forecast packed series from rolling origins, each offset by ``weeks_back`` (0 for the final forecast).

    The error scale, ``yardstick``, grows with the mean absolute week-over-week change before the origin and
    with the distance between the forecast and the series' recent level.
    """
    offsets = [
        0,
        *range(
            horizon, horizon + n_origins * WEEKS_BETWEEN_ORIGINS, WEEKS_BETWEEN_ORIGINS
        ),
    ]
    n_training = size("amounts") - col("weeks_back") - horizon

    def slice_recent(n_weeks: int, lag: int = 0) -> Column:
        length = least(n_training - 1, lit(n_weeks))
        return F.slice("amounts", n_training - lag - length + 1, length)

    abs_diffs = zip_with(
        slice_recent(RECENT_WEEKS),
        slice_recent(RECENT_WEEKS, lag=1),
        lambda a, b: F.abs(a - b),
    )
    shifted = (
        series.withColumn("weeks_back", explode(lit(offsets)))
        .filter(n_training > 0)
        .withColumns(
            {
                "amounts": F.slice("amounts", 1, n_training + horizon),
                "last_week": date_sub("last_week", col("weeks_back") * DAYS_PER_WEEK),
                "usual_move": coalesce(
                    _mean(abs_diffs), get("amounts", 0) / DEFAULT_WIDTH
                ),
                "level": coalesce(_mean(slice_recent(LEVEL_WEEKS)), get("amounts", 0)),
            }
        )
    )
    forecast = col("forecast")
    scale = (
        hypot("usual_move", (forecast - col("level")) / 2)
        + MIN_RELATIVE_ERROR * forecast
        + MIN_ABSOLUTE_ERROR
    )
    return (
        forecast_packed(shifted, horizon, model)
        .withColumn("yardstick", scale)
        .drop("usual_move", "level")
    )


def calibrate_interval_widths(
    forecasts: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Compute the scale multiplier ``width`` as the exact ``coverage`` quantile of the backtest scores.

    Returns one row per ``method`` and ``horizon`` with enough scores, plus a global row where both are null.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not {coverage}")
    score = (F.abs(col("actual") - col("forecast")) / col("yardstick")).alias("score")
    backtests = forecasts.filter(col("weeks_back") > 0)
    scores = backtests.select("method", "horizon", score).unionByName(
        backtests.select(score), allowMissingColumns=True
    )
    scores = scores.select(struct("method", "horizon").alias("pool"), "score")
    widths = exact_quantiles(scores, "score", {"width": coverage}, by=["pool"])
    pool_sizes = (
        scores.groupBy("pool")
        .agg(count("*").alias("n_scores"))
        .filter(col("n_scores") >= MIN_SCORES)
    )
    return pool_sizes.join(widths, "pool").select("pool.*", "n_scores", "width")


def with_prediction_intervals(forecasts: DataFrame, widths: DataFrame) -> DataFrame:
    """Return the final forecasts with ``lower_bound``, ``upper_bound`` and ``is_covered`` (actual within bounds)."""
    global_width = widths.filter(isnull("method")).select("width").scalar()
    # Small enough to broadcast: one row per method and horizon week.
    joined = forecasts.filter(col("weeks_back") == 0).join(
        broadcast(widths), ["method", "horizon"], "left"
    )
    margin = coalesce("width", global_width, lit(DEFAULT_WIDTH)) * col("yardstick")
    intervals = joined.select(
        *[
            name
            for name in forecasts.columns
            if name not in ("weeks_back", "yardstick")
        ],
        at_least(col("forecast") - margin).alias("lower_bound"),
        (col("forecast") + margin).alias("upper_bound"),
    )
    return intervals.withColumn(
        "is_covered", col("actual").between(col("lower_bound"), col("upper_bound"))
    )
