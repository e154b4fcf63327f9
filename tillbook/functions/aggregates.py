"""Aggregate expressions: conditional means, ANSI-safe correlation and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

# Percentage errors are unstable for tiny actuals, so they are also reported for weekly amounts above this threshold.
SMALL_AMOUNT = 500.0


def mean_where(condition: Column, column: str) -> Column:
    return avg(when(condition, col(column)))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value. This is exact, unlike comparing variance with zero."""
    return F.min(value) < F.max(value)


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation over rows where both columns are non-null.

    The result is null when either column is constant on those rows, a case where ``corr`` fails in ANSI mode.
    """
    x, y = col(x_col), col(y_col)
    both_vary = has_multiple_values(when(y.isNotNull(), x)) & has_multiple_values(
        when(x.isNotNull(), y)
    )
    denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
    return when(both_vary, try_divide(regr_sxy(y, x), denominator))


def _forecast_error() -> Column:
    return col("forecast") - col("actual")


def bias() -> Column:
    """Return the mean of ``forecast`` minus ``actual``."""
    return avg(_forecast_error())


def mae() -> Column:
    """Return the mean absolute error of ``forecast`` against ``actual``."""
    return avg(F.abs(_forecast_error()))


def rmse() -> Column:
    """Return the root mean squared error of ``forecast`` against ``actual``."""
    error = _forecast_error()
    return sqrt(avg(error * error))


def mape(above: float | None = None) -> Column:
    """Return the mean absolute percentage error over non-zero actuals that exceed ``above``, if it is set."""
    relative_error = F.abs(try_divide(_forecast_error(), col("actual")))
    if above is not None:
        relative_error = when(col("actual") > above, relative_error)
    return 100 * avg(relative_error)
