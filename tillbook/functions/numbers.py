"""Arithmetic expressions that return null for undefined results instead of failing or returning NaN."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_multiply, when

# Amounts that differ by less than this are treated as equal, so floating-point error cannot flip a flag.
TOLERANCE = 1e-6


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value_col = col(value) if isinstance(value, str) else value
    return when(F.abs(value_col) < math.inf, value_col)


def at_least(value: Column, lower_bound: float = 0.0) -> Column:
    """Clip a value to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value <= lower_bound, float(lower_bound)).otherwise(value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, columns)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def exceeds_threshold(score: Column | str, threshold: float) -> Column:
    """Check whether the absolute score is strictly greater than the threshold. Null scores return false."""
    return coalesce(F.abs(score) > threshold, lit(False))
