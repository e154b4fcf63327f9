"""Hierarchical reconciliation of department, store and chain forecasts.

Finds the coherent forecasts (children sum to their parent) that minimise the sum of squared adjustments, each
divided by its base forecast. This is weighted least squares with variances proportional to the forecasts
(Wickramasuriya et al., 2019). The standard solution inverts a matrix over all series, but a tree needs only two
passes. The bottom-up pass combines each node's forecast and its children's total into a weighted harmonic mean;
the top-down pass allocates each total in proportion to those means. Forecasts stay non-negative, and 0 stays 0.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tillbook.columns import SALES_KEY, SERIES_KEY
from tillbook.functions.numbers import sum_columns
from tillbook.sources.storage import materialize


def build_active_series_hierarchy(weekly: DataFrame, min_weeks: int) -> DataFrame:
    """Return the series with at least ``min_weeks`` weeks that reach the latest week, plus store and chain totals.

    ``weekly`` must be materialized and gap-free. ``dept`` is null in store totals; both keys are null in chain totals.
    """
    window = Window.partitionBy(*SERIES_KEY)
    latest_week = weekly.agg(F.max("week_date")).first()[0]
    is_active = (count("*").over(window) >= min_weeks) & (
        F.max("week_date").over(window) == lit(latest_week)
    )
    active = (
        weekly.withColumn("is_current", is_active)
        .filter("is_current")
        .select(*SALES_KEY, "weekly_sales")
    )
    # Decimal sums are order-independent. Model fitting could amplify floating-point noise into different forecasts.
    decimal_sales = col("weekly_sales").try_cast("decimal(27, 9)")
    total = when(
        count(decimal_sales) == count("*"), F.sum(decimal_sales).cast("double")
    ).otherwise(F.sum("weekly_sales"))
    grouped = active.groupingSets(
        [["week_date"], ["store", "week_date"]], "store", "week_date"
    )
    return active.unionByName(
        grouped.agg(total.alias("weekly_sales")), allowMissingColumns=True
    )


def reconcile(
    forecasts: DataFrame,
    keys: Sequence[str] = tuple(SERIES_KEY),
    period_col: str = "week_date",
) -> DataFrame:
    """Add a reconciled ``forecast`` column. The input must be materialized, with a non-negative ``base_forecast``.

    ``keys`` are ordered from the root of the hierarchy to its leaves and are null where a row aggregates over them.
    Every node, from the root (all keys null) down to the leaves, must have a row in each period.
    """
    base = col("base_forecast")
    pooled = col("pooled")
    child_total = col("below")
    depth = sum_columns(isnotnull(key).cast("int") for key in keys)
    levels = [forecasts.filter(depth == len(keys)).withColumn("pooled", base)]
    for n_keys in reversed(range(len(keys))):
        node_key = [period_col, *keys[:n_keys]]
        height = len(levels)
        totals = levels[0].groupBy(*node_key).agg(F.sum(pooled).alias("below"))
        mean = coalesce(
            try_divide((height + 1) * base * child_total, height * base + child_total),
            lit(0.0),
        )
        levels.insert(
            0,
            materialize(
                forecasts.filter(depth == n_keys)
                .join(totals, node_key)
                .withColumn("pooled", mean)
            ),
        )

    reconciled = [levels[0].withColumn("forecast", pooled)]
    for n_keys, level in enumerate(levels[1:]):
        parent_key = [period_col, *keys[:n_keys]]
        factors = reconciled[-1].select(
            *parent_key,
            coalesce(try_divide("forecast", child_total), lit(0.0)).alias("factor")
        )
        # Broadcast the root (one row per period); a shuffle join would limit parallelism to the number of periods.
        joined = level.join(factors if n_keys else broadcast(factors), parent_key)
        reconciled.append(joined.withColumn("forecast", pooled * col("factor")))
    return reduce(
        DataFrame.unionByName,
        [level.select(*forecasts.columns, "forecast") for level in reconciled],
    )
