"""Resample series to a regular weekly calendar of Fridays.

Each observed week is exploded into itself and any missing weeks before the next observation. This needs no
calendar table or join, and preserves the partitioning by series for downstream steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tillbook.columns import SERIES_KEY
from tillbook.functions.dates import (
    DAYS_PER_WEEK,
    friday_on_or_after,
    friday_on_or_before,
    is_friday,
)


def daily_totals(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum sales by date and the ``by`` columns. An empty ``by`` gives chain-wide totals."""
    return sales.groupBy(*by, "week_date").agg(
        F.sum("weekly_sales").alias("weekly_sales")
    )


def level_name() -> Column:
    """Return the aggregation ``level``: the names of the non-null grouping keys, or ``chain`` if there are none."""
    grouping_keys = concat_ws("_", *[when(isnotnull(key), key) for key in SERIES_KEY])
    return when(grouping_keys == "", "chain").otherwise(grouping_keys).alias("level")


def totals_at_all_levels(sales: DataFrame) -> DataFrame:
    """Compute totals per date at each aggregation ``level``: chain, store, department and series."""
    grouping_sets = [["week_date"], ["store", "week_date"], ["dept", "week_date"]]
    totals = sales.groupingSets(grouping_sets, *SERIES_KEY, "week_date").agg(
        F.sum("weekly_sales").alias("weekly_sales")
    )
    return totals.unionByName(sales.select(*totals.columns)).select(level_name(), "*")


def _explode_fridays(
    df: DataFrame, first_friday: Column, last_friday: Column
) -> DataFrame:
    """Explode each row into one row per ``friday`` in its date range. Rows with an empty range are dropped."""
    spans = df.withColumns(
        {"span_start": first_friday, "span_days": datediff(last_friday, first_friday)}
    )
    offsets = explode(sequence(lit(0), "span_days", lit(DAYS_PER_WEEK)))
    weeks = spans.filter(col("span_days") >= 0).withColumn("offset", offsets)
    return weeks.withColumn("friday", date_add("span_start", "offset"))


def interpolate_fridays(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per Friday in each series' date range, with ``is_filled`` marking the imputed weeks.

    ``totals`` must have one row per series and date. Other weekdays extend the range, but their amounts are
    dropped. Interior gaps are linearly interpolated; leading and trailing gaps take the nearest value.
    """
    day = col("week_date")
    by_date = Window.partitionBy(*by).orderBy(day)
    full_window = by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_bounds = totals.withColumns(
        {
            "first_day": F.min(day).over(full_window),
            "last_day": F.max(day).over(full_window),
            "has_friday": bool_or(is_friday(day)).over(full_window),
            "amount": when(is_friday(day), col("weekly_sales")),
        }
    )
    # For a series with no Fridays, keep one placeholder row with a null amount to cover its date range.
    observed = with_bounds.filter(
        is_friday(day) | (~col("has_friday") & (day == col("first_day")))
    ).withColumns(
        {
            "is_first": lag(day).over(by_date).isNull(),
            "next_day": lead(day).over(by_date),
            "next_amount": lead("amount").over(by_date),
        }
    )
    weeks = _explode_fridays(
        observed,
        when(col("is_first"), friday_on_or_after("first_day")).otherwise(day),
        coalesce(date_sub("next_day", DAYS_PER_WEEK), friday_on_or_before("last_day")),
    )

    friday, amount = col("friday"), col("amount")
    interpolated = amount + (col("next_amount") - amount) * datediff(
        friday, day
    ) / datediff("next_day", day)
    return weeks.select(
        *by,
        friday.alias("week_date"),
        coalesce(when(friday > day, interpolated), amount).alias("weekly_sales"),
        (friday != day).alias("is_filled"),
    )


def resample_to_weeks(sales: DataFrame, is_dealt: bool = False) -> DataFrame:
    """Sum each cleaned series by Saturday-to-Friday week, filling missing weeks with 0.

    Set ``is_dealt`` if each series is already within a single partition.
    """
    # Repartition by series once so that the aggregation and the window share a shuffle.
    partitioned = sales if is_dealt else sales.repartition(*SERIES_KEY)
    weekly = partitioned.groupBy(
        *SERIES_KEY, friday_on_or_after("week_date").alias("week_date")
    ).agg(F.sum("weekly_sales").alias("weekly_sales"), count("*").alias("n_rows"))
    week = col("week_date")
    with_next_week = weekly.withColumn(
        "next_week", lead(week).over(Window.partitionBy(*SERIES_KEY).orderBy(week))
    )
    weeks = _explode_fridays(
        with_next_week, week, coalesce(date_sub("next_week", DAYS_PER_WEEK), week)
    )
    has_rows = col("friday") == week
    metrics = [
        when(has_rows, col(name)).otherwise(0).alias(name)
        for name in ("weekly_sales", "n_rows")
    ]
    return weeks.select(*SERIES_KEY, col("friday").alias("week_date"), *metrics)
