"""Monthly seasonality and holiday effects on sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    lit,
    month,
    try_divide,
)

from tillbook.functions.aggregates import mean_where
from tillbook.functions.numbers import percent
from tillbook.operators.scopes import by_chain_and_type


def monthly_index(sales: DataFrame) -> DataFrame:
    """Compute mean sales per calendar month, indexed against the unweighted average of the monthly means."""
    months = sales.groupBy(month("week_date").alias("cal_month")).agg(
        count("*").alias("n_rows"), avg("weekly_sales").alias("mean")
    )
    global_window = Window.partitionBy()
    return months.select(
        "cal_month",
        "n_rows",
        bround("mean", 0).alias("avg_sales"),
        bround(percent("mean", avg("mean").over(global_window)), 1).alias(
            "seasonal_index"
        ),
    )


def holiday_lift(sales: DataFrame) -> DataFrame:
    """Compare mean sales in holiday and non-holiday weeks, for the chain and for each store type."""
    is_holiday = col("is_holiday").cast("boolean")
    means = by_chain_and_type(sales).agg(
        mean_where(~is_holiday, "weekly_sales").alias("non_holiday_avg"),
        mean_where(is_holiday, "weekly_sales").alias("holiday_avg"),
    )
    return means.withColumn(
        "lift_pct", 100 * (try_divide("holiday_avg", "non_holiday_avg") - 1)
    )


def mark_holiday_weeks(weeks: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``is_holiday_week``, which is true if any sales row in the chain flags that date as a holiday."""
    holidays = (
        sales.filter(col("is_holiday").cast("boolean")).select("week_date").distinct()
    )
    marked = weeks.join(
        holidays.withColumn("is_holiday_week", lit(True)), "week_date", "left"
    )
    return marked.fillna(False, ["is_holiday_week"]).select(
        *weeks.columns, "is_holiday_week"
    )


def holiday_overlap(weeks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the percentage of holiday weeks among each series' flagged weeks and among all its weeks."""
    is_flagged = col("is_time_anomaly")
    is_holiday = col("is_holiday_week")
    return weeks.groupBy(*by).agg(
        count("*").alias("n_weeks"),
        count_if(is_flagged).alias("n_flagged"),
        bround(
            percent(count_if(is_flagged & is_holiday), count_if(is_flagged)), 1
        ).alias("flagged_holiday_pct"),
        bround(percent(count_if(is_holiday), count("*")), 1).alias("base_holiday_pct"),
    )
