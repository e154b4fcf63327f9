"""Markdown sales uplift by channel, store and holiday proximity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    ceil,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    regr_slope,
    struct,
    when,
)

from tillbook.columns import MARKDOWNS
from tillbook.functions.aggregates import correlation, mean_where, has_multiple_values
from tillbook.functions.dates import DAYS_PER_WEEK
from tillbook.functions.numbers import percent
from tillbook.operators.scopes import by_chain_and_type

SPEND_BY_CHANNEL = {
    "any": "markdown_total",
    **{channel: channel for channel in MARKDOWNS},
}

# Weeks more than this many weeks before a holiday are treated as regular weeks.
RUN_UP_WEEKS = 4


def markdown_effect(panel: DataFrame) -> DataFrame:
    """Compare mean sales with and without a markdown, per channel, for the chain and each store type."""
    comparisons = []
    for channel, spend_col in SPEND_BY_CHANNEL.items():
        has_markdown = col(spend_col) > 0
        comparison = struct(
            lit(channel).alias("channel"),
            count_if(has_markdown).alias("n_active"),
            count_if(~has_markdown).alias("n_inactive"),
            mean_where(has_markdown, "weekly_sales").alias("active_avg"),
            mean_where(~has_markdown, "weekly_sales").alias("inactive_avg"),
        )
        comparisons.append(comparison)
    stats = (
        by_chain_and_type(panel)
        .agg(array(*comparisons).alias("channels"))
        .select("scope", inline("channels"))
    )
    return stats.withColumn("uplift", col("active_avg") - col("inactive_avg"))


def markdown_return_by_store(store_weeks: DataFrame) -> DataFrame:
    """Regress weekly sales on markdown spend per store, returning total spend, slope and R-squared.

    Holiday weeks are excluded because they raise both spend and sales. The slope is null for a
    store with constant spend.
    """
    sales = col("weekly_sales")
    spend = col("markdown_total")
    return (
        store_weeks.filter(~col("is_holiday"))
        .groupBy("store")
        .agg(
            count("*").alias("n_weeks"),
            F.sum(spend).alias("markdown_spend"),
            when(has_multiple_values(spend), regr_slope(sales, spend)).alias(
                "sales_per_dollar"
            ),
            F.pow(correlation("markdown_total", "weekly_sales"), 2).alias("r_squared"),
        )
    )


def chain_holidays(flagged_weeks: DataFrame) -> list[date]:
    """Return the holiday weeks by majority vote across rows, to tolerate isolated incorrect flags."""
    weeks = flagged_weeks.groupBy("week_date").agg(
        (2 * count_if("is_holiday") > count("*")).alias("is_holiday")
    )
    return [
        row.week_date
        for row in weeks.filter("is_holiday AND week_date IS NOT NULL").collect()
    ]


def uplift_by_holiday_distance(
    store_weeks: DataFrame, holidays: Sequence[date], run_up_weeks: int = RUN_UP_WEEKS
) -> DataFrame:
    """Compare store-weeks with and without a markdown, grouped by weeks until the next holiday.

    ``weeks_to_holiday`` is 0 in a holiday week and null beyond ``run_up_weeks``. Sales are indexed
    to each store's mean so that large stores do not dominate the comparison.
    """
    store_window = Window.partitionBy("store")
    day = col("week_date")
    next_holiday = array_min(
        F.filter(
            lit(list(holidays)).cast("array<date>"), lambda holiday: holiday >= day
        )
    )
    indexed_weeks = store_weeks.withColumns(
        {
            "weeks_ahead": ceil(datediff(next_holiday, day) / DAYS_PER_WEEK).cast(
                "int"
            ),
            "sales_index": percent(
                "weekly_sales", avg("weekly_sales").over(store_window)
            ),
        }
    )
    has_markdown = col("markdown_total") > 0
    weeks_ahead = col("weeks_ahead")
    stats = indexed_weeks.groupBy(
        when(weeks_ahead <= run_up_weeks, weeks_ahead).alias("weeks_to_holiday")
    ).agg(
        count_if(has_markdown).alias("n_active"),
        count_if(~has_markdown).alias("n_inactive"),
        mean_where(has_markdown, "sales_index").alias("active_index"),
        mean_where(~has_markdown, "sales_index").alias("inactive_index"),
    )
    return stats.withColumn(
        "uplift_points", col("active_index") - col("inactive_index")
    )
