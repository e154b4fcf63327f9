"""Markdown campaigns (a store's consecutive markdown weeks): detection, returns and overlap with holiday run-ups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, date_add, date_sub

from tillbook.operators.intervals import join_overlapping, run_key

BASELINE_DAYS = 56
RUNUP_DAYS = 21
CAMPAIGN_KEY = ["store", "start_date"]


def find_campaigns(store_weeks: DataFrame) -> DataFrame:
    """Return one row per run of a store's consecutive Fridays with a markdown; a missing week also ends a run."""
    markdown_weeks = store_weeks.filter(col("has_markdown") == 1).withColumn(
        "run", run_key(["store"], "week_date")
    )
    campaigns = markdown_weeks.groupBy("store", "run").agg(
        F.min("week_date").alias("start_date"),
        F.max("week_date").alias("end_date"),
        count("*").cast("int").alias("n_weeks"),
        F.sum("markdown_total").alias("spend"),
        F.sum("weekly_sales").alias("sales"),
    )
    return campaigns.drop("run")


def campaign_returns(
    campaigns: DataFrame, store_weeks: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare each campaign with its store's non-markdown weeks within ``baseline_days``, dropping those with none.

    ``baseline_sales`` is the mean of those weeks times the campaign length, and ``extra_per_dollar`` is the
    incremental sales divided by the spend.
    """
    date_range = (
        date_sub("start_date", baseline_days),
        date_add("end_date", baseline_days),
    )
    day = col("week_date")
    baseline_weeks = store_weeks.filter(col("has_markdown") == 0).select(
        "store", day, "weekly_sales"
    )
    joined = join_overlapping(
        campaigns,
        date_range,
        baseline_weeks,
        (day, day),
        on=["store"],
        bin_days=2 * baseline_days + 7,
    )
    baseline = col("n_weeks") * avg("weekly_sales")
    returns = joined.groupBy(*CAMPAIGN_KEY, "n_weeks", "sales", "spend").agg(
        baseline.alias("baseline_sales"),
        ((col("sales") - baseline) / col("spend")).alias("extra_per_dollar"),
    )
    return returns.drop("n_weeks", "sales", "spend")


def campaign_runups(
    campaigns: DataFrame, holidays: DataFrame, runup_days: int = RUNUP_DAYS
) -> DataFrame:
    """Return the overlap count and earliest ``holiday`` per campaign overlapping the ``runup_days`` before a holiday.

    ``holidays`` has at most one row per date, so it is small enough to broadcast.
    """
    runup = date_sub("holiday", runup_days), date_sub("holiday", 1)
    overlaps = join_overlapping(
        campaigns, (col("start_date"), col("end_date")), broadcast(holidays), runup
    )
    return overlaps.groupBy(*CAMPAIGN_KEY).agg(
        count("*").cast("int").alias("n_runups"),
        F.min("holiday").alias("first_holiday"),
    )
