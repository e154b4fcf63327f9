"""Jobs that measure the impact of markdowns on sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.columns import MARKDOWNS
from tillbook.functions.dates import is_friday
from tillbook.operators.influences import campaigns
from tillbook.operators.influences.campaigns import (
    BASELINE_DAYS,
    CAMPAIGN_KEY,
    RUNUP_DAYS,
)
from tillbook.operators.influences.fixed_effects import fit_fixed_effects
from tillbook.operators.layout import whole_stores
from tillbook.operators.preparation.cleaning import clean, with_week_date
from tillbook.operators.preparation.features import with_markdowns
from tillbook.operators.time_series.weekly_calendar import daily_totals
from tillbook.plans.inputs import load_sales
from tillbook.sources.storage import materialize
from tillbook.sources.tables import read_features, read_sales

MARKDOWN_MODELS = {"any": ["has_markdown"], "channels": MARKDOWNS}


def evaluate_markdown_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_days: int = BASELINE_DAYS,
    runup_days: int = RUNUP_DAYS
) -> DataFrame:
    """Group each store's consecutive markdown weeks into campaigns and compute their return and holiday overlap.

    The baseline is the store's non-markdown weeks within ``baseline_days`` before and after the campaign; the
    return is null if there are none. ``n_runups`` counts the holidays (flagged in any store's features) whose
    preceding ``runup_days`` overlap the campaign. Only sales dated on a Friday are included.
    """
    features = read_features(spark, data_dir)
    friday_totals = daily_totals(
        load_sales(spark, data_dir).filter(is_friday("week_date")), ["store"]
    )
    store_weeks = materialize(with_markdowns(friday_totals, features).drop(*MARKDOWNS))
    holidays = (
        with_week_date(features.filter("is_holiday"))
        .select(col("week_date").alias("holiday"))
        .distinct()
    )
    campaigns_df = materialize(campaigns.find_campaigns(store_weeks))
    return (
        campaigns_df.join(
            campaigns.campaign_returns(campaigns_df, store_weeks, baseline_days),
            CAMPAIGN_KEY,
            "left",
        )
        .join(
            campaigns.campaign_runups(campaigns_df, holidays, runup_days),
            CAMPAIGN_KEY,
            "left",
        )
        .fillna(0, ["n_runups"])
    )


def markdown_net_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of markdowns on weekly department sales, with series and week fixed effects.

    Markdowns are concentrated in large stores and holiday weeks, so a naive comparison overstates their effect.
    Model ``any`` estimates the effect of having a markdown, and ``channels`` the effect per dollar in each channel.
    Standard errors are clustered by store. Coefficients that are not identifiable are null.
    """
    raw_sales = read_sales(spark, data_dir)
    raw_features = read_features(spark, data_dir)
    with whole_stores(
        raw_sales.select("store").union(raw_features.select("store"))
    ) as partition_by_store:
        panel = with_markdowns(
            clean(partition_by_store(raw_sales)), partition_by_store(raw_features)
        )
        return fit_fixed_effects(
            panel, "weekly_sales", MARKDOWN_MODELS, partition_by_store
        )
