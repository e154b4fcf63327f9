"""Peer benchmarks for sales per square foot, and store site recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    when,
)

from tillbook.functions.dates import friday_on_or_after
from tillbook.functions.numbers import TOLERANCE
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.segmentation.profiles import build_profiles_from_daily

HIGH_UNEMPLOYMENT = 9.0
PEER_GROUP = ["store_type", "unemployment_band"]


def compute_sales_per_sqft(daily_df: DataFrame) -> DataFrame:
    """Compute each store's weekly ``sales_per_sqft`` and average unemployment and CPI from daily aggregates."""
    n_weeks = (
        size(collect_set(friday_on_or_after("week_date"))).cast("long").alias("n_weeks")
    )
    stores_df = build_profiles_from_daily(daily_df).join(
        daily_df.groupBy("store", "store_type").agg(n_weeks), "store"
    )
    per_sqft = when(
        col("store_size") > 0, col("total_sales") / (col("n_weeks") * col("store_size"))
    )
    return stores_df.select(
        "store",
        "store_type",
        "store_size",
        "n_weeks",
        per_sqft.alias("sales_per_sqft"),
        "avg_unemployment",
        "avg_cpi",
    )


def _is_above(column: str, threshold: float | None) -> Column:
    return col(column) - lit(threshold) >= TOLERANCE


def with_site_recommendations(stores_df: DataFrame) -> DataFrame:
    """Add ``unemployment_band``, ``site_advice`` and ``adapt_assortment``.

    ``stores_df`` should be the materialized output of ``compute_sales_per_sqft``.
    """
    indicators_df = stores_df.unpivot(
        [], ["avg_unemployment", "avg_cpi"], "figure", "reading"
    )
    medians = dict(
        exact_quantiles(
            indicators_df, "reading", {"median": 0.5}, by=["figure"]
        ).collect()
    )
    is_above_median = _is_above("avg_unemployment", medians.get("avg_unemployment"))
    band = (
        when(_is_above("avg_unemployment", HIGH_UNEMPLOYMENT), "high")
        .when(is_above_median, "mid")
        .when(~is_above_median, "low")
    )
    recommendation = (
        when((col("store_type") == "A") & (band == "low"), "expand")
        .when((col("store_type") == "C") & (band == "high"), "relocate_or_reformat")
        .otherwise("keep")
    )
    has_high_cpi = coalesce(_is_above("avg_cpi", medians.get("avg_cpi")), lit(False))
    return stores_df.withColumns(
        {
            "unemployment_band": band,
            "site_advice": recommendation,
            "adapt_assortment": has_high_cpi,
        }
    )


def peer_groups(stores_df: DataFrame) -> DataFrame:
    """Compute the store count and unweighted mean sales per square foot by store type and unemployment band."""
    agg_exprs = count("*").alias("n_stores"), avg("sales_per_sqft").alias(
        "peer_sales_per_sqft"
    )
    return stores_df.groupBy(*PEER_GROUP).agg(*agg_exprs)
