"""Inventory, pricing and marketing recommendations for store segments.

The rules run on the small ``mean_profiles`` output and compare each segment with the median across
segments, except for holiday lift, which uses a fixed threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bround,
    col,
    concat_ws,
    format_string,
    lit,
    median,
    replace,
    try_divide,
    when,
)

from tillbook.functions.labels import lookup

# Recommend prebuilding inventory when the ratio of holiday to non-holiday sales exceeds this threshold.
PREBUILD_LIFT = 1.10

RECOMMENDATION_TEXTS = {
    "reduce_safety_stock": "Demand is steadier than in most groups, so safety stock can come down.",
    "keep_safety_stock": "Demand swings at least as much as in the typical group, so keep the safety stock.",
    "prebuild": "Holidays lift sales clearly: start building stock a month or more ahead.",
    "standard_reorder": "Holidays change little: the usual reorder cycle will do.",
    "premium": "Sales are strong enough to hold a small price premium instead of discounting.",
    "markdown_driven": "Volume depends on price: keep using markdowns, which now run in {share} of weeks.",
    "value_local": "Unemployment is comparatively high, so advertise value and local ties.",
    "loyalty_premium": "Employment is comparatively sound, so invest in loyalty offers and premium ranges.",
}

INVENTORY_COLUMNS = [
    "n_stores",
    "avg_weekly_sales",
    "sales_std",
    "holiday_lift",
    "volatility_ratio",
    "stock_advice",
    "holiday_advice",
]
PRICING_COLUMNS = [
    "avg_weekly_sales",
    "avg_markdown",
    "markdown_freq",
    "pricing_advice",
]
MARKETING_COLUMNS = ["avg_unemployment", "avg_cpi", "marketing_advice"]
RECOMMENDATION_COLUMNS = [
    "stock_advice",
    "holiday_advice",
    "pricing_advice",
    "marketing_advice",
]


def _median_across_groups(metric: str) -> Column:
    return median(metric).over(Window.partitionBy())


def with_recommendation_codes(segments_df: DataFrame) -> DataFrame:
    """Add ``volatility_ratio`` and the four recommendation code columns."""
    metrics_df = segments_df.withColumn(
        "volatility_ratio", bround(try_divide("sales_std", "avg_weekly_sales"), 2)
    )
    has_low_volatility = col("volatility_ratio") < _median_across_groups(
        "volatility_ratio"
    )
    has_high_holiday_lift = col("holiday_lift") > PREBUILD_LIFT
    has_high_sales = col("avg_weekly_sales") >= _median_across_groups(
        "avg_weekly_sales"
    )
    has_high_unemployment = col("avg_unemployment") > _median_across_groups(
        "avg_unemployment"
    )
    return metrics_df.withColumns(
        {
            "stock_advice": when(has_low_volatility, "reduce_safety_stock").otherwise(
                "keep_safety_stock"
            ),
            "holiday_advice": when(has_high_holiday_lift, "prebuild").otherwise(
                "standard_reorder"
            ),
            "pricing_advice": when(has_high_sales, "premium").otherwise(
                "markdown_driven"
            ),
            "marketing_advice": when(has_high_unemployment, "value_local").otherwise(
                "loyalty_premium"
            ),
        }
    )


def format_recommendation(*code_cols: str) -> Column:
    """Render the given code columns from ``with_recommendation_codes`` as recommendation text."""
    template = concat_ws(
        " ", *[lookup(column, RECOMMENDATION_TEXTS) for column in code_cols]
    )
    markdown_pct = format_string("%d%%", bround(100 * col("markdown_freq")).cast("int"))
    return replace(template, lit("{share}"), markdown_pct).alias("recommendation")
