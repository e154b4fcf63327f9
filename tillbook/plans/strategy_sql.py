"""DuckDB SQL equivalents of the recommendation jobs for store types."""

from tillbook.plans.segmentation_sql import build_mean_profiles_sql

_STORE_TYPE_PROFILES = build_mean_profiles_sql("store_type")

INVENTORY_STRATEGY = f"""
SELECT store_type, n_stores, avg_weekly_sales, sales_std, holiday_lift,
       round_even(sales_std / nullif(avg_weekly_sales, 0), 2) AS volatility_ratio,
       CASE WHEN volatility_ratio < median(volatility_ratio) OVER ()
            THEN 'reduce_safety_stock' ELSE 'keep_safety_stock' END AS stock_advice,
       CASE WHEN holiday_lift > 1.10 THEN 'prebuild' ELSE 'standard_reorder' END AS holiday_advice
FROM ({_STORE_TYPE_PROFILES})
"""

# The pricing job's output without the formatted recommendation text.
PRICING_ADVICE = f"""
SELECT store_type, avg_weekly_sales, avg_markdown, markdown_freq,
       CASE WHEN avg_weekly_sales >= median(avg_weekly_sales) OVER ()
            THEN 'premium' ELSE 'markdown_driven' END AS pricing_advice
FROM ({_STORE_TYPE_PROFILES})
"""

MARKETING_STRATEGY = f"""
SELECT store_type, avg_unemployment, avg_cpi,
       CASE WHEN avg_unemployment > median(avg_unemployment) OVER ()
            THEN 'value_local' ELSE 'loyalty_premium' END AS marketing_advice
FROM ({_STORE_TYPE_PROFILES})
"""
