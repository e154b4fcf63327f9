"""DuckDB SQL equivalents of the live tables after the full feed has been processed."""

from tillbook.plans.feed_sql import MERGE_SALES_FEED, LATEST_REPORTS
from tillbook.plans.preparation_sql import (
    CLEAN_SALES,
    WEEK_DATE,
    WEEK_ENDING,
    build_lag_features_sql,
)

STREAM_CURRENT_SALES = LATEST_REPORTS

STREAM_WEEKLY_TOTALS = f"""
SELECT dept, {WEEK_ENDING} AS week_date, sum(weekly_sales) AS total_sales,
       count(*) AS n_rows, count(DISTINCT store) AS n_stores
FROM ({LATEST_REPORTS})
GROUP BY ALL
"""

STREAM_LAG_FEATURES = f"""
SELECT * EXCLUDE (first_reported)
FROM ({build_lag_features_sql(MERGE_SALES_FEED)})
JOIN (SELECT store, dept, min(week_date) AS first_reported FROM ({LATEST_REPORTS}) GROUP BY ALL) USING (store, dept)
WHERE week_date >= first_reported
"""

STREAM_FORECAST_DRIFT = f"""
WITH history AS MATERIALIZED ({CLEAN_SALES}),
frozen AS (SELECT store, dept, list_avg(max_by(weekly_sales, week_date, 4)) AS forecast FROM history GROUP BY ALL),
errors AS (
    SELECT {WEEK_ENDING} AS friday, weekly_sales AS actual, forecast - weekly_sales AS miss
    FROM ({LATEST_REPORTS}) JOIN frozen USING (store, dept)
    WHERE week_date > (SELECT max(week_date) FROM history)
)
SELECT friday AS week_date, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, 100 * avg(abs(miss) / actual) FILTER (actual <> 0) AS mape
FROM errors
GROUP BY friday
"""

STREAM_FEED_QUALITY = f"""
SELECT sent_day, count(*) AS n_deliveries, count(DISTINCT report_id) AS n_reports,
       count(DISTINCT report_id) FILTER (delay IS NULL) AS n_unusable,
       count(DISTINCT report_id) FILTER (delay IS NOT NULL AND weekly_sales < 0) AS n_negative,
       count(DISTINCT report_id) FILTER (delay > 7) AS n_late, max(delay)::INT AS max_delay_days
FROM (
    SELECT *, sent_at::DATE AS sent_day, CASE WHEN isfinite(weekly_sales) THEN sent_day - ({WEEK_DATE}) END AS delay
    FROM sales_feed
)
GROUP BY sent_day
"""
