"""DuckDB SQL equivalents of the sales feed batch jobs, using full recomputation instead of incremental updates."""

from tillbook.plans.preparation_sql import CLEAN_SALES, WEEK_DATE, WEEK_ENDING

VALID_REPORTS = f"""
SELECT DISTINCT report_id, sent_at, store, dept, {WEEK_DATE} AS week_date,
       greatest(weekly_sales, 0) AS weekly_sales, is_holiday
FROM sales_feed
WHERE week_date IS NOT NULL AND isfinite(weekly_sales)
"""

LATEST_REPORTS = f"""
SELECT store, dept, week_date, report_id, weekly_sales, is_holiday, count(*) OVER same_key AS n_reports
FROM ({VALID_REPORTS})
WINDOW same_key AS (PARTITION BY store, dept, week_date)
QUALIFY row_number() OVER (same_key ORDER BY sent_at DESC, report_id DESC) = 1
"""

MERGE_SALES_FEED = f"""
SELECT store, dept, week_date, coalesce(report.weekly_sales, history.weekly_sales) AS weekly_sales,
       coalesce(report.is_holiday, history.is_holiday) AS is_holiday,
       CASE WHEN report_id IS NULL THEN 'kept' WHEN history.weekly_sales IS NULL THEN 'inserted' ELSE 'updated'
            END AS change_kind
FROM ({CLEAN_SALES}) history FULL JOIN ({LATEST_REPORTS}) report USING (store, dept, week_date)
"""

REFRESH_SERIES_STATISTICS = f"""
SELECT store, dept, count(*) AS n_weeks, max(week_date) AS last_date,
       avg(weekly_sales) AS mean_sales, stddev_samp(weekly_sales) AS std_sales,
       quantile_cont(weekly_sales, 0.25) AS q1, quantile_cont(weekly_sales, 0.75) AS q3,
       quantile_cont(weekly_sales, 0.99) AS p99, bool_or(change_kind <> 'kept') AS was_refreshed
FROM ({MERGE_SALES_FEED})
GROUP BY store, dept
"""

EXACT_TRADING_COUNTS = f"""
SELECT grain, if(grain IN ('week', 'all'), min(friday), period) AS period_date, count(DISTINCT friday) AS n_weeks,
       count(DISTINCT store) AS n_stores, count(DISTINCT (store, dept)) AS n_series
FROM (
    SELECT store, dept, grain, {WEEK_ENDING} AS friday, date_trunc(nullif(grain, 'all'), friday)::DATE AS period
    FROM ({MERGE_SALES_FEED}), unnest(['week', 'month', 'quarter', 'year', 'all']) grains(grain)
)
GROUP BY grain, period
"""
