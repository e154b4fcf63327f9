"""DuckDB SQL equivalent of the campaign job, using a correlated subquery for each range join."""

from tillbook.plans.preparation_sql import CLEAN_SALES, STORE_FACTOR_CHANGES, WEEK_DATE

EVALUATE_MARKDOWN_CAMPAIGNS = f"""
WITH weeks AS MATERIALIZED (
    SELECT store, week_date, has_markdown, markdown_total, sum(weekly_sales) AS total
    FROM ({CLEAN_SALES}) JOIN ({STORE_FACTOR_CHANGES}) USING (store, week_date)
    WHERE isodow(week_date) = 5
    GROUP BY ALL
), holidays AS MATERIALIZED (
    SELECT DISTINCT {WEEK_DATE} AS holiday FROM store_features WHERE is_holiday
), starts AS (
    SELECT *, week_date - 7 IS DISTINCT FROM lag(week_date) OVER (PARTITION BY store ORDER BY week_date) AS is_start
    FROM weeks WHERE has_markdown = 1
), campaigns AS (
    SELECT store, start_date, max(week_date) AS end_date, count(*)::INT AS n_weeks,
           sum(markdown_total) AS spend, sum(total) AS sales
    FROM (SELECT *, max(week_date) FILTER (is_start) OVER (PARTITION BY store ORDER BY week_date) AS start_date
          FROM starts)
    GROUP BY ALL
), measured AS (
    SELECT *,
           n_weeks * (SELECT avg(total) FROM weeks WHERE weeks.store = campaigns.store AND has_markdown = 0
                      AND week_date BETWEEN start_date - 56 AND end_date + 56) AS baseline_sales,
           (SELECT list(holiday) FROM holidays WHERE holiday - 21 <= end_date AND start_date < holiday) AS met
    FROM campaigns
)
SELECT * EXCLUDE (met), (sales - baseline_sales) / spend AS extra_per_dollar,
       coalesce(len(met), 0)::INT AS n_runups, list_min(met) AS first_holiday
FROM measured
"""
