"""DuckDB SQL equivalent of the drift alarms over the full feed, using a recursive CTE over each series' days."""

from tillbook.plans.feed_sql import LATEST_REPORTS
from tillbook.plans.preparation_sql import CLEAN_SALES

STREAM_DRIFT_ALARMS = f"""
WITH RECURSIVE history AS MATERIALIZED ({CLEAN_SALES}),
year_ago AS (SELECT store, dept, week_date + 364 AS week_date, weekly_sales AS earlier FROM history),
baselines AS (
    SELECT store, dept, avg(change) AS usual, stddev_samp(change) AS deviation
    FROM (SELECT store, dept, weekly_sales - earlier AS change FROM history JOIN year_ago USING (store, dept, week_date)
          QUALIFY row_number() OVER (PARTITION BY store, dept ORDER BY week_date DESC) <= 52)
    GROUP BY store, dept
    HAVING count(*) >= 8 AND deviation > 1e-6
), scores AS MATERIALIZED (
    SELECT store, dept, week_date, (weekly_sales - earlier - usual) / deviation AS z_score,
           row_number() OVER (PARTITION BY store, dept ORDER BY week_date) AS step
    FROM ({LATEST_REPORTS}) JOIN year_ago USING (store, dept, week_date) JOIN baselines USING (store, dept)
    WHERE week_date > (SELECT max(week_date) FROM history)
), sums AS (
    SELECT store, dept, 0::BIGINT AS step, 0::DOUBLE AS cusum_up, 0::DOUBLE AS cusum_down FROM baselines
    UNION ALL
    SELECT store, dept, scores.step,
           greatest(if(greatest(cusum_up, cusum_down) > 5, 0, cusum_up) + z_score - 0.5, 0),
           greatest(if(greatest(cusum_up, cusum_down) > 5, 0, cusum_down) - z_score - 0.5, 0)
    FROM sums JOIN scores USING (store, dept)
    WHERE scores.step = sums.step + 1
)
SELECT store, dept, week_date, z_score, cusum_up, cusum_down,
       CASE WHEN cusum_up > 5 THEN 'up' WHEN cusum_down > 5 THEN 'down' ELSE 'none' END AS alarm
FROM scores JOIN sums USING (store, dept, step)
"""
