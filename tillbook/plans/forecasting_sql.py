"""DuckDB SQL equivalents of the train/test split, baseline and cold-start forecast jobs."""

from tillbook.plans.preparation_sql import (
    CLEAN_SALES,
    SALES_LAG_FEATURES,
    STORE_ATTRIBUTES,
)

TEMPORAL_SPLIT = f"""
SELECT store, dept, week_date, weekly_sales,
       CASE WHEN dense_rank() OVER (ORDER BY week_date DESC) <= 8 THEN 'test' ELSE 'train' END AS split
FROM ({CLEAN_SALES})
"""

BASELINE_FORECAST_METRICS = f"""
WITH marked AS MATERIALIZED ({TEMPORAL_SPLIT}),
test AS (
    SELECT lagged.*, (SELECT avg(weekly_sales) FROM marked WHERE split = 'train') AS train_mean
    FROM ({SALES_LAG_FEATURES}) lagged JOIN marked USING (store, dept, week_date) WHERE split = 'test'
), errors AS (
    SELECT unnest(['train_mean', 'lag1', 'lag4', 'roll4']) AS model, weekly_sales AS actual,
           abs(unnest([train_mean, sales_lag1, sales_lag4, sales_roll4]) - weekly_sales) AS miss
    FROM test
)
SELECT model, count(*) AS n_rows, round_even(sqrt(avg(miss * miss)), 2) AS rmse, round_even(avg(miss), 2) AS mae,
       round_even(100 * avg(miss / actual) FILTER (actual <> 0), 2) AS mape,
       round_even(100 * avg(miss / actual) FILTER (actual > 500), 2) AS mape_over_500
FROM errors
GROUP BY model
"""

COLD_START_PRIORS = f"""
WITH marked AS MATERIALIZED (SELECT * FROM ({TEMPORAL_SPLIT}) LEFT JOIN ({STORE_ATTRIBUTES}) USING (store)),
train AS (SELECT * FROM marked WHERE split = 'train'),
newcomers AS (SELECT * FROM marked ANTI JOIN train USING (store, dept))
SELECT store, dept, week_date, weekly_sales AS actual, forecast, basis, n_basis
FROM newcomers n, LATERAL (
    SELECT 1 AS preference, 'type_size' AS basis, avg(t.weekly_sales) AS forecast, count(*) AS n_basis
    FROM train t WHERE t.dept = n.dept AND t.type_encoded = n.type_encoded AND t.size_bucket = n.size_bucket
    UNION ALL SELECT 2, 'dept', avg(t.weekly_sales), count(*) FROM train t WHERE t.dept = n.dept
    UNION ALL SELECT 3, 'chain', avg(t.weekly_sales), count(*) FROM train t
)
WHERE n_basis > 0 OR basis = 'chain'
QUALIFY row_number() OVER (PARTITION BY store, dept, week_date ORDER BY preference) = 1
"""
