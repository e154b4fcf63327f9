"""DuckDB SQL equivalents of the chart data jobs."""

from tillbook.plans.preparation_sql import CLEAN_SALES

SALES_HISTOGRAM = f"""
WITH sales AS MATERIALIZED ({CLEAN_SALES}),
bounds AS (SELECT min(weekly_sales) AS low, max(weekly_sales) AS high FROM sales HAVING count(*) > 0),
counts AS (
    SELECT CASE WHEN low = high THEN 0 ELSE least(floor(80 * (weekly_sales - low) / (high - low)), 79) END AS bin_no,
           count(*) AS n
    FROM sales, bounds GROUP BY ALL
)
SELECT bin_no::INT AS bin_no, low + bin_no * (high - low) / 80 AS bin_low,
       low + (bin_no + 1) * (high - low) / 80 AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(80)) AS bin_no FROM bounds) LEFT JOIN counts USING (bin_no)
"""

SALES_BOX_BY_TYPE = f"""
WITH typed AS MATERIALIZED (SELECT * FROM ({CLEAN_SALES}) JOIN stores USING (store)),
quartiles AS (
    SELECT store_type, quantile_cont(weekly_sales, 0.25) AS q1, quantile_cont(weekly_sales, 0.75) AS q3
    FROM typed GROUP BY store_type
), fenced AS (
    SELECT *, weekly_sales BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6 AS inside
    FROM typed JOIN quartiles USING (store_type)
)
SELECT store_type, count(*) AS n_rows, min(weekly_sales) AS min_sales, min(weekly_sales) FILTER (inside) AS whisker_low,
       q1, median(weekly_sales) AS median_sales, q3, max(weekly_sales) FILTER (inside) AS whisker_high,
       max(weekly_sales) AS max_sales, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY store_type, q1, q3
"""

STORE_DEPT_HEATMAP = f"""
SELECT store, dept, count(*) AS n_weeks, avg(weekly_sales) AS avg_sales, any_value(chain_mean) AS dept_avg_sales,
       100 * avg_sales / nullif(dept_avg_sales, 0) AS sales_index
FROM (SELECT *, avg(weekly_sales) OVER (PARTITION BY dept) AS chain_mean FROM ({CLEAN_SALES}))
GROUP BY store, dept
"""
