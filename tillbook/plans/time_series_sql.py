"""DuckDB SQL equivalents of the time-series jobs."""

from tillbook.plans.preparation_sql import (
    CLEAN_SALES,
    WEEK_ENDING,
    build_scoped_rows_sql,
)

WEEKLY_SERIES = f"""
WITH totals AS MATERIALIZED (
    SELECT ['store_dept', 'store', 'dept', 'chain'][grouping(store, dept) + 1] AS level,
           store, dept, week_date, sum(weekly_sales) AS amount
    FROM ({CLEAN_SALES}) GROUP BY week_date, CUBE (store, dept)
), days AS (
    SELECT level, store, dept,
           unnest(generate_series(min(week_date), max(week_date), INTERVAL 1 DAY))::DATE AS week_date
    FROM totals GROUP BY level, store, dept
), fridays AS (
    SELECT days.*, amount, totals.week_date AS known_day
    FROM days LEFT JOIN totals
      ON days.week_date = totals.week_date
     AND days.store IS NOT DISTINCT FROM totals.store AND days.dept IS NOT DISTINCT FROM totals.dept
    WHERE isodow(days.week_date) = 5
), neighbours AS (
    SELECT *, last_value(amount IGNORE NULLS) OVER onward AS y0, last_value(known_day IGNORE NULLS) OVER onward AS x0,
              last_value(amount IGNORE NULLS) OVER back AS y1, last_value(known_day IGNORE NULLS) OVER back AS x1
    FROM fridays
    WINDOW onward AS (PARTITION BY store, dept ORDER BY week_date),
           back AS (PARTITION BY store, dept ORDER BY week_date DESC)
)
SELECT level, store, dept, week_date,
       coalesce(amount, y0 + (y1 - y0) * (week_date - x0) / (x1 - x0), y0, y1) AS weekly_sales,
       amount IS NULL AS is_filled
FROM neighbours
"""

RESAMPLE_WEEKLY = f"""
WITH weekly AS (
    SELECT store, dept, {WEEK_ENDING} AS week_date, sum(weekly_sales) AS amount, count(*) AS n
    FROM ({CLEAN_SALES}) GROUP BY ALL
), weeks AS (
    SELECT store, dept, unnest(generate_series(min(week_date), max(week_date), INTERVAL 7 DAY))::DATE AS week_date
    FROM weekly GROUP BY store, dept
)
SELECT store, dept, week_date, coalesce(amount, 0) AS weekly_sales, coalesce(n, 0) AS n_rows
FROM weeks LEFT JOIN weekly USING (store, dept, week_date)
"""


def _build_decomposition_sql(
    level: str, operator: str = "-", valid_condition: str = "true"
) -> str:
    return f"""
WITH centred AS (
    SELECT store, dept, week_date, weekly_sales AS observed,
           row_number() OVER by_date - 1 AS week_no, count(weekly_sales) OVER (PARTITION BY store, dept) AS n_weeks,
           (sum(weekly_sales) OVER (by_date ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
            + (lag(weekly_sales, 26) OVER by_date + lead(weekly_sales, 26) OVER by_date) / 2) / 52 AS average
    FROM ({WEEKLY_SERIES}) WHERE level = '{level}'
    WINDOW by_date AS (PARTITION BY store, dept ORDER BY week_date)
), ends AS (
    SELECT *, CASE WHEN week_no < least(78, n_weeks - 27) THEN average END AS head,
              CASE WHEN week_no BETWEEN n_weeks - 79 AND n_weeks - 28 THEN average END AS tail
    FROM centred
), trended AS (
    SELECT *, coalesce(average, CASE WHEN week_no < 26
        THEN regr_intercept(head, week_no) OVER series + week_no * regr_slope(head, week_no) OVER series
        ELSE regr_intercept(tail, week_no) OVER series + week_no * regr_slope(tail, week_no) OVER series END) AS line
    FROM ends WINDOW series AS (PARTITION BY store, dept)
), checked AS (
    SELECT *, CASE WHEN n_weeks >= 104 AND bool_and({valid_condition}) OVER (PARTITION BY store, dept) THEN line END AS trend
    FROM trended
), phased AS (
    SELECT *, avg(observed {operator} trend) OVER (PARTITION BY store, dept, week_no % 52) AS phase_mean FROM checked
)
SELECT store, dept, week_date, observed, trend,
       phase_mean {operator} avg(phase_mean) FILTER (week_no < 52) OVER (PARTITION BY store, dept) AS seasonal,
       observed {operator} trend {operator} seasonal AS residual
FROM phased
"""


def _build_residual_flags_sql(level: str) -> str:
    return f"""
SELECT * EXCLUDE (dept),
       CASE WHEN stddev_samp(residual) OVER series >= 1e-6
            THEN (residual - avg(residual) OVER series) / stddev_samp(residual) OVER series END AS residual_z,
       coalesce(abs(residual_z) > 2.5, false) AS is_time_anomaly
FROM ({_build_decomposition_sql(level)})
WINDOW series AS (PARTITION BY store)
"""


_IS_HOLIDAY_WEEK = (
    f"week_date IN (SELECT week_date FROM ({CLEAN_SALES}) WHERE is_holiday)"
)

DECOMPOSE_ADDITIVE = _build_decomposition_sql("store_dept")

DECOMPOSE_MULTIPLICATIVE = f"SELECT * EXCLUDE (store) FROM ({_build_decomposition_sql('dept', '/', 'observed > 0 AND line > 0')})"

STORE_RESIDUAL_ANOMALIES = (
    f"SELECT * FROM ({_build_residual_flags_sql('store')}) WHERE trend IS NOT NULL"
)

ANALYZE_TIME_SERIES = f"""
SELECT * EXCLUDE (store), {_IS_HOLIDAY_WEEK} AS is_holiday_week FROM ({_build_residual_flags_sql("chain")})
"""

ANOMALY_HOLIDAY_OVERLAP = f"""
SELECT store, count(*) AS n_weeks, count(*) FILTER (is_time_anomaly) AS n_flagged,
       round_even(100 * count(*) FILTER (is_time_anomaly AND holiday) / nullif(n_flagged, 0), 1) AS flagged_holiday_pct,
       round_even(100 * count(*) FILTER (holiday) / n_weeks, 1) AS base_holiday_pct
FROM (SELECT *, {_IS_HOLIDAY_WEEK} AS holiday FROM ({STORE_RESIDUAL_ANOMALIES}))
GROUP BY store
"""

MONTHLY_SEASONALITY = f"""
SELECT month(week_date)::INT AS cal_month, count(*) AS n_rows, round_even(avg(weekly_sales), 0) AS avg_sales,
       round_even(100 * avg(weekly_sales) / nullif(avg(avg(weekly_sales)) OVER (), 0), 1) AS seasonal_index
FROM ({CLEAN_SALES})
GROUP BY cal_month
"""

HOLIDAY_EFFECT = f"""
WITH typed AS (SELECT * FROM ({CLEAN_SALES}) LEFT JOIN stores USING (store))
SELECT scope, avg(weekly_sales) FILTER (NOT is_holiday) AS non_holiday_avg,
       avg(weekly_sales) FILTER (is_holiday) AS holiday_avg,
       100 * (holiday_avg / nullif(non_holiday_avg, 0) - 1) AS lift_pct
FROM ({build_scoped_rows_sql("typed")})
GROUP BY scope
"""
