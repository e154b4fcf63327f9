"""DuckDB SQL equivalents of the external factor jobs."""

from itertools import combinations

from tillbook.columns import MARKDOWNS
from tillbook.plans.preparation_sql import (
    CLEAN_SALES,
    PREPROCESS_PANEL,
    STORE_FACTOR_CHANGES,
    WEEK_DATE,
    WEEK_ENDING,
    build_scoped_rows_sql,
)

_FACTORS = ["cpi", "unemployment", "fuel_price", "temperature", "markdown_total"]
_WITH_PANEL = f"WITH panel AS MATERIALIZED ({PREPROCESS_PANEL})"


def _build_correlation_sql(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = f"min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}"
    return f"CASE WHEN {both_vary} THEN round_even(corr({x}, {y}), 3) END"


FACTOR_CORRELATION_MATRIX = _WITH_PANEL + " UNION ALL ".join(
    f"""
SELECT '{x}' AS column_a, '{y}' AS column_b, regr_count({x}, {y})::BIGINT AS n_rows, {_build_correlation_sql(x, y)} AS correlation
FROM panel
"""
    for x, y in combinations(
        sorted([*_FACTORS, "is_holiday", "store_size", "weekly_sales"]), 2
    )
)

FACTOR_CORRELATION_BY_TYPE = f"""
{_WITH_PANEL}
SELECT store_type, count(*) AS n_rows,
       {", ".join(f"{_build_correlation_sql(factor, 'weekly_sales')} AS {factor}" for factor in _FACTORS)}
FROM panel
WHERE store_type IS NOT NULL
GROUP BY store_type
"""

_CHAIN_CORRELATIONS = " UNION ALL ".join(
    f"SELECT '{factor}' AS factor, {_build_correlation_sql(factor, 'weekly_sales')} AS correlation FROM panel"
    for factor in _FACTORS
)

# The external factor job's output, excluding the coefficient and implication columns.
RANKED_FACTOR_CORRELATIONS = f"""
{_WITH_PANEL}
SELECT *, CASE WHEN correlation > 0 THEN 'Positive' ELSE 'Negative' END AS direction,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, factor)::INT AS factor_rank
FROM ({_CHAIN_CORRELATIONS})
"""

MARKDOWN_UPLIFT = f"{_WITH_PANEL}, scoped AS ({build_scoped_rows_sql('panel')})" + " UNION ALL ".join(
    f"""
SELECT scope, '{channel}' AS channel,
       count(*) FILTER ({spend_col} > 0) AS n_active, count(*) FILTER ({spend_col} <= 0) AS n_inactive,
       avg(weekly_sales) FILTER ({spend_col} > 0) AS active_avg, avg(weekly_sales) FILTER ({spend_col} <= 0) AS inactive_avg,
       active_avg - inactive_avg AS uplift
FROM scoped GROUP BY scope
""" for channel, spend_col in zip(["any", *MARKDOWNS], ["markdown_total", *MARKDOWNS])
)

_STORE_WEEK_TOTALS = f"""
SELECT store, week_date, total, holiday, coalesce(markdown_total, 0) AS spend
FROM (
    SELECT store, {WEEK_ENDING} AS week_date, sum(weekly_sales) AS total, bool_or(is_holiday) AS holiday
    FROM ({CLEAN_SALES}) GROUP BY ALL
)
LEFT JOIN ({STORE_FACTOR_CHANGES}) USING (store, week_date)
"""

MARKDOWN_RETURN = f"""
SELECT store, count(*) AS n_weeks, sum(spend) AS markdown_spend,
       CASE WHEN count(DISTINCT spend) > 1 THEN covar_pop(total, spend) / var_pop(spend) END AS sales_per_dollar,
       CASE WHEN count(DISTINCT spend) > 1 AND count(DISTINCT total) > 1 THEN regr_r2(total, spend) END AS r_squared
FROM ({_STORE_WEEK_TOTALS})
WHERE NOT holiday
GROUP BY store
"""

MARKDOWN_TIMING = f"""
WITH weeks AS MATERIALIZED (
    SELECT *, 100 * total / nullif(avg(total) OVER (PARTITION BY store), 0) AS sales_index FROM ({_STORE_WEEK_TOTALS})
), holidays AS (
    SELECT week_date
    FROM (
        SELECT week_date, holiday FROM weeks
        UNION ALL
        SELECT {WEEK_ENDING}, is_holiday FROM (SELECT {WEEK_DATE} AS week_date, is_holiday FROM store_features)
    )
    GROUP BY week_date
    HAVING 2 * count(*) FILTER (holiday) > count(*)
), timed AS (
    SELECT *, (SELECT min(h.week_date - w.week_date) // 7 FROM holidays h
               WHERE h.week_date - w.week_date BETWEEN 0 AND 28)::INT AS ahead
    FROM weeks w
)
SELECT ahead AS weeks_to_holiday, count(*) FILTER (spend > 0) AS n_active, count(*) FILTER (spend <= 0) AS n_inactive,
       avg(sales_index) FILTER (spend > 0) AS active_index, avg(sales_index) FILTER (spend <= 0) AS inactive_index,
       active_index - inactive_index AS uplift_points
FROM timed
GROUP BY ahead
"""

FIND_LEADING_INDICATORS = f"""
WITH weeks AS (
    SELECT store, week_date, cpi, unemployment, fuel_price, temperature, markdown_total, sum(weekly_sales) AS sales
    FROM ({PREPROCESS_PANEL}) WHERE isodow(week_date) = 5 GROUP BY ALL
), readings AS MATERIALIZED (
    UNPIVOT weeks ON COLUMNS(* EXCLUDE (store, week_date)) INTO NAME signal VALUE reading
), changes AS MATERIALIZED (
    SELECT own.store, own.week_date, own.signal, own.reading - earlier.reading AS change
    FROM readings own JOIN readings earlier
      ON own.store = earlier.store AND own.signal = earlier.signal AND own.week_date = earlier.week_date + 7
), wanted AS (
    SELECT target, indicator, lead::INT AS lead_weeks
    FROM unnest(['sales', 'cpi', 'unemployment']) targets(target), range(1, 14) leads(lead),
         unnest(['sales', 'cpi', 'unemployment', 'fuel_price', 'temperature', 'markdown_total']) signals(indicator)
    WHERE target <> indicator
), found AS (
    SELECT target, indicator, lead_weeks, count(*) AS n_pairs,
           if(least(stddev_pop(early.change), stddev_pop(late.change)) >= 1e-9, corr(early.change, late.change), NULL)
               AS correlation
    FROM wanted JOIN changes early ON early.signal = indicator
    JOIN changes late
      ON late.signal = target AND late.store = early.store AND late.week_date = early.week_date + 7 * lead_weeks
    GROUP BY ALL
)
SELECT target, indicator, lead_weeks, coalesce(n_pairs, 0) AS n_pairs, correlation,
       correlation IS NOT NULL AND row_number() OVER by_strength = 1 AS is_best_lead
FROM wanted LEFT JOIN found USING (target, indicator, lead_weeks)
WINDOW by_strength AS (PARTITION BY target, indicator ORDER BY round(abs(correlation), 12) DESC NULLS LAST, lead_weeks)
"""
