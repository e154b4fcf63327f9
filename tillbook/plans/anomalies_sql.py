"""DuckDB reference queries for the statistical anomaly jobs."""

from tillbook.plans.preparation_sql import CLEAN_SALES, STORE_FACTOR_CHANGES

SERIES_THRESHOLDS = f"""
SELECT store, dept, avg(weekly_sales) AS mean_sales,
       CASE WHEN count(DISTINCT weekly_sales) > 1 THEN stddev_samp(weekly_sales) END AS std_sales,
       quantile_cont(weekly_sales, 0.25) AS q1, quantile_cont(weekly_sales, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       quantile_cont(weekly_sales, 0.99) AS series_cap
FROM ({CLEAN_SALES})
GROUP BY store, dept
"""


def flag_anomalies_sql(source_query: str) -> str:
    return f"""
SELECT *, (weekly_sales - mean_sales) / std_sales AS z_score,
       coalesce(abs(z_score) > 3, false) AS anomaly_zscore,
       weekly_sales NOT BETWEEN lower_fence - 1e-6 AND upper_fence + 1e-6 AS anomaly_iqr,
       anomaly_zscore AND anomaly_iqr AS is_anomaly
FROM ({source_query}) JOIN ({SERIES_THRESHOLDS}) USING (store, dept)
"""


_FLAGGED_SALES = flag_anomalies_sql(CLEAN_SALES)

ZSCORE_ANOMALIES = f"SELECT store, dept, week_date, weekly_sales, z_score, anomaly_zscore FROM ({_FLAGGED_SALES})"

IQR_ANOMALIES = f"SELECT store, dept, week_date, weekly_sales, lower_fence, upper_fence, anomaly_iqr FROM ({_FLAGGED_SALES})"

CAP_ANOMALIES = f"""
SELECT store, dept, week_date, weekly_sales AS original_sales, is_anomaly, series_cap,
       CASE WHEN is_anomaly AND weekly_sales > series_cap THEN series_cap ELSE weekly_sales END AS weekly_sales
FROM ({_FLAGGED_SALES})
"""

MEDIAN_REPLACE_ANOMALIES = f"""
SELECT store, dept, week_date, weekly_sales AS original_sales, is_anomaly,
       CASE WHEN is_anomaly
            THEN median(weekly_sales) OVER (PARTITION BY store, dept ORDER BY week_date ROWS 3 PRECEDING)
            ELSE weekly_sales END AS weekly_sales
FROM ({_FLAGGED_SALES})
"""

EXPLAIN_ANOMALIES = f"""
WITH judged AS MATERIALIZED ({_FLAGGED_SALES})
SELECT store, dept, week_date, is_anomaly,
       CASE WHEN NOT is_anomaly THEN 'Normal' ELSE coalesce(nullif(concat_ws('; ',
           CASE WHEN is_holiday THEN 'Holiday week' END,
           CASE WHEN markdown_total > 0
                THEN printf('MarkDown event ($%,d)', round_even(markdown_total, 0)::BIGINT) END,
           CASE WHEN weekly_sales > (SELECT quantile_cont(weekly_sales, 0.99) FROM judged)
                THEN 'Extreme high sales (>99th pct)' END,
           CASE WHEN weekly_sales < (SELECT quantile_cont(weekly_sales, 0.01) FROM judged)
                THEN 'Extreme low sales (<1st pct)' END
       ), ''), 'Statistical anomaly (unexplained)') END AS anomaly_reason
FROM judged JOIN ({STORE_FACTOR_CHANGES}) USING (store, week_date)
"""

TOP_ANOMALY_REASONS = f"""
SELECT anomaly_reason, count(*) AS n_rows, row_number() OVER (ORDER BY n_rows DESC, anomaly_reason)::INT AS reason_rank
FROM ({EXPLAIN_ANOMALIES})
WHERE is_anomaly
GROUP BY anomaly_reason
QUALIFY reason_rank <= 10
"""

_METHODS = {
    "zscore": "anomaly_zscore",
    "iqr": "anomaly_iqr",
    "both": "anomaly_zscore AND anomaly_iqr",
    "either": "anomaly_zscore OR anomaly_iqr",
}

ANOMALY_METHOD_COUNTS = f"WITH judged AS MATERIALIZED ({_FLAGGED_SALES})" + " UNION ALL ".join(
    f"""
SELECT '{method}' AS method, count(*) FILTER ({flag}) AS n_flagged,
       count(DISTINCT (store, dept)) FILTER ({flag}) AS n_series, 100 * n_flagged / nullif(count(*), 0) AS flagged_pct
FROM judged
""" for method, flag in _METHODS.items()
)

ANOMALY_RATE_BY_HOLIDAY = f"""
WITH rates AS (
    SELECT is_holiday, count(*) AS n_rows, count(*) FILTER (is_anomaly) AS n_anomalies,
           100 * n_anomalies / n_rows AS anomaly_pct
    FROM ({_FLAGGED_SALES}) GROUP BY is_holiday
)
SELECT *, anomaly_pct / (SELECT nullif(anomaly_pct, 0) FROM rates WHERE NOT is_holiday) AS rate_ratio FROM rates
"""
