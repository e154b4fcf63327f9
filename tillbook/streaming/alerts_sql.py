"""DuckDB SQL equivalent of the statistical anomaly alerts over the full feed."""

from tillbook.plans.anomalies_sql import flag_anomalies_sql
from tillbook.plans.feed_sql import VALID_REPORTS

STREAM_ANOMALY_ALERTS = f"""
SELECT report_id, store, dept, week_date, weekly_sales, z_score, anomaly_zscore, anomaly_iqr,
       CASE WHEN weekly_sales > mean_sales THEN 'spike' ELSE 'drop' END AS direction
FROM ({flag_anomalies_sql(VALID_REPORTS)})
WHERE anomaly_zscore OR anomaly_iqr
"""
