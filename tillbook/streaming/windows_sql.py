"""DuckDB SQL equivalent of the closed windows when the full feed arrives in one batch, so no report is late."""

from tillbook.plans.feed_sql import VALID_REPORTS

STREAM_CLOSED_WINDOWS = f"""
WITH reports AS MATERIALIZED ({VALID_REPORTS})
SELECT dept, date_trunc('hour', sent_at) AS window_start, count(*) AS n_reports, sum(weekly_sales) AS reported_sales,
       count(*) AS n_on_time, 0::BIGINT AS n_late
FROM reports
WHERE window_start + INTERVAL 73 HOURS <= (SELECT max(sent_at) FROM reports)
GROUP BY dept, window_start
"""
