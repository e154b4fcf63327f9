"""DuckDB SQL equivalent of the event calendar job, removing annual seasonality one regressor at a time."""

from tillbook.plans.preparation_sql import WEEK_DATE

BUILD_EVENT_CALENDAR = f"""
WITH RECURSIVE fridays AS MATERIALIZED (
    SELECT store, {WEEK_DATE} AS week_date, temperature, is_holiday FROM store_features WHERE isodow(week_date) = 5
), holidays AS (
    SELECT week_date FROM fridays GROUP BY ALL HAVING 2 * count_if(is_holiday) > count(*)
), recurrences AS MATERIALIZED (
    SELECT a.week_date AS earlier, b.week_date AS later, abs(b.week_date - a.week_date - 365.25) AS drift
    FROM holidays a, holidays b
    QUALIFY drift <= least(35, min(drift) OVER (PARTITION BY earlier), min(drift) OVER (PARTITION BY later))
), named(week_date, first_time) AS (
    SELECT week_date, week_date FROM holidays WHERE week_date NOT IN (SELECT later FROM recurrences)
    UNION ALL
    SELECT later, first_time FROM named JOIN recurrences ON earlier = week_date
), weather AS (
    SELECT store, week_date, max(temperature) AS warmth, 2 * pi() * (week_date - DATE '1970-01-01') / 365.25 AS angle
    FROM fridays WHERE isfinite(temperature) AND store IS NOT NULL GROUP BY store, week_date
), net_of_sine AS (
    SELECT store, week_date,
           warmth - regr_intercept(warmth, sin(angle)) OVER own
                  - regr_slope(warmth, sin(angle)) OVER own * sin(angle) AS net_warmth,
           cos(angle) - regr_intercept(cos(angle), sin(angle)) OVER own
                      - regr_slope(cos(angle), sin(angle)) OVER own * sin(angle) AS net_cosine
    FROM weather WINDOW own AS (PARTITION BY store) QUALIFY count(*) OVER own >= 52
), departures AS (
    SELECT *, net_warmth - regr_slope(net_warmth, net_cosine) OVER (PARTITION BY store) * net_cosine AS departure
    FROM net_of_sine
), unusual AS (
    SELECT if(departure > 0, 'warm_spell', 'cold_spell') AS event, store, week_date
    FROM departures QUALIFY abs(departure) > 2 * stddev_pop(departure) OVER (PARTITION BY store) + 1e-6
), runs AS (
    SELECT *, week_date - 7 * (row_number() OVER (PARTITION BY store, event ORDER BY week_date))::INT AS run
    FROM unusual
)
SELECT event, store, min(week_date) - 6 AS first_date, max(week_date) AS last_date FROM runs GROUP BY event, store, run
UNION ALL
SELECT phase || lower(strftime(first_time - 3, '%b')), NULL, week_date + shift - 6, week_date + shift
FROM named, (VALUES ('before_holiday_', -7), ('holiday_', 0), ('after_holiday_', 7)) AS phases(phase, shift)
"""
