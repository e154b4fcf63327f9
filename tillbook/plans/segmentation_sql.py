"""DuckDB SQL equivalents of the store profile jobs and the clustering metrics for predefined labels."""

from tillbook.columns import PROFILE_METRICS
from tillbook.plans.preparation_sql import PREPROCESS_PANEL, STORE_ATTRIBUTES

STORE_PROFILE = f"""
SELECT store, sum(weekly_sales) AS total_sales, avg(weekly_sales) AS avg_weekly_sales,
       stddev_samp(weekly_sales) AS sales_std, avg(markdown_total) AS avg_markdown, avg(has_markdown) AS markdown_freq,
       any_value(store_size) AS store_size, any_value(type_encoded) AS type_encoded,
       avg(cpi) AS avg_cpi, avg(unemployment) AS avg_unemployment,
       coalesce(avg(weekly_sales) FILTER (is_holiday = 1)
                / nullif(avg(weekly_sales) FILTER (is_holiday = 0), 0), 1) AS holiday_lift
FROM ({PREPROCESS_PANEL})
GROUP BY store
"""

_COMPLETE_PROFILES = f"SELECT * FROM ({STORE_PROFILE}) WHERE COLUMNS(*) IS NOT NULL"

_SCALED_FEATURE_EXPRS = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in PROFILE_METRICS
)

SCALED_STORE_PROFILE = (
    f"SELECT store, {_SCALED_FEATURE_EXPRS} FROM ({_COMPLETE_PROFILES})"
)


def build_mean_profiles_sql(group_col: str) -> str:
    return f"""
SELECT {group_col}, count(*) AS n_stores, {", ".join(f"round_even(avg({name}), 2) AS {name}" for name in PROFILE_METRICS)}
FROM ({_COMPLETE_PROFILES}) JOIN (SELECT store, {group_col} FROM ({STORE_ATTRIBUTES})) USING (store)
WHERE {group_col} IS NOT NULL
GROUP BY {group_col}
"""


NAME_SEGMENTS = f"""
SELECT *,
       row_number() OVER (
           ORDER BY avg_weekly_sales, list_position(['Small', 'Medium', 'Large', 'XLarge'], size_bucket)
       )::INT AS sales_rank,
       CASE WHEN count(*) OVER () = 4
            THEN ['C - Low Performers', 'B - Mid Performers', 'A - High Performers', 'S - Super Performers'][sales_rank]
            ELSE 'Segment ' || sales_rank END AS segment
FROM ({build_mean_profiles_sql("size_bucket")})
"""

# One row per store and feature.
_UNPIVOTED_FEATURES = f"""
SELECT store, store_type, figure, x
FROM (SELECT * FROM ({SCALED_STORE_PROFILE}) UNPIVOT (x FOR figure IN ({", ".join(PROFILE_METRICS)})))
JOIN stores USING (store)
"""

CLUSTER_VALIDITY_SCORES = f"""
WITH placed AS MATERIALIZED (
    SELECT *, avg(x) OVER (PARTITION BY store_type, figure) AS centre, avg(x) OVER (PARTITION BY figure) AS middle
    FROM ({_UNPIVOTED_FEATURES})
), spreads AS (
    SELECT store_type, avg(distance) AS spread
    FROM (SELECT store_type, sqrt(sum((x - centre) ** 2)) AS distance FROM placed GROUP BY store, store_type)
    GROUP BY store_type
), centres AS (
    SELECT DISTINCT store_type, figure, centre, spread FROM placed JOIN spreads USING (store_type)
), ratios AS (
    SELECT a.store_type,
           coalesce(any_value(a.spread + b.spread) / nullif(sqrt(sum((a.centre - b.centre) ** 2)), 0), 0) AS ratio
    FROM centres a JOIN centres b USING (figure)
    GROUP BY a.store_type, b.store_type
), totals AS (
    SELECT count(DISTINCT store) AS n, count(DISTINCT store_type) AS k,
           sum((centre - middle) ** 2) AS apart, sum((x - centre) ** 2) AS inside
    FROM placed
)
SELECT n AS n_stores, k::INT AS n_groups,
       CASE WHEN k BETWEEN 2 AND n - 1
            THEN (SELECT avg(worst) FROM (SELECT max(ratio) AS worst FROM ratios GROUP BY store_type))
            END AS davies_bouldin,
       CASE WHEN k BETWEEN 2 AND n - 1
            THEN coalesce(apart * (n - k) / nullif(inside * (k - 1), 0), 1) END AS calinski_harabasz
FROM totals
"""

SILHOUETTE_BY_GROUP = f"""
WITH points AS MATERIALIZED (
    SELECT store, store_type, list(x ORDER BY figure) AS point FROM ({_UNPIVOTED_FEATURES}) GROUP BY store, store_type
), means AS (
    SELECT a.store, a.store_type, b.store_type AS other,
           avg(list_distance(a.point, b.point)) FILTER (a.store <> b.store) AS distance
    FROM points a, points b GROUP BY ALL
), scored AS (
    SELECT store_type, min(distance) FILTER (other = store_type) AS a, min(distance) FILTER (other <> store_type) AS b,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a + b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS s
    FROM means GROUP BY store, store_type
)
SELECT store_type, count(*) AS n_stores, round_even(avg(s), 4) AS mean_silhouette,
       round_even(min(s), 4) AS min_silhouette, (SELECT round_even(avg(s), 4) FROM scored) AS silhouette
FROM scored
GROUP BY store_type
"""

_LABELLED_STORES = f"SELECT * FROM ({STORE_ATTRIBUTES}) WHERE size_bucket IS NOT NULL AND type_encoded IS NOT NULL"

TYPE_ALIGNMENT = f"""
SELECT *, avg(dominant_share) OVER () AS purity
FROM (
    SELECT size_bucket, count(*) FILTER (store_type = 'A') AS type_a, count(*) FILTER (store_type = 'B') AS type_b,
           count(*) FILTER (store_type = 'C') AS type_c, greatest(type_a, type_b, type_c) / count(*) AS dominant_share
    FROM ({_LABELLED_STORES}) GROUP BY size_bucket
)
"""

LABEL_AGREEMENT = f"""
WITH partners AS (
    SELECT count(*) OVER () - 1 AS anywhere, count(*) OVER (PARTITION BY type_encoded) - 1 AS by_type,
           count(*) OVER (PARTITION BY size_bucket) - 1 AS by_size,
           count(*) OVER (PARTITION BY type_encoded, size_bucket) - 1 AS by_both
    FROM ({_LABELLED_STORES})
), pairs AS (
    SELECT count(*) AS n_stores, sum(by_type) / 2 AS a, sum(by_size) / 2 AS b, sum(by_both) / 2 AS together,
           a * b / nullif(sum(anywhere) / 2, 0) AS expected
    FROM partners
)
SELECT n_stores, coalesce((together - expected) / nullif((a + b) / 2 - expected, 0), 1) AS adjusted_rand,
       CASE WHEN adjusted_rand > 0.6 THEN 'Strong agreement'
            WHEN adjusted_rand > 0.3 THEN 'Moderate agreement' ELSE 'Weak agreement' END AS verdict
FROM pairs
"""
