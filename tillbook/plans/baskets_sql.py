"""DuckDB SQL equivalents of the market basket jobs, computed by brute force on a dense, zero-filled matrix."""

from tillbook.plans.preparation_sql import CLEAN_SALES

_CELLS = f"""
WITH sales AS MATERIALIZED ({CLEAN_SALES})
SELECT store, week_date, dept, coalesce(weekly_sales, 0) AS amount, weekly_sales IS NOT NULL AS has_row
FROM (SELECT * FROM (SELECT DISTINCT store, week_date FROM sales), (SELECT DISTINCT dept FROM sales))
LEFT JOIN sales USING (store, week_date, dept)
"""

DEPT_SALES_MATRIX = f"""
SELECT store, week_date, count(*) FILTER (has_row)::INT AS n_depts, list(amount ORDER BY dept) AS amounts
FROM ({_CELLS})
GROUP BY store, week_date
"""

_CORRELATIONS = f"""
WITH varying AS MATERIALIZED (
    SELECT * FROM ({_CELLS}) QUALIFY min(amount) OVER (PARTITION BY dept) < max(amount) OVER (PARTITION BY dept)
)
SELECT a.dept AS dept_a, b.dept AS dept_b, corr(a.amount, b.amount) AS correlation
FROM varying a JOIN varying b USING (store, week_date)
WHERE a.dept < b.dept
GROUP BY ALL
"""

DEPT_CORRELATION_PAIRS = f"""
SELECT *, row_number() OVER (ORDER BY round_even(correlation, 9) DESC, dept_a, dept_b)::INT AS pair_rank
FROM ({_CORRELATIONS})
QUALIFY pair_rank <= 15
"""

MARKDOWN_CONFLICT_DEPTS = f"""
SELECT dept, coalesce(list(partner ORDER BY partner) FILTER (correlation > 0.9), []) AS conflicts,
       first(partner ORDER BY round_even(correlation, 9) DESC, partner) AS closest_dept,
       first(correlation ORDER BY round_even(correlation, 9) DESC, partner) AS closest_correlation
FROM (SELECT DISTINCT dept FROM ({CLEAN_SALES}))
LEFT JOIN (
    SELECT unnest([dept_a, dept_b]) AS dept, unnest([dept_b, dept_a]) AS partner, correlation FROM ({_CORRELATIONS})
) USING (dept)
GROUP BY dept
"""


def _cell_activity_sql(group_cols: str) -> str:
    return f"""
WITH cells AS MATERIALIZED ({_CELLS})
SELECT *, amount > median_sales AS is_active
FROM cells JOIN (SELECT {group_cols}, median(amount) AS median_sales FROM cells GROUP BY ALL) USING ({group_cols})
"""


DEPT_ACTIVITY = f"""
SELECT *, avg(activity_rate) OVER () AS mean_activity_rate
FROM (
    SELECT dept, median_sales, count(*) FILTER (is_active) AS n_active, n_active / count(*) AS activity_rate
    FROM ({_cell_activity_sql("dept")}) GROUP BY dept, median_sales
)
"""


def _build_pair_rules_sql(median_group_cols: str) -> str:
    return f"""
WITH judged AS MATERIALIZED ({_cell_activity_sql(median_group_cols)}),
leaders AS (
    SELECT dept, count(*) FILTER (is_active) AS n_active, count(*) AS n_baskets
    FROM judged GROUP BY dept ORDER BY n_active DESC, dept LIMIT 25
), active AS (
    SELECT * FROM judged JOIN leaders USING (dept) WHERE is_active
), counts AS (
    SELECT x.dept AS a, y.dept AS b, x.n_active AS n_a, y.n_active AS n_b, x.n_baskets AS n, count(*) AS n_both
    FROM active x JOIN active y USING (store, week_date) WHERE x.dept <> y.dept GROUP BY ALL
)
SELECT 'Dept_' || a AS antecedent, 'Dept_' || b AS consequent,
       round_even(1000 * n_both / n, 0) / 1000 AS support, round_even(1000 * n_both / n_a, 0) / 1000 AS confidence,
       round_even(1000 * n_both * n / (n_a * n_b), 0) / 1000 AS lift,
       row_number() OVER (ORDER BY n_both / (n_a * n_b) DESC, a, b)::INT AS rule_rank
FROM counts
WHERE 5 * n_both >= n AND 5 * n_both >= 3 * n_a
QUALIFY rule_rank <= 15
"""


DEPT_PAIR_RULES = _build_pair_rules_sql("dept")

DEPT_PAIR_RULES_STORE_MEDIAN = _build_pair_rules_sql("store, dept")

# All frequent itemsets with their support counts, built by recursively extending each basket's itemsets by one item.
_FREQUENT_ITEMSETS = f"""
WITH RECURSIVE active AS MATERIALIZED (
    SELECT store, week_date, dept, count(*) OVER (PARTITION BY dept) AS n_all
    FROM ({_cell_activity_sql("dept")})
    QUALIFY is_active AND 5 * count(*) FILTER (is_active) OVER (PARTITION BY dept) >= n_all
), found AS (
    SELECT store, week_date, [dept] AS members, n_all FROM active
    UNION ALL
    SELECT store, week_date, list_append(members, dept), active.n_all
    FROM found JOIN active USING (store, week_date)
    WHERE dept > members[-1]
    QUALIFY 5 * count(*) OVER (PARTITION BY members, dept) >= active.n_all
)
SELECT members, n_all, count(*) AS n FROM found GROUP BY ALL
"""

DEPT_FREQUENT_ITEMSETS = f"""
SELECT array_to_string(members, ',') AS itemset, len(members)::INT AS n_depts, n AS n_baskets, n / n_all AS support
FROM ({_FREQUENT_ITEMSETS})
"""

DEPT_BUNDLE_RULES = f"""
WITH bundles AS MATERIALIZED ({_FREQUENT_ITEMSETS}),
splits AS (
    SELECT n, n_all, target, [member FOR member IN members IF member <> target] AS rest
    FROM (SELECT *, unnest(members) AS target FROM bundles)
)
SELECT array_to_string(['Dept_' || member FOR member IN rest], ', ') AS antecedent, 'Dept_' || target AS consequent,
       splits.n / splits.n_all AS support, splits.n / given.n AS confidence, confidence * alone.n_all / alone.n AS lift
FROM splits JOIN bundles given ON given.members = rest JOIN bundles alone ON alone.members = [target]
WHERE 5 * splits.n >= 3 * given.n
"""

# The market basket job's output, excluding the recommendation text.
CROSS_SELLING_ADVICE = f"""
SELECT 'correlation' AS source, pair_rank AS source_rank, 'Dept ' || dept_a || ' & Dept ' || dept_b AS departments,
       correlation AS strength, NULL::DOUBLE AS confidence, 'colocate_or_bundle' AS advice
FROM ({DEPT_CORRELATION_PAIRS}) WHERE pair_rank <= 5
UNION ALL
SELECT 'rule', rule_rank, antecedent || ' -> ' || consequent, lift, confidence, 'promote_consequent'
FROM ({DEPT_PAIR_RULES}) WHERE rule_rank <= 5
"""
