"""DuckDB SQL equivalents of the preparation jobs, run against views named after the sources."""

from tillbook.columns import MARKDOWNS, PANEL_COLUMNS, STORE_FACTORS

WEEK_DATE = """
    CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND date_text NOT LIKE '%/0000'
         THEN try_strptime(date_text, '%d/%m/%Y')::DATE END"""

WEEK_ENDING = "week_date + ((12 - isodow(week_date)) % 7)::INT"

_MAX_FACTOR_EXPRS = ", ".join(
    f"max({name}) FILTER (isfinite({name})) AS {name}" for name in STORE_FACTORS
)

CLEAN_SALES = f"""
SELECT store, dept, {WEEK_DATE} AS week_date,
       greatest(max(weekly_sales), 0) AS weekly_sales, bool_or(is_holiday) AS is_holiday
FROM dept_sales
WHERE week_date IS NOT NULL AND isfinite(weekly_sales)
GROUP BY ALL
"""

LOAD_MASTER_PANEL = f"""
WITH sales AS (
    SELECT store, dept, {WEEK_DATE} AS week_date,
           CASE WHEN isfinite(weekly_sales) THEN weekly_sales END AS weekly_sales, is_holiday
    FROM dept_sales
), factors AS (
    SELECT store, {WEEK_DATE} AS week_date, {_MAX_FACTOR_EXPRS} FROM store_features GROUP BY ALL
)
SELECT * FROM sales LEFT JOIN stores USING (store) LEFT JOIN factors USING (store, week_date)
"""

STORE_ATTRIBUTES = """
SELECT store, store_type, store_size,
       CASE WHEN store_size >= 0 THEN ln(1 + store_size::DOUBLE) END AS log_size,
       CASE WHEN store_size <= 0 THEN NULL
            WHEN store_size <= 50000 THEN 'Small'
            WHEN store_size <= 100000 THEN 'Medium'
            WHEN store_size <= 170000 THEN 'Large'
            WHEN store_size > 170000 THEN 'XLarge' END AS size_bucket,
       CASE store_type WHEN 'A' THEN 2 WHEN 'B' THEN 1 WHEN 'C' THEN 0 END AS type_encoded
FROM stores
"""

IMPUTE_STORE_FACTORS = f"""
WITH reported AS (
    SELECT store, {WEEK_DATE} AS week_date, {_MAX_FACTOR_EXPRS}
    FROM store_features WHERE week_date IS NOT NULL GROUP BY ALL
), store_days AS (
    SELECT store, week_date FROM reported UNION SELECT store, week_date FROM ({CLEAN_SALES})
), carried AS (
    SELECT * REPLACE (
        coalesce(last_value(cpi IGNORE NULLS) OVER earlier, first_value(cpi IGNORE NULLS) OVER later) AS cpi,
        coalesce(last_value(unemployment IGNORE NULLS) OVER earlier,
                 first_value(unemployment IGNORE NULLS) OVER later) AS unemployment)
    FROM store_days LEFT JOIN reported USING (store, week_date)
    WINDOW earlier AS (PARTITION BY store ORDER BY week_date ROWS UNBOUNDED PRECEDING),
           later AS (PARTITION BY store ORDER BY week_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT store, week_date,
       coalesce(temperature, median(temperature) OVER (PARTITION BY store)) AS temperature,
       coalesce(fuel_price, (SELECT median(fuel_price) FROM carried)) AS fuel_price,
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in MARKDOWNS)},
       coalesce(cpi, (SELECT median(cpi) FROM carried)) AS cpi,
       coalesce(unemployment, (SELECT median(unemployment) FROM carried)) AS unemployment
FROM carried
"""

STORE_FACTOR_CHANGES = f"""
SELECT store, week_date, {" + ".join(MARKDOWNS)} AS markdown_total, (markdown_total > 0)::INT AS has_markdown,
       coalesce(cpi - lag(cpi) OVER by_date, 0) AS cpi_change,
       coalesce(unemployment - lag(unemployment) OVER by_date, 0) AS unemployment_change,
       coalesce(fuel_price - lag(fuel_price) OVER by_date, 0) AS fuel_change
FROM ({IMPUTE_STORE_FACTORS})
WINDOW by_date AS (PARTITION BY store ORDER BY week_date)
"""


def build_lag_features_sql(sales_query: str) -> str:
    return f"""
SELECT store, dept, week_date, weekly_sales,
       lag(weekly_sales, 1, 0) OVER by_date AS sales_lag1,
       lag(weekly_sales, 4, 0) OVER by_date AS sales_lag4,
       coalesce(avg(weekly_sales) OVER (by_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS sales_roll4
FROM ({sales_query})
WINDOW by_date AS (PARTITION BY store, dept ORDER BY week_date)
"""


def build_scoped_rows_sql(relation: str) -> str:
    """Build a query that emits each row under the ``chain`` scope and again under its store type, if non-null."""
    return f"""
SELECT 'chain' AS scope, * FROM {relation}
UNION ALL SELECT 'type:' || store_type, * FROM {relation} WHERE store_type IS NOT NULL
UNION ALL BY NAME SELECT 'chain' AS scope
"""


SALES_LAG_FEATURES = build_lag_features_sql(CLEAN_SALES)

PREPROCESS_PANEL = f"""
SELECT {", ".join(PANEL_COLUMNS)}
FROM (
    SELECT store, dept, week_date, is_holiday::INT AS is_holiday,
           year(week_date)::INT AS cal_year, month(week_date)::INT AS cal_month,
           quarter(week_date)::INT AS cal_quarter, weekofyear(week_date)::INT AS iso_week,
           (isodow(week_date) - 1)::INT AS day_of_week, (isodow(week_date) > 5)::INT AS is_weekend
    FROM ({CLEAN_SALES})
)
JOIN ({SALES_LAG_FEATURES}) USING (store, dept, week_date)
JOIN ({IMPUTE_STORE_FACTORS}) USING (store, week_date)
JOIN ({STORE_FACTOR_CHANGES}) USING (store, week_date)
LEFT JOIN ({STORE_ATTRIBUTES}) USING (store)
"""


def _build_source_quality_sql(source: str, key: str, is_negative: str) -> str:
    return f"""
SELECT '{source}' AS source, count(*) AS n_rows, count(DISTINCT store) AS n_stores,
       min(week_date) AS first_date, max(week_date) AS last_date,
       count(*) - count(week_date) AS n_bad_dates,
       count(*) FILTER (isodow(week_date) <> 5) AS n_off_friday,
       count(week_date) - count(DISTINCT ({key})) FILTER (week_date IS NOT NULL) AS n_surplus,
       count(*) FILTER (store NOT IN (SELECT store FROM stores)) AS n_unknown_store,
       count(*) FILTER ({is_negative}) AS n_negative,
       100 * n_negative / nullif(n_rows, 0) AS negative_pct
FROM (SELECT *, {WEEK_DATE} AS week_date FROM {source})
"""


SOURCE_QUALITY_REPORT = f"""
{_build_source_quality_sql("dept_sales", "store, dept, week_date", "weekly_sales < 0")}
UNION ALL
{_build_source_quality_sql("store_features", "store, week_date", " OR ".join(f"{name} < 0" for name in MARKDOWNS))}
"""


def _build_null_counts_sql(stage: str, query: str) -> str:
    return f"""
SELECT '{stage}' AS stage, column_name, n_all - n_known AS n_null, 100 * n_null / n_all AS null_pct
FROM (SELECT count(*) AS n_all, count(COLUMNS(*)) FROM ({query}))
UNPIVOT (n_known FOR column_name IN (COLUMNS(* EXCLUDE (n_all))))
WHERE n_known < n_all
"""


NULL_AUDIT = f"{_build_null_counts_sql('before', LOAD_MASTER_PANEL)} UNION ALL {_build_null_counts_sql('after', PREPROCESS_PANEL)}"

PANEL_STATISTICS = f"WITH panel AS MATERIALIZED ({PREPROCESS_PANEL})" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count({name}) AS n_values, avg({name}) AS mean_value,
       stddev_samp({name}) AS std_value, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
FROM panel
""" for name in PANEL_COLUMNS if name not in ("week_date", "store_type", "size_bucket")
)

STORE_TYPE_OVERVIEW = f"""
SELECT scope, count(store) AS n_stores, count(store_size) AS n_sized,
       avg(store_size) AS mean_size, stddev_samp(store_size) AS std_size, min(store_size) AS min_size,
       quantile_cont(store_size, 0.25) AS q1_size, quantile_cont(store_size, 0.5) AS median_size,
       quantile_cont(store_size, 0.75) AS q3_size, max(store_size) AS max_size
FROM ({build_scoped_rows_sql("stores")})
GROUP BY scope
"""

DEMO_STORE_SUBSET = (
    f"SELECT * FROM ({CLEAN_SALES}) QUALIFY dense_rank() OVER (ORDER BY store) <= 10"
)

# `layout` encodes each file's schema with one letter per field: k=key, t=text, d=double, b=boolean, i=integer.
_VALIDATED_LINES = r"""
WITH split AS (
    SELECT *,
           CASE file_kind WHEN 'sales' THEN 'kktdb' WHEN 'stores' THEN 'kti' ELSE 'ktdddddddddb' END AS layout,
           [nullif(nullif(regexp_replace(field, '^"(.*)"$', '\1'), ''), 'NA')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM upload_lines
    WHERE file_kind IN ('sales', 'stores', 'features') AND line_no <> 1 AND line_text <> ''
)
SELECT *, CASE
    WHEN len(fields) <> len(layout) THEN 'field_count'
    WHEN list_bool_or([field IS NOT NULL AND NOT CASE layout[place]
            WHEN 'k' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'i' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
            WHEN 'd' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                          AND isfinite(try_cast(field AS DOUBLE)) IS TRUE
            WHEN 'b' THEN lower(field) IN ('true', 'false')
            ELSE true END FOR field, place IN fields]) THEN 'bad_value'
    WHEN list_bool_or([field IS NULL AND layout[place] IN ('k', 'b') FOR field, place IN fields]) THEN 'missing_value'
    END AS reason
FROM split
"""

CSV_REJECTED_LINES = f"""
SELECT line_id, upload_id, file_kind, line_no, line_text, reason FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

_UPLOADED_FACTORS = ", ".join(
    f"try_cast(fields[{index}] AS DOUBLE) AS {name}"
    for index, name in enumerate(STORE_FACTORS, start=3)
)

INGEST_CSV_UPLOADS = f"""
WITH accepted AS MATERIALIZED (
    SELECT line_id, upload_id, file_kind, fields, try_cast(fields[1] AS BIGINT) AS store,
           fields[CASE file_kind WHEN 'sales' THEN 3 ELSE 2 END] AS date_text
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
), sales AS (
    SELECT line_id, upload_id, store, try_cast(fields[2] AS BIGINT) AS dept, {WEEK_DATE} AS week_date,
           try_cast(fields[4] AS DOUBLE) AS weekly_sales, lower(fields[5]) = 'true' AS is_holiday
    FROM accepted WHERE file_kind = 'sales'
), listed AS (
    SELECT upload_id, store, fields[2] AS store_type, try_cast(fields[3] AS INT) AS store_size
    FROM accepted WHERE file_kind = 'stores'
    QUALIFY row_number() OVER (PARTITION BY upload_id, store ORDER BY line_id) = 1
), factors AS (
    SELECT upload_id, store, {WEEK_DATE} AS week_date, {_MAX_FACTOR_EXPRS}
    FROM (SELECT *, {_UPLOADED_FACTORS} FROM accepted WHERE file_kind = 'features')
    GROUP BY ALL
)
SELECT * FROM sales LEFT JOIN listed USING (upload_id, store) LEFT JOIN factors USING (upload_id, store, week_date)
"""
