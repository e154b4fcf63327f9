"""Basket construction: sales by department for each store and date.

There is no receipt-level data, so each store-week is treated as a transaction. A department missing
from a basket counts as 0. The data is sparse, as most stores carry few of the departments, so these
zeros are handled arithmetically and only materialized in the sales matrix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    lit,
    map_from_entries,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from tillbook.columns import SERIES_KEY, STORE_WEEK_KEY
from tillbook.operators.quantiles import exact_quantiles
from tillbook.sources.storage import materialize

DEPARTMENT_PREFIX = "dept_"


def distinct_baskets(sales: DataFrame) -> DataFrame:
    return sales.select(*STORE_WEEK_KEY).distinct()


def _list_departments(sales: DataFrame) -> list[int]:
    """Return department IDs in ascending order, raising ``ValueError`` if there are more than the pivot limit."""
    config_key = "spark.sql.pivotMaxValues"
    max_columns = int(sales.sparkSession.conf.get(config_key))
    departments = sales.select("dept").distinct().orderBy("dept").take(max_columns + 1)
    if len(departments) > max_columns:
        raise ValueError(
            f"A column per department would take more than {max_columns} columns; raise {config_key}."
        )
    return [row.dept for row in departments]


def sales_matrix(sales: DataFrame) -> DataFrame:
    """Pivot to one row per basket, with ``n_depts`` present and ``dept_<number>`` columns in ascending order."""
    # Unlike ``pivot``, this shuffles each basket's sparse amounts once and only then expands them to columns.
    departments = _list_departments(sales)
    sales_by_dept = map_from_entries(collect_list(struct("dept", "weekly_sales")))
    amounts = transform(
        lit(departments).cast("array<bigint>"),
        lambda dept: coalesce(col("sold")[dept], lit(0.0)),
    )
    baskets = (
        sales.groupBy(*STORE_WEEK_KEY)
        .agg(sales_by_dept.alias("sold"))
        .withColumn("amounts", amounts)
    )
    # A map lookup per column would generate code that exceeds the JVM method size limit.
    dept_exprs = [
        f"get(amounts, {index}) AS `{DEPARTMENT_PREFIX}{dept}`"
        for index, dept in enumerate(departments)
    ]
    return baskets.selectExpr(*STORE_WEEK_KEY, "size(sold) AS n_depts", *dept_exprs)


def pack_amounts(matrix: DataFrame) -> DataFrame:
    """Pack the matrix's department columns, in order, into an ``amounts`` array."""
    amounts = array(
        *[f"`{name}`" for name in matrix.columns if name.startswith(DEPARTMENT_PREFIX)]
    )
    return matrix.select(
        *STORE_WEEK_KEY, "n_depts", amounts.cast("array<double>").alias("amounts")
    )


def chain_medians(sales: DataFrame, n_baskets: int) -> DataFrame:
    """Compute each department's exact ``median_sales`` over all baskets in the chain, including implicit zeros."""
    observed = sales.select("dept", "weekly_sales", lit(1).alias("n_baskets"))
    zeros = sales.groupBy("dept").agg(
        lit(0.0).alias("weekly_sales"), (n_baskets - count("*")).alias("n_baskets")
    )
    weighted_sales = observed.unionByName(materialize(zeros))
    return materialize(
        exact_quantiles(
            weighted_sales, "weekly_sales", {"median_sales": 0.5}, ["dept"], "n_baskets"
        )
    )


def store_medians(sales: DataFrame) -> DataFrame:
    """Compute each series' exact ``median_sales`` over all baskets in its store, including implicit zeros."""
    series = sales.groupBy(*SERIES_KEY).agg(
        collect_list("weekly_sales").alias("amounts")
    )
    basket_counts = (
        distinct_baskets(sales)
        .groupBy("store")
        .agg(count("*").cast("int").alias("n_baskets"))
    )
    # A store has at most one basket per day, so the padded array's size is bounded by the number of dates.
    n_baskets = col("n_baskets")
    padded = sort_array(
        concat("amounts", array_repeat(lit(0.0), n_baskets - size("amounts")))
    )
    median = (
        get("padded", shiftright(n_baskets - 1, 1))
        + get("padded", shiftright(n_baskets, 1))
    ) / 2
    padded_series = series.join(basket_counts, "store").withColumn("padded", padded)
    return materialize(padded_series.select(*SERIES_KEY, median.alias("median_sales")))


def is_active() -> Column:
    """Return whether a department is active in a basket, meaning its sales are strictly above its median."""
    return col("weekly_sales") > col("median_sales")


def with_medians(
    sales: DataFrame, n_baskets: int, per_store: bool = False
) -> DataFrame:
    """Add ``median_sales``: the department's chain-wide median, or its store-level median if ``per_store``."""
    if per_store:
        return sales.join(store_medians(sales), SERIES_KEY)
    return sales.join(chain_medians(sales, n_baskets), "dept")


def activity_rates(sales: DataFrame, n_baskets: int) -> DataFrame:
    """Compute the fraction of baskets in which each department is active, and its mean across departments."""
    sales_with_medians = with_medians(sales, n_baskets)
    counts = sales_with_medians.groupBy("dept", "median_sales").agg(
        count_if(is_active()).alias("n_active")
    )
    rates = materialize(counts.withColumn("activity_rate", col("n_active") / n_baskets))
    return rates.withColumn(
        "mean_activity_rate", rates.agg(avg("activity_rate")).scalar()
    )
