"""Market basket analysis jobs, treating each store-week as a basket and each department as an item."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.columns import SALES_KEY, STORE_WEEK_KEY
from tillbook.operators.layout import whole_stores
from tillbook.operators.market_basket import association, baskets, co_movement
from tillbook.operators.market_basket.association import (
    MAX_DEPARTMENTS,
    MIN_CONFIDENCE,
    MIN_SUPPORT,
)
from tillbook.plans.inputs import load_sales, materialize_sales
from tillbook.session import run_concurrently
from tillbook.sources.storage import Output


def _load_sales_and_basket_count(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    sales = materialize_sales(spark, data_dir)
    return sales, baskets.distinct_baskets(sales).count()


def _load_sales_with_medians(
    spark: SparkSession, data_dir: str, per_store: bool = False
) -> tuple[DataFrame, int]:
    sales, n_baskets = _load_sales_and_basket_count(spark, data_dir)
    return baskets.with_medians(sales, n_baskets, per_store), n_baskets


def _write_matrix(sales: DataFrame, output: Output) -> DataFrame:
    with whole_stores(sales) as partition_by_store:
        return output.write(
            "dept_matrix", baskets.sales_matrix(partition_by_store(sales))
        )


def dept_sales_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot sales into one basket per store and date, with an amount for every department.

    Writes ``dept_matrix`` with a column per department and returns those columns as one array.
    """
    output = Output.for_job(spark, "dept_sales_matrix", out_dir)
    return baskets.pack_amounts(
        _write_matrix(materialize_sales(spark, data_dir), output)
    )


def dept_correlation_pairs(
    spark: SparkSession, data_dir: str, *, top_n: int = co_movement.TOP_PAIRS
) -> DataFrame:
    """Return the top department pairs ranked by sales correlation."""
    return co_movement.top_correlated_pairs(
        *_load_sales_and_basket_count(spark, data_dir), top_n
    )


def markdown_conflict_depts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = co_movement.CONFLICT_THRESHOLD,
) -> DataFrame:
    """For each department, list the departments too highly correlated with it to be marked down at the same time."""
    return co_movement.find_correlated_departments(
        *_load_sales_and_basket_count(spark, data_dir), threshold
    )


def dept_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's median sales and activity rate (the share of baskets above that median)."""
    return baskets.activity_rates(*_load_sales_and_basket_count(spark, data_dir))


def dept_pair_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_departments: int = MAX_DEPARTMENTS,
    top_n: int = association.TOP_RULES,
) -> DataFrame:
    """Rank pairwise association rules between departments with above-median sales."""
    sales_with_medians, n_baskets = _load_sales_with_medians(spark, data_dir)
    return association.pair_rules(
        sales_with_medians,
        n_baskets,
        min_support,
        min_confidence,
        max_departments,
        top_n,
    )


def dept_pair_rules_store_median(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_departments: int = MAX_DEPARTMENTS,
    top_n: int = association.TOP_RULES,
) -> DataFrame:
    """Rank pairwise association rules using per-store medians to control for store size."""
    sales_with_medians, n_baskets = _load_sales_with_medians(
        spark, data_dir, per_store=True
    )
    return association.pair_rules(
        sales_with_medians,
        n_baskets,
        min_support,
        min_confidence,
        max_departments,
        top_n,
    )


def dept_frequent_itemsets(
    spark: SparkSession, data_dir: str, *, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets of any size from departments with above-median sales."""
    return association.mine_frequent_itemsets(
        *_load_sales_with_medians(spark, data_dir), min_support
    )


def dept_bundle_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules with an itemset of active departments as the antecedent and a single consequent."""
    return association.mine_association_rules(
        *_load_sales_with_medians(spark, data_dir), min_support, min_confidence
    )


def basket_stage(
    sales: DataFrame,
    output: Output,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    top_n: int = association.TOP_RECOMMENDATIONS,
) -> DataFrame:
    """Run basket analysis on cleaned sales, write the stage's tables and return ``recommendations``."""
    # Caching preserves partitioning, so the count, matrix, pairs and rules share one shuffle on the basket key.
    sales_by_basket = (
        sales.select(*SALES_KEY, "weekly_sales").repartition(*STORE_WEEK_KEY).persist()
    )
    limit = max(top_n, association.TOP_RULES)

    def write_rules() -> DataFrame:
        sales_with_medians = baskets.with_medians(sales_by_basket, n_baskets)
        rules = association.pair_rules(
            sales_with_medians, n_baskets, min_support, min_confidence, top_n=limit
        )
        return output.write("pair_rules", rules)

    try:
        n_baskets = baskets.distinct_baskets(sales_by_basket).count()
        rules, pairs, _ = run_concurrently(
            sales.sparkSession,
            write_rules,
            lambda: output.write(
                "correlated_pairs",
                co_movement.top_correlated_pairs(sales_by_basket, n_baskets, limit),
            ),
            lambda: _write_matrix(sales_by_basket, output),
        )
    finally:
        sales_by_basket.unpersist()
    return output.write(
        "recommendations", association.cross_sell_recommendations(pairs, rules, top_n)
    )


def analyze_market_basket(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    top_n: int = association.TOP_RECOMMENDATIONS,
) -> DataFrame:
    """Derive cross-selling recommendations from correlated department pairs and pairwise association rules.

    Writes ``dept_matrix``, ``correlated_pairs``, ``pair_rules`` and ``recommendations``. Returns the
    recommendations: ``top_n`` from the pairs and ``top_n`` from the rules.
    """
    output = Output.for_job(spark, "analyze_market_basket", out_dir)
    return basket_stage(
        load_sales(spark, data_dir), output, min_support, min_confidence, top_n
    )
