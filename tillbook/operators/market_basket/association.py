"""Association rules, frequent itemsets and cross-sell recommendations for departments."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bround,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    format_string,
    lit,
    size,
    sort_array,
    stack,
    transform,
    when,
)

from tillbook.columns import STORE_WEEK_KEY
from tillbook.operators.market_basket.baskets import is_active
from tillbook.operators.market_basket.co_movement import product_sums
from tillbook.operators.ranking import top_ranked
from tillbook.sources.storage import materialize

MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.6
MAX_DEPARTMENTS = 25
TOP_RULES = 15
TOP_RECOMMENDATIONS = 5

MEASURES = ("support", "confidence", "lift")


def _label(dept: Column | str) -> Column:
    return format_string("Dept_%d", dept)


def pair_rules(
    sales_with_medians: DataFrame,
    n_baskets: int,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_departments: int = MAX_DEPARTMENTS,
    top_n: int = TOP_RULES,
) -> DataFrame:
    """Return the ``top_n`` pairwise rules by lift among the ``max_departments`` most active departments.

    ``sales_with_medians`` must include the ``median_sales`` column.
    """
    active_sales = sales_with_medians.filter(is_active())
    active_counts = active_sales.groupBy("dept").agg(
        count("*").cast("double").alias("n_active")
    )
    top_depts = materialize(
        active_counts.orderBy(desc("n_active"), "dept").limit(max_departments)
    )
    # With every amount set to 1, the sum of products counts the baskets where both departments are active.
    pair_counts = product_sums(
        active_sales.join(top_depts, "dept", "left_semi"), lit(1.0)
    )

    directed = pair_counts.select(
        stack(lit(2), "dept_a", "dept_b", "dept_b", "dept_a").alias("a", "b"), "product"
    )
    rule_counts = directed.join(top_depts.toDF("a", "n_a"), "a").join(
        top_depts.toDF("b", "n_b"), "b"
    )
    # Each metric is a single division of whole numbers, so equal fractions produce identical doubles.
    n_both = col("product")
    n_a = col("n_a")
    n_b = col("n_b")
    rules = rule_counts.withColumns(
        {
            "support": n_both / n_baskets,
            "confidence": n_both / n_a,
            "lift": n_both * n_baskets / (n_a * n_b),
        }
    ).filter((col("support") >= min_support) & (col("confidence") >= min_confidence))
    return top_ranked(rules, [desc("lift"), "a", "b"], top_n, "rule_rank").select(
        _label("a").alias("antecedent"),
        _label("b").alias("consequent"),
        *[bround(metric, 3).alias(metric) for metric in MEASURES],
        "rule_rank",
    )


def _fit_fp_growth(
    sales: DataFrame, n_baskets: int, min_support: float, min_confidence: float
) -> FPGrowthModel:
    active_departments = collect_list(when(is_active(), col("dept"))).alias("items")
    baskets = materialize(
        sales.groupBy(*STORE_WEEK_KEY).agg(active_departments).select("items")
    )
    # FP-growth computes ceil(support * count) in floating point, which can drop an itemset that is
    # exactly at the threshold. Lowering the support by half a basket gives the exact minimum count.
    min_baskets = max(math.ceil(Fraction(str(min_support)) * n_baskets), 1)
    adjusted_support = (min_baskets - 0.5) / max(n_baskets, 1)
    return FPGrowth(minSupport=adjusted_support, minConfidence=min_confidence).fit(
        baskets
    )


def mine_frequent_itemsets(
    sales: DataFrame, n_baskets: int, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return all sets of departments that are active together in at least ``min_support`` of the baskets.

    ``sales`` must include the ``median_sales`` column.
    """
    return _fit_fp_growth(
        sales, n_baskets, min_support, MIN_CONFIDENCE
    ).freqItemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("itemset"),
        size("items").alias("n_depts"),
        col("freq").alias("n_baskets"),
        (col("freq") / n_baskets).alias("support"),
    )


def mine_association_rules(
    sales: DataFrame,
    n_baskets: int,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return association rules between active departments, with any antecedent size and a single consequent.

    ``sales`` must include the ``median_sales`` column.
    """
    rules = _fit_fp_growth(
        sales, n_baskets, min_support, min_confidence
    ).associationRules
    label_cols = [
        array_join(transform(sort_array(side), _label), ", ").alias(side)
        for side in ("antecedent", "consequent")
    ]
    return rules.select(*label_cols, *MEASURES)


def cross_sell_recommendations(
    pairs: DataFrame, rules: DataFrame, top_n: int = TOP_RECOMMENDATIONS
) -> DataFrame:
    """Combine the top-ranked correlated pairs and pairwise rules into one list of recommendations."""
    pair_recommendations = pairs.select(
        lit("correlation").alias("source"),
        col("pair_rank").alias("source_rank"),
        format_string("Dept %d & Dept %d", "dept_a", "dept_b").alias("departments"),
        col("correlation").alias("strength"),
        lit(None).cast("double").alias("confidence"),
        lit("colocate_or_bundle").alias("advice"),
        format_string(
            "Departments %d and %d move in step: shelve them side by side or offer them as a bundle.",
            "dept_a",
            "dept_b",
        ).alias("recommendation"),
    )
    rule_recommendations = rules.select(
        lit("rule").alias("source"),
        col("rule_rank").alias("source_rank"),
        concat_ws(" -> ", "antecedent", "consequent").alias("departments"),
        col("lift").alias("strength"),
        "confidence",
        lit("promote_consequent").alias("advice"),
        format_string(
            "A good week for %1$s is usually one for %2$s as well: advertise %2$s to the shoppers of %1$s.",
            "antecedent",
            "consequent",
        ).alias("recommendation"),
    )
    return pair_recommendations.unionByName(rule_recommendations).filter(
        col("source_rank") <= top_n
    )
