"""Attribution of store sales gaps against the chain mean. Both functions expect a materialized panel without nulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, least, lit, struct, when

from tillbook.columns import SERIES_KEY
from tillbook.functions.numbers import sum_columns
from tillbook.operators.influences.factors import REGRESSION_FEATURES, fit_sales

# Effects and gaps are compared at this precision, so that floating-point noise cannot break a tie.
COMPARISON_DECIMALS = 6


def decompose_sales_gaps(panel: DataFrame) -> DataFrame:
    """Decompose each store's ``sales_gap`` into per-feature effects and an ``unexplained`` residual.

    ``main_drag`` is the feature with the most negative effect, or null if no effect is negative.
    """
    _, scaling, coefficients, _ = fit_sales(panel)
    avg_exprs = [avg(name).alias(name) for name in scaling.columns]
    store_means = panel.groupBy("store").agg(count("*").alias("n_rows"), *avg_exprs)
    standardised = scaling.scaled_columns()
    gap = col("weekly_sales") - scaling.means[-1]
    effects = {
        name: standardised[name] * slope
        for name, slope in zip(REGRESSION_FEATURES, coefficients.tolist())
    }
    effect_structs = [
        struct(
            bround(effect, COMPARISON_DECIMALS).alias("effect"), lit(name).alias("name")
        )
        for name, effect in effects.items()
    ]
    min_effect = least(*effect_structs)
    return store_means.select(
        "store",
        "n_rows",
        gap.alias("sales_gap"),
        *[effect.alias(f"{name}_effect") for name, effect in effects.items()],
        (gap - sum_columns(effects.values())).alias("unexplained"),
        when(min_effect["effect"] < 0, min_effect["name"]).alias("main_drag"),
    )


def weakest_departments(panel: DataFrame) -> DataFrame:
    """Return the department furthest below its chain-wide mean for each store, omitting stores with none below."""
    series_means = panel.groupBy(*SERIES_KEY).agg(avg("weekly_sales").alias("own_mean"))
    dept_means = panel.groupBy("dept").agg(avg("weekly_sales").alias("chain_mean"))
    gap = col("own_mean") - col("chain_mean")
    rounded_gap = bround(gap, COMPARISON_DECIMALS)
    weakest = F.min(
        struct(
            rounded_gap,
            col("dept").alias("weakest_dept"),
            gap.alias("weakest_dept_gap"),
        )
    )
    weakest_by_store = (
        series_means.join(dept_means, "dept")
        .filter(rounded_gap < 0)
        .groupBy("store")
        .agg(weakest.alias("weakest"))
    )
    return weakest_by_store.select(
        "store", "weakest.weakest_dept", "weakest.weakest_dept_gap"
    )
