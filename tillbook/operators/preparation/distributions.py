"""Summary statistics for sales distribution charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    floor,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tillbook.columns import SERIES_KEY
from tillbook.functions.labels import explode_scopes
from tillbook.functions.numbers import TOLERANCE, percent
from tillbook.operators.outliers.anomalies import IQR_FACTOR
from tillbook.operators.quantiles import exact_quantiles
from tillbook.sources.storage import materialize

HISTOGRAM_BINS = 80
SKETCH_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def histogram(sales: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count rows in equal-width bins from the minimum to the maximum sales amount, including empty bins."""
    low, high = sales.agg(F.min("weekly_sales"), F.max("weekly_sales")).first()
    if low is None:
        return sales.sparkSession.createDataFrame(
            [], "bin_no int, bin_low double, bin_high double, n_rows long"
        )

    raw_bin = floor(try_divide(n_bins * (col("weekly_sales") - low), lit(high - low)))
    clipped_bin = least(coalesce(raw_bin, lit(0)), lit(n_bins - 1))
    counts = sales.groupBy(clipped_bin.alias("id")).agg(count("*").alias("n_rows"))

    bin_idx = col("id")
    bin_width = (high - low) / n_bins
    return (
        sales.sparkSession.range(n_bins, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            bin_idx.cast("int").alias("bin_no"),
            (low + bin_idx * bin_width).alias("bin_low"),
            when(bin_idx == n_bins - 1, high)
            .otherwise(low + (bin_idx + 1) * bin_width)
            .alias("bin_high"),
            coalesce("n_rows", lit(0)).alias("n_rows"),
        )
    )


def box_plot_stats(sales: DataFrame, group_col: str) -> DataFrame:
    """Compute the range, exact quartiles, whiskers and outlier count for each non-null value of ``group_col``."""
    valid_sales = sales.dropna(subset=[group_col])
    probabilities = {"q1": 0.25, "median_sales": 0.5, "q3": 0.75}
    quartiles = materialize(
        exact_quantiles(valid_sales, "weekly_sales", probabilities, by=[group_col])
    )

    amount = col("weekly_sales")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = IQR_FACTOR * (q3 - q1) + TOLERANCE
    is_inlier = amount.between(q1 - fence_offset, q3 + fence_offset)
    return (
        valid_sales.join(quartiles, group_col)
        .groupBy(group_col)
        .agg(
            count("*").alias("n_rows"),
            F.min(amount).alias("min_sales"),
            F.min(when(is_inlier, amount)).alias("whisker_low"),
            *[first(name).alias(name) for name in probabilities],
            F.max(when(is_inlier, amount)).alias("whisker_high"),
            F.max(amount).alias("max_sales"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )


def sketch_quantiles(sales: DataFrame) -> DataFrame:
    """Compute approximate quantiles for the chain and each department, from sketches merged in one pass."""
    estimates = percentile_approx(
        "weekly_sales", list(SKETCH_QUANTILES.values()), SKETCH_ACCURACY
    )
    scoped_sales = sales.select(explode_scopes("dept", "dept"), "weekly_sales")
    stats = scoped_sales.groupBy("scope").agg(
        count("*").alias("n_rows"), estimates.alias("estimates")
    )
    quantile_cols = [
        col("estimates")[index].alias(name)
        for index, name in enumerate(SKETCH_QUANTILES)
    ]
    return stats.select("scope", "n_rows", *quantile_cols)


def index_against_chain(sales: DataFrame) -> DataFrame:
    """Compute each series' mean sales as a percentage of its department's chain-wide mean."""
    series_totals = sales.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_weeks"), F.sum("weekly_sales").alias("total")
    )
    # Use a join to avoid skew: a window would send a department carried by every store to a single task.
    dept_averages = series_totals.groupBy("dept").agg(
        (F.sum("total") / F.sum("n_weeks")).alias("dept_avg_sales")
    )
    avg_sales = col("total") / col("n_weeks")
    return series_totals.join(dept_averages, "dept").select(
        *SERIES_KEY,
        "n_weeks",
        avg_sales.alias("avg_sales"),
        "dept_avg_sales",
        percent(avg_sales, "dept_avg_sales").alias("sales_index"),
    )
