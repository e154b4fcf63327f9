"""Store profiles, segment summaries and segment labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    row_number,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillbook.columns import PROFILE_METRICS, STORE_WEEK_KEY
from tillbook.functions.aggregates import has_multiple_values
from tillbook.functions.labels import lookup

# Labels used when there are exactly four segments, in ascending order of average sales.
SEGMENT_NAMES = (
    "C - Low Performers",
    "B - Mid Performers",
    "A - High Performers",
    "S - Super Performers",
)

# Profile input columns that are constant within a store and day.
_DAY_COLUMNS = [
    "markdown_total",
    "has_markdown",
    "store_size",
    "type_encoded",
    "cpi",
    "unemployment",
]


def aggregate_store_days(
    sales_df: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sales by store, day and ``extra_group_cols`` into the statistics needed for profiles."""
    amount = col("weekly_sales")
    is_holiday = col("is_holiday").cast("boolean")
    return sales_df.groupBy(*STORE_WEEK_KEY, *extra_group_cols).agg(
        count("*").alias("n_rows"),
        count_if(is_holiday).alias("n_holiday"),
        F.sum(amount).alias("total"),
        F.sum(when(is_holiday, amount)).alias("holiday_total"),
        F.sum(when(~is_holiday, amount)).alias("ordinary_total"),
        when(has_multiple_values(amount), avg(amount))
        .otherwise(F.min(amount))
        .alias("mean"),
        var_pop(amount).alias("variance"),
    )


def _weighted_mean(column: str, window: WindowSpec | None = None) -> Column:
    """Compute the mean weighted by ``n_rows``, returning the exact value if the column is constant.

    Stores that share a value, such as an imputed index, must not differ by floating-point error:
    standardization would amplify that error into a full-scale clustering feature.
    """
    value, weight = col(column), col("n_rows")
    agg_exprs = (
        F.min(value),
        F.max(value),
        F.sum(value * weight),
        F.sum(when(value.isNotNull(), weight)),
    )
    min_value, max_value, weighted_sum, n_rows = (
        expr if window is None else expr.over(window) for expr in agg_exprs
    )
    return when(min_value == max_value, min_value).otherwise(weighted_sum / n_rows)


def build_profiles_from_daily(daily_df: DataFrame) -> DataFrame:
    """Compute the ten profile metrics per store, weighting each day by its row count.

    ``daily_df`` is the output of ``aggregate_store_days`` and must also include the ``_DAY_COLUMNS`` features.
    """
    n_rows = F.sum("n_rows")
    n_holiday = F.sum("n_holiday")
    mean_diff = col("mean") - col("store_mean")
    sum_of_squares = F.sum(col("n_rows") * (col("variance") + mean_diff * mean_diff))
    holiday_mean = try_divide(F.sum("holiday_total"), n_holiday)
    non_holiday_mean = try_divide(F.sum("ordinary_total"), n_rows - n_holiday)
    return (
        daily_df.withColumn(
            "store_mean", _weighted_mean("mean", Window.partitionBy("store"))
        )
        .groupBy("store")
        .agg(
            F.sum("total").alias("total_sales"),
            F.max("store_mean").alias("avg_weekly_sales"),
            sqrt(try_divide(sum_of_squares, n_rows - 1)).alias("sales_std"),
            _weighted_mean("markdown_total").alias("avg_markdown"),
            _weighted_mean("has_markdown").alias("markdown_freq"),
            F.max("store_size").alias("store_size"),
            F.max("type_encoded").alias("type_encoded"),
            _weighted_mean("cpi").alias("avg_cpi"),
            _weighted_mean("unemployment").alias("avg_unemployment"),
            coalesce(try_divide(holiday_mean, non_holiday_mean), lit(1.0)).alias(
                "holiday_lift"
            ),
        )
    )


def store_profiles(panel_df: DataFrame) -> DataFrame:
    """Compute the ten profile metrics per store from the sales panel."""
    return build_profiles_from_daily(aggregate_store_days(panel_df, _DAY_COLUMNS))


def complete_profiles(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.dropna(subset=PROFILE_METRICS)


def incomplete_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return the stores that cannot be segmented, listing their null metrics in ``missing``."""
    missing_metrics = array_compact(
        array(*[when(isnull(metric), metric) for metric in PROFILE_METRICS])
    )
    return profiles_df.select("store", missing_metrics.alias("missing")).filter(
        size("missing") > 0
    )


def mean_profiles(profiles_df: DataFrame, group_col: str) -> DataFrame:
    """Compute ``n_stores`` and the unweighted mean of each metric per group, rounded to two decimals."""
    means = [bround(avg(metric), 2).alias(metric) for metric in PROFILE_METRICS]
    return profiles_df.groupBy(group_col).agg(count("*").alias("n_stores"), *means)


def label_segments_by_sales(
    segments_df: DataFrame, tie_breaker: Column | str
) -> DataFrame:
    """Rank the segments in the small ``mean_profiles`` output by ascending sales and give each a unique label."""
    rank = row_number().over(Window.orderBy("avg_weekly_sales", tie_breaker))
    has_standard_names = count("*").over(Window.partitionBy()) == len(SEGMENT_NAMES)
    standard_name = lookup("sales_rank", dict(enumerate(SEGMENT_NAMES, start=1)))
    segment_name = when(has_standard_names, standard_name).otherwise(
        format_string("Segment %d", "sales_rank")
    )
    return segments_df.withColumn("sales_rank", rank).withColumn(
        "segment", segment_name
    )
