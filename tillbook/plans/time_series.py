"""Jobs for time series decomposition, seasonality analysis and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillbook.columns import SERIES_KEY
from tillbook.operators.time_series import level_shifts, seasonality
from tillbook.operators.time_series.decomposition import (
    RESIDUAL_THRESHOLD,
    WEEKS_PER_YEAR,
    decompose,
    flag_residuals,
)
from tillbook.operators.time_series.weekly_calendar import (
    daily_totals,
    interpolate_fridays,
    resample_to_weeks,
    totals_at_all_levels,
)
from tillbook.plans.inputs import load_sales, materialize_sales, with_store_type
from tillbook.sources.storage import Output


def _compute_weekly_totals(sales: DataFrame, by: list[str]) -> DataFrame:
    return interpolate_fridays(daily_totals(sales, by), by)


def weekly_series(
    spark: SparkSession,
    data_dir: str,
    *,
    store: int | None = None,
    dept: int | None = None,
) -> DataFrame:
    """Build gap-filled weekly (Friday) series at chain, store, department and store-department level.

    ``store`` and ``dept`` optionally filter the sales before aggregation.
    """
    sales = load_sales(spark, data_dir, store, dept)
    return interpolate_fridays(totals_at_all_levels(sales), ["level", *SERIES_KEY])


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to Saturday-to-Friday weeks, filling missing weeks with zero."""
    return resample_to_weeks(load_sales(spark, data_dir))


def decompose_additive(
    spark: SparkSession, data_dir: str, *, period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Decompose each store-department series into additive trend, seasonal and residual components."""
    return decompose(
        interpolate_fridays(load_sales(spark, data_dir), SERIES_KEY), SERIES_KEY, period
    )


def decompose_multiplicative(
    spark: SparkSession, data_dir: str, *, period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Decompose each department's chain-wide sales into multiplicative trend, seasonal and residual components."""
    return decompose(
        _compute_weekly_totals(load_sales(spark, data_dir), ["dept"]),
        ["dept"],
        period,
        "multiplicative",
    )


def sales_level_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_weeks: int = level_shifts.MIN_WEEKS,
    penalty_factor: float = level_shifts.PENALTY_FACTOR,
) -> DataFrame:
    """Detect change points (sustained level shifts) in each store-department series.

    Returns the segments between change points, each at least ``min_weeks`` long. Series long enough to decompose
    are seasonally adjusted first. A higher ``penalty_factor`` makes detection less sensitive.
    """
    seasonally_adjusted = col("observed") - coalesce("seasonal", lit(0.0))
    return level_shifts.find_level_segments(
        decompose_additive(spark, data_dir),
        SERIES_KEY,
        seasonally_adjusted,
        min_weeks,
        penalty_factor,
    )


def _flag_store_week_anomalies(sales: DataFrame, threshold: float) -> DataFrame:
    components = decompose(_compute_weekly_totals(sales, ["store"]), ["store"])
    return flag_residuals(
        components.filter(col("residual").isNotNull()), ["store"], threshold
    )


def store_residual_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = RESIDUAL_THRESHOLD
) -> DataFrame:
    """Flag anomalous weeks in each store's total sales, based on the decomposition residuals.

    Stores with less than two years of history cannot be decomposed and are excluded.
    """
    return _flag_store_week_anomalies(load_sales(spark, data_dir), threshold)


def dept_residual_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = RESIDUAL_THRESHOLD,
    store: int | None = None,
    dept: int | None = None,
) -> DataFrame:
    """Flag anomalous weeks in each department's sales, based on the decomposition residuals.

    ``level`` is ``dept`` for a department's chain-wide total, which has a null store, and ``store_dept``
    for its sales in one store. ``dept`` filters to one department; ``store`` filters to one store and
    omits the chain-wide level. Series with less than two years of history are excluded.
    """
    sales = load_sales(spark, data_dir, store, dept).drop("is_holiday")
    totals = sales.withColumn("level", lit("store_dept"))
    if store is None:
        chain_totals = daily_totals(sales, ["dept"]).withColumn("level", lit("dept"))
        totals = totals.unionByName(chain_totals, allowMissingColumns=True)
    key_cols = ["level", *SERIES_KEY]
    components = decompose(
        interpolate_fridays(totals, key_cols), key_cols, carried=["is_filled"]
    )
    return flag_residuals(
        components.filter(col("residual").isNotNull()), key_cols, threshold
    )


def anomaly_holiday_overlap(
    spark: SparkSession, data_dir: str, *, threshold: float = RESIDUAL_THRESHOLD
) -> DataFrame:
    """Measure whether holidays are overrepresented among each store's anomalous weeks."""
    sales = materialize_sales(spark, data_dir)
    weeks = seasonality.mark_holiday_weeks(
        _flag_store_week_anomalies(sales, threshold), sales
    )
    return seasonality.holiday_overlap(weeks, ["store"])


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's seasonal index: its average sales relative to the average month."""
    return seasonality.monthly_index(load_sales(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales lift of holiday weeks for the chain and each store type."""
    return seasonality.holiday_lift(
        with_store_type(spark, data_dir, load_sales(spark, data_dir))
    )


def run_time_series_stage(
    sales: DataFrame,
    output: Output,
    period: int = WEEKS_PER_YEAR,
    model: str = "additive",
) -> DataFrame:
    """Analyse sales with a ``store_type`` column, write the stage's tables and return ``chain_weeks``."""
    flagged_weeks = flag_residuals(
        decompose(_compute_weekly_totals(sales, []), [], period, model), []
    )
    tables = output.write_all(
        chain_weeks=seasonality.mark_holiday_weeks(flagged_weeks, sales),
        monthly_seasonality=seasonality.monthly_index(sales),
        holiday_effect=seasonality.holiday_lift(sales),
    )
    output.report(
        holiday_overlap=seasonality.holiday_overlap(tables["chain_weeks"], [])
    )
    return tables["chain_weeks"]


def analyze_time_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: int = WEEKS_PER_YEAR,
    model: str = "additive",
) -> DataFrame:
    """Decompose the chain's weekly sales, flag anomalous weeks and measure their overlap with holidays.

    Writes ``chain_weeks`` (returned), ``monthly_seasonality``, ``holiday_effect`` and
    ``holiday_overlap``, the holiday rate among flagged weeks and among all weeks.
    """
    sales = with_store_type(spark, data_dir, materialize_sales(spark, data_dir))
    return run_time_series_stage(
        sales, Output.for_job(spark, "analyze_time_series", out_dir), period, model
    )
