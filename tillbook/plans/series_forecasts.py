"""Jobs that prepare per-series forecasts for planning: hierarchical reconciliation and prediction intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tillbook.columns import SALES_KEY
from tillbook.operators.forecasting import conformal, reconciliation
from tillbook.operators.forecasting.conformal import COVERAGE, N_ORIGINS
from tillbook.operators.forecasting.holdout import TEST_WEEKS, forecast_errors
from tillbook.operators.forecasting.sarima import Sarima, forecast_holdout, pack_series
from tillbook.operators.layout import undealt, whole_stores
from tillbook.operators.preparation.cleaning import clean
from tillbook.operators.time_series.weekly_calendar import level_name, resample_to_weeks
from tillbook.plans.inputs import load_sales
from tillbook.session import repartition_across_cores
from tillbook.sources.storage import Output, materialize
from tillbook.sources.tables import read_sales


def reconcile_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon: int = TEST_WEEKS,
    model: Sarima = Sarima(),
) -> DataFrame:
    """Forecast the holdout weeks at department, store and chain level, and reconcile the forecasts so they add up.

    Only series that are active in the latest week and have earlier weeks to train on are included. Each ``level``
    gets a ``base_forecast`` from its own history; ``forecast`` is the result of the minimum weighted adjustment.
    Writes and returns ``forecasts``, and reports each level's ``errors`` before and after reconciliation.
    """
    output = Output.for_job(spark, "reconcile_forecasts", out_dir)
    weekly_sales = materialize(resample_to_weeks(load_sales(spark, data_dir)))
    base_forecasts = forecast_holdout(
        reconciliation.build_active_series_hierarchy(weekly_sales, horizon + 1),
        horizon,
        model,
    )
    base_forecasts = base_forecasts.select(
        level_name(),
        *SALES_KEY,
        "horizon",
        "actual",
        col("forecast").alias("base_forecast"),
    )
    forecasts = output.write(
        "forecasts", reconciliation.reconcile(materialize(base_forecasts))
    )

    comparison_df = forecasts.withColumnsRenamed(
        {"base_forecast": "before", "forecast": "after"}
    )
    comparison_df = comparison_df.unpivot(
        ["level", "actual"], ["before", "after"], "adjustment", "forecast"
    )
    output.report(errors=forecast_errors(comparison_df, ["level", "adjustment"]))
    return forecasts


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon: int = TEST_WEEKS,
    coverage: float = COVERAGE,
    n_origins: int = N_ORIGINS,
    model: Sarima = Sarima(),
) -> DataFrame:
    """Compute conformal prediction intervals at the target coverage for the holdout weeks of each series.

    Intervals are calibrated on backtests from ``n_origins`` earlier weeks, so no holdout data leaks into them.
    Writes and returns ``intervals``. Reports ``calibration`` and ``coverage``, which holds the empirical coverage
    and mean interval width per horizon, plus an overall row with a null horizon.
    """
    output = Output.for_job(spark, "forecast_intervals", out_dir)
    raw_sales = read_sales(spark, data_dir)
    with whole_stores(raw_sales) as partition_by_store:
        series = materialize(
            pack_series(
                resample_to_weeks(
                    clean(partition_by_store(raw_sales)),
                    is_dealt=partition_by_store is not undealt,
                )
            )
        )
    backtests = materialize(
        conformal.backtest_rolling_origins(
            repartition_across_cores(series), horizon, model, n_origins
        )
    )
    widths = output.report(
        calibration=conformal.calibrate_interval_widths(backtests, coverage)
    )["calibration"]
    intervals = output.write(
        "intervals", conformal.with_prediction_intervals(backtests, widths)
    )
    coverage_stats = intervals.rollup("horizon").agg(
        count("*").alias("n_rows"),
        avg(col("is_covered").cast("int")).alias("coverage"),
        avg(col("upper_bound") - col("lower_bound")).alias("mean_width"),
    )
    output.report(coverage=coverage_stats)
    return intervals
