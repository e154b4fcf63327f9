"""Online forecasting models, updated incrementally from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit

from tillbook.columns import SALES_KEY
from tillbook.operators.forecasting import fading_regression
from tillbook.operators.forecasting.fading_regression import (
    DEPT_DAY_KEY,
    HALF_LIFE_DAYS,
    daily_moments,
)
from tillbook.operators.preparation.feed import upsert_reports
from tillbook.plans.inputs import get_or_create_lagged_history
from tillbook.sources.storage import Output
from tillbook.streaming.live_tables import maintain_lag_features
from tillbook.streaming.runner import (
    FILES_PER_BATCH,
    filter_changed_periods,
    run_streams,
)


def stream_online_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    half_life_days: float = HALF_LIFE_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``forecasts`` for every day after the history, using exponentially weighted ``models`` per department.

    Each day's model is a least-squares fit of all the department's earlier sales on their lag features, where
    a row's weight halves every ``half_life_days``. The history is aggregated once, on the first run. Each batch
    updates the ``lag_features`` of its series, the ``moments`` of the affected days, and the models and
    forecasts from those days onward, so late and corrected weeks are included regardless of arrival order.
    """
    output = Output.for_job(spark, "stream_online_forecast", out_dir)
    output.pin_settings(half_life_days=float(half_life_days))
    history = get_or_create_lagged_history(spark, data_dir, output)
    historical_moments = output.write_once(
        "past_moments", lambda: daily_moments(history)
    )
    end_of_history = lit(historical_moments.agg(F.max("week_date")).first()[0])

    def read_historical_examples(changed: DataFrame) -> DataFrame:
        """Return the history from the first changed day onward, plus the preceding rows needed for lag features."""
        first_changed_date = lit(changed.agg(F.min("week_date")).first()[0])
        return history.filter(col("lag_reach") >= first_changed_date).drop("lag_reach")

    def read_historical_sales(changed: DataFrame) -> DataFrame:
        return read_historical_examples(changed).select(*SALES_KEY, "weekly_sales")

    reports, features = maintain_lag_features(
        output, data_dir, read_historical_sales, files_per_batch
    )

    def recompute_changed_moments(current: DataFrame, changed: DataFrame) -> DataFrame:
        examples = upsert_reports(read_historical_examples(changed), current)
        return daily_moments(filter_changed_periods(examples, changed, "week_date"))

    def refit_from_first_change(current: DataFrame, changed: DataFrame) -> DataFrame:
        moments = historical_moments.join(
            current, DEPT_DAY_KEY, "left_anti"
        ).unionByName(current)
        first_changed_date = changed.agg(
            greatest(F.min("week_date"), date_add(end_of_history, 1))
        ).scalar()
        return fading_regression.fit_daily_models(moments, half_life_days).filter(
            col("week_date") >= first_changed_date
        )

    def forecast_with_changed_models(_: DataFrame, changed: DataFrame) -> DataFrame:
        return fading_regression.apply_daily_models(
            features.read(touched_by=changed), changed
        )

    moments = reports.derive(
        "moments", DEPT_DAY_KEY, recompute_changed_moments, source=features
    )
    models = reports.derive(
        "models", DEPT_DAY_KEY, refit_from_first_change, source=moments
    )
    forecasts = reports.derive(
        "forecasts", SALES_KEY, forecast_with_changed_models, source=models
    )
    run_streams(spark, [reports.writer], poll_seconds)
    return forecasts.read()
