"""Jobs that build an event calendar, use it to forecast sales, and detect events missing from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    isnull,
    lit,
    size,
    when,
)

from tillbook.columns import SALES_KEY
from tillbook.functions.dates import is_friday
from tillbook.operators.forecasting import holdout
from tillbook.operators.forecasting.event_lifts import (
    LEVEL_WEEKS,
    PRIOR_ROWS,
    ANOMALY_THRESHOLD,
    EventModel,
    find_sales_anomalies,
    with_baseline_level,
)
from tillbook.operators.influences.promotions import chain_holidays
from tillbook.operators.layout import undealt, whole_stores
from tillbook.operators.preparation.cleaning import (
    clean,
    deduplicate_factors,
    trading_days,
    with_week_date,
)
from tillbook.operators.preparation.features import with_lag_features
from tillbook.operators.time_series.event_calendar import (
    cast_to_calendar_schema,
    holiday_events,
    weather_events,
    with_events,
)
from tillbook.session import run_concurrently
from tillbook.sources.storage import Output, materialize
from tillbook.sources.tables import read_features, read_sales

# A one-year test period covers every holiday once.
TEST_WEEKS = 52


def build_event_calendar(
    spark: SparkSession, data_dir: str, *, own_events: str | None = None
) -> DataFrame:
    """Build a calendar of chain-wide holidays, their adjacent weeks, and per-store warm and cold spells.

    Events are derived from the store features, so they extend as far into the future as that table does.
    ``own_events`` is an optional path to a Parquet table of custom events with columns ``event``, ``store``
    (null for all stores), ``first_date`` and ``last_date``.
    """
    features = read_features(spark, data_dir)
    holidays = chain_holidays(with_week_date(features).filter(is_friday("week_date")))
    calendar = holiday_events(spark, holidays).unionByName(
        weather_events(deduplicate_factors(features))
    )
    return (
        calendar
        if own_events is None
        else calendar.unionByName(
            cast_to_calendar_schema(spark.read.parquet(own_events))
        )
    )


def _materialize_store_dates_and_calendar(
    spark: SparkSession, data_dir: str, output: Output, own_events: str | None
) -> list[DataFrame]:
    """Materialize the distinct store-date pairs in the cleaned sales, write ``calendar`` and return both."""
    return run_concurrently(
        spark,
        lambda: materialize(
            trading_days(read_sales(spark, data_dir)).dropna().distinct()
        ),
        lambda: output.write(
            "calendar", build_event_calendar(spark, data_dir, own_events=own_events)
        ),
    )


def _materialize_sales_with_events(
    raw_sales: DataFrame,
    days: DataFrame,
    calendar: DataFrame,
    level_weeks: int,
    cutoff: date | None = None,
) -> DataFrame:
    """Materialize cleaned sales with events, baseline level and, from ``cutoff`` onward, ``sales_roll4``.

    Sales amounts compress poorly, so ``previous`` is kept only where it is the fallback for a null ``level``.
    """
    sparse_columns = {
        "previous": when(isnull("level"), col("previous")),
        "sales_roll4": when(col("week_date") >= lit(cutoff), col("sales_roll4")),
    }
    with whole_stores(raw_sales) as partition_by_store:
        sales_with_events = with_events(
            clean(partition_by_store(raw_sales)), calendar, partition_by_store, days
        )
        sales_with_baseline = with_baseline_level(
            sales_with_events, level_weeks, is_dealt=partition_by_store is not undealt
        )
        return materialize(
            with_lag_features(sales_with_baseline)
            .drop("sales_lag1", "sales_lag4")
            .withColumns(sparse_columns)
        )


def forecast_with_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    own_events: str | None = None,
    model_dir: str | None = None,
    test_weeks: int = TEST_WEEKS,
    level_weeks: int = LEVEL_WEEKS,
    prior_rows: float = PRIOR_ROWS,
) -> DataFrame:
    """Forecast each series one week ahead from its baseline level and that week's events.

    Fits event lifts on data before the last ``test_weeks`` Fridays and saves them as ``model``, or loads them
    from ``model_dir`` if given. Writes ``calendar`` and ``forecasts`` and returns the forecasts. Reports ``errors``
    for this model and a four-week moving average, grouped by ``has_event`` (null means all weeks).
    """
    output = Output.for_job(spark, "forecast_with_events", out_dir)
    store_dates, calendar = _materialize_store_dates_and_calendar(
        spark, data_dir, output, own_events
    )
    cutoff = holdout.cutoff_date(store_dates.filter(is_friday("week_date")), test_weeks)
    sales = _materialize_sales_with_events(
        read_sales(spark, data_dir), store_dates, calendar, level_weeks, cutoff
    )
    training, test = holdout.train_test_split(sales, cutoff)
    if model_dir is None:
        model = EventModel.fit(training, prior_rows)
        model.save(output.child("model"))
    else:
        model = EventModel.load(Output(spark, model_dir))

    predictions = model.forecast(test).withColumnRenamed("weekly_sales", "actual")
    forecast_cols = [
        col("forecast").alias("with_events"),
        col("sales_roll4").alias("four_week_mean"),
    ]
    comparison = predictions.withColumn("has_event", size("events") > 0)
    comparison = comparison.unpivot(
        ["has_event", "actual"], forecast_cols, "model", "forecast"
    )
    comparison = comparison.withColumn(
        "has_event", explode(array("has_event", lit(None)))
    )
    output_cols = [
        *SALES_KEY,
        array_join("events", ",").alias("events"),
        "actual",
        "level",
        "lift",
        "forecast",
    ]
    forecasts, _ = run_concurrently(
        spark,
        lambda: output.write("forecasts", predictions.select(*output_cols)),
        lambda: output.report(
            errors=holdout.forecast_errors(comparison, ["model", "has_event"])
        ),
    )
    return forecasts


def find_unlisted_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    own_events: str | None = None,
    threshold: float = ANOMALY_THRESHOLD,
    level_weeks: int = LEVEL_WEEKS,
    prior_rows: float = PRIOR_ROWS,
) -> DataFrame:
    """Detect chain-wide and per-store weekly sales anomalies that the event calendar does not explain.

    The anomalies are candidates for ``own_events``; a null ``store`` means the whole chain. Writes ``calendar``
    and ``surprises`` and returns the latter.
    """
    output = Output.for_job(spark, "find_unlisted_events", out_dir)
    store_dates, calendar = _materialize_store_dates_and_calendar(
        spark, data_dir, output, own_events
    )
    sales = _materialize_sales_with_events(
        read_sales(spark, data_dir), store_dates, calendar, level_weeks
    )
    return output.write(
        "surprises",
        find_sales_anomalies(
            EventModel.fit(sales, prior_rows).forecast(sales), threshold
        ),
    )
