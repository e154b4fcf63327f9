"""Tables maintained incrementally from the live feed: current sales, totals, lag features, drift and feed quality."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    size,
)

from tillbook.columns import LAG_FEATURES, SALES_KEY, SERIES_KEY
from tillbook.functions.aggregates import bias, mae, mape, rmse
from tillbook.functions.dates import friday_on_or_after
from tillbook.operators.preparation import feed
from tillbook.operators.preparation.cleaning import rejected_rows
from tillbook.operators.preparation.features import LAG_DEPTH, with_lag_features
from tillbook.plans.inputs import get_or_create_history, load_sales
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.storage import Output
from tillbook.sources.tables import stream_feed
from tillbook.streaming.runner import (
    FILES_PER_BATCH,
    LiveTable,
    build_append_writer,
    filter_changed_periods,
    run_streams,
)


def _maintain_latest_reports(
    output: Output, data_dir: str, files_per_batch: int
) -> LiveTable:
    """Return the live table ``standing_reports``, which holds the latest report per key and its ``week``."""
    latest_reports = feed.standing_reports(
        feed.usable_reports(stream_feed(output.spark, data_dir, files_per_batch))
    )
    # The week is derived from the date, but is included in the key so that filters on it are pushed down to the scans.
    with_week = latest_reports.withColumn("week", friday_on_or_after("week_date"))
    return LiveTable(with_week, output, "standing_reports", [*SALES_KEY, "week"])


def stream_current_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``current_sales``: the latest reported amount per store, department and day.

    ``n_reports`` counts the distinct valid reports per key. Invalid reports are appended to ``quarantine``.
    """
    output = Output.for_job(spark, "stream_current_sales", out_dir)
    deliveries = stream_feed(spark, data_dir, files_per_batch)
    n_reports = size(collect_set("report_id")).cast("long").alias("n_reports")
    latest_reports = feed.standing_reports(feed.usable_reports(deliveries), n_reports)
    current_sales = LiveTable(latest_reports, output, "current_sales", SALES_KEY)
    run_streams(
        spark,
        [
            current_sales.writer,
            build_append_writer(rejected_rows(deliveries), output, "quarantine"),
        ],
        poll_seconds,
    )
    return current_sales.table.read()


def stream_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``weekly_totals`` per department, with corrections replacing previously reported amounts."""
    output = Output.for_job(spark, "stream_weekly_totals", out_dir)
    reports = _maintain_latest_reports(output, data_dir, files_per_batch)

    def aggregate_changed_weeks(current: DataFrame, changed: DataFrame) -> DataFrame:
        by_dept_week = filter_changed_periods(current, changed, "week").groupBy(
            "dept", col("week").alias("week_date")
        )
        return by_dept_week.agg(
            F.sum("weekly_sales").alias("total_sales"),
            count("*").alias("n_rows"),
            count_distinct("store").alias("n_stores"),
        )

    totals = reports.derive(
        "weekly_totals", ["dept", "week_date"], aggregate_changed_weeks
    )
    run_streams(spark, [reports.writer], poll_seconds)
    return totals.read()


def maintain_lag_features(
    output: Output,
    data_dir: str,
    read_history: Callable[[DataFrame], DataFrame],
    files_per_batch: int,
) -> tuple[LiveTable, KeyedTable]:
    """Return the latest-reports table and ``lag_features``, which covers each series from its first reported date.

    Given a batch's reports, ``read_history`` must return the cleaned sales of their series, starting at least
    ``LAG_DEPTH`` rows before each report.
    """
    reports = _maintain_latest_reports(output, data_dir, files_per_batch)

    def recompute_changed_series(current: DataFrame, changed: DataFrame) -> DataFrame:
        changed_series = changed.groupBy(*SERIES_KEY).agg(
            F.min("week_date").alias("first_change")
        )
        history = read_history(changed).join(changed_series, SERIES_KEY)
        merged = feed.upsert_reports(history, current.join(changed_series, SERIES_KEY))
        updated = with_lag_features(merged).filter(
            col("week_date") >= col("first_change")
        )
        return updated.select(*SALES_KEY, "weekly_sales", *LAG_FEATURES)

    return reports, reports.derive("lag_features", SALES_KEY, recompute_changed_series)


def stream_lag_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``lag_features`` for each reported series from its earliest reported date onward.

    A late or corrected week also updates subsequent rows. The cleaned ``history`` is stored on the
    first run, so all runs in one ``out_dir`` use the same snapshot. Each batch reads only the
    history pages around the changed stores.
    """
    output = Output.for_job(spark, "stream_lag_features", out_dir)
    history = get_or_create_history(spark, data_dir, output)
    reports, features = maintain_lag_features(
        output, data_dir, history.read_around, files_per_batch
    )
    run_streams(spark, [reports.writer], poll_seconds)
    return features.read()


def _compute_baseline_forecasts(sales: DataFrame) -> DataFrame:
    """Return each series' baseline forecast (the mean of its last ``LAG_DEPTH`` amounts) and its last sales date."""
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(desc("week_date"))
    )
    recent_sales = sales.withColumn("age", recency_rank).filter(col("age") <= LAG_DEPTH)
    return recent_sales.groupBy(*SERIES_KEY).agg(
        avg("weekly_sales").alias("forecast"), F.max("week_date").alias("last_date")
    )


def stream_forecast_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``weekly_errors`` of a baseline forecast frozen at the end of the history, to show when to retrain.

    The ``frozen_forecasts`` are stored on the first run. Series without history are skipped.
    """
    output = Output.for_job(spark, "stream_forecast_drift", out_dir)
    baseline = output.write_once(
        "frozen_forecasts",
        lambda: _compute_baseline_forecasts(load_sales(spark, data_dir)),
    )
    end_of_history = lit(baseline.agg(F.max("last_date")).first()[0])
    reports = _maintain_latest_reports(output, data_dir, files_per_batch)

    def evaluate_changed_weeks(current: DataFrame, changed: DataFrame) -> DataFrame:
        actuals = filter_changed_periods(current, changed, "week").filter(
            col("week_date") > end_of_history
        )
        scored = actuals.withColumnRenamed("weekly_sales", "actual").join(
            baseline, SERIES_KEY
        )
        return scored.groupBy(col("week").alias("week_date")).agg(
            count("*").alias("n_rows"),
            bias().alias("bias"),
            mae().alias("mae"),
            rmse().alias("rmse"),
            mape().alias("mape"),
        )

    weekly_errors = reports.derive(
        "weekly_errors", ["week_date"], evaluate_changed_weeks
    )
    run_streams(spark, [reports.writer], poll_seconds)
    return weekly_errors.read()


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``daily_quality``: counts of deliveries and of invalid, negative and late reports per send date."""
    output = Output.for_job(spark, "stream_feed_quality", out_dir)
    delivery_counts = feed.tally_deliveries(
        stream_feed(spark, data_dir, files_per_batch)
    )
    counts_table = LiveTable(
        delivery_counts, output, "report_tallies", ["sent_day", "word"]
    )

    def aggregate_changed_days(current: DataFrame, changed: DataFrame) -> DataFrame:
        return feed.daily_quality(filter_changed_periods(current, changed, "sent_day"))

    daily_quality = counts_table.derive(
        "daily_quality", ["sent_day"], aggregate_changed_days
    )
    run_streams(spark, [counts_table.writer], poll_seconds)
    return daily_quality.read()
