"""Alerts on incoming reports, using statistics and models fitted on historical data only.

Each job persists its statistics or model in ``out_dir`` on the first run, so reports are evaluated
against the same thresholds before and after a restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillbook.columns import SALES_KEY, SERIES_KEY, STORE_WEEK_KEY
from tillbook.operators.as_of import FactorTimeline
from tillbook.operators.influences.factors import EXTERNAL_FACTORS
from tillbook.operators.outliers.anomalies import check_limits, series_statistics
from tillbook.operators.outliers.isolation_forest import (
    ANOMALY_FEATURES,
    IsolationForest,
    IsolationModel,
)
from tillbook.operators.preparation.features import (
    assemble_panel,
    encode_stores,
    with_lag_features,
)
from tillbook.operators.preparation.feed import first_deliveries, usable_reports
from tillbook.plans.inputs import load_sales, load_store_weeks, materialize_sales
from tillbook.session import run_concurrently
from tillbook.sources.storage import Output, materialize
from tillbook.sources.tables import read_stores, stream_feed
from tillbook.streaming.runner import FILES_PER_BATCH, run_append_stream

_REPORT_COLUMNS = ["report_id", *SALES_KEY, "weekly_sales"]


def _stream_deduplicated_reports(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return first_deliveries(
        usable_reports(stream_feed(spark, data_dir, files_per_batch)).select(
            *_REPORT_COLUMNS
        )
    )


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append to ``alerts`` each report that falls outside its series' Z-score threshold or IQR bounds."""
    output = Output.for_job(spark, "stream_anomaly_alerts", out_dir)
    series_stats = output.write_once(
        "series_statistics", lambda: series_statistics(load_sales(spark, data_dir))
    )

    def find_alerts(reports: DataFrame) -> DataFrame:
        flagged = check_limits(reports.join(series_stats, SERIES_KEY))
        direction = when(col("weekly_sales") > col("mean_sales"), "spike").otherwise(
            "drop"
        )
        return flagged.filter(col("anomaly_zscore") | col("anomaly_iqr")).select(
            *_REPORT_COLUMNS,
            "z_score",
            "anomaly_zscore",
            "anomaly_iqr",
            direction.alias("direction"),
        )

    return run_append_stream(
        _stream_deduplicated_reports(spark, data_dir, files_per_batch),
        find_alerts,
        output,
        "alerts",
        poll_seconds,
    )


def stream_forest_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score each report with an isolation forest trained on the history and append it to ``scored_reports``.

    ``is_alert`` flags scores above the fitted threshold, which indicate that an early reorder is needed.
    The forest is saved as ``model``, and the stream scores with the copy loaded from there.
    """
    output = Output.for_job(spark, "stream_forest_alerts", out_dir)
    model_output = output.child("model")
    timeline_output = output.child("factor_timeline")
    if not (
        IsolationModel.is_saved(model_output)
        and FactorTimeline.is_saved(timeline_output)
    ):
        sales = materialize_sales(spark, data_dir)
        store_weeks = load_store_weeks(spark, data_dir, sales)
        history = assemble_panel(with_lag_features(sales), store_weeks).select(
            *SALES_KEY, *ANOMALY_FEATURES
        )
        run_concurrently(
            spark,
            lambda: IsolationForest()
            .fit_and_flag(materialize(history), SALES_KEY)[0]
            .save(model_output),
            lambda: FactorTimeline.build(
                store_weeks.select(*STORE_WEEK_KEY, *EXTERNAL_FACTORS), timeline_output
            ),
        )
    model = IsolationModel.load(model_output)
    timeline = FactorTimeline.load(timeline_output)

    def score_reports(reports: DataFrame) -> DataFrame:
        enriched = timeline.attach(
            reports.join(encode_stores(read_stores(spark, data_dir)), "store", "left")
        )
        flagged = model.flag(model.score(enriched))
        return flagged.select(
            *_REPORT_COLUMNS, "anomaly_score", col("anomaly_forest").alias("is_alert")
        )

    return run_append_stream(
        _stream_deduplicated_reports(spark, data_dir, files_per_batch),
        score_reports,
        output,
        "scored_reports",
        poll_seconds,
    )
