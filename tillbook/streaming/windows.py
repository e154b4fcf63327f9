"""Hourly tumbling windows over the feed, finalized after a grace period to keep streaming state bounded.

A watermarked aggregation keeps one state row per report in an open window, deduplicating redeliveries before
the shuffle. When the window closes, Spark emits those rows once and evicts them. Spark would silently drop
late reports, so deliveries also bypass the aggregation, and the sink stores those for closed windows separately.
To distinguish late reports from redeliveries, it looks up the stored reports for only the affected hours.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    floor,
    isnull,
    lit,
    make_dt_interval,
    timestamp_seconds,
    window,
)

from tillbook.operators.preparation.feed import usable_reports
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.storage import Output
from tillbook.sources.tables import stream_feed
from tillbook.streaming.runner import (
    FILES_PER_BATCH,
    BatchTable,
    build_checkpointed_writer,
    run_streams,
)

GRACE_HOURS = 72
SECONDS_PER_HOUR = 3600
WINDOW_KEY = ["dept", "window_start"]

# Watermarks require instants after 1970. Measuring the retailer's local time from this origin avoids time zones.
CLOCK_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _with_windows(reports: DataFrame) -> DataFrame:
    """Add ``second`` (send time since ``CLOCK_ORIGIN``, unaffected by DST) and its hour as ``window_start``."""
    with_seconds = reports.withColumn(
        "second", expr(f"bigint(sent_at - {CLOCK_ORIGIN})")
    )
    hour_offset = make_dt_interval(
        hours=floor(col("second") / SECONDS_PER_HOUR).cast("int")
    )
    return with_seconds.withColumn("window_start", expr(CLOCK_ORIGIN) + hour_offset)


def _build_arrival_and_close_events(reports: DataFrame, grace_hours: int) -> DataFrame:
    """Emit every delivery on arrival, and each on-time report again with ``is_closing`` set when its window closes."""
    timestamped = reports.withColumns(
        {"event_time": timestamp_seconds("second"), "batch_time": current_timestamp()}
    )
    buffered = timestamped.withWatermark("event_time", f"{grace_hours} hours")
    buffered = buffered.groupBy(window("event_time", "1 hour"), *reports.columns).agg(
        F.min("batch_time").alias("arrival")
    )
    # Spark evicts a window one batch after it closes and still accepts that batch's reports, so exclude them here.
    on_time = buffered.filter(col("arrival") != current_timestamp()).select(
        *reports.columns
    )
    return on_time.withColumn("is_closing", lit(True)).unionByName(
        reports.withColumn("is_closing", lit(False))
    )


def _aggregate_windows(reports: DataFrame) -> DataFrame:
    total = F.sum("weekly_sales").alias("reported_sales")
    return reports.groupBy(*WINDOW_KEY).agg(count("*").alias("n_reports"), total)


class _WindowSinkTables:
    """The sink's tables. A batch's partitions depend only on it and earlier batches, so replays are idempotent."""

    def __init__(self, output: Output, reports: DataFrame, grace_hours: int) -> None:
        self._output = output
        self._grace_hours = grace_hours
        self.timely = BatchTable(
            output, "timely_reports", reports.drop("second").schema
        )
        self.late = BatchTable(output, "late_reports", self.timely.schema)
        self.closed = BatchTable(
            output, "closed_windows", _aggregate_windows(reports).schema
        )

    def _clock_after(self, batch_id: int) -> int:
        """Return the maximum event time in seconds seen through ``batch_id``, which determines Spark's watermark."""
        return (
            int(
                files.read_text(
                    self._output.spark, self._output.path(f"_clock/{batch_id}")
                )
            )
            if batch_id >= 0
            else 0
        )

    def _unseen(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct deliveries that have not been stored yet.

        The distinct hours are few enough to collect, and as literals they are pushed down to the Parquet scans.
        """
        hours = (
            deliveries.select(col("window_start").cast("string")).distinct().collect()
        )
        hour_filter = col("window_start").isin(
            [lit(hour).cast("timestamp_ntz") for (hour,) in hours]
        )
        seen = (
            self.timely.read()
            .unionByName(self.late.read(before=batch_id))
            .filter(hour_filter)
        )
        seen = seen.select("report_id", lit(True).alias("is_seen"))
        # Deduplicate before the join so that a repeatedly resent report does not cause skew.
        return (
            deliveries.distinct()
            .join(seen, "report_id", "left")
            .filter(isnull("is_seen"))
        )

    def enter(self, batch: DataFrame, batch_id: int) -> None:
        previous_max_second = self._clock_after(batch_id - 1)
        first_open_second = (
            previous_max_second // SECONDS_PER_HOUR - self._grace_hours
        ) * SECONDS_PER_HOUR
        # Without caching, every action on the batch would rerun the stateful aggregation.
        arrivals = batch.persist().filter(~col("is_closing"))
        try:
            on_time = self.timely.write(batch.filter("is_closing"), batch_id)
            late = arrivals.filter(col("second") < first_open_second)
            batch_max_second, *_ = run_concurrently(
                batch.sparkSession,
                lambda: arrivals.agg(F.max("second")).first()[0],
                lambda: self.closed.write(_aggregate_windows(on_time), batch_id),
                lambda: self.late.write(self._unseen(late, batch_id), batch_id),
            )
        finally:
            batch.unpersist()
        files.write_text(
            self._output.spark,
            self._output.path(f"_clock/{batch_id}"),
            str(max(previous_max_second, batch_max_second or 0)),
        )


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grace_hours: int = GRACE_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Finalize hourly send-time windows after a grace period and track late-arriving reports.

    A window closes with the batch that contains a valid report sent ``grace_hours`` or more after its end. Its
    final aggregates per department are then appended to ``closed_windows``, and its reports to
    ``timely_reports``. Reports that first arrive afterwards go to ``late_reports``. Each report is counted once,
    even if another corrects it. Returns the closed windows with on-time and late reports combined.
    """
    output = Output.for_job(spark, "stream_closed_windows", out_dir)
    output.pin_settings(grace_hours=grace_hours)
    reports = _with_windows(
        usable_reports(stream_feed(spark, data_dir, files_per_batch))
    )
    sink = _WindowSinkTables(output, reports, grace_hours)
    writer = build_checkpointed_writer(
        _build_arrival_and_close_events(reports, grace_hours), output, "closed_windows"
    )
    run_streams(
        spark, [writer.outputMode("append").foreachBatch(sink.enter)], poll_seconds
    )

    late_totals = _aggregate_windows(sink.late.read()).withColumn(
        "n_late", col("n_reports")
    )
    return (
        sink.closed.read()
        .withColumn("n_late", lit(0))
        .unionByName(late_totals)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.sum("reported_sales").alias("reported_sales"),
            F.sum(col("n_reports") - col("n_late")).alias("n_on_time"),
            F.sum("n_late").alias("n_late"),
        )
    )
