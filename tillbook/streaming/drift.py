"""Drift alarms for series whose live sales persistently deviate from their baseline year-over-year change.

Each series runs Page's two-sided CUSUM test. The test is sequential, but reports can arrive late or be corrected,
so the state holds the latest score per day and each batch updates the sums from its earliest changed day onward.
Only days with a prior-year match in the history are scored, which limits a series' state to one year of days.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_from_unix_date,
    desc,
    expr,
    first,
    floor,
    stddev_samp,
    unix_date,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillbook.columns import SALES_KEY, SERIES_KEY
from tillbook.functions.numbers import TOLERANCE
from tillbook.operators.preparation.feed import usable_reports
from tillbook.plans.inputs import materialize_sales
from tillbook.sources.storage import Output
from tillbook.sources.tables import stream_feed
from tillbook.streaming.runner import FILES_PER_BATCH, LiveTable, run_streams

DAYS_PER_YEAR = 364
BASELINE_CHANGES = 52
MIN_BASELINE_CHANGES = 8

# In standard deviations: the deviation tolerated per week, and the cumulative sum above which an alarm is raised.
SLACK = 0.5
THRESHOLD = 5.0

# State access costs far more than computing a series' sums, so up to this many departments of a store share a state key.
DEPTS_PER_STATE = 128

SUM_COLUMNS = ["z_score", "cusum_up", "cusum_down", "alarm"]
SUMS_SCHEMA = "store long, dept long, day int, z_score double, cusum_up double, cusum_down double, alarm string"
STATE_SCHEMA = "depts array<long>, days array<int>, sent array<long>, report_ids array<long>, z_scores array<double>"


def expected_amounts(sales: DataFrame) -> DataFrame:
    """Return the ``expected`` sales and standard ``deviation`` per series and day for the year after the history.

    The expected value is the amount 364 days earlier plus the mean of the series' recent year-over-year changes.
    Series with too few changes, or whose changes have zero variance, are excluded.
    """
    day_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("day"))
    prior_year_sales = first("weekly_sales").over(
        day_window.rangeBetween(DAYS_PER_YEAR, DAYS_PER_YEAR)
    )
    changes = sales.withColumn("day", unix_date("week_date")).withColumn(
        "change", col("weekly_sales") - prior_year_sales
    )
    changes = changes.withColumn(
        "recent",
        when(count("change").over(day_window) <= BASELINE_CHANGES, col("change")),
    )

    series_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stddev = when(
        count("recent").over(series_window) >= MIN_BASELINE_CHANGES,
        stddev_samp("recent").over(series_window),
    )
    expected = changes.select(
        *SERIES_KEY,
        date_add("week_date", DAYS_PER_YEAR).alias("week_date"),
        (col("weekly_sales") + avg("recent").over(series_window)).alias("expected"),
        stddev.alias("deviation"),
    )
    end_of_history = sales.agg(F.max("week_date")).scalar()
    return expected.where(
        (col("week_date") > end_of_history) & (col("deviation") > TOLERANCE)
    )


def cumulative_sums(
    z_scores: Iterable[float], slack: float, threshold: float
) -> Iterator[tuple]:
    """Yield each Z-score with its upper and lower CUSUM values and alarm status. An alarm resets both sums."""
    up = down = 0.0
    for z_score in z_scores:
        up = max(up + z_score - slack, 0.0)
        down = max(down - z_score - slack, 0.0)
        alarm = "up" if up > threshold else "down" if down > threshold else "none"
        yield z_score, up, down, alarm
        if alarm != "none":
            up = down = 0.0


def track_series_drift(
    scored: DataFrame, slack: float = SLACK, threshold: float = THRESHOLD
) -> DataFrame:
    """Return an update-mode stream of each day's CUSUM values and ``alarm`` from reports with a ``z_score``."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~pd.Index(batch["report_id"].to_numpy()).duplicated())

    def update_cusum_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_reports = defaultdict(dict)
        first_changed_days = {}
        rows = []
        for report in zip(*state.get) if state.exists else ():
            latest_reports[report[0]][report[1]] = report
        for batch in batches:
            for report in zip(
                *[
                    batch[name].tolist()
                    for name in ("dept", "day", "sent", "report_id", "z_score")
                ]
            ):
                dept, day = report[:2]
                if report > latest_reports[dept].get(day, ()):
                    latest_reports[dept][day] = report
                    first_changed_days[dept] = min(
                        day, first_changed_days.get(dept, day)
                    )
        for dept, start_day in first_changed_days.items():
            _, days, *_, z_scores = zip(*sorted(latest_reports[dept].values()))
            daily_sums = zip(days, cumulative_sums(z_scores, slack, threshold))
            rows += [
                (key[0], dept, day, *sums)
                for day, sums in daily_sums
                if day >= start_day
            ]
        if rows:
            state.update(
                tuple(
                    map(
                        list,
                        zip(
                            *[
                                report
                                for dept_reports in latest_reports.values()
                                for report in dept_reports.values()
                            ]
                        ),
                    )
                )
            )
            yield pd.DataFrame(rows, columns=[*SERIES_KEY, "day", *SUM_COLUMNS])

    sent_micros = expr(
        "bigint(CAST(sent_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6)) * 1000000) AS sent"
    )
    reports = scored.select(
        *SERIES_KEY,
        unix_date("week_date").alias("day"),
        sent_micros,
        "report_id",
        "z_score",
    )
    # Spark does not allow aggregation before applyInPandasWithState, so deduplicate within each Arrow batch instead.
    deduplicated = reports.mapInArrow(deduplicate_batches, reports.schema)
    grouped = deduplicated.withColumn(
        "dept_range", floor(col("dept") / DEPTS_PER_STATE)
    ).groupBy("store", "dept_range")
    sums = grouped.applyInPandasWithState(
        update_cusum_state,
        SUMS_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return sums.select(
        *SERIES_KEY, date_from_unix_date("day").alias("week_date"), *SUM_COLUMNS
    )


def stream_drift_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slack: float = SLACK,
    threshold: float = THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``drift_alarms``, which flags series that have drifted from their baseline and need retraining.

    Each reported day after the history gets a ``z_score``: its change from 364 days earlier, standardized by the
    series' last 52 such changes in the history. The underlying ``expected_amounts`` are stored on the first run.
    Late and corrected weeks update subsequent rows, so the result is independent of arrival order.
    """
    output = Output.for_job(spark, "stream_drift_alarms", out_dir)
    output.pin_settings(slack=float(slack), threshold=float(threshold))
    expected = output.write_once(
        "expected_amounts", lambda: expected_amounts(materialize_sales(spark, data_dir))
    )
    reports = usable_reports(stream_feed(spark, data_dir, files_per_batch)).join(
        expected, SALES_KEY
    )
    scored = reports.withColumn(
        "z_score", (col("weekly_sales") - col("expected")) / col("deviation")
    )
    alarms = LiveTable(
        track_series_drift(scored, slack, threshold), output, "drift_alarms", SALES_KEY
    )
    run_streams(spark, [alarms.writer], poll_seconds)
    return alarms.table.read()
