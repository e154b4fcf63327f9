"""Batch jobs that incrementally update persisted tables from the live sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillbook.columns import SALES_KEY, SERIES_KEY
from tillbook.operators.layout import whole_stores
from tillbook.operators.outliers.anomalies import series_statistics
from tillbook.operators.preparation import trading_sketches
from tillbook.operators.preparation.cleaning import clean, rejected_rows
from tillbook.operators.preparation.feed import (
    classify_reports,
    upsert_reports,
    usable_reports,
)
from tillbook.plans.inputs import get_or_create_history, load_latest_reports
from tillbook.session import run_concurrently
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.schemas import CLEAN_SALES
from tillbook.sources.storage import Output, materialize
from tillbook.sources.tables import read_feed, read_sales

THRESHOLD_FIGURES = [
    "n_weeks",
    "last_date",
    "mean_sales",
    "std_sales",
    "q1",
    "q3",
    "p99",
]


def merge_sales_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reload_history: bool = True
) -> DataFrame:
    """Upsert the feed's new weeks and corrections into the cleaned sales history.

    Maintains the keyed table ``sales`` and writes invalid reports to ``quarantine``. Reports contain full amounts
    rather than deltas, so the merge is idempotent and safe to rerun after an interruption. Once the history exists,
    ``reload_history=False`` skips the raw sales and reads only the stored quarters affected by the feed.
    """
    output = Output.for_job(spark, "merge_sales_feed", out_dir)
    table = KeyedTable(
        output.child("sales"),
        SALES_KEY,
        StructType([*CLEAN_SALES]).add("change_kind", "string"),
    )

    def write_history() -> None:
        if reload_history or not table.exists():
            raw_sales = read_sales(spark, data_dir)
            with whole_stores(raw_sales) as partition_by_store:
                table.replace(
                    clean(partition_by_store(raw_sales)).withColumn(
                        "change_kind", lit("kept")
                    )
                )

    latest_reports, *_ = run_concurrently(
        spark,
        lambda: load_latest_reports(spark, data_dir),
        write_history,
        lambda: output.write("quarantine", rejected_rows(read_feed(spark, data_dir))),
    )
    history = table.read(touched_by=latest_reports).filter(
        col("change_kind") != "inserted"
    )
    table.upsert(classify_reports(history, latest_reports))
    return table.read_all()


def refresh_series_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reload_history: bool = True
) -> DataFrame:
    """Update the per-series statistics used for anomaly thresholds with the feed's reports.

    Maintains the keyed tables ``history`` and ``series_statistics``. Only series affected by the feed are
    recomputed, from their merged rows. Once both tables exist, ``reload_history=False`` skips the raw sales
    and reads only the history pages covering the affected stores.
    """
    output = Output.for_job(spark, "refresh_series_statistics", out_dir)
    history, latest_reports = run_concurrently(
        spark,
        lambda: get_or_create_history(spark, data_dir, output, reload_history),
        lambda: load_latest_reports(spark, data_dir),
    )

    def compute_stats(sales: DataFrame, was_refreshed: bool) -> DataFrame:
        return series_statistics(sales).select(
            *SERIES_KEY, *THRESHOLD_FIGURES, lit(was_refreshed).alias("was_refreshed")
        )

    pruned_history = history.read_around(latest_reports)
    with whole_stores(
        pruned_history.select("store").union(latest_reports.select("store"))
    ) as partition_by_store:
        reports = partition_by_store(latest_reports)
        affected_history = partition_by_store(pruned_history).join(
            reports.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
        )
        refreshed_stats = compute_stats(
            upsert_reports(affected_history, reports), was_refreshed=True
        )
        table = KeyedTable(
            output.child("series_statistics"), SERIES_KEY, refreshed_stats.schema
        )
        if reload_history or not table.exists():
            table.replace(compute_stats(history.read(), was_refreshed=False))
        table.upsert(refreshed_stats)
    return table.read()


def approx_trading_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reload_history: bool = False
) -> DataFrame:
    """Estimate distinct counts of trading stores and series by week, month, quarter, year and overall.

    Maintains the keyed table ``weekly_sketches``, whose bounded-size weekly sketches roll up into all periods.
    Raw sales are read only if that table is missing or ``reload_history`` is set. Each run merges the feed into
    the affected weeks; keys already in a sketch are not double-counted.
    """
    output = Output.for_job(spark, "approx_trading_counts", out_dir)
    feed_sketches = materialize(
        trading_sketches.build_weekly_sketches(
            usable_reports(read_feed(spark, data_dir))
        )
    )
    table = KeyedTable(
        output.child("weekly_sketches"), ["week_date"], feed_sketches.schema
    )
    if reload_history or not table.exists():
        table.replace(
            trading_sketches.build_weekly_sketches(
                usable_reports(read_sales(spark, data_dir))
            )
        )
    table.upsert(
        trading_sketches.merge_weekly_sketches(
            table.read(touched_by=feed_sketches), feed_sketches
        )
    )
    return trading_sketches.roll_up_sketches(table.read())
