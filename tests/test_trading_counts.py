from datetime import date, datetime
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, length, lit

from tests.builders import week, format_week_date, write_empty_sources, write_source
from tests.comparing import assert_same_rows, run_sql
from tillbook.operators.preparation.trading_sketches import (
    roll_up_sketches,
    build_weekly_sketches,
)
from tillbook.plans.feed import approx_trading_counts
from tillbook.plans.feed_sql import EXACT_TRADING_COUNTS
from tillbook.sources.schemas import FEED, SALES
from tillbook.sources.storage import materialize


def test_small_counts_are_exact(spark, messy_dir):
    assert_same_rows(
        approx_trading_counts(spark, messy_dir).toArrow(),
        run_sql(EXACT_TRADING_COUNTS, messy_dir),
    )


def test_sketches_stay_small_and_accurate_for_a_million_series(spark):
    row_id = col("id")
    week_no = (col("id") % 4).cast("int")
    series_id = floor(row_id / 4) + 100_000 * week_no
    keys = floor(series_id / 10).alias("store"), (series_id % 10).alias("dept")
    df = spark.range(2_800_000).select(
        *keys, date_add(lit(week(0)), 7 * week_no).alias("week_date")
    )
    sketches = materialize(build_weekly_sketches(df))
    assert sketches.agg(F.max(length("series"))).first()[0] < 17_000
    for period in roll_up_sketches(sketches).collect():
        n_series = 700_000 if period.grain == "week" else 1_000_000
        assert (
            abs(period.n_series / n_series - 1) < 0.03
            and abs(10 * period.n_stores / n_series - 1) < 0.03
        )


def test_incremental_run_does_not_reread_history_or_double_count(spark, tmp_path):
    def ingest_and_count(reports: list[tuple]) -> dict:
        write_source(
            tmp_path,
            FEED,
            [
                (n, datetime(2021, 1, 1), *key, 0.0, False)
                for n, key in enumerate(reports)
            ],
        )
        periods = approx_trading_counts(spark, str(tmp_path), str(tmp_path / "out"))
        return {row[:2]: row[2:] for row in periods.collect()}

    write_source(
        tmp_path, SALES, [(1, dept, format_week_date(4), 5.0, False) for dept in (1, 2)]
    )
    initial_reports = [
        (1, 1, format_week_date(4)),
        (2, 1, format_week_date(4, days=-6)),
    ]
    assert ingest_and_count(initial_reports)["all", week(4)] == (1, 2, 3)
    Path(tmp_path, "dept_sales.parquet").write_text(
        "made up: a file that must not be read again"
    )
    assert ingest_and_count(
        [*initial_reports, (2, 2, format_week_date(4, days=1))]
    ) == {
        ("week", week(4)): (1, 2, 3),
        ("week", week(5)): (1, 1, 1),
        ("month", date(2020, 1, 1)): (1, 2, 3),
        ("month", date(2020, 2, 1)): (1, 1, 1),
        ("quarter", date(2020, 1, 1)): (2, 2, 4),
        ("year", date(2020, 1, 1)): (2, 2, 4),
        ("all", week(4)): (2, 2, 4),
    }


def test_empty_sources_return_no_periods(spark, tmp_path):
    assert approx_trading_counts(spark, write_empty_sources(tmp_path)).collect() == []
