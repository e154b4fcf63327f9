"""Test how often jobs shuffle the sales data and which files they leave on disk."""

import time
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import features_row, format_week_date, write_source
from tests.test_physical_plans import get_physical_plan, shuffle_keys
from tillbook.columns import STORE_WEEK_KEY
from tillbook.operators import layout
from tillbook.plans import events, factors, inputs, preparation, segmentation
from tillbook.plans.series_forecasts import forecast_intervals
from tillbook.session import default_setting
from tillbook.sources.schemas import FEATURES, FEED, SALES, STORES
from tillbook.sources.storage import Output, materialize


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("chain")
    store_weeks = [(store, n) for store in range(1, 7) for n in range(12)]
    sales = [
        (s, dept, format_week_date(n), 100.0 * s + dept * (n % 5), n == 3)
        for s, n in store_weeks
        for dept in (1, 2, 3)
    ]
    constants = {"temperature": 9.0, "fuel_price": 3.0, "unemployment": 6.0}
    features = [
        features_row(
            s,
            format_week_date(n),
            cpi=200.0 + n,
            markdown1=float(s * n % 3),
            **constants
        )
        for s, n in store_weeks
    ]
    write_source(data_dir, SALES, sales + sales[:5])
    write_source(data_dir, FEATURES, features)
    write_source(
        data_dir,
        STORES,
        [(store, "AB"[store % 2], 1000 * store) for store in range(1, 7)],
    )
    write_source(
        data_dir,
        FEED,
        [(1, datetime(2021, 1, 1), 3, 1, format_week_date(11), 9.0, False)],
    )
    return str(data_dir)


@pytest.fixture
def session(spark):
    """Spark session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def shuffles(monkeypatch) -> list[list[list[str]]]:
    """Record the shuffle keys in the physical plan of each Parquet write."""
    recorded_keys = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        recorded_keys.append(shuffle_keys(get_physical_plan(writer._df.select("*"))))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_keys


def test_panel_shuffles_sales_and_features_once_unless_store_is_too_large(
    session, chain_dir, shuffles, monkeypatch
):
    panel_rows = sorted(inputs.materialize_panel(session, chain_dir).collect())
    assert shuffles[-1] == [["store"], ["store"]]
    assert session.conf.get(layout.ALL_KEYS_SETTING, None) is None

    monkeypatch.setattr(layout, "ROWS_PER_TASK", 40)
    assert sorted(inputs.materialize_panel(session, chain_dir).collect()) == panel_rows
    assert shuffles[-1][:3] == [
        ["store", "dept", "week_date"],
        ["store", "dept"],
        STORE_WEEK_KEY,
    ]


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 100)
    for n_rows in (500, 2000):
        df = spark.range(n_rows).selectExpr("id DIV 10 AS store")
        with layout.whole_stores(df) as repartition_by_store:
            assert repartition_by_store(df).rdd.getNumPartitions() == n_rows / 100


def test_writing_table_cleans_up_shuffle_files(spark, tmp_path):
    def list_shuffle_files() -> set[str]:
        paths = (
            spark.sparkContext._jsc.env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
            .mkString("\n")
        )
        return {path for path in paths.splitlines() if "/shuffle_" in path}

    existing_files = list_shuffle_files()
    df = spark.range(100).repartition(3, "id")
    materialize(df)
    Output(spark, str(tmp_path)).write("rows", df)
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files


def test_default_setting_persists_until_last_context_exits(session):
    first_context = default_setting(session, "tillbook.example", "on")
    first_context.__enter__()
    with default_setting(session, "tillbook.example", "on"):
        first_context.__exit__(None, None, None)
        assert session.conf.get("tillbook.example", None) == "on"
    assert session.conf.get("tillbook.example", None) is None


def test_persisted_history_is_cleaned_with_one_shuffle_by_store(
    session, chain_dir, shuffles, tmp_path
):
    history = inputs.get_or_create_history(
        session, chain_dir, Output(session, str(tmp_path))
    )
    assert shuffles == [[["store"], ["part"]]]
    assert sorted(history.read().collect()) == sorted(
        inputs.load_sales(session, chain_dir).collect()
    )


def test_segment_assignment_shuffles_only_feed_by_full_key(
    session, chain_dir, shuffles
):
    assert segmentation.assign_saved_segments(session, chain_dir).count() == 6
    assert sum("dept" in key for plan_keys in shuffles for key in plan_keys) == 1


def test_adding_events_and_baseline_levels_avoids_shuffle_by_series(
    session, chain_dir, shuffles
):
    events.find_unlisted_events(session, chain_dir)
    assert not any(
        key[:2] == ["store", "dept"] for plan_keys in shuffles for key in plan_keys
    )


def test_event_forecasts_materialize_sales_once_without_unused_values(
    session, chain_dir, monkeypatch
):
    written_tables = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path, *args):
        original_write(writer, path, *args)
        if "weekly_sales" in writer._df.columns:
            written_tables.append(session.read.parquet(path).toPandas())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    assert (
        events.forecast_with_events(session, chain_dir, test_weeks=2).count() == 2 * 18
    )
    (sales,) = written_tables
    assert sales[["weekly_sales", "sales_roll4", "previous"]].count().tolist() == [
        12 * 18,
        2 * 18,
        0,
    ]


def test_panel_statistics_join_reuses_partitioning_from_cleaning(
    session, chain_dir, shuffles
):
    assert preparation.panel_statistics(session, chain_dir).count() == 30
    assert [key for key in shuffles[-1] if key != ["pos"]] == [["store"], ["store"]]
