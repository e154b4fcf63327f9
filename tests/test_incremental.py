"""Once the history is stored, the feed's jobs read only those of its partitions that the feed touches."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.builders import CLEAN_SCHEMA, create_df, week, format_week_date, write_source
from tillbook.columns import SALES_KEY
from tillbook.plans.feed import merge_sales_feed, refresh_series_statistics
from tillbook.session import STATE_STORE_SETTING
from tillbook.sources.keyed_table import PAGE_OPTIONS, KeyedTable
from tillbook.sources.schemas import FEED, SALES
from tillbook.sources.storage import Output
from tillbook.streaming.live_tables import stream_feed_quality, stream_lag_features

REPORT = (1, datetime(2021, 1, 1), 3, 1, format_week_date(50), 9.0, False)


@pytest.mark.parametrize(
    "job",
    [merge_sales_feed, refresh_series_statistics, stream_lag_features],
    ids=lambda job: job.__name__,
)
def test_one_report_reads_one_partition_and_no_raw_sales(
    spark, tmp_path, monkeypatch, job
):
    write_source(
        tmp_path,
        SALES,
        [
            (store, 1, format_week_date(n), 5.0, False)
            for store in range(8)
            for n in range(52)
        ],
    )
    write_source(tmp_path, FEED, [REPORT])
    read_files, upsert = [], KeyedTable.upsert

    def note_inputs(table, rows, version=None):
        read_files.extend(rows.inputFiles())
        return upsert(table, rows, version)

    monkeypatch.setattr(KeyedTable, "upsert", note_inputs)
    first = sorted(job(spark, str(tmp_path), str(tmp_path / "out")).collect())
    if job is not stream_lag_features:
        (tmp_path / "dept_sales.parquet").write_text(
            "made up: a file that must not be read again"
        )
        assert (
            sorted(
                job(
                    spark, str(tmp_path), str(tmp_path / "out"), reload_history=False
                ).collect()
            )
            == first
        )

    (partition,) = {
        Path(path.removeprefix("file:")).parent
        for path in read_files
        if "/snapshot-" in path
    }
    assert len(list(partition.parent.glob("part=*"))) >= 4
    assert not any("dept_sales" in path for path in read_files)


def test_a_hundred_of_many_thousand_stores_cost_a_small_share_of_the_rows(
    spark, tmp_path, monkeypatch
):
    # Stores and pages are both a tenth of their usual size.
    monkeypatch.setitem(PAGE_OPTIONS, "parquet.page.row.count.limit", 200)
    spark = spark.newSession()
    n_stores = 6000
    n_rows_per_store = 150
    day = date_add(lit(week(0)), (col("id") / n_stores).cast("int")).alias("week_date")
    keys = (col("id") % n_stores).alias("store"), lit(1).alias("dept"), day
    rows = spark.range(n_stores * n_rows_per_store).select(*keys)
    table = KeyedTable(
        Output(spark, str(tmp_path)), SALES_KEY, rows.schema, partitioned_by="store"
    )
    table.replace(rows)

    # An adaptive plan would hide its scans.
    spark.conf.set("spark.sql.adaptive.enabled", False)
    wanted = range(7, n_stores, 60)
    counts = (
        table.read_around(
            create_df(spark, [(store,) for store in wanted], "store long")
        )
        .groupBy("store")
        .count()
    )
    assert dict(counts.collect()) == dict.fromkeys(wanted, n_rows_per_store)
    scans = counts._jdf.queryExecution().executedPlan().collectLeaves()
    n_read = sum(
        scans.apply(place).metrics().apply("numOutputRows").value()
        for place in range(scans.size())
    )
    assert n_read < 0.06 * n_stores * n_rows_per_store


def test_many_stores_with_scattered_numbers_share_one_scan(spark, tmp_path):
    rows = spark.range(3000).select(
        (col("id") * 1000).alias("store"), lit(1).alias("dept")
    )
    table = KeyedTable(
        Output(spark, str(tmp_path)),
        ["store", "dept"],
        rows.schema,
        partitioned_by="store",
    )
    table.replace(rows)
    wanted = rows.filter("store % 2000 = 0")
    found = table.read_around(wanted)
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert set(wanted.collect()) <= set(found.collect())
    assert table.read_around(wanted.limit(0)).isEmpty()


def test_only_changed_partitions_are_joined_with_the_changes(spark, tmp_path):
    rows = create_df(spark, [(1, 1, week(n), 5.0) for n in range(52)], CLEAN_SCHEMA)
    table = KeyedTable(Output(spark, str(tmp_path)), SALES_KEY, rows.schema)
    table.replace(rows)
    assert sorted(table.read_all().collect()) == sorted(rows.collect())
    table.upsert(
        create_df(spark, [(1, 1, week(50), 9.0), (1, 1, week(99), 7.0)], CLEAN_SCHEMA)
    )
    assert sorted(table.read_all().collect()) == sorted(table.read().collect())
    unjoined = table.read_all()._jdf.queryExecution().optimizedPlan().children().last()
    assert "Join" not in unjoined.toString()


def test_streams_keep_their_state_in_rocksdb_in_any_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_SETTING)
    write_source(tmp_path, FEED, [REPORT])
    assert (
        stream_feed_quality(session, str(tmp_path), str(tmp_path / "out")).count() == 1
    )
    assert (
        "RocksDB"
        in (tmp_path / "out/_checkpoints/report_tallies/offsets/0").read_text()
    )
    assert session.conf.get(STATE_STORE_SETTING, None) is None
