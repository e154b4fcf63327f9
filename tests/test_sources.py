import gzip
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.builders import create_df
from tillbook.plans.preparation import load_master_panel
from tillbook.sources import files
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.schemas import SALES
from tillbook.sources.storage import (
    Output,
    drop_materialized,
    materialize,
    shuffle_cleanup,
    get_shared_dir,
)
from tillbook.sources.tables import read_sales

KEY_VALUE_SCHEMA = "key long, value string"


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_csv_sources_are_mapped_by_header_and_joined(spark, tmp_path):
    (tmp_path / "sales_data.csv").write_text(
        "Dept,Store,Note,Date,Weekly_Sales,IsHoliday\n2,1,x,05/02/2021,10.5,TRUE\n2,9,y,NA,,False\n"
    )
    (tmp_path / "stores.csv").write_text('﻿Store,Type,Size\n1,"A",1000\n1,"A",1000\n')
    (tmp_path / "store_features.csv").write_text(
        "Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,CPI,Unemployment,"
        "IsHoliday\n1,05/02/2021,40,2.5,NA,,3,NA,NA,211,8,FALSE\n"
    )
    panel_df = load_master_panel(spark, str(tmp_path), str(tmp_path / "out"))

    assert collect_sorted_rows(panel_df) == [
        (
            1,
            2,
            date(2021, 2, 5),
            10.5,
            True,
            "A",
            1000,
            40.0,
            2.5,
            None,
            None,
            3.0,
            None,
            None,
            211.0,
            8.0,
        ),
        (9, 2, None, None, False, *[None] * 11),
    ]
    assert read_sales(spark, str(tmp_path)).schema == SALES.schema
    assert collect_sorted_rows(Output(spark, str(tmp_path / "out")).read("extent")) == [
        (2, date(2021, 2, 5), date(2021, 2, 5))
    ]


def test_missing_source_or_required_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dept_sales"):
        read_sales(spark, str(tmp_path))
    (tmp_path / "sales.csv").write_text("Store,Dept,Date,IsHoliday\n")
    with pytest.raises(ValueError, match="weekly_sales"):
        read_sales(spark, str(tmp_path))
    create_df(spark, [(1, 1)], "store long, dept long").write.parquet(
        str(tmp_path / "dept_sales.parquet")
    )
    with pytest.raises(ValueError, match="date_text, weekly_sales, is_holiday"):
        read_sales(spark, str(tmp_path))


class TestFolderOfCsvFiles:
    HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday\n"

    @pytest.fixture
    def folder(self, tmp_path):
        (tmp_path / "sales.csv").mkdir()
        (tmp_path / "sales.csv" / "first.csv").write_text(
            self.HEADER + "1,1,05/02/2010,5.5,TRUE\n\n"
        )
        return tmp_path / "sales.csv"

    def test_each_file_is_parsed_with_its_own_header(self, spark, folder):
        reordered_csv = (
            b'Dept,Store,Date,IsHoliday,Weekly_Sales\r\n70,2,"05/02/2010",False,\r\n'
        )
        (folder / "second file.csv.gz").write_bytes(gzip.compress(reordered_csv))
        expected = [(1, 1, "05/02/2010", 5.5, True), (2, 70, "05/02/2010", None, False)]
        assert collect_sorted_rows(read_sales(spark, str(folder.parent))) == expected

    def test_missing_column_in_later_file_raises(self, spark, folder):
        (folder / "second.csv").write_text(
            "Store,Date,Weekly_Sales,IsHoliday\n2,05/02/2010,7,FALSE\n"
        )
        with pytest.raises(ValueError, match="second.csv lacks .* dept$"):
            read_sales(spark, str(folder.parent))

    # Both lines are deliberately malformed: one has a thousands separator, the other is truncated.
    @pytest.mark.parametrize(
        "line", ["1,1,05/02/2010,24,924.50,TRUE", "1,1,05/02/2010,24"]
    )
    def test_field_count_mismatch_raises_despite_column_pruning(
        self, spark, folder, line
    ):
        (folder / "second.csv").write_text(f"{self.HEADER}{line}\n")
        with pytest.raises(
            PySparkException,
            match=f"second.csv has a line without the 5 fields of its header: {line}",
        ):
            read_sales(spark, str(folder.parent)).select("store").collect()


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_only_materialized_tables_can_be_dropped(spark, tmp_path):
    parent_df = materialize(spark.range(3))
    child_df = materialize(parent_df.filter("id > 0"))
    result_df = Output(spark, str(tmp_path)).write("result", parent_df)
    for invalid_df in (
        result_df,
        child_df.select("id"),
        spark.read.parquet(*child_df.inputFiles()),
    ):
        with pytest.raises(ValueError, match="materialize"):
            drop_materialized(child_df, invalid_df)
    drop_materialized(parent_df)
    assert not any(files.exists(spark, path) for path in parent_df.inputFiles())
    assert (child_df.count(), result_df.count()) == (2, 3)


def test_shuffle_cleanup_removes_shuffle_files_on_exit(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    with shuffle_cleanup(spark):
        materialized_df = materialize(spark.range(1000).groupBy(col("id") % 7).count())
    deadline = time.monotonic() + 2
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    total_df = materialized_df.groupBy().sum("count")
    assert total_df.collect()[0][0] == 1000 and list_shuffle_files() - initial_files


def test_checkpoint_dir_defaults_to_warehouse_subdirectory():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert (
        [get_shared_dir(session)]
        == checkpoint_dirs
        == ["hdfs:///warehouse/tillbook-checkpoints"]
    )


@pytest.mark.parametrize("name", ["notes", "notes/plan.txt"])
def test_write_does_not_overwrite_non_table_paths(spark, tmp_path, name):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "plan.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Output(spark, str(tmp_path)).write(name, spark.range(1))
    assert (tmp_path / "notes" / "plan.txt").read_text() == "keep me"


def test_replace_partitions_overwrites_only_matching_partitions(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.replace_partitions(
        "table", create_df(spark, [(1, "old"), (2, "kept")], KEY_VALUE_SCHEMA), "key"
    )
    result_df = output.replace_partitions(
        "table", create_df(spark, [(1, "new")], KEY_VALUE_SCHEMA), "key"
    )
    assert collect_sorted_rows(result_df.select("key", "value")) == [
        (1, "new"),
        (2, "kept"),
    ]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            Output(spark, str(tmp_path)),
            ["key"],
            create_df(spark, [], KEY_VALUE_SCHEMA).schema,
            compact_after=3,
        )

    def test_reads_latest_row_per_key_before_and_after_compaction(self, spark, table):
        assert not table.exists() and table.read().isEmpty()
        table.replace(create_df(spark, [(1, "a"), (2, "a")], KEY_VALUE_SCHEMA))
        expected = {1: "a", 2: "a"}
        for changes in ([(2, "b"), (3, "b")], [(3, "c")], [(4, "d")], [(2, "e")]):
            table.upsert(create_df(spark, changes, KEY_VALUE_SCHEMA))
            expected.update(changes)
            assert collect_sorted_rows(table.read()) == sorted(expected.items())
        input_dirs = {
            path.partition(table.output.folder)[2].split("/")[1]
            for path in table.read().inputFiles()
        }
        assert input_dirs == {"snapshot-0", "compacted-3", "changes-4"}
        assert sorted(
            row.key for row in table.output.read("compacted-3").collect()
        ) == [2, 3, 4]

    def test_batch_replay_is_idempotent_after_compaction(self, spark, table):
        for batch_id in (8, 9, 10, 10):
            table.upsert(
                create_df(
                    spark, [(0, str(batch_id)), (batch_id, "x")], KEY_VALUE_SCHEMA
                ),
                version=batch_id,
            )
        reopened = KeyedTable.open(table.output, ["key"])
        assert collect_sorted_rows(reopened.read()) == [
            (0, "10"),
            (8, "x"),
            (9, "x"),
            (10, "x"),
        ]

    def test_uncommitted_write_is_ignored(self, spark, table, tmp_path):
        table.replace(create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
        (tmp_path / "changes-1").mkdir()
        (tmp_path / "changes-1" / "part-0.parquet").write_text(
            "made up: a file that was cut short"
        )
        assert collect_sorted_rows(table.read()) == [(1, "a")]
        table.upsert(create_df(spark, [(1, "b")], KEY_VALUE_SCHEMA))
        assert collect_sorted_rows(table.read()) == [(1, "b")]
