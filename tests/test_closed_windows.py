"""Test hourly windows across multiple micro-batches and runs, including recovery from a failed run."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import format_week_date, write_source
from tillbook.sources.schemas import FEED
from tillbook.sources.storage import Output
from tillbook.streaming.windows import stream_closed_windows

# Daylight saving time starts on this date in the test's time zone, so the 02:00 hour is skipped.
START = datetime(2022, 3, 13)


def _report(
    report_id: int, offset_hours: float, dept: int = 1, amount: float | None = 10.0
) -> tuple:
    return (
        report_id,
        START + timedelta(hours=offset_hours),
        1,
        dept,
        format_week_date(100),
        amount,
        False,
    )


BATCHES = [
    [_report(n, n / 40, dept=n % 2, amount=n - 5.0) for n in range(120)]
    + [_report(7, 7 / 40, 1, 2.0)] * 500,
    # Report 200 is just too early to close the second window; report 201 is invalid, so it closes no windows.
    [
        _report(200, 74 - 1e-9),
        _report(201, 500, amount=None),
        _report(202, 0.5),
        _report(203, -500_000),
    ],
    [
        _report(300, 0.2),
        _report(300, 0.2),
        _report(301, 0.3, dept=9),
        _report(302, 1.5),
        _report(202, 0.5),
    ],
    [_report(400, 75), _report(401, 2.9), _report(300, 0.2), _report(402, 0.9)],
    [
        _report(500, 2.5),
        _report(401, 2.9),
        _report(7, 7 / 40, 1, 2.0),
        _report(501, 3.0),
    ],
]


def _replay(batches: list[list[tuple]]) -> tuple[list[tuple], set[int]]:
    """Replay the batches in pure Python and return the expected closed-window rows and late report IDs."""
    closed_until, first_arrivals = datetime.min, {}
    for batch in batches:
        valid_reports = [report for report in batch if report[5] is not None]
        for report_id, sent_at, _, dept, _, amount, _ in valid_reports:
            window_start = sent_at.replace(minute=0, second=0, microsecond=0)
            first_arrivals.setdefault(
                report_id,
                ((dept, window_start), max(amount, 0), window_start <= closed_until),
            )
        closed_until = max(
            [
                closed_until,
                *[report[1] - timedelta(hours=73) for report in valid_reports],
            ]
        )
    n_total = Counter()
    n_late = Counter()
    sales = Counter()
    for key, amount, is_late in first_arrivals.values():
        n_total[key], n_late[key], sales[key] = (
            n_total[key] + 1,
            n_late[key] + is_late,
            sales[key] + amount,
        )
    rows = [
        (*key, n, sales[key], n - n_late[key], n_late[key])
        for key, n in n_total.items()
        if key[1] <= closed_until
    ]
    return sorted(rows), {
        report_id for report_id, (*_, is_late) in first_arrivals.items() if is_late
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("windows")


@pytest.fixture(scope="module")
def runs(spark, folder):
    """Results of each successful run, keyed by the number of files delivered. The run after the fourth file fails."""
    session = spark.newSession()
    original_write = Output.write
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    (folder / "sales_feed").mkdir()
    (folder / "staging").mkdir()

    def deliver_and_run(*batch_indices: int) -> list[tuple]:
        for index in batch_indices:
            write_source(folder / "staging", FEED, BATCHES[index])
            feed_file = (folder / "staging/sales_feed.parquet").rename(
                folder / f"sales_feed/{index}.parquet"
            )
            os.utime(feed_file, (1e9 + index, 1e9 + index))
        return sorted(
            stream_closed_windows(
                session, str(folder), str(folder / "out"), files_per_batch=1
            ).collect()
        )

    def write_then_fail(output, name, *args):
        written_df = original_write(output, name, *args)
        if name.startswith("late_reports"):
            raise ConnectionError("made-up failure between a write and its commit")
        return written_df

    results = {1: deliver_and_run(0), 3: deliver_and_run(1, 2)}
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Output, "write", write_then_fail)
        deliver_and_run(3)
    return results | {5: deliver_and_run(4)}


@pytest.mark.parametrize("n_files", [1, 3, 5])
def test_closed_windows_match_reference_implementation(runs, n_files):
    assert runs[n_files] == _replay(BATCHES[:n_files])[0]


def test_windows_and_late_reports_are_written_exactly_once(spark, runs, folder):
    output = Output(spark, str(folder / "out"))
    published = (
        output.read("closed_windows")
        .select("dept", "window_start", "n_reports")
        .collect()
    )
    assert sorted(published) == [
        (row.dept, row.window_start, row.n_on_time) for row in runs[5] if row.n_on_time
    ]
    late_ids = sorted(row.report_id for row in output.read("late_reports").collect())
    assert late_ids == sorted(_replay(BATCHES)[1]) == [203, 300, 301, 402, 500]


def test_state_store_retains_only_reports_in_open_windows(spark, runs, folder):
    checkpoint = folder / "out/_checkpoints/closed_windows"

    def read_state_ids(**options: int) -> set[int]:
        return {
            row.key.report_id
            for row in spark.read.format("statestore")
            .load(str(checkpoint), **options)
            .collect()
        }

    assert read_state_ids(batchId=0) == set(range(120)) and read_state_ids() == {
        200,
        400,
        501,
    }
    assert (
        json.loads((checkpoint / "commits/0").read_text().splitlines()[1])[
            "nextBatchWatermarkMs"
        ]
        > 0
    )


def test_resuming_with_different_grace_period_raises(spark, runs, folder):
    with pytest.raises(ValueError, match="other inputs or settings"):
        stream_closed_windows(spark, str(folder), str(folder / "out"), grace_hours=24)
