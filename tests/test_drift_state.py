"""Test that a store's departments share one state row but keep independent CUSUM values."""

from datetime import datetime

from tests.builders import create_df, week
from tillbook.sources.storage import Output
from tillbook.streaming.drift import track_series_drift
from tillbook.streaming.runner import build_checkpointed_writer

SCHEMA = "store long, dept long, week_date date, sent_at timestamp_ntz, report_id long, z_score double"


def test_correction_updates_only_affected_series_in_shared_state(spark, tmp_path):
    def process_reports(reports: list[tuple]) -> tuple[list[tuple], int]:
        rows = [
            (1, dept, week(n), datetime(2021, 1, 1), report_id, z_score)
            for report_id, dept, n, z_score in reports
        ]
        create_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "in"), "append")
        cusum_df = track_series_drift(
            spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
        )
        updates = []
        writer = build_checkpointed_writer(
            cusum_df, Output(spark, str(tmp_path)), "sums"
        ).outputMode("update")
        query = (
            writer.foreachBatch(lambda batch_df, _: updates.extend(batch_df.collect()))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        n_state_rows = query.lastProgress["stateOperators"][0]["numRowsTotal"]
        return (
            sorted((row.dept, row.week_date, row.cusum_up) for row in updates),
            n_state_rows,
        )

    initial_result = process_reports(
        [(10 * dept + n, dept, n, dept + 0.5) for dept in (1, 2) for n in range(3)]
    )
    assert initial_result == (
        [(dept, week(n), dept * (n + 1)) for dept in (1, 2) for n in range(3)],
        1,
    )
    assert process_reports([(99, 1, 1, 2.5)]) == ([(1, week(1), 3), (1, week(2), 4)], 1)
