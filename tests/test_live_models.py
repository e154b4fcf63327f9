from datetime import datetime

import numpy as np
import pytest

from tests.builders import create_df, week, format_week_date, write_source
from tillbook.operators.forecasting.fading_regression import (
    daily_moments,
    fit_daily_models,
)
from tillbook.sources.schemas import FEED, SALES
from tillbook.streaming.drift import stream_drift_alarms
from tillbook.streaming.online_models import stream_online_forecast


def test_late_and_corrected_records_update_alarms_after_restart(spark, tmp_path):
    # The first series has nine year-over-year changes with mean 50 and stddev 10. The others lack a baseline.
    yoy_changes = {1: [40, 60] * 4 + [50], 2: [40, 60] * 3 + [50], 3: [50] * 9}
    amounts = {
        dept: [1000] * 52 + [1000 + change for change in changes]
        for dept, changes in yoy_changes.items()
    }
    write_source(
        tmp_path,
        SALES,
        [
            (1, d, format_week_date(n), x, False)
            for d in amounts
            for n, x in enumerate(amounts[d])
        ],
    )
    (tmp_path / "sales_feed").mkdir()

    def process_events(*events: tuple) -> list[tuple]:
        rows = [
            (
                10 * event_id + dept,
                datetime(2022, 1, 1, microsecond=micros),
                1,
                dept,
                format_week_date(n),
                1050 + 10 * z,
                False,
            )
            for event_id, micros, n, z in events
            for dept in yoy_changes
        ]
        write_source(tmp_path, FEED, rows)
        (tmp_path / "sales_feed.parquet").rename(
            tmp_path / f"sales_feed/{events[0][0]}.parquet"
        )
        return sorted(
            stream_drift_alarms(spark, str(tmp_path), str(tmp_path / "out"))
            .drop("store", "dept")
            .collect()
        )

    assert process_events(
        (1, 5, 61, 3), (2, 5, 63, 3), (3, 5, 64, 1), (4, 5, 65, -2), (5, 5, 60, 9)
    ) == [
        (week(61), 3, 2.5, 0, "none"),
        (week(63), 3, 5, 0, "none"),
        (week(64), 1, 5.5, 0, "up"),
        (week(65), -2, 0, 1.5, "none"),
    ]
    assert process_events(
        (6, 5, 62, 1), (7, 5, 64, -4.5), (8, 4, 61, 0), (1, 5, 61, 3)
    ) == [
        (week(61), 3, 2.5, 0, "none"),
        (week(62), 1, 3, 0, "none"),
        (week(63), 3, 5.5, 0, "up"),
        (week(64), -4.5, 0, 4, "none"),
        (week(65), -2, 0, 5.5, "down"),
    ]


def test_models_adapt_to_drift_and_require_unique_solution(spark):
    rng = np.random.default_rng(0)

    def make_rows(dept: int, week_index: int, n_stores: int, row_fn) -> list[tuple]:
        return [
            (dept, week(week_index), *row_fn(*lags))
            for lags in rng.uniform(1e5, 2e5, (n_stores, 3)).tolist()
        ]

    training_rows = [
        *make_rows(1, 0, 30, lambda a, b, c: (a, b, c, 2 * a + 7)),
        *make_rows(1, 600, 10, lambda a, b, c: (a, b, c, 0.5 * c)),
        *make_rows(2, 0, 29, lambda a, b, c: (a, b, c, a)),
        *[
            row
            for week_index in range(9)
            for row in make_rows(
                3, week_index, 3 + week_index, lambda a, b, c: (a, 0.1, c, a)
            )
        ],
        *make_rows(4, 0, 50, lambda a, b, c: (a, b, (a + b) / 3 + 1, c)),
        *[(dept, week(601), 0.0, 0.0, 0.0, 0.0) for dept in (1, 2, 3, 4)],
    ]
    schema = "dept long, week_date date, sales_lag1 double, sales_lag4 double, sales_roll4 double, weekly_sales double"
    models = {
        row[:2]: row[2:]
        for row in fit_daily_models(
            daily_moments(create_df(spark, training_rows, schema))
        ).collect()
    }
    assert models[1, week(600)] == (30, pytest.approx([7, 2, 0, 0], abs=1e-6))
    assert models[1, week(601)] == (40, pytest.approx([0, 0, 0, 0.5], abs=1e-6))
    assert [models[dept, week(601)] for dept in (2, 3, 4)] == [
        (29, None),
        (63, None),
        (50, None),
    ]
