from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.builders import (
    CLEAN_SCHEMA,
    create_df,
    sales_rows,
    week,
    format_week_date,
    write_source,
)
from tests.running import Results
from tillbook.columns import SERIES_KEY
from tillbook.operators.time_series.level_shifts import (
    find_optimal_breakpoints,
    find_level_segments,
)
from tillbook.plans.time_series import decompose_additive, sales_level_shifts
from tillbook.sources.schemas import SALES


@pytest.mark.parametrize(
    "min_weeks, longest, penalty_factor", [(8, 45, 3.0), (3, 20, 0.3), (1, 9, 0.5)]
)
def test_breakpoints_match_brute_force(min_weeks, longest, penalty_factor):
    rng = np.random.default_rng(min_weeks)
    lengths = range(1, longest + 1)
    noisy_series = [
        1e6 + rng.normal(size=n) + np.repeat(rng.normal(0, 5, n), min_weeks + 2)[:n]
        for n in lengths
    ]
    # Mirrored series with few distinct values produce many ties, which exercises tie-breaking.
    halves = [np.repeat(rng.integers(0, 3, n), 2)[: n // 2 + 1] / 10 for n in lengths]
    all_series = (
        noisy_series
        + [np.r_[half, 0.3 - half[-2::-1]] for half in halves]
        + [np.r_[h, h[::-1]] for h in halves]
    )
    expected = [
        brute_force.changepoint_bounds(values, min_weeks, penalty_factor)
        for values in all_series
    ]
    assert find_optimal_breakpoints(all_series, min_weeks, penalty_factor) == expected
    assert max(map(len, expected)) > 3


def test_level_segments_match_hand_computed_values(spark):
    rows = [
        *sales_rows([0] * 8 + [5] + [10] * 8, dept=1),
        *sales_rows([1] * 8 + [900] * 7, dept=2),
        *sales_rows([0.1] * 10 + [0.1001] * 10, dept=3),
        (1, 4, week(0), None),
    ]
    segments_df = find_level_segments(
        create_df(spark, rows, CLEAN_SCHEMA), SERIES_KEY, col("weekly_sales")
    )
    assert segments_df.orderBy("dept", "stretch_no").drop("store").collect() == [
        (1, 1, week(0), week(7), 8, 0, None),
        (1, 2, week(8), week(16), 9, pytest.approx(85 / 9), pytest.approx(85 / 9)),
        (2, 1, week(0), week(14), 15, pytest.approx(6308 / 15), None),
        (3, 1, week(0), week(19), 20, pytest.approx(0.10005), None),
    ]


def test_job_covers_every_series_and_detects_shift_smaller_than_seasonality(
    spark, messy_dir, tmp_path
):
    rows = [
        (
            900,
            1,
            format_week_date(n),
            5000 + 2000 * (n % 52 >= 30) + 600 * (n >= 70),
            False,
        )
        for n in range(156)
    ]
    write_source(tmp_path, SALES, rows, messy_dir)
    results = Results(
        {
            job: partial(job, spark, str(tmp_path))
            for job in (sales_level_shifts, decompose_additive)
        }
    )
    segments = results[sales_level_shifts]
    observed_weeks = results[decompose_additive].dropna(subset="observed")
    assert (
        segments.groupby(SERIES_KEY).n_weeks.sum().to_dict()
        == observed_weeks.groupby(SERIES_KEY).size().to_dict()
    )
    injected = segments[segments.store == 900].sort_values("stretch_no")
    assert list(injected.start_date) == [week(0), week(70)] and injected["shift"].iloc[
        1
    ] == pytest.approx(600, rel=0.1)
