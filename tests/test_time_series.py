import numpy as np
import pytest

from tests.builders import CLEAN_SCHEMA, create_df, sales_rows, week
from tests.comparing import assert_same_rows, run_sql
from tillbook.columns import SERIES_KEY
from tillbook.operators.time_series.decomposition import decompose, flag_residuals
from tillbook.operators.time_series.weekly_calendar import (
    interpolate_fridays,
    resample_to_weeks,
)
from tillbook.plans import time_series_sql
from tillbook.plans.time_series import analyze_time_series, weekly_series
from tillbook.sources.storage import Output


def collect_sorted_columns(df) -> dict[str, list]:
    return df.orderBy(*SERIES_KEY, "week_date").toArrow().to_pydict()


def test_interpolates_gaps_and_fills_edges_with_nearest_value(spark):
    rows = [
        *sales_rows([None, 1, None, 3]),
        (1, 1, week(0, days=-2), 50.0),
        (1, 1, week(4, days=1), 50.0),
    ]
    weeks = collect_sorted_columns(
        interpolate_fridays(create_df(spark, rows, CLEAN_SCHEMA), SERIES_KEY)
    )
    assert weeks["week_date"] == [week(i) for i in range(5)]
    assert weeks["weekly_sales"] == [1, 1, 2, 3, 3]
    assert weeks["is_filled"] == [True, False, True, False, True]


def test_resampling_assigns_saturday_to_next_week(spark):
    rows = [*sales_rows([1, 3, None, 7]), (1, 1, week(0, days=1), 2.0)]
    weeks = collect_sorted_columns(
        resample_to_weeks(create_df(spark, rows, CLEAN_SCHEMA))
    )
    assert (weeks["weekly_sales"], weeks["n_rows"]) == ([1, 5, 0, 7], [1, 2, 0, 1])


@pytest.mark.parametrize(
    "pattern", [[3, -1, -4, 2], [5, -2, -3, 1, -1]], ids=["even period", "odd period"]
)
def test_decompose_recovers_linear_trend_and_seasonality(spark, pattern):
    trend = 100 + 2.0 * np.arange(23)
    seasonal = np.resize(pattern, 23)
    components = decompose(
        create_df(spark, sales_rows(trend + seasonal), CLEAN_SCHEMA),
        SERIES_KEY,
        period=len(pattern),
    )
    actual = collect_sorted_columns(flag_residuals(components, SERIES_KEY))
    np.testing.assert_allclose([actual["trend"], actual["seasonal"]], [trend, seasonal])
    assert set(actual["residual_z"]) == {None} and not any(actual["is_time_anomaly"])


def test_multiplicative_model_requires_two_periods_of_positive_values(spark):
    rows = [
        *sales_rows([4, 8, 6, 2] * 2),
        *sales_rows([4, 8, 6, 2, 4, 8, 6], dept=2),
        *sales_rows([4, 8, 0, 2] * 2, dept=3),
    ]
    components = collect_sorted_columns(
        decompose(create_df(spark, rows, CLEAN_SCHEMA), SERIES_KEY, 4, "multiplicative")
    )
    assert components["seasonal"][:4] == pytest.approx([0.8, 1.6, 1.2, 0.4])
    assert components["trend"][8:] == [None] * 15


def test_decompose_rejects_unknown_model(spark):
    with pytest.raises(ValueError, match="additive, multiplicative"):
        decompose(create_df(spark, [], CLEAN_SCHEMA), SERIES_KEY, model="logarithmic")


def test_weekly_series_filters_by_store(spark, small_dir):
    weeks = weekly_series(spark, small_dir, store=2).toPandas().sort_values("week_date")
    assert set(weeks.store.dropna()) == {2}
    np.testing.assert_allclose(
        weeks[weeks.level == "chain"].weekly_sales,
        weeks[weeks.level == "store"].weekly_sales,
    )


def test_analysis_writes_auxiliary_tables(spark, small_dir, tmp_path):
    weeks = analyze_time_series(spark, small_dir, str(tmp_path)).toPandas()
    output = Output(spark, str(tmp_path))
    for name in ("monthly_seasonality", "holiday_effect"):
        assert_same_rows(
            output.read(name).toArrow(),
            run_sql(getattr(time_series_sql, name.upper()), small_dir),
        )
    overlap = output.read("holiday_overlap").first()
    assert (overlap.n_weeks, overlap.n_flagged) == (
        len(weeks),
        weeks.is_time_anomaly.sum(),
    )
    assert overlap.base_holiday_pct == pytest.approx(
        100 * weeks.is_holiday_week.mean(), abs=0.05
    )
