"""Test jobs on datasets small or simple enough to compute the expected results by hand."""

import math
from datetime import datetime, time

import pytest

from tests.builders import features_row, create_df, week, format_week_date, write_source
from tillbook.operators.segmentation import validity
from tillbook.plans import (
    forecasting,
    segmentation,
)
from tillbook.sources.schemas import FEATURES, FEED, SALES, STORES
from tillbook.sources.storage import Output

# Three regular weeks in January and a holiday week in February.
WEEKS = (0, 1, 2, 5)
AMOUNTS = {1: (10, 20, 30, 60), 2: (20, 20, 20, 20), 3: (5, 10, 15, 10)}
UNEMPLOYMENT = {1: 5.0, 2: 7.0, 3: 10.0}
MARKDOWNS = {(1, 1): 5.0, (1, 2): 10.0}


def _sent_at(week_number: int, days: int) -> datetime:
    return datetime.combine(week(week_number, days), time(9))


REPORTS = [
    (1, _sent_at(6, 1), 1, 1, format_week_date(6), 500.0, False),
    (2, _sent_at(6, 2), 1, 1, format_week_date(6), 40.0, False),
    (2, _sent_at(6, 2), 1, 1, format_week_date(6), 40.0, False),
    (3, _sent_at(6, 2), 2, 1, format_week_date(2), -8.0, False),
    (4, _sent_at(6, 2), 3, 1, "soon", 1.0, False),
]

# Three-year dataset: two departments of store 1 sell 100 and 50 every week, except for one spike.
N_WEEKS, SPIKE_WEEK = 156, 70


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tiny")
    sales = [
        (store, 1, format_week_date(n), float(amount), n == 5)
        for store in AMOUNTS
        for n, amount in zip(WEEKS, AMOUNTS[store])
    ]
    write_source(
        data_dir,
        SALES,
        [
            *sales,
            (1, 1, format_week_date(0), 4.0, False),
            (1, 1, "?", 7.0, False),
            (9, 2, format_week_date(0), -3.0, False),
        ],
    )
    write_source(data_dir, STORES, [(1, "A", 100), (2, "A", 200), (3, "C", 50)])
    features = [
        features_row(
            store,
            format_week_date(n),
            cpi=100.0 * store,
            unemployment=rate,
            markdown1=MARKDOWNS.get((store, n)),
            is_holiday=n == 5,
        )
        for store, rate in UNEMPLOYMENT.items()
        for n in WEEKS
    ]
    write_source(data_dir, FEATURES, features)
    write_source(data_dir, FEED, REPORTS)
    return str(data_dir)


@pytest.fixture(scope="module")
def spiked_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("spiked")
    steady_sales = [
        (
            1,
            dept,
            format_week_date(n),
            (1000.0 if n == SPIKE_WEEK else 100.0) / dept,
            n == SPIKE_WEEK,
        )
        for dept in (1, 2)
        for n in range(N_WEEKS)
    ]
    sparse_sales = [
        (2, 3, format_week_date(n), amount, False)
        for n, amount in [(68, 10.0), (69, 30.0), (154, 10.0), (155, 30.0)]
    ]
    write_source(data_dir, SALES, steady_sales + sparse_sales)
    write_source(data_dir, STORES, [(1, "A", 100)])
    features = [
        features_row(2, format_week_date(68), cpi=100.0, unemployment=5.0),
        features_row(2, format_week_date(69), cpi=101.0, markdown1=9.0),
        features_row(
            2, format_week_date(155), cpi=102.0, unemployment=6.0, markdown1=9.0
        ),
        features_row(2, format_week_date(156, days=-2), cpi=102.0, is_holiday=True),
        features_row(2, format_week_date(156), unemployment=7.0, is_holiday=True),
    ]
    write_source(data_dir, FEATURES, features)
    return str(data_dir)


def test_separation_scores_for_two_1d_clusters(spark):
    points_df = create_df(
        spark,
        [([0.0], "a"), ([2.0], "a"), ([10.0], "b"), ([14.0], "b")],
        "point array<double>, label string",
    )
    assert validity.separation_scores(points_df, "label").first() == pytest.approx(
        (4, 2, (1 + 2) / 11, 121 / (10 / 2))
    )


def test_stores_with_incomplete_profiles_are_reported_as_excluded(
    spark, tiny_dir, tmp_path
):
    assert (
        segmentation.scaled_store_profile(spark, tiny_dir, str(tmp_path)).count() == 3
    )
    assert Output(spark, str(tmp_path)).read("left_out").collect() == [
        (9, ["sales_std", "store_size", "type_encoded"])
    ]


def test_backtest_keeps_first_date_without_training_data(spark, tiny_dir):
    first_week, *later_weeks = (
        forecasting.weekly_retrain_backtest(spark, tiny_dir, test_weeks=4)
        .orderBy("week_date")
        .collect()
    )
    assert first_week == (week(0), 0, 4, None, None, None, None)
    assert [row.n_train for row in later_weeks] == [4, 7, 10] and all(
        row.mae <= row.rmse for row in later_weeks
    )
