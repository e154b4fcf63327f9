import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import CLEAN_SCHEMA, create_df, sales_rows, week
from tests.comparing import assert_same_rows, run_sql
from tests.running import Results
from tillbook.operators.forecasting.event_lifts import (
    EventModel,
    find_sales_anomalies,
    with_baseline_level,
)
from tillbook.operators.time_series.event_calendar import (
    cast_to_calendar_schema,
    holiday_events,
    weather_events,
    with_events,
)
from tillbook.plans import events, events_sql
from tillbook.plans.preparation_sql import CLEAN_SALES
from tillbook.sources.storage import Output

CALENDAR_SCHEMA = "event string, store long, first_date date, last_date date"
SALES_WITH_LEVEL_SCHEMA = "dept long, events array<string>, level double, previous double, weekly_sales double"


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Output(spark, str(tmp_path_factory.mktemp("events")))


@pytest.fixture(scope="module")
def results(spark, messy_dir, small_dir, output):
    return Results(
        {
            "calendar": lambda: events.build_event_calendar(spark, messy_dir),
            "forecasts": lambda: events.forecast_with_events(
                spark, small_dir, output.folder
            ),
            "surprises": lambda: events.find_unlisted_events(spark, messy_dir),
        }
    )


def test_calendar_matches_reference_sql(results, messy_dir):
    assert_same_rows(
        results.table("calendar"), run_sql(events_sql.BUILD_EVENT_CALENDAR, messy_dir)
    )
    assert {"holiday_nov", "before_holiday_dec", "warm_spell", "cold_spell"} <= set(
        results["calendar"].event
    )


def test_calendar_reduces_forecast_error_on_holdout_year(results, output, small_dir):
    forecasts = results["forecasts"]
    sales = run_sql(CLEAN_SALES, small_dir).to_pandas()
    assert len(forecasts) == (sales.week_date >= forecasts.week_date.min()).sum()
    assert sum(day.weekday() == 4 for day in set(forecasts.week_date)) == 52
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    errors = {
        (row.model, row.has_event): row.mae for row in output.read("errors").collect()
    }
    assert errors["with_events", None] == pytest.approx(
        (forecasts.actual - forecasts.forecast).abs().mean()
    )
    assert all(
        errors["with_events", has_event] < errors["four_week_mean", has_event]
        for has_event in (True, None)
    )


def test_saved_lifts_match_forecasts_and_exclude_holdout_rows(
    results, output, small_dir
):
    lifts = {
        (row.dept, row.event): row
        for row in EventModel.load(output.child("model")).lifts.collect()
    }
    forecasts = results["forecasts"]
    for row in forecasts.query("events == 'holiday_nov'").dropna().itertuples():
        assert (
            row.lift
            == lifts.get((row.dept, "holiday_nov"), lifts[None, "holiday_nov"]).lift
        )
    sales = run_sql(CLEAN_SALES, small_dir).to_pandas()
    calendar = output.read("calendar").toPandas()
    train_holidays = calendar[
        (calendar.event == "holiday_nov")
        & (calendar.last_date < forecasts.week_date.min())
    ]
    n_train_rows = sum(
        sales.week_date.between(row.first_date, row.last_date).sum()
        for row in train_holidays.itertuples()
    )
    assert 0 < lifts[None, "holiday_nov"].n_rows <= n_train_rows


def test_anomalies_are_unique_and_exceed_threshold_with_consistent_gaps(results):
    anomalies = results["surprises"]
    assert (
        len(anomalies)
        and (anomalies.score.abs() > 4).all()
        and not anomalies.duplicated(["store", "week_date"]).any()
    )
    np.testing.assert_allclose(anomalies.gap, anomalies.actual / anomalies.expected - 1)


def test_custom_events_are_added_to_calendar_and_require_all_columns(
    spark, small_dir, tmp_path
):
    custom_events_df = create_df(
        spark, [("fair", 3, week(0), week(1))], CALENDAR_SCHEMA.replace("long", "int")
    )
    custom_events_df.write.parquet(str(tmp_path / "own"))
    calendar_df = events.build_event_calendar(
        spark, small_dir, own_events=str(tmp_path / "own")
    )
    assert calendar_df.where("event = 'fair'").collect() == custom_events_df.collect()
    with pytest.raises(ValueError, match="last_date"):
        cast_to_calendar_schema(custom_events_df.drop("last_date"))


def test_holiday_keeps_name_when_week_ends_in_new_year(spark):
    assert sorted(map(tuple, holiday_events(spark, [date(2021, 1, 1)]).collect())) == [
        ("after_holiday_dec", None, date(2021, 1, 2), date(2021, 1, 8)),
        ("before_holiday_dec", None, date(2020, 12, 19), date(2020, 12, 25)),
        ("holiday_dec", None, date(2020, 12, 26), date(2021, 1, 1)),
    ]
    assert holiday_events(spark, []).collect() == []


def test_moving_holiday_keeps_name_and_nearby_new_holiday_gets_distinct_name(spark):
    expected = {
        date(2020, 4, 10): "apr",
        date(2021, 4, 2): "apr",
        date(2022, 4, 15): "apr",
        date(2021, 5, 7): "may",
    }
    holidays = (
        holiday_events(spark, list(expected)).where("event LIKE 'holiday%'").collect()
    )
    assert {
        row.last_date: row.event.removeprefix("holiday_") for row in holidays
    } == expected


def test_weather_events_are_relative_to_seasonal_temperature(spark):
    def build_weather_rows(
        store: int, n_weeks: int, deviations: dict[int, float]
    ) -> list[tuple]:
        seasonal_temps = [
            60 - 30 * math.cos(2 * math.pi * 7 * n / 365.25) for n in range(n_weeks)
        ]
        return [
            (store, week(n), baseline + deviations.get(n, 0))
            for n, baseline in enumerate(seasonal_temps)
        ]

    rows = (
        build_weather_rows(1, 104, {52: 15, 53: 15, 54: -15, 56: -15})
        + build_weather_rows(2, 104, {})
        + build_weather_rows(3, 51, {9: 40})
    )
    rows += [(1, week(20, days=1), 200.0), (1, week(200), None), (4, week(0), 50.0)]
    events_df = weather_events(
        create_df(spark, rows, "store long, week_date date, temperature double")
    )
    assert sorted(map(tuple, events_df.collect())) == [
        ("cold_spell", 1, week(54, -6), week(54)),
        ("cold_spell", 1, week(56, -6), week(56)),
        ("warm_spell", 1, week(52, -6), week(53)),
    ]


def test_events_and_baseline_levels_match_brute_force(spark):
    rng = np.random.default_rng(0)
    sales = [
        row
        for store in (1, 2, 3)
        for row in sales_rows(rng.integers(0, 99, 40), store)
        if rng.random() < 0.9
    ]
    start_dates = [week(0, int(offset)) for offset in rng.integers(-20, 300, 24)]
    calendar = [
        ("abcd"[n % 4], [None, 1, 2][n % 3], day, day + timedelta(n % 9))
        for n, day in enumerate(start_dates)
    ]
    calendar += [
        calendar[0],
        ("open", 3, week(37), date(9999, 12, 31)),
        ("early", 3, week(-9), week(1)),
    ]
    invalid_events = [
        (None, 1, week(0), week(9)),
        ("x", 1, None, week(9)),
        ("x", None, week(9), week(9, -1)),
    ]
    enriched_df = with_events(
        create_df(spark, sales, CLEAN_SCHEMA),
        create_df(spark, calendar + invalid_events, CALENDAR_SCHEMA),
    )
    actual = {
        (row.store, row.week_date): row
        for row in with_baseline_level(enriched_df).collect()
    }

    assert enriched_df.count() == len(sales)
    non_event_sales = {1: [], 2: [], 3: []}
    previous_sales = {}
    for store, _, day, amount in sales:
        store_events = [row for row in calendar if row[1] in (None, store)]
        event_names = sorted(
            {
                event
                for event, _, start, end in store_events
                if start <= day and day - timedelta(6) <= end
            }
        )
        level = (
            pytest.approx(np.mean(non_event_sales[store][-4:]))
            if non_event_sales[store]
            else None
        )
        row = actual[store, day]
        assert (row.events, row.level, row.previous) == (
            event_names,
            level,
            previous_sales.get(store),
        )
        non_event_sales[store] += [] if event_names else [amount]
        previous_sales[store] = amount


def test_overlapping_event_lifts_match_weighted_ridge_regression(spark):
    rng = np.random.default_rng(1)
    event_names = np.array(["a", "b", "c"])
    n_rows = 6000
    event_flags = rng.random((n_rows, 3)) < [0.5, 0.3, 0.2]
    depts = rng.integers(0, 2, n_rows)
    event_flags[:, 1] |= event_flags[:, 0] & (rng.random(n_rows) < 0.6)
    levels = rng.uniform(50, 900, n_rows)
    true_lifts = np.array([[0.5, -0.2, 0.0], [0.1, 0.3, -0.4]])
    amounts = levels * (
        1 + (event_flags * true_lifts[depts]).sum(axis=1) + rng.normal(0, 0.05, n_rows)
    )
    rows = zip(
        depts.tolist(),
        [event_names[row].tolist() for row in event_flags],
        levels,
        levels,
        amounts,
    )
    lifts_df = EventModel.fit(
        create_df(spark, list(rows), SALES_WITH_LEVEL_SCHEMA).repartition(5),
        prior_rows=7,
    ).lifts
    actual = (
        lifts_df.toPandas()
        .fillna(-1)
        .pivot(index="dept", columns="event", values="lift")
    )

    def fit_ridge(mask: np.ndarray, prior: np.ndarray) -> np.ndarray:
        design = event_flags[mask]
        sqrt_levels = np.sqrt(levels[mask])
        sqrt_penalty = np.sqrt(7 * (levels[mask] @ design) / design.sum(axis=0))
        targets = np.concatenate(
            [(amounts - levels)[mask] / sqrt_levels, sqrt_penalty * prior]
        )
        return np.linalg.lstsq(
            np.vstack([design * sqrt_levels[:, None], np.diag(sqrt_penalty)]), targets
        )[0]

    chain_lifts = fit_ridge(depts >= 0, np.zeros(3))
    np.testing.assert_allclose(
        actual,
        [
            chain_lifts,
            fit_ridge(depts == 0, chain_lifts),
            fit_ridge(depts == 1, chain_lifts),
        ],
        atol=1e-10,
    )
    np.testing.assert_allclose(actual.loc[[0, 1]], true_lifts, atol=0.01)


def test_unseen_dept_falls_back_to_chain_lift_and_unseen_event_to_zero_lift(spark):
    lifts = [(None, "fair", 9, 0.5), (None, "flood", 9, -1.6), (1, "fair", 5, 0.25)]
    model = EventModel(
        create_df(spark, lifts, "dept long, event string, n_rows long, lift double")
    )
    expected = [
        (1, ["fair"], 100.0, 7.0, 125.0),
        (2, ["fair", "unheard_of"], 100.0, 7.0, 150.0),
        (1, ["fair", "flood"], 100.0, 7.0, 0.0),
        (1, [], 100.0, 7.0, 100.0),
        (1, ["fair"], None, 7.0, 7.0),
        (1, ["fair"], None, None, 0.0),
    ]
    forecasts = model.forecast(
        create_df(spark, expected, SALES_WITH_LEVEL_SCHEMA)
    ).collect()
    assert len(forecasts) == 6 and all(
        row.forecast == row.weekly_sales for row in forecasts
    )


def test_forecast_equals_baseline_level_without_events(spark):
    df = create_df(spark, [(1, [], 100.0, 90.0, 80.0)], SALES_WITH_LEVEL_SCHEMA)
    assert EventModel.fit(df).forecast(df).first().forecast == 100
    with pytest.raises(ValueError, match="prior_rows"):
        EventModel.fit(df, prior_rows=0)


def test_chain_wide_anomaly_is_reported_once_and_local_anomaly_per_store(spark):
    amounts = 100 + np.random.default_rng(2).uniform(-2, 2, (60, 40))
    amounts[:, 10] *= 1.5
    amounts[7, 25] *= 0.4
    rows = [
        (*row, 100.0, 100.0)
        for store, store_amounts in enumerate(amounts)
        for row in sales_rows(store_amounts, store)
    ]
    rows += [
        (*row, 100.0, 100.0) for row in sales_rows([100, 100, 100, 160, 100], store=99)
    ]
    anomalies = find_sales_anomalies(
        create_df(spark, rows, f"{CLEAN_SCHEMA}, level double, forecast double")
    ).collect()
    gaps = {(row.store, row.week_date): row.gap for row in anomalies}
    assert gaps == pytest.approx({(None, week(10)): 0.5, (7, week(25)): -0.6}, abs=0.02)
