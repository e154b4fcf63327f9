from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import isnull

from tests.builders import (
    create_df,
    week,
    format_week_date,
    write_empty_sources,
    write_source,
)
from tests.comparing import assert_same_rows
from tests.running import Results
from tillbook.columns import SALES_KEY, SERIES_KEY
from tillbook.operators.forecasting.reconciliation import reconcile
from tillbook.plans.forecasting import sarima_series_forecast
from tillbook.plans.series_forecasts import forecast_intervals, reconcile_forecasts
from tillbook.plans.time_series import resample_weekly
from tillbook.sources.schemas import SALES
from tillbook.sources.storage import Output

JOBS = [reconcile_forecasts, forecast_intervals]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Output(spark, str(tmp_path_factory.mktemp("series_forecasts")))


@pytest.fixture(scope="module")
def results(spark, medium_dir, output, tmp_path_factory):
    def chain(held_out_factor: float) -> str:
        """A long series, one with a single training week, one without any, and one that closed early."""
        folder = tmp_path_factory.mktemp("chain")
        noise = np.random.default_rng(0).random(150)
        spans = {
            (1, 1): range(150),
            (1, 2): range(141, 150),
            (2, 1): range(142, 150),
            (2, 2): range(60),
        }
        rows = [
            (
                *series,
                format_week_date(n),
                (100 + 9 * noise[n]) * (held_out_factor if n in span[-8:] else 1),
                False,
            )
            for series, span in spans.items()
            for n in span
        ]
        write_source(folder, SALES, rows)
        return str(folder)

    folders = {
        "plain": chain(1),
        "altered": chain(7),
        "empty": write_empty_sources(tmp_path_factory.mktemp("empty")),
    }
    jobs = {
        job: partial(job, spark, medium_dir, output.path(job.__name__))
        for job in [*JOBS, sarima_series_forecast]
    }
    jobs[resample_weekly] = partial(resample_weekly, spark, medium_dir)
    return Results(
        jobs
        | {
            (job, name): partial(job, spark, folders[name])
            for job in JOBS
            for name in folders
        }
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_held_out_amounts_shape_nothing_and_empty_sales_give_no_rows(results, job):
    plain, altered = [results.table((job, name)) for name in ("plain", "altered")]
    shaped = [
        name for name in plain.column_names if name not in ("actual", "is_covered")
    ]
    assert (
        plain.num_rows == {reconcile_forecasts: 4 * 8, forecast_intervals: 3 * 8}[job]
    )
    assert_same_rows(plain.select(shaped), altered.select(shaped))
    assert results[job, "empty"].empty


class TestReconciliation:
    NODES = [(None, None), (1, None), (2, None), (1, 1), (1, 2), (1, 3), (2, 1)]
    SUMS = np.array(
        [[1, -1, -1, 0, 0, 0, 0], [0, 1, 0, -1, -1, -1, 0], [0, 0, 1, 0, 0, 0, -1]]
    )

    def test_two_passes_equal_the_matrix_solution_wherever_forecasts_are_zero(
        self, spark
    ):
        is_positive = np.arange(2**7)[:, None] >> np.arange(7) & 1
        bases = np.vstack(
            [
                is_positive * np.random.default_rng(0).uniform(1, 100, (2**7, 7)),
                [10, 6, 4, 1, 2, 3, 4],
            ]
        )
        rows = [
            (week(n), place, *self.NODES[place], base)
            for (n, place), base in np.ndenumerate(bases)
        ]
        given = create_df(
            spark,
            rows,
            "week_date date, place int, store long, dept long, base_forecast double",
        )
        found = (
            reconcile(given)
            .orderBy("week_date", "place")
            .toPandas()
            .forecast.to_numpy()
            .reshape(bases.shape)
        )
        for base, forecast in zip(bases, found):
            spread = base[:, None] * self.SUMS.T
            expected = (
                base
                - spread
                @ np.linalg.pinv(self.SUMS @ spread, rcond=1e-12)
                @ self.SUMS
                @ base
            )
            np.testing.assert_allclose(forecast, expected, atol=1e-9)
        assert found.min() == 0 and list(found[-1]) == list(bases[-1])

    def test_the_jobs_forecasts_add_up_from_those_of_the_current_series(
        self, results, output
    ):
        rows = results[reconcile_forecasts]
        single = results[sarima_series_forecast]
        depts, stores, chain = [
            rows[rows.level == level] for level in ("store_dept", "store", "chain")
        ]
        for lower, upper, key in [
            (depts, stores, ["store", "week_date"]),
            (stores, chain, ["week_date"]),
        ]:
            totals = [
                level.groupby(key)[["actual", "forecast"]].sum()
                for level in (lower, upper)
            ]
            np.testing.assert_allclose(*totals, rtol=0, atol=1e-5)
        current = single[
            single.groupby(SERIES_KEY).week_date.transform("max")
            == single.week_date.max()
        ]
        np.testing.assert_allclose(
            depts.sort_values(SALES_KEY).base_forecast,
            current.sort_values(SALES_KEY).forecast,
        )
        errors = (
            output.read("reconcile_forecasts/errors")
            .toPandas()
            .set_index(["level", "adjustment"])
            .mae
        )
        assert len(errors) == 6
        assert errors["chain", "after"] == pytest.approx(
            (chain.forecast - chain.actual).abs().mean()
        )


class TestIntervals:
    def test_bounds_enclose_the_plain_forecasts(self, results):
        single = results.table(sarima_series_forecast)
        assert_same_rows(
            results.table(forecast_intervals).select(single.column_names), single
        )
        for rows in (results[forecast_intervals], results[forecast_intervals, "plain"]):
            assert rows.eval("0 <= lower_bound <= forecast < upper_bound < 1e9").all()

    def test_nine_in_ten_held_out_amounts_are_covered_at_all_horizons_and_sizes(
        self, results, output
    ):
        rows = results[forecast_intervals]
        weekly = results[resample_weekly].sort_values("week_date")
        means = (
            weekly.groupby(SERIES_KEY).head(-8).groupby(SERIES_KEY).weekly_sales.mean()
        )
        rows = rows.join((means > means.median()).rename("is_large"), on=SERIES_KEY)
        assert 0.86 < rows.is_covered.mean() < 0.94
        for part in ("horizon", "is_large", "method"):
            shares = rows.groupby(part).is_covered.mean()
            assert shares.between(0.83, 0.97).all(), shares
        overall = (
            output.read("forecast_intervals/coverage").where(isnull("horizon")).first()
        )
        assert (overall.n_rows, overall.coverage) == (
            len(rows),
            pytest.approx(rows.is_covered.mean()),
        )
