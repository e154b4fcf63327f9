from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import date_from_unix_date

from tests import brute_force
from tests.builders import (
    features_row,
    create_df,
    week,
    format_week_date,
    write_empty_sources,
    write_source,
)
from tests.comparing import run_sql
from tests.running import Results
from tillbook.operators.influences.fixed_effects import fit_fixed_effects
from tillbook.operators.influences.leads import lead_correlations
from tillbook.operators.intervals import join_overlapping
from tillbook.plans.preparation_sql import PREPROCESS_PANEL
from tillbook.plans.promotions import (
    MARKDOWN_MODELS,
    evaluate_markdown_campaigns,
    markdown_net_effect,
)
from tillbook.sources.schemas import FEATURES, SALES


@pytest.mark.parametrize("bin_days, on", [(1, []), (10, ["store"]), (1000, [])])
def test_interval_join_matches_brute_force_without_duplicates(spark, bin_days, on):
    rng = np.random.default_rng(0)

    def make_intervals(side: str) -> tuple:
        starts = rng.integers(-40, 40, 60).tolist()
        rows = [
            (n, n % 3, start, start + int(rng.integers(-2, 25)))
            for n, start in enumerate(starts)
        ]
        df = create_df(
            spark,
            [*rows, (99, 1, None, 5)],
            f"{side} int, store int, {side}_from int, {side}_to int",
        )
        return rows, (
            df,
            (date_from_unix_date(f"{side}_from"), date_from_unix_date(f"{side}_to")),
        )

    (left_rows, left), (right_rows, right) = make_intervals("own"), make_intervals(
        "other"
    )
    joined_df = join_overlapping(*left, *right, on, bin_days).select("own", "other")
    expected = [
        (left_row[0], right_row[0])
        for left_row in left_rows
        for right_row in right_rows
        if max(left_row[2], right_row[2]) <= min(left_row[3], right_row[3])
        and (not on or left_row[1] == right_row[1])
    ]
    assert sorted(joined_df.collect()) == expected
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_campaign_metrics_match_hand_computed_values(spark, tmp_path):
    amounts = {0: 100, 1: 120, 2: 300, 3: 200, 5: 150, 11: 80, 12: 10, 40: 70}
    sales = [
        (1, dept, format_week_date(n), amount / 2, False)
        for n, amount in amounts.items()
        for dept in (1, 2)
    ]
    write_source(
        tmp_path, SALES, [*sales, (1, 1, format_week_date(2, days=1), 999.0, False)]
    )
    markdowns = [
        features_row(1, format_week_date(n), markdown2=spend)
        for n, spend in {2: 40, 3: 60, 4: 5, 5: 10, 40: 7}.items()
    ]
    holidays = [
        format_week_date(2),
        format_week_date(6),
        format_week_date(6, days=1),
        "no date",
    ]
    write_source(
        tmp_path,
        FEATURES,
        markdowns + [features_row(9, text, is_holiday=True) for text in holidays],
    )
    assert evaluate_markdown_campaigns(spark, str(tmp_path)).orderBy(
        "start_date"
    ).collect() == [
        (1, week(2), week(3), 2, 100, 500, 2 * (100 + 120 + 80) / 3, 3, 1, week(6)),
        (1, week(5), week(5), 1, 10, 150, (100 + 120 + 80 + 10) / 4, 7.25, 2, week(6)),
        (1, week(40), week(40), 1, 7, 70, None, None, 0, None),
    ]


def _panel() -> pd.DataFrame:
    """Build an unbalanced panel of two store groups with disjoint weeks. Spend correlates with the fixed effects."""
    rng = np.random.default_rng(1)
    start_weeks = {store: 2 * store + 100 * (store > 7) for store in range(12)}
    keys = [
        (store, dept, start + n)
        for store, start in start_weeks.items()
        for dept in (1, 2)
        for n in range(9)
    ]
    pdf = pd.DataFrame([*keys, (50, 1, 3)], columns=["store", "dept", "n"]).sample(
        frac=0.85, random_state=1
    )
    fixed_effects = 100 * pdf.store * pdf.dept + 30 * (pdf.n % 4)
    noise = rng.normal(size=(3, len(pdf)))
    pdf = pdf.assign(
        week_date=pdf.n.map(week),
        spend=fixed_effects / 50 + noise[0],
        other=noise[1],
        nothing=0.0,
    )
    pdf = pdf.assign(
        levelled=0.1 * pdf.store + 0.3 * pdf.n, doubled=2 * pdf.spend + pdf.dept
    )
    return pdf.assign(weekly_sales=fixed_effects + 3 * pdf.spend + noise[2])


@pytest.fixture(scope="module")
def fits(spark, small_dir, tmp_path_factory):
    def fit(pdf: pd.DataFrame):
        models = {
            "plain": ["spend", "other"],
            "redundant": ["spend", "other", "nothing", "levelled", "doubled"],
        }
        return fit_fixed_effects(
            spark.createDataFrame(pa.table(pdf)), "weekly_sales", models
        )

    pdf = _panel()
    empty_dir = write_empty_sources(tmp_path_factory.mktemp("empty"))
    shifted_pdf = pdf.assign(
        weekly_sales=pdf.weekly_sales + 1e5 * (pdf.n == 6) - 1e4 * (pdf.store == 3)
    )
    panels = {"panel": pdf, "raised": shifted_pdf, "one store": pdf[pdf.store == 4]}
    jobs = {
        "job": partial(markdown_net_effect, spark, small_dir),
        "no": partial(markdown_net_effect, spark, empty_dir),
    }
    return Results({name: partial(fit, panel) for name, panel in panels.items()} | jobs)


@pytest.mark.parametrize("name", ["panel", "raised"])
def test_fit_matches_dummy_variable_regression_regardless_of_series_or_date_offsets(
    fits, name
):
    actual = fits[name].query("model == 'plain'")
    expected = brute_force.fixed_effects_regression(_panel(), ["spend", "other"])
    np.testing.assert_allclose(
        [actual.coefficient, actual.std_error], expected, atol=1e-8
    )
    assert actual.coefficient.iloc[0] == pytest.approx(3, abs=0.3)


def test_only_identifiable_terms_have_coefficients(fits):
    estimates = fits["panel"].dropna().set_index(["model", "term"])
    assert list(estimates.loc["redundant"].index) == ["other"]
    np.testing.assert_allclose(
        estimates.loc["redundant", "other"], estimates.loc["plain", "other"], atol=1e-9
    )


def test_single_store_has_null_std_errors_and_empty_input_returns_no_rows(fits):
    assert (
        fits["one store"].std_error.isna().all()
        and fits["one store"].coefficient.notna().any()
    )
    assert fits["no"].empty


@pytest.mark.parametrize("model", MARKDOWN_MODELS)
def test_markdown_net_effect_matches_dummy_variable_regression(fits, small_dir, model):
    panel = run_sql(PREPROCESS_PANEL, small_dir).to_pandas()
    actual = fits["job"][fits["job"].model == model]
    assert list(actual.term) == MARKDOWN_MODELS[model]
    assert set(zip(actual.n_rows, actual.n_stores)) == {
        (len(panel), panel.store.nunique())
    }
    expected = brute_force.fixed_effects_regression(panel, MARKDOWN_MODELS[model])
    np.testing.assert_allclose(
        [actual.coefficient, actual.std_error], expected, rtol=0, atol=1e-7
    )


def test_lead_correlations_detect_known_lead_and_skip_missing_weeks(spark):
    fuel = np.random.default_rng(2).normal(size=40).tolist()
    rows = [
        (1, week(n), fuel[n], -5 * fuel[n - 3], 7.0) for n in range(3, 40) if n != 20
    ]
    weekly_df = create_df(
        spark,
        rows,
        "store long, week_date date, fuel double, sales double, flat double",
    )
    actual = lead_correlations(
        weekly_df, ["sales"], ["sales", "fuel", "flat"], max_lead=5
    ).collect()
    assert [row[:5] for row in actual if row.is_best_lead] == [
        ("sales", "fuel", 3, 33 - 4, pytest.approx(-1))
    ]
    assert [row.correlation for row in actual if row.indicator == "flat"] == [None] * 5
