from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.builders import create_df
from tests.comparing import run_sql
from tests.running import Results
from tillbook.columns import SALES_KEY
from tillbook.operators.influences import factors
from tillbook.operators.influences.factors import REGRESSION_FEATURES
from tillbook.operators.sampling import sample_rows
from tillbook.plans.factors import (
    explain_store_performance,
    factor_regression,
    regression_sample,
)
from tillbook.plans.preparation_sql import PREPROCESS_PANEL


@pytest.fixture(scope="module")
def results(spark, messy_dir):
    return Results(
        {
            "regression": partial(factor_regression, spark, messy_dir),
            "sample": partial(regression_sample, spark, messy_dir, size=5000),
        }
    )


@pytest.fixture(scope="module")
def complete_rows(messy_dir):
    return (
        run_sql(PREPROCESS_PANEL, messy_dir)
        .to_pandas()
        .dropna(subset=list(REGRESSION_FEATURES))
    )


def test_regression_matches_least_squares_on_standardized_features(
    results, complete_rows
):
    features = complete_rows[list(REGRESSION_FEATURES)]
    sales = complete_rows.weekly_sales
    standardized = (features - features.mean()) / features.std(ddof=0)
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        standardized, sales - sales.mean()
    )
    actual = results["regression"].set_index("feature").loc[list(REGRESSION_FEATURES)]

    np.testing.assert_allclose(actual.coefficient, coefficients, atol=0.0051)
    np.testing.assert_allclose(
        actual.r_squared, 1 - residual_sum_squares / (len(sales) * sales.var(ddof=0))
    )
    assert set(actual.n_rows) == {len(sales)}
    assert actual.sort_values("feature_rank").coefficient.abs().is_monotonic_decreasing


def test_constant_feature_has_zero_coefficient_and_collinear_features_share_weight(
    spark,
):
    rows = [(x, 7 - 3 * x, 0.1, 10 * x) for x in (-1.0, 1.0, -1.0, 1.0)] + [
        (None, 0.0, 0.0, 99.0)
    ]
    panel_df = create_df(
        spark,
        rows,
        "cpi double, fuel_price double, temperature double, weekly_sales double",
    )
    assert factors.regress_sales(panel_df).orderBy("feature_rank").collect() == [
        ("cpi", 5.0, 1, pytest.approx(1.0), 4),
        ("fuel_price", -5.0, 2, pytest.approx(1.0), 4),
        ("temperature", 0.0, 3, pytest.approx(1.0), 4),
    ]
    assert factors.regress_sales(panel_df.limit(0)).isEmpty()


def test_correlation_with_constant_is_null_regardless_of_partitioning(spark):
    rows = [(0.1, float(n), 1.0 if n == 0 else None, float(n)) for n in range(49)]
    panel_df = create_df(
        spark,
        rows,
        "cpi double, fuel_price double, temperature double, weekly_sales double",
    ).repartition(7)
    actual_df = (
        factors.chain_correlations(panel_df)
        .orderBy("factor_rank")
        .select("factor", "correlation", "direction")
    )
    assert actual_df.collect() == [
        ("fuel_price", 1.0, "Positive"),
        ("cpi", None, "Negative"),
        ("temperature", None, "Negative"),
    ]


def test_sample_preserves_row_values_and_is_representative(results, complete_rows):
    sample = results["sample"].set_index(SALES_KEY)
    population = complete_rows.set_index(SALES_KEY)[sample.columns]
    assert len(sample) == 5000 and sample.index.is_unique
    pd.testing.assert_frame_equal(
        sample, population.loc[sample.index], check_dtype=False
    )
    assert (
        abs(sample.weekly_sales.mean() - population.weekly_sales.mean())
        < 4 * sample.weekly_sales.sem()
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def sample_ids(df, size=100, seed=42):
        return {row.id for row in sample_rows(df, ["id"], size, seed).collect()}

    df = spark.range(20_000)
    assert sample_ids(df) == sample_ids(df.repartition(7)) != sample_ids(df, seed=43)
    assert sample_ids(spark.range(30)) == set(range(30))


def test_store_gap_decomposition_matches_reference_regression(spark, messy_dir):
    features = list(REGRESSION_FEATURES)
    panel = run_sql(PREPROCESS_PANEL, messy_dir).to_pandas().dropna(subset=features)
    standardized = (panel[features] - panel[features].mean()) / panel[features].std(
        ddof=0
    )
    gaps = panel.weekly_sales - panel.weekly_sales.mean()
    effects = (
        (standardized * np.linalg.lstsq(standardized, gaps)[0])
        .groupby(panel.store)
        .mean()
    )
    dept_gaps = (
        (panel.weekly_sales - panel.groupby("dept").weekly_sales.transform("mean"))
        .groupby([panel.store, panel.dept])
        .mean()
    )
    negative_gaps = dept_gaps[dept_gaps.round(6) < 0].unstack()

    actual = (
        explain_store_performance(spark, messy_dir)
        .toPandas()
        .set_index("store")
        .sort_index()
    )
    np.testing.assert_allclose(
        actual[[f"{name}_effect" for name in features]], effects, atol=1e-4
    )
    np.testing.assert_allclose(
        actual.sales_gap, gaps.groupby(panel.store).mean(), atol=1e-6
    )
    np.testing.assert_allclose(
        actual.unexplained, actual.sales_gap - effects.sum(axis=1), atol=1e-4
    )
    assert (
        actual.main_drag.dropna().to_dict()
        == effects[effects.min(axis=1) < 0].idxmin(axis=1).to_dict()
    )
    assert (
        actual.weakest_dept.dropna().to_dict() == negative_gaps.idxmin(axis=1).to_dict()
    )
    np.testing.assert_allclose(
        actual.weakest_dept_gap.dropna(), negative_gaps.min(axis=1)
    )
