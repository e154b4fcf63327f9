import numpy as np
import pytest

from tests.builders import create_df
from tests.comparing import run_sql
from tillbook.operators.preparation.distributions import SKETCH_QUANTILES
from tillbook.operators.quantiles import exact_quantiles
from tillbook.plans.preparation_sql import CLEAN_SALES
from tillbook.plans.reports import approx_sales_quantiles

PROBABILITIES = {"least": 0.0, "p01": 0.01, "median": 0.5, "p77": 0.77, "greatest": 1.0}

_random = np.random.default_rng(0)
GROUPS = {
    "wide": _random.standard_cauchy(2000) ** 3,
    "crowded into one bucket": 1000 + _random.random(3000) ** 8 / 1000,
    "mostly one value": np.r_[np.zeros(900), -0.0, _random.normal(size=99)],
    "extreme": np.array([-1e308, 5e-324, 1e308]),
    "single": np.array([4.0]),
    None: np.array([1.0, 2.0]),
}


@pytest.mark.parametrize(
    "max_sorted_rows", [40, 1_000_000], ids=["by counting", "by sorting"]
)
def test_exact_quantiles_match_numpy(spark, max_sorted_rows):
    rows = [(name, float(value)) for name, values in GROUPS.items() for value in values]
    rows += [("single", None), ("single", float("nan")), ("no values", None)]
    values_df = create_df(spark, rows, "name string, x double")
    quantiles_df = exact_quantiles(
        values_df, "x", PROBABILITIES, ["name"], max_sorted_rows=max_sorted_rows
    )
    actual = {row[0]: row[1:] for row in quantiles_df.collect()}

    assert actual.keys() == GROUPS.keys()
    for name, group in GROUPS.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(group, list(PROBABILITIES.values())), rtol=1e-13
        )


@pytest.mark.parametrize(
    "max_sorted_rows", [2, 1_000_000], ids=["by counting", "by sorting"]
)
def test_exact_quantiles_apply_frequency_weights(spark, max_sorted_rows):
    df = create_df(
        spark, [(0, 10**12), (5, 0), (7, 10**12 - 1), (9, 1)], "x int, n long"
    )
    quantiles_df = exact_quantiles(
        df,
        "x",
        {"median": 0.5, "top": 1.0},
        frequency="n",
        max_sorted_rows=max_sorted_rows,
    )
    assert quantiles_df.collect() == [(3.5, 9.0)]


def test_approx_quantiles_are_within_rank_error_tolerance(spark, messy_dir):
    sales = run_sql(CLEAN_SALES, messy_dir).to_pandas()
    sales_by_scope = {
        f"dept:{dept}": amounts for dept, amounts in sales.groupby("dept").weekly_sales
    }
    sales_by_scope["chain"] = sales.weekly_sales
    actual = approx_sales_quantiles(spark, messy_dir).collect()

    assert sorted(row.scope for row in actual) == sorted(sales_by_scope)
    for row in actual:
        amounts = sales_by_scope[row.scope]
        assert row.n_rows == len(amounts)
        for name, probability in SKETCH_QUANTILES.items():
            assert (amounts < row[name]).sum() <= (probability + 0.001) * len(
                amounts
            ) + 1
            assert (amounts <= row[name]).sum() >= (probability - 0.001) * len(
                amounts
            ) - 1
