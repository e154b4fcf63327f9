import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import CLEAN_SCHEMA, create_df, week
from tests.comparing import assert_same_rows, run_sql
from tillbook.operators.market_basket import association, co_movement
from tillbook.plans import baskets_sql
from tillbook.plans.baskets import analyze_market_basket
from tillbook.sources.storage import Output


@pytest.fixture(scope="module")
def matrix():
    """Basket-by-department matrix: departments 0 and 1 never co-occur, 2 is nearly constant and 3 is constant."""
    rng = np.random.default_rng(1)
    amounts = rng.gamma(2, 50, (60, 14)) * (rng.random((60, 14)) < 0.5)
    amounts[:30, 0], amounts[30:, 1], amounts[:, 2], amounts[:, 3] = (
        0,
        0,
        1e9 + rng.random(60),
        0.1,
    )
    return amounts


@pytest.fixture(scope="module")
def correlations(matrix):
    varying_depts = [dept for dept in range(matrix.shape[1]) if dept != 3]
    return {
        (a, b): np.corrcoef(matrix[:, a], matrix[:, b])[0, 1]
        for a in varying_depts
        for b in varying_depts
        if a < b
    }


def compute_tiled_correlations(spark, matrix, **options) -> dict:
    rows = [
        (1, int(dept), week(int(basket)), matrix[basket, dept])
        for basket, dept in np.argwhere(matrix)
    ]
    pairs_df = co_movement.find_candidate_pairs(
        create_df(spark, rows, CLEAN_SCHEMA), len(matrix), **options
    )
    return {(row.dept_a, row.dept_b): row.correlation for row in pairs_df.collect()}


def test_tiled_correlations_match_full_correlation_matrix(spark, matrix, correlations):
    assert compute_tiled_correlations(
        spark, matrix, per_dept=99, width=2
    ) == pytest.approx(correlations, abs=1e-6)


def test_candidates_include_top_pair_per_dept_and_all_pairs_above_threshold(
    spark, matrix, correlations
):
    candidates = compute_tiled_correlations(
        spark, matrix, per_dept=1, above=0.15, width=7
    )
    departments = {dept for pair in correlations for dept in pair}
    top_pairs = {
        max((pair for pair in correlations if dept in pair), key=correlations.get)
        for dept in departments
    }
    above_threshold = {
        pair for pair, correlation in correlations.items() if correlation > 0.15
    }
    assert top_pairs | above_threshold <= candidates.keys() < correlations.keys()


def create_baskets_df(spark, baskets: list[str]):
    """Create a sales DataFrame from basket strings, where each digit is an active department."""
    active_rows = [
        (1, int(dept), week(n), 1.0)
        for n, basket in enumerate(baskets)
        for dept in basket
    ]
    inactive_rows = [(1, 0, week(n), 0.0) for n in range(len(baskets))]
    return create_df(spark, active_rows + inactive_rows, CLEAN_SCHEMA).withColumn(
        "median_sales", lit(0.0)
    )


def test_pair_rules_are_limited_to_most_active_departments(spark):
    rules_df = association.pair_rules(
        create_baskets_df(spark, ["12", "12", "13", "2"]), 4, max_departments=2
    )
    assert rules_df.orderBy("rule_rank").collect() == [
        ("Dept_1", "Dept_2", 0.5, 0.667, 0.889, 1),
        ("Dept_2", "Dept_1", 0.5, 0.667, 0.889, 2),
    ]


def test_itemset_exactly_at_min_support_is_included(spark):
    assert 0.28 * 25 > 7
    itemsets_df = association.mine_frequent_itemsets(
        create_baskets_df(spark, ["12"] * 7 + ["3"] * 6 + [""] * 12),
        25,
        min_support=0.28,
    )
    assert sorted(row.itemset for row in itemsets_df.collect()) == ["1", "1,2", "2"]


def test_analysis_applies_thresholds_and_writes_output_tables(
    spark, small_dir, tmp_path
):
    recommendations_df = analyze_market_basket(
        spark, small_dir, str(tmp_path), min_support=0.9
    )
    output = Output(spark, str(tmp_path))
    expected = run_sql(
        f"SELECT amounts FROM ({baskets_sql.DEPT_SALES_MATRIX}) ORDER BY store, week_date",
        small_dir,
    )
    dept_matrix = output.read("dept_matrix").orderBy("store", "week_date").toPandas()

    assert [row.source for row in recommendations_df.collect()] == ["correlation"] * 5
    assert output.read("pair_rules").isEmpty()
    assert_same_rows(
        output.read("correlated_pairs").toArrow(),
        run_sql(baskets_sql.DEPT_CORRELATION_PAIRS, small_dir),
    )
    assert (
        dept_matrix.filter(regex="^dept_").to_numpy().tolist()
        == expected["amounts"].to_pylist()
    )
