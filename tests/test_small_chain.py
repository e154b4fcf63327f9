"""Tests for baskets, correlations and cold-start priors on a dataset small enough to verify by hand."""

import math
from functools import partial

import pytest

from tests.builders import features_row, week, format_week_date, write_source
from tests.running import Results
from tillbook.plans.baskets import dept_sales_matrix
from tillbook.plans.factors import analyze_external_factors, factor_correlation_by_type
from tillbook.plans.forecasting import cold_start_priors
from tillbook.sources.schemas import FEATURES, SALES, STORES

# (store, dept, week, amount). The last three rows are new series that start in the final week.
ROWS = [
    (1, 1, 0, 10),
    (1, 1, 1, 30),
    (2, 1, 0, 50),
    (2, 2, 1, 30),
    (2, 3, 2, 10),
    (3, 1, 2, 20),
    (3, 2, 2, 60),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("chain")
    write_source(
        data_dir,
        SALES,
        [
            (store, dept, format_week_date(n), amount, False)
            for store, dept, n, amount in ROWS
        ],
    )
    write_source(
        data_dir, STORES, [(1, "A", 60_000), (2, "B", 60_000), (3, "A", 70_000)]
    )
    write_source(
        data_dir,
        FEATURES,
        [
            features_row(store, format_week_date(n), fuel_price=n, cpi=5)
            for store, _, n, _ in ROWS
        ],
    )
    jobs = [dept_sales_matrix, factor_correlation_by_type, analyze_external_factors]
    priors_job = partial(cold_start_priors, spark, str(data_dir), test_weeks=1)
    return Results(
        {job: partial(job, spark, str(data_dir)) for job in jobs}
        | {cold_start_priors: priors_job}
    )


def _get_sorted_rows(results: Results, job, columns: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in results.table(job).select(columns.split()).to_pylist()
    )


def test_basket_vector_has_entry_for_every_department(results):
    assert _get_sorted_rows(
        results, dept_sales_matrix, "store week_date n_depts amounts"
    )[-3:] == [
        (2, week(1), 1, [0, 30, 0]),
        (2, week(2), 1, [0, 0, 10]),
        (3, week(2), 2, [20, 60, 0]),
    ]


def test_correlations_are_computed_per_store_type(results):
    actual = _get_sorted_rows(
        results, factor_correlation_by_type, "store_type n_rows fuel_price cpi"
    )
    assert actual == [
        ("A", 4, round(40 / math.sqrt(2.75 * 1400), 3), None),
        ("B", 3, -1, None),
    ]


def test_opposite_correlations_cancel_out_at_chain_level(results):
    actual = _get_sorted_rows(
        results, analyze_external_factors, "factor_rank factor correlation direction"
    )
    assert actual[:2] == [
        (1, "fuel_price", 0, "Negative"),
        (2, "cpi", None, "Negative"),
    ]


def test_cold_start_prior_is_mean_of_closest_peer_group(results):
    assert _get_sorted_rows(
        results, cold_start_priors, "store dept forecast basis n_basis"
    ) == [
        (2, 3, 30, "chain", 4),
        (3, 1, 20, "type_size", 2),
        (3, 2, 30, "dept", 1),
    ]
