from datetime import date
from functools import partial

import pytest

from tests.builders import (
    BAD_DATES,
    CLEAN_SCHEMA,
    features_row,
    create_df,
    sales_rows,
    week,
    format_week_date,
)
from tests.comparing import assert_same_rows, run_sql
from tests.running import Results
from tillbook.functions.dates import parse_day_first
from tillbook.operators.preparation import cleaning, features
from tillbook.plans import preparation, preparation_sql
from tillbook.sources.schemas import FEATURES, SALES, STORES
from tillbook.sources.storage import Output


def test_parses_only_strict_day_first_dates(spark):
    date_strings = [
        "05/02/2010",
        "29/02/2020",
        "０５/０２/２０１０",
        "05/02/2010 00:00",
        *BAD_DATES,
    ]
    parsed_df = create_df(
        spark, [(text,) for text in date_strings], "text string"
    ).select(parse_day_first("text"))
    assert [row[0] for row in parsed_df.collect()] == [
        date(2010, 2, 5),
        date(2020, 2, 29),
        *[None] * (len(date_strings) - 2),
    ]


def test_cleaning_deduplicates_by_max_valid_amount_and_reports_rejection_reasons(spark):
    raw_df = create_df(
        spark,
        [
            (1, 1, format_week_date(0), 4.0, True),
            (1, 1, format_week_date(0), 9.0, False),
            (1, 1, format_week_date(1), -2.0, False),
            (1, 1, format_week_date(1), float("nan"), True),
            (1, 1, "soon", 3.0, False),
            (None, 1, format_week_date(2), 3.0, False),
        ],
        SALES.schema,
    )
    assert sorted(cleaning.clean(raw_df).collect()) == [
        (1, 1, week(0), 9.0, True),
        (1, 1, week(1), 0.0, False),
    ]
    assert sorted(
        row.weekly_sales for row in cleaning.clean(raw_df, floor=-1).collect()
    ) == [-1.0, 9.0]
    reasons = [row.reason for row in cleaning.rejected_rows(raw_df).collect()]
    assert reasons == ["missing_amount", "unreadable_date", "missing_key"]


def test_imputation_prefers_store_values_over_chain_values(spark):
    feature_rows = [
        features_row(
            1, format_week_date(1), cpi=100.0, temperature=10.0, fuel_price=2.0
        ),
        features_row(
            1,
            format_week_date(3),
            cpi=104.0,
            temperature=30.0,
            fuel_price=4.0,
            markdown2=5.0,
        ),
    ]
    store_weeks_df = create_df(
        spark, [(1, week(0)), (1, week(2)), (2, week(0))], "store long, week_date date"
    )
    empty_stores_df = create_df(spark, [], STORES.schema)
    imputed_df = features.store_week_features(
        store_weeks_df, empty_stores_df, create_df(spark, feature_rows, FEATURES.schema)
    )
    actual = imputed_df.orderBy("store", "week_date").toArrow().to_pydict()

    assert actual["cpi"] == [100, 100, 100, 104, 100]
    assert actual["cpi_change"] == [0, 0, 0, 4, 0]
    assert actual["temperature"] == [20, 10, 20, 30, None]
    assert actual["fuel_price"] == [3, 2, 3, 4, 3]
    assert actual["unemployment"] == [None] * 5
    assert actual["has_markdown"] == [0, 0, 0, 1, 0]


def test_size_bucket_upper_bounds_are_inclusive(spark):
    sizes = [-1, 0, 1, 50_000, 50_001, 100_000, 170_000, 170_001]
    encoded_df = features.encode_stores(
        create_df(spark, [(1, "A", size) for size in sizes], STORES.schema)
    )
    buckets = [row.size_bucket for row in encoded_df.collect()]
    assert buckets == [
        None,
        None,
        "Small",
        "Small",
        "Medium",
        "Medium",
        "Large",
        "XLarge",
    ]


def test_lag_features_are_row_based_and_exclude_current_row(spark):
    sales_df = create_df(spark, sales_rows([1, 2, None, 3, 4, 5, 6]), CLEAN_SCHEMA)
    actual = (
        features.with_lag_features(sales_df).orderBy("week_date").toArrow().to_pydict()
    )
    assert actual["sales_lag1"] == [0, 1, 2, 3, 4, 5]
    assert actual["sales_lag4"] == [0, 0, 0, 0, 1, 2]
    assert actual["sales_roll4"] == [0, 1, 1.5, 2, 2.5, 3.5]


WRITE_JOBS = (preparation.preprocess_panel, preparation.ingest_csv_uploads)


@pytest.fixture(scope="module")
def outputs(spark, messy_dir, tmp_path_factory):
    """Run each write job twice and return the outputs, keyed by job."""
    job_outputs = {
        job: Output(spark, str(tmp_path_factory.mktemp(job.__name__)))
        for job in WRITE_JOBS
    }
    for _ in range(2):
        results = Results(
            {
                job: partial(job, spark, messy_dir, output.folder)
                for job, output in job_outputs.items()
            }
        )
        assert all(results.table(job).num_rows for job in WRITE_JOBS)
    return job_outputs


def test_preprocessing_overwrites_panel_and_reports(outputs, messy_dir):
    output = outputs[preparation.preprocess_panel]
    null_audit_df = output.read("nulls_before").union(output.read("nulls_after"))
    invalid_counts_sql = f"""
        SELECT count(*) FILTER (weekly_sales < 0) AS negative,
               count(*) FILTER ({preparation_sql.WEEK_DATE} IS NULL OR isfinite(weekly_sales) IS NOT TRUE) AS bad
        FROM dept_sales"""
    expected_counts = run_sql(invalid_counts_sql, messy_dir).to_pylist()[0]

    assert_same_rows(
        output.read("panel").toArrow(),
        run_sql(preparation_sql.PREPROCESS_PANEL, messy_dir),
    )
    assert_same_rows(
        null_audit_df.toArrow(), run_sql(preparation_sql.NULL_AUDIT, messy_dir)
    )
    assert (
        output.read("negative_amounts").first().n_negative
        == expected_counts["negative"]
    )
    assert output.read("quarantine").count() == expected_counts["bad"]


def test_csv_ingestion_is_idempotent(outputs, messy_dir):
    output = outputs[preparation.ingest_csv_uploads]
    merged = output.read("merged_uploads").toArrow()
    rejected = output.read("quarantine").toArrow()
    assert_same_rows(merged, run_sql(preparation_sql.INGEST_CSV_UPLOADS, messy_dir))
    assert_same_rows(rejected, run_sql(preparation_sql.CSV_REJECTED_LINES, messy_dir))
