"""Evaluate the forecasting jobs by their error on holdout weeks, using fewer trees than in production."""

import numpy as np
import pytest

from tests.builders import CLEAN_SCHEMA, create_df, sales_rows
from tests.comparing import run_sql
from tillbook.operators.forecasting import holdout
from tillbook.operators.preparation.features import encode_stores
from tillbook.plans import forecasting, forecasting_sql
from tillbook.plans.reports import kpi_summary
from tillbook.plans.segmentation import evaluate_segmentation
from tillbook.sources.schemas import STORES
from tillbook.sources.storage import Output


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Output(spark, str(tmp_path_factory.mktemp("forecasts")))


@pytest.fixture(scope="module")
def sales(messy_dir):
    return run_sql(forecasting_sql.TEMPORAL_SPLIT, messy_dir).to_pandas()


def mae(pdf, forecast=None) -> float:
    return (pdf.actual - (pdf.forecast if forecast is None else forecast)).abs().mean()


def test_holdout_rejects_too_few_dates_and_exact_minimum_leaves_no_training_rows(spark):
    sales_df = create_df(spark, sales_rows(range(8)), CLEAN_SCHEMA)
    with pytest.raises(ValueError, match="only 8 distinct dates"):
        holdout.cutoff_date(sales_df, test_weeks=9)
    stores_df = encode_stores(create_df(spark, [], STORES.schema))
    forecasts_df = holdout.cold_start_forecasts(
        sales_df, stores_df, holdout.cutoff_date(sales_df)
    )
    assert (
        forecasts_df.select("forecast", "basis", "n_basis").collect()
        == [(None, "chain", 0)] * 8
    )
