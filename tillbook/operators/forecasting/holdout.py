"""Time-based train/test splits, benchmark forecasts and forecast error metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    when,
)

from tillbook.columns import SALES_KEY, SERIES_KEY
from tillbook.functions.aggregates import SMALL_AMOUNT, mae, mape, rmse
from tillbook.operators.preparation.features import with_lag_features
from tillbook.sources.storage import materialize

TEST_WEEKS = 8


def holdout_dates(sales: DataFrame, test_weeks: int = TEST_WEEKS) -> list[date]:
    """Return the latest ``test_weeks`` distinct dates in ascending order; raise ``ValueError`` if there are fewer."""
    if test_weeks < 1:
        raise ValueError(f"test_weeks must be at least 1, not {test_weeks}")
    latest = (
        sales.select("week_date").distinct().orderBy(desc("week_date")).take(test_weeks)
    )
    if len(latest) < test_weeks:
        raise ValueError(
            f"The sales have only {len(latest)} distinct dates, but at least {test_weeks} are needed."
        )
    return sorted(row.week_date for row in latest)


def cutoff_date(sales: DataFrame, test_weeks: int = TEST_WEEKS) -> date:
    """Return the first date of the holdout period, which is the same for all series."""
    return holdout_dates(sales, test_weeks)[0]


def train_test_split(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before the cutoff and test rows on or after it."""
    is_training = col("week_date") < cutoff
    return df.filter(is_training), df.filter(~is_training)


def with_split(df: DataFrame, cutoff: date) -> DataFrame:
    return df.withColumn(
        "split", when(col("week_date") < cutoff, "train").otherwise("test")
    )


def forecast_errors(
    forecasts: DataFrame,
    group_cols: Sequence[str] = (),
    decimals: int | None = None,
    min_actual: float = SMALL_AMOUNT,
) -> DataFrame:
    """Compute the row count, RMSE, MAE and MAPE of ``forecast`` against ``actual``, plus MAPE above ``min_actual``."""
    metrics = {
        "rmse": rmse(),
        "mae": mae(),
        "mape": mape(),
        f"mape_over_{min_actual:.0f}": mape(above=min_actual),
    }
    agg_exprs = [
        (expr if decimals is None else bround(expr, decimals)).alias(name)
        for name, expr in metrics.items()
    ]
    return forecasts.groupBy(*group_cols).agg(count("*").alias("n_rows"), *agg_exprs)


def benchmark_forecasts(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return one forecast per test row and naive benchmark ``model``."""
    training, _ = train_test_split(sales, cutoff)
    _, test = train_test_split(with_lag_features(sales), cutoff)
    models = {
        "train_mean": training.agg(avg("weekly_sales")).scalar(),
        "lag1": col("sales_lag1"),
        "lag4": col("sales_lag4"),
        "roll4": col("sales_roll4"),
    }
    wide_forecasts = test.withColumns({"actual": col("weekly_sales"), **models})
    return wide_forecasts.unpivot(
        [*SALES_KEY, "actual"], list(models), "model", "forecast"
    )


def cold_start_forecasts(
    sales: DataFrame, attributes: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast the test rows of series with no training data using the mean of their closest peer group.

    ``basis`` identifies the group: the same department in stores of the same type and size bucket,
    falling back to the same department in all stores, and then to the whole chain.
    """
    training, test = train_test_split(sales, cutoff)
    peer_key = ["dept", "type_encoded", "size_bucket"]
    store_formats = attributes.select("store", "type_encoded", "size_bucket")
    train_totals = materialize(
        training.groupBy(*SERIES_KEY).agg(
            F.sum("weekly_sales").alias("total"), count("*").alias("n")
        )
    )

    def compute_priors(basis: str, group_cols: Sequence[str]) -> DataFrame:
        prior = struct(
            (F.sum("total") / F.sum("n")).alias("forecast"),
            lit(basis).alias("basis"),
            coalesce(F.sum("n"), lit(0)).alias("n_basis"),
        )
        return (
            train_totals.join(store_formats, "store", "left")
            .groupBy(*group_cols)
            .agg(prior.alias(f"{basis}_prior"))
        )

    cold_start_rows = (
        test.join(train_totals, SERIES_KEY, "left_anti")
        .join(store_formats, "store", "left")
        .join(compute_priors("type_size", peer_key), peer_key, "left")
        .join(compute_priors("dept", ["dept"]), "dept", "left")
        .withColumn(
            "prior",
            coalesce(
                "type_size_prior", "dept_prior", compute_priors("chain", []).scalar()
            ),
        )
    )
    return cold_start_rows.select(
        *SALES_KEY, col("weekly_sales").alias("actual"), "prior.*"
    )
