"""Feature engineering at the store, store-week and series grains."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit, log1p, try_divide, when

from tillbook.columns import MARKDOWNS, PANEL_COLUMNS, SERIES_KEY, STORE_WEEK_KEY
from tillbook.functions.dates import calendar_features
from tillbook.functions.labels import lookup
from tillbook.functions.numbers import sum_columns
from tillbook.operators.layout import Partitioner, undealt
from tillbook.operators.preparation.cleaning import deduplicate_factors
from tillbook.operators.preparation.imputation import (
    factor_calendar,
    impute_with_chain_median,
    impute_within_store,
    fill_markdowns,
)

# Ordinal encoding of store types; A is the largest format.
TYPE_CODES = {"A": 2, "B": 1, "C": 0}

# Exclusive lower bound of each size bucket, in square feet of floor area.
SIZE_BUCKETS = {"Small": 0, "Medium": 50_000, "Large": 100_000, "XLarge": 170_000}

CHANGE_SOURCE_COLUMNS = {
    "cpi_change": "cpi",
    "unemployment_change": "unemployment",
    "fuel_change": "fuel_price",
}
LAG_DEPTH = 4


def encode_stores(stores: DataFrame) -> DataFrame:
    """Add ``log_size``, ``size_bucket`` and ``type_encoded``; invalid inputs produce null."""
    size = col("store_size")
    buckets = [
        when(size > lower_bound, name)
        for name, lower_bound in reversed(SIZE_BUCKETS.items())
    ]
    return stores.withColumns(
        {
            "log_size": when(size >= 0, log1p(size)),
            "size_bucket": coalesce(*buckets),
            "type_encoded": lookup("store_type", TYPE_CODES),
        }
    )


def with_markdown_total(factors: DataFrame) -> DataFrame:
    """Add the total markdown spend across channels and a ``has_markdown`` flag."""
    total = sum_columns(col(channel) for channel in MARKDOWNS)
    return factors.withColumns(
        {"markdown_total": total, "has_markdown": (total > 0).cast("int")}
    )


def with_markdowns(sales: DataFrame, raw_features: DataFrame) -> DataFrame:
    """Add only the panel's markdown columns, which do not depend on the other imputation steps."""
    markdowns = deduplicate_factors(raw_features).select(*STORE_WEEK_KEY, *MARKDOWNS)
    return with_markdown_total(
        fill_markdowns(sales.join(markdowns, STORE_WEEK_KEY, "left"))
    )


def with_factor_changes(factors: DataFrame) -> DataFrame:
    """Add the markdown total and each indicator's change from the store's previous row."""
    store_window = Window.partitionBy("store").orderBy("week_date")
    changes = {
        change_col: coalesce(col(factor) - lag(factor).over(store_window), lit(0.0))
        for change_col, factor in CHANGE_SOURCE_COLUMNS.items()
    }
    return with_markdown_total(factors).withColumns(changes)


def lag_features(lags: Sequence[Column]) -> dict[str, Column]:
    """Build lag features from the previous ``LAG_DEPTH`` amounts, given most recent first and null if missing."""
    zero = lit(0.0)
    total = sum_columns(coalesce(amount, zero) for amount in reversed(lags))
    n_non_null = sum_columns(amount.isNotNull().cast("int") for amount in lags)
    return {
        "sales_lag1": coalesce(lags[0], zero),
        "sales_lag4": coalesce(lags[-1], zero),
        "sales_roll4": coalesce(try_divide(total, n_non_null), zero),
    }


def with_lag_features(sales: DataFrame) -> DataFrame:
    """Add lag features using only earlier rows of each series, to avoid target leakage."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_date")
    lags = {
        f"back_{n}": lag("weekly_sales", n).over(series_window)
        for n in range(1, LAG_DEPTH + 1)
    }
    features = lag_features([col(name) for name in lags])
    return sales.withColumns(lags).withColumns(features).drop(*lags)


def last_lag_affected_date() -> Column:
    """Return the last date whose lag features depend on a row's amount, or ``date.max`` for a series' latest rows."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_date")
    return coalesce(lead("week_date", LAG_DEPTH).over(series_window), lit(date.max))


def store_week_features(
    trading_days: DataFrame,
    stores: DataFrame,
    raw_features: DataFrame,
    partitioner: Partitioner = undealt,
) -> DataFrame:
    """Build the features shared by all departments for a store and date, with missing values imputed."""
    df = impute_within_store(factor_calendar(trading_days, raw_features))
    return with_factor_changes(
        partitioner(
            impute_with_chain_median(df.join(encode_stores(stores), "store", "left"))
        )
    )


def assemble_panel(lagged_sales: DataFrame, store_weeks: DataFrame) -> DataFrame:
    """Build the modelling panel from the outputs of ``with_lag_features`` and ``store_week_features``.

    Sales are joined once, on store and date. This join key limits skew by spreading even a dominant
    store across dates. The join runs last so that only narrow rows are shuffled.
    """
    panel = lagged_sales.join(store_weeks, STORE_WEEK_KEY, "left")
    panel = panel.withColumns(
        {"is_holiday": col("is_holiday").cast("int"), **calendar_features("week_date")}
    )
    return panel.select(*PANEL_COLUMNS)
