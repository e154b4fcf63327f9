"""Imputation of missing values in the weekly store factors.

Imputation runs on one row per store and date, before any join with department-level data. Each store's
window is therefore bounded by the number of dates, regardless of how many sales rows the store has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, count, first, last, percentile

from tillbook.columns import MARKDOWNS, STORE_FACTORS, STORE_WEEK_KEY
from tillbook.operators.preparation.cleaning import (
    max_factor_aggregates,
    with_week_date,
)
from tillbook.operators.quantiles import exact_quantiles
from tillbook.sources.storage import materialize

# Regional indicators change slowly, so a store's nearest known value is the best estimate.
FORWARD_FILL_FACTORS = ["cpi", "unemployment"]
CHAIN_MEDIAN_FACTORS = [*FORWARD_FILL_FACTORS, "fuel_price"]


def factor_calendar(trading_days: DataFrame, raw_features: DataFrame) -> DataFrame:
    """Return the reported factors for every store and date in either input, ignoring rows with a null date."""
    reported_factors = with_week_date(raw_features).select(
        *STORE_WEEK_KEY, *STORE_FACTORS
    )
    store_weeks = reported_factors.unionByName(
        trading_days.select(*STORE_WEEK_KEY), allowMissingColumns=True
    )
    # Drop null dates via an aggregate instead of a direct filter, so that each date is parsed only once.
    factors = store_weeks.groupBy(*STORE_WEEK_KEY).agg(
        *max_factor_aggregates(), count("week_date").alias("n_dated")
    )
    return factors.filter("n_dated > 0 AND store IS NOT NULL").drop("n_dated")


def fill_markdowns(factors: DataFrame) -> DataFrame:
    """Fill null markdowns with 0, since a missing markdown means there was no promotion."""
    return factors.fillna(0.0, MARKDOWNS)


def impute_within_store(factors: DataFrame) -> DataFrame:
    """Fill markdowns with 0 and temperatures with the store median; forward-fill, then backward-fill indicators."""
    store_window = Window.partitionBy("store").orderBy("week_date")
    past_window = store_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only leading nulls need a backward fill, so use the store's first non-null value, which takes one linear pass.
    imputed_cols = {
        factor: coalesce(
            last(factor, ignorenulls=True).over(past_window),
            first(factor, ignorenulls=True).over(full_window),
        )
        for factor in FORWARD_FILL_FACTORS
    }
    imputed_cols["temperature"] = coalesce(
        "temperature", percentile("temperature", 0.5).over(full_window)
    )
    return fill_markdowns(factors).withColumns(imputed_cols)


def impute_with_chain_median(factors: DataFrame) -> DataFrame:
    """Fill remaining nulls in ``CHAIN_MEDIAN_FACTORS`` with the exact chain-wide median, where one exists."""
    factors = materialize(factors)
    readings = factors.unpivot([], CHAIN_MEDIAN_FACTORS, "factor", "reading")
    medians = dict(
        exact_quantiles(readings, "reading", {"median": 0.5}, by=["factor"]).collect()
    )
    return factors.fillna(medians) if medians else factors
