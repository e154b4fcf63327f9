"""Date parsing, validation and deduplication of raw sales and features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, when

from tillbook.columns import SALES_KEY, STORE_FACTORS, STORE_WEEK_KEY
from tillbook.functions.dates import parse_day_first
from tillbook.functions.numbers import at_least, finite_or_null


def with_week_date(df: DataFrame) -> DataFrame:
    """Add ``week_date``, which is null where ``date_text`` cannot be parsed."""
    return df.withColumn("week_date", parse_day_first("date_text"))


def rejection_reason() -> Column:
    """Return the rejection reason for a sales row or feed report with ``week_date``, or null if it is valid."""
    return (
        when(col("store").isNull() | col("dept").isNull(), "missing_key")
        .when(col("week_date").isNull(), "unreadable_date")
        .when(finite_or_null("weekly_sales").isNull(), "missing_amount")
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the sales rows or feed reports that fail validation, with their original columns and a ``reason``."""
    validated = with_week_date(df).select(
        *df.columns, rejection_reason().alias("reason")
    )
    return validated.filter(col("reason").isNotNull())


def deduplicate_with_quality_counts(
    raw_sales: DataFrame, floor: float = 0.0
) -> DataFrame:
    """Deduplicate sales by store, department and date, keeping null keys and adding data quality counts.

    Duplicates resolve to the maximum amount, since a full total supersedes a partial one, and a date is
    a holiday if any valid row flags it. Net returns are clipped to ``floor``. Duplicates are combined
    map-side, so after the shuffle each series is bounded by the number of dates.
    """
    # Mask invalid rows instead of filtering them first, so that each date is parsed only once.
    is_valid = rejection_reason().isNull()
    amount = col("weekly_sales")
    return (
        with_week_date(raw_sales)
        .groupBy(*SALES_KEY)
        .agg(
            at_least(F.max(when(is_valid, amount)), floor).alias("weekly_sales"),
            bool_or(is_valid & col("is_holiday").eqNullSafe(True)).alias("is_holiday"),
            count("*").alias("n_rows"),
            count_if(finite_or_null(amount).isNull()).alias("n_without_amount"),
            count_if(isnull("is_holiday")).alias("n_without_flag"),
            count_if(amount < 0).alias("n_negative"),
        )
    )


def select_valid_sales(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.filter(col("weekly_sales").isNotNull()).select(
        *SALES_KEY, "weekly_sales", "is_holiday"
    )


def clean(raw_sales: DataFrame, floor: float = 0.0) -> DataFrame:
    """Return one valid sales row per store, department and date.

    Uses ``deduplicate_with_quality_counts``; its unused counts are pruned and never computed.
    """
    return select_valid_sales(deduplicate_with_quality_counts(raw_sales, floor))


def trading_days(raw_sales: DataFrame) -> DataFrame:
    """Return the stores and dates that ``clean`` keeps, plus null dates, at a fraction of its cost."""
    sales_with_amount = raw_sales.filter(
        col("dept").isNotNull() & finite_or_null("weekly_sales").isNotNull()
    )
    return with_week_date(
        sales_with_amount.select("store", "date_text").distinct()
    ).select(*STORE_WEEK_KEY)


def max_factor_aggregates() -> list[Column]:
    """Return aggregates that deduplicate a store and date by taking each factor's maximum finite value."""
    return [F.max(finite_or_null(factor)).alias(factor) for factor in STORE_FACTORS]


def deduplicate_factors(
    raw_features: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate factors by the ``scope`` columns, store and date, dropping rows without a store or valid date."""
    valid_features = with_week_date(raw_features).dropna(subset=STORE_WEEK_KEY)
    return valid_features.groupBy(*scope, *STORE_WEEK_KEY).agg(*max_factor_aggregates())


def merge_sources(
    raw_sales: DataFrame,
    stores: DataFrame,
    raw_features: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left-join store type, store size and weekly factors onto the sales rows.

    The ``scope`` columns, such as an upload ID, are added to the join keys.
    """
    sales = with_week_date(raw_sales).withColumn(
        "weekly_sales", finite_or_null("weekly_sales")
    )
    sales_cols = [
        "week_date" if name == "date_text" else name for name in raw_sales.columns
    ]
    return (
        sales.join(
            stores.select(*scope, "store", "store_type", "store_size"),
            [*scope, "store"],
            "left",
        )
        .join(
            deduplicate_factors(raw_features, scope), [*scope, *STORE_WEEK_KEY], "left"
        )
        .select(*sales_cols, "store_type", "store_size", *STORE_FACTORS)
    )
