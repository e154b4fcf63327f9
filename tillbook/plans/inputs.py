"""Loaders for the cleaned inputs shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.columns import SALES_KEY, STORE_WEEK_KEY
from tillbook.functions.labels import lookup
from tillbook.operators.forecasting.holdout import (
    TEST_WEEKS,
    cutoff_date,
    train_test_split,
)
from tillbook.operators.layout import Partitioner, undealt, whole_stores
from tillbook.operators.preparation.cleaning import clean, trading_days
from tillbook.operators.preparation.features import (
    TYPE_CODES,
    assemble_panel,
    last_lag_affected_date,
    store_week_features,
    with_lag_features,
)
from tillbook.operators.preparation.feed import standing_reports, usable_reports
from tillbook.operators.segmentation.profiles import (
    complete_profiles,
    build_profiles_from_daily,
    aggregate_store_days,
)
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.schemas import CLEAN_SALES
from tillbook.sources.storage import Output, materialize
from tillbook.sources.tables import read_features, read_feed, read_sales, read_stores


def load_sales(
    spark: SparkSession,
    data_dir: str,
    store: int | None = None,
    dept: int | None = None,
) -> DataFrame:
    """Lazily load the cleaned sales history, optionally filtered by store, department or both."""
    sales = clean(read_sales(spark, data_dir))
    for column, filter_value in (("store", store), ("dept", dept)):
        if filter_value is not None:
            sales = sales.filter(col(column) == filter_value)
    return sales


def materialize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned sales history for jobs that scan it more than once."""
    raw_sales = read_sales(spark, data_dir)
    with whole_stores(raw_sales) as partitioner:
        return materialize(clean(partitioner(raw_sales)))


def get_or_create_history(
    spark: SparkSession, data_dir: str, output: Output, reload: bool = False
) -> KeyedTable:
    """Return the cleaned sales table ``history`` in ``output``, partitioned by store to co-locate each series.

    Reads the raw sales only if the table does not exist or ``reload`` is set.
    """
    table = KeyedTable(
        output.child("history"), SALES_KEY, CLEAN_SALES, partitioned_by="store"
    )
    if reload or not table.exists():
        raw_sales = read_sales(spark, data_dir)
        with whole_stores(raw_sales) as partitioner:
            table.replace(clean(partitioner(raw_sales)))
    return table


def get_or_create_lagged_history(
    spark: SparkSession, data_dir: str, output: Output
) -> DataFrame:
    """Return the ``lagged_history`` table in ``output``: cleaned sales with lag features and a ``lag_reach`` column.

    Files are sorted by ``lag_reach`` (the last date whose lags depend on the row), so filters on it can skip
    the Parquet pages of earlier rows. Reads the raw sales only if the table does not exist.
    """
    if not output.has("lagged_history"):
        raw_sales = read_sales(spark, data_dir)
        with whole_stores(raw_sales) as partitioner:
            sales = clean(partitioner(raw_sales)).select(
                *SALES_KEY, "weekly_sales", last_lag_affected_date().alias("lag_reach")
            )
            output.write(
                "lagged_history",
                with_lag_features(sales).sortWithinPartitions("lag_reach"),
            )
    return output.read("lagged_history")


def with_store_type(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Add ``store_type``, which is null for stores missing from the stores table."""
    return df.join(
        read_stores(spark, data_dir).select("store", "store_type"), "store", "left"
    )


def load_store_weeks(
    spark: SparkSession,
    data_dir: str,
    store_dates: DataFrame,
    deal: Partitioner = undealt,
) -> DataFrame:
    """Load store attributes and imputed factors for each store and date in ``store_dates`` or the features table."""
    return store_week_features(
        store_dates, read_stores(spark, data_dir), read_features(spark, data_dir), deal
    )


def build_panel_from_sales(
    spark: SparkSession,
    data_dir: str,
    sales: DataFrame,
    store_dates: DataFrame | None = None,
    deal: Partitioner = undealt,
) -> DataFrame:
    """Build the modelling panel from cleaned sales. Only the store-week features are computed eagerly.

    Their store and date keys come from ``sales``; if it is not materialized, pass a cheaper ``store_dates``.
    ``deal`` is the partitioner that was applied to ``sales``.
    """
    store_weeks = load_store_weeks(
        spark, data_dir, sales if store_dates is None else store_dates, deal
    )
    return assemble_panel(with_lag_features(sales), store_weeks)


def load_panel(
    spark: SparkSession, data_dir: str, deal: Partitioner = undealt
) -> DataFrame:
    """Load the modelling panel without materializing it, so single-pass jobs benefit from column pruning."""
    raw_sales = read_sales(spark, data_dir)
    return build_panel_from_sales(
        spark, data_dir, clean(deal(raw_sales)), trading_days(raw_sales), deal
    )


def materialize_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the modelling panel, optionally selecting only ``columns``."""
    with whole_stores(read_sales(spark, data_dir)) as partitioner:
        return materialize(
            load_panel(spark, data_dir, partitioner).select(*columns or ["*"])
        )


def materialize_panel_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the inputs to ``assemble_panel``: the lagged sales and the store-week features.

    Training scans the wide panel only once, so joining these inputs is cheaper than materializing the panel.
    """
    raw_sales = read_sales(spark, data_dir)
    with whole_stores(raw_sales) as partitioner:
        lagged_sales = materialize(with_lag_features(clean(partitioner(raw_sales))))
    return lagged_sales, materialize(load_store_weeks(spark, data_dir, lagged_sales))


def load_train_test_panels(
    spark: SparkSession, data_dir: str, test_weeks: int = TEST_WEEKS
) -> tuple[DataFrame, DataFrame]:
    """Load the panel as training and test sets, holding out the latest ``test_weeks`` dates."""
    sales, store_weeks = materialize_panel_inputs(spark, data_dir)
    return train_test_split(
        assemble_panel(sales, store_weeks), cutoff_date(sales, test_weeks)
    )


def load_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest valid feed report for each key."""
    return materialize(standing_reports(usable_reports(read_feed(spark, data_dir))))


def load_daily_sales_with_factors(
    spark: SparkSession, data_dir: str, sales: DataFrame, deal: Partitioner = undealt
) -> DataFrame:
    """Aggregate sales by store and date, then join the factors. Aggregating first avoids joining every sales row."""
    daily_sales = materialize(aggregate_store_days(sales))
    return deal(daily_sales).join(
        load_store_weeks(spark, data_dir, daily_sales, deal), STORE_WEEK_KEY, "left"
    )


def load_profiles(
    spark: SparkSession, data_dir: str, deal: Partitioner = undealt
) -> DataFrame:
    """Build a profile for every store in the sales history."""
    return build_profiles_from_daily(
        load_daily_sales_with_factors(
            spark, data_dir, clean(deal(read_sales(spark, data_dir))), deal
        )
    )


def materialize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the profiles of all stores in the sales history."""
    with whole_stores(read_sales(spark, data_dir)) as partitioner:
        return materialize(load_profiles(spark, data_dir, partitioner))


def load_profiles_with_store_type(
    spark: SparkSession, data_dir: str, deal: Partitioner = undealt
) -> DataFrame:
    """Load the complete store profiles and add ``store_type``."""
    store_type = lookup(
        "type_encoded", {code: name for name, code in TYPE_CODES.items()}
    )
    return complete_profiles(load_profiles(spark, data_dir, deal)).withColumn(
        "store_type", store_type
    )
