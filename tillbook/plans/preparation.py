"""Jobs that load, validate, clean and enrich the raw sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from tillbook.columns import (
    FACTOR_CHANGES,
    LAG_FEATURES,
    MARKDOWNS,
    SALES_KEY,
    STORE_WEEK_KEY,
)
from tillbook.operators.layout import Partitioner, whole_stores
from tillbook.operators.preparation import cleaning, features, imputation, quality
from tillbook.operators.sampling import first_stores
from tillbook.plans.inputs import load_panel, load_sales, build_panel_from_sales
from tillbook.session import run_concurrently
from tillbook.sources import uploads
from tillbook.sources.schemas import CSV_SOURCES, FEATURES, SALES
from tillbook.sources.storage import Output, materialize
from tillbook.sources.tables import (
    read_features,
    read_sales,
    read_stores,
    read_upload_lines,
)


def _count_nulls_before_imputation(
    spark: SparkSession, data_dir: str, tallies: DataFrame
) -> DataFrame:
    return quality.merged_null_counts(
        tallies, read_stores(spark, data_dir), read_features(spark, data_dir), "before"
    )


def _build_panel_from_aggregates(
    spark: SparkSession, data_dir: str, tallies: DataFrame, deal: Partitioner
) -> DataFrame:
    sales = cleaning.select_valid_sales(tallies)
    return build_panel_from_sales(spark, data_dir, deal(sales), sales, deal)


def load_master_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the three sources into one panel, keeping all sales rows, including invalid ones.

    Reports the row count and the date range as ``extent``.
    """
    raw_sales = read_sales(spark, data_dir)
    panel = cleaning.merge_sources(
        raw_sales, read_stores(spark, data_dir), read_features(spark, data_dir)
    )
    # The joins neither add nor drop rows, so the row count and date range can be computed from sales alone.
    summary = quality.extent(cleaning.with_week_date(raw_sales))
    Output.for_job(spark, "load_master_panel", out_dir).report(extent=summary)
    return panel


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    floor: float = 0.0
) -> DataFrame:
    """Deduplicate the raw sales by store, department and date, and clip amounts below ``floor``.

    Rows without a parseable date or a finite amount are written to ``quarantine`` with a rejection reason.
    """
    raw_sales = read_sales(spark, data_dir)
    Output.for_job(spark, "clean_sales", out_dir).write(
        "quarantine", cleaning.rejected_rows(raw_sales)
    )
    return cleaning.clean(raw_sales, floor)


def preprocess_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    floor: float = 0.0
) -> DataFrame:
    """Build the modelling panel: cleaned sales with store, economic, calendar and lag features.

    Writes ``panel`` for downstream stages and rejected rows to ``quarantine``. Reports negative
    amounts and per-column null counts before and after imputation.
    """
    output = Output.for_job(spark, "preprocess_panel", out_dir)
    raw_sales = read_sales(spark, data_dir)

    def write_panel() -> DataFrame:
        panel = output.write(
            "panel",
            _build_panel_from_aggregates(
                spark, data_dir, sales_aggregates, partitioner
            ),
        )
        output.report(nulls_after=quality.null_counts(panel, "after"))
        return panel

    def audit_sources() -> None:
        output.write("quarantine", cleaning.rejected_rows(raw_sales))
        nulls_before = _count_nulls_before_imputation(spark, data_dir, sales_aggregates)
        output.report(
            negative_amounts=quality.negative_amounts(sales_aggregates),
            nulls_before=nulls_before,
        )

    with whole_stores(raw_sales) as partitioner:
        sales_aggregates = materialize(
            cleaning.deduplicate_with_quality_counts(partitioner(raw_sales), floor)
        )
        return run_concurrently(spark, write_panel, audit_sources)[0]


def impute_store_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing markdowns, economic indicators, temperatures and fuel prices for each store and week."""
    store_dates = cleaning.trading_days(read_sales(spark, data_dir))
    factors = imputation.factor_calendar(store_dates, read_features(spark, data_dir))
    return imputation.impute_with_chain_median(imputation.impute_within_store(factors))


def store_factor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion spend and changes in economic indicators for each store and week."""
    factors = impute_store_factors(spark, data_dir)
    return features.with_factor_changes(factors).select(
        *STORE_WEEK_KEY, *FACTOR_CHANGES
    )


def store_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each store's type and size as model features."""
    return features.encode_stores(read_stores(spark, data_dir))


def sales_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-row and four-row sales lags and the rolling mean of the previous four rows per series."""
    lagged = features.with_lag_features(load_sales(spark, data_dir))
    return lagged.select(*SALES_KEY, "weekly_sales", *LAG_FEATURES)


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates, duplicate keys, unknown stores and negative amounts in the raw sources."""
    stores = read_stores(spark, data_dir)
    sales_quality = quality.source_quality(
        read_sales(spark, data_dir), stores, SALES_KEY, col("weekly_sales") < 0
    )
    factor_quality = quality.source_quality(
        read_features(spark, data_dir), stores, STORE_WEEK_KEY, least(*MARKDOWNS) < 0
    )
    return sales_quality.select(lit(SALES.name).alias("source"), "*").unionByName(
        factor_quality.select(lit(FEATURES.name).alias("source"), "*")
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the joined sources and in the imputed panel."""
    raw_sales = read_sales(spark, data_dir)
    with whole_stores(raw_sales) as partitioner:
        sales_aggregates = materialize(
            cleaning.deduplicate_with_quality_counts(partitioner(raw_sales))
        )
        nulls_after = materialize(
            quality.null_counts(
                _build_panel_from_aggregates(
                    spark, data_dir, sales_aggregates, partitioner
                ),
                "after",
            )
        )
    return _count_nulls_before_imputation(
        spark, data_dir, sales_aggregates
    ).unionByName(nulls_after)


def panel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of every numeric panel column."""
    with whole_stores(read_sales(spark, data_dir)) as partitioner:
        return materialize(
            quality.describe_numbers(load_panel(spark, data_dir, partitioner))
        )


def store_type_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store counts and size statistics, chain-wide and by store type."""
    return quality.describe_store_sizes(read_stores(spark, data_dir))


def demo_store_subset(
    spark: SparkSession, data_dir: str, *, n_stores: int = 10
) -> DataFrame:
    """Return the full cleaned history of the first ``n_stores`` stores as a sample for trial runs."""
    sales = load_sales(spark, data_dir)
    # Filter on literal store IDs so the predicate is pushed down to the Parquet scan, skipping other stores.
    return sales.filter(col("store").isin(first_stores(sales, n_stores)))


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the uploaded CSV lines that fail schema validation and write them to ``quarantine``."""
    validated = uploads.validate_lines(read_upload_lines(spark, data_dir))
    output = Output.for_job(spark, "csv_rejected_lines", out_dir)
    return output.write("quarantine", uploads.get_rejected_lines(validated))


def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded CSV files and join each upload's sales, stores and features.

    Appends accepted rows to ``merged_uploads``, which is returned, and rejected lines to
    ``quarantine``. Lines that are already stored are skipped, so reloading an upload is idempotent.
    """
    output = Output.for_job(spark, "ingest_csv_uploads", out_dir)
    validated = uploads.validate_lines(read_upload_lines(spark, data_dir))
    sales, stores, factors = (
        uploads.parse_accepted_lines(validated, source) for source in CSV_SOURCES
    )
    merged = cleaning.merge_sources(
        sales, uploads.deduplicate_store_lines(stores), factors, scope=["upload_id"]
    )
    output.append_new("quarantine", uploads.get_rejected_lines(validated), ["line_id"])
    return output.append_new("merged_uploads", merged, ["line_id"])
