"""Jobs that relate sales to external factors: economic indicators, weather and promotions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from tillbook.columns import SALES_KEY, SERIES_KEY, STORE_WEEK_KEY
from tillbook.functions.dates import friday_on_or_after, is_friday
from tillbook.operators.influences import factors, performance, promotions
from tillbook.operators.influences.factors import EXTERNAL_FACTORS, REGRESSION_FEATURES
from tillbook.operators.influences.leads import MAX_LEAD_WEEKS, lead_correlations
from tillbook.operators.influences.pricing import price_signals
from tillbook.operators.layout import whole_stores
from tillbook.operators.preparation.cleaning import with_week_date
from tillbook.operators.preparation.features import with_markdown_total, with_markdowns
from tillbook.operators.preparation.imputation import (
    factor_calendar,
    impute_with_chain_median,
    impute_within_store,
)
from tillbook.operators.sampling import SEED, sample_rows
from tillbook.operators.segmentation.profiles import store_profiles
from tillbook.operators.segmentation.segments import segmented_stores
from tillbook.operators.time_series.weekly_calendar import daily_totals
from tillbook.plans.inputs import (
    load_panel,
    load_sales,
    build_panel_from_sales,
    materialize_sales,
    with_store_type,
)
from tillbook.plans.preparation import store_factor_changes
from tillbook.session import run_concurrently
from tillbook.sources.storage import Output, materialize
from tillbook.sources.tables import read_features

MATRIX_COLUMNS = tuple(
    sorted([*EXTERNAL_FACTORS, "is_holiday", "store_size", "weekly_sales"])
)
SAMPLE_SIZE = 50_000
FORETOLD_SIGNALS = ("sales", "cpi", "unemployment")


def _correlations_by_type(panel: DataFrame) -> DataFrame:
    return factors.sales_correlations(
        panel.dropna(subset=["store_type"]), ["store_type"]
    )


def factor_correlation_matrix(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = MATRIX_COLUMNS
) -> DataFrame:
    """Compute pairwise correlations between sales, external factors, store size and the holiday flag."""
    return factors.correlation_matrix(load_panel(spark, data_dir), columns)


def factor_correlation_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales with each external factor, grouped by store type."""
    return _correlations_by_type(load_panel(spark, data_dir))


def factor_correlation_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales with each external factor, grouped by learned store segment."""
    panel = build_panel_from_sales(spark, data_dir, materialize_sales(spark, data_dir))
    segments = materialize(
        segmented_stores(store_profiles(panel)).select("store", "segment")
    )
    segment_sizes = segments.groupBy("segment").agg(count("*").alias("n_stores"))
    return segment_sizes.join(
        factors.sales_correlations(panel.join(segments, "store"), ["segment"]),
        "segment",
    )


def factor_regression(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = REGRESSION_FEATURES
) -> DataFrame:
    """Estimate each factor's effect on sales, controlling for the other factors, store size and store type."""
    sales = materialize_sales(spark, data_dir)
    with whole_stores(sales) as partition_by_store:
        return factors.regress_sales(
            build_panel_from_sales(
                spark, data_dir, partition_by_store(sales), deal=partition_by_store
            ),
            features,
        )


def regression_sample(
    spark: SparkSession, data_dir: str, *, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of complete panel rows for exploratory regression."""
    complete_rows = (
        load_panel(spark, data_dir)
        .select(*SALES_KEY, "weekly_sales", *REGRESSION_FEATURES)
        .dropna()
    )
    return sample_rows(materialize(complete_rows), SALES_KEY, size, seed)


def markdown_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sales uplift in weeks with a markdown, per channel and per store type."""
    sales = with_markdowns(load_sales(spark, data_dir), read_features(spark, data_dir))
    return promotions.markdown_effect(with_store_type(spark, data_dir, sales))


def _store_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by store and Saturday-to-Friday week, and join the markdowns reported for that Friday."""
    grouped = (
        load_sales(spark, data_dir)
        .withColumn("week_date", friday_on_or_after("week_date"))
        .groupBy(*STORE_WEEK_KEY)
    )
    totals = grouped.agg(
        F.sum("weekly_sales").alias("weekly_sales"),
        bool_or("is_holiday").alias("is_holiday"),
    )
    return with_markdowns(totals, read_features(spark, data_dir))


def markdown_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's incremental sales per markdown dollar in non-holiday weeks."""
    return promotions.markdown_return_by_store(_store_week_totals(spark, data_dir))


def markdown_timing(
    spark: SparkSession, data_dir: str, *, run_up_weeks: int = promotions.RUN_UP_WEEKS
) -> DataFrame:
    """Measure markdown uplift by the number of weeks until the next holiday.

    Chain-wide holidays are derived from both sales and store features, since the features extend past the sales dates.
    """
    totals = materialize(_store_week_totals(spark, data_dir))
    feature_holiday_flags = with_week_date(read_features(spark, data_dir)).select(
        friday_on_or_after("week_date"), "is_holiday"
    )
    holidays = promotions.chain_holidays(
        totals.select("week_date", "is_holiday").union(feature_holiday_flags)
    )
    return promotions.uplift_by_holiday_distance(totals, holidays, run_up_weeks)


def explain_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's deviation from chain-wide mean sales into size, type and external factor effects.

    The effects match those of ``factor_regression``. Also identifies each store's factor with the most negative
    contribution, and the department that underperforms most relative to the same department in other stores.
    """
    panel = materialize(
        load_panel(spark, data_dir)
        .select(*SERIES_KEY, "weekly_sales", *REGRESSION_FEATURES)
        .dropna()
    )
    return performance.decompose_sales_gaps(panel).join(
        performance.weakest_departments(panel), "store", "left"
    )


def weekly_price_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend raising, holding or lowering prices for each store-week based on price and unemployment indicators.

    ``is_imputed`` flags weeks for which the store has no published CPI or unemployment rate.
    """
    return price_signals(
        store_factor_changes(spark, data_dir), read_features(spark, data_dir)
    )


def find_leading_indicators(
    spark: SparkSession, data_dir: str, *, max_lead_weeks: int = MAX_LEAD_WEEKS
) -> DataFrame:
    """Find leading indicators of sales, CPI and unemployment, with their lead times in weeks.

    CPI and unemployment are targets because they are published with a delay. The candidate indicators are each
    store's total sales and imputed factors on Fridays. Correlations use week-over-week differences, since the
    levels share trend and seasonality.
    """
    daily_sales = materialize(
        daily_totals(load_sales(spark, data_dir), ["store"]).withColumnRenamed(
            "weekly_sales", "sales"
        )
    )
    imputed_factors = impute_with_chain_median(
        impute_within_store(
            factor_calendar(daily_sales, read_features(spark, data_dir))
        )
    )
    weekly_signals = daily_sales.filter(is_friday("week_date")).join(
        with_markdown_total(imputed_factors), STORE_WEEK_KEY
    )
    return lead_correlations(
        weekly_signals, FORETOLD_SIGNALS, ["sales", *EXTERNAL_FACTORS], max_lead_weeks
    )


def run_factor_stage(panel: DataFrame, output: Output) -> DataFrame:
    """Analyse a panel, write the stage's tables and return one row per external factor."""
    correlations, regression, _ = run_concurrently(
        panel.sparkSession,
        lambda: output.write("chain_correlations", factors.chain_correlations(panel)),
        lambda: output.write("regression", factors.regress_sales(panel)),
        lambda: output.write("type_correlations", _correlations_by_type(panel)),
    )
    coefficients = regression.select(col("feature").alias("factor"), "coefficient")
    return correlations.join(coefficients, "factor", "left").select(
        "factor",
        "correlation",
        "direction",
        "factor_rank",
        "coefficient",
        "implication",
    )


def analyze_external_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each external factor's sales correlation, regression coefficient and business implication.

    Writes ``chain_correlations``, ``type_correlations`` and ``regression``.
    """
    panel = materialize(
        load_panel(spark, data_dir).select(
            "store_type", "weekly_sales", *REGRESSION_FEATURES
        )
    )
    return run_factor_stage(
        panel, Output.for_job(spark, "analyze_external_factors", out_dir)
    )
