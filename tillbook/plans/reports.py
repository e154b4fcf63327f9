"""Jobs that compute chart data and KPIs for the management scorecard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tillbook.columns import STORE_WEEK_KEY
from tillbook.functions.aggregates import SMALL_AMOUNT, mape
from tillbook.functions.labels import CHAIN_SCOPE
from tillbook.operators.forecasting import holdout
from tillbook.operators.forecasting.ensembles import RandomForest, TreeModel
from tillbook.operators.forecasting.learning import Learner, train
from tillbook.operators.influences.promotions import markdown_effect
from tillbook.operators.preparation import distributions
from tillbook.operators.segmentation.methods import methods_used
from tillbook.operators.segmentation.profiles import store_profiles
from tillbook.operators.segmentation.segments import segmented_stores
from tillbook.operators.segmentation.silhouette import EXACT_UP_TO, silhouette_report
from tillbook.operators.time_series.seasonality import holiday_lift
from tillbook.plans.inputs import (
    load_sales,
    materialize_panel,
    materialize_sales,
    with_store_type,
)
from tillbook.session import run_concurrently
from tillbook.sources.storage import Output, materialize


def sales_histogram(
    spark: SparkSession, data_dir: str, *, n_bins: int = distributions.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of weekly sales with equal-width bins."""
    return distributions.histogram(
        materialize(load_sales(spark, data_dir).select("weekly_sales")), n_bins
    )


def sales_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of weekly sales for each store type."""
    return distributions.box_plot_stats(
        with_store_type(spark, data_dir, materialize_sales(spark, data_dir)),
        "store_type",
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly sales percentiles for the chain and each department in a single pass."""
    return distributions.sketch_quantiles(load_sales(spark, data_dir))


def store_dept_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each store's department sales against the chain average to identify underperformers."""
    return distributions.index_against_chain(load_sales(spark, data_dir))


def _compute_forecast_mape(
    panel: DataFrame, learner: Learner, model_dir: str | None
) -> tuple[float | None, float | None]:
    if panel.select("week_date").distinct().count() <= holdout.TEST_WEEKS:
        return None, None
    train_df, test_df = holdout.train_test_split(panel, holdout.cutoff_date(panel))
    model = (
        train(learner, train_df)
        if model_dir is None
        else TreeModel.load(Output(panel.sparkSession, model_dir))
    )
    forecasts = model.forecast(test_df).withColumnRenamed("weekly_sales", "actual")
    return forecasts.agg(mape(), mape(above=SMALL_AMOUNT)).first()


def _compute_segment_silhouette(
    panel: DataFrame, output: Output, max_exact_silhouettes: int
) -> float | None:
    stores = materialize(segmented_stores(store_profiles(panel)))
    output.report(methods=methods_used(stores, silhouette=max_exact_silhouettes))
    return (
        silhouette_report(stores, "segment", max_exact_silhouettes)
        .agg(F.max("silhouette"))
        .first()[0]
    )


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    learner: Learner = RandomForest(),
    model_dir: str | None = None,
    max_exact_silhouettes: int = EXACT_UP_TO,
) -> DataFrame:
    """Return one row of KPIs: average sales, holiday and markdown lift, forecast MAPE and silhouette score.

    A metric is null when there is insufficient data. To skip training, point ``model_dir`` to a model saved by
    ``random_forest_forecast``. Above ``max_exact_silhouettes`` stores, the silhouette score is
    approximate; the ``methods`` report records which method was used.
    """
    output = Output.for_job(spark, "kpi_summary", out_dir)
    panel = materialize_panel(spark, data_dir)
    (overall_mape, large_amount_mape), silhouette = run_concurrently(
        spark,
        lambda: _compute_forecast_mape(panel, learner, model_dir),
        lambda: _compute_segment_silhouette(panel, output, max_exact_silhouettes),
    )
    is_chain = col("scope") == CHAIN_SCOPE
    holiday_lift_df = holiday_lift(panel).filter(is_chain).select("lift_pct")
    markdown_uplift_df = (
        markdown_effect(panel)
        .filter(is_chain & (col("channel") == "any"))
        .select("uplift")
    )
    store_weeks = panel.groupBy(*STORE_WEEK_KEY).agg(
        F.sum("weekly_sales").alias("total"), count("*").alias("n_rows")
    )
    averages = store_weeks.agg(
        (F.sum("total") / F.sum("n_rows")).alias("avg_weekly_sales"),
        avg("total").alias("avg_store_week_sales"),
    )
    return averages.withColumns(
        {
            "holiday_lift_pct": holiday_lift_df.scalar(),
            "markdown_uplift": markdown_uplift_df.scalar(),
            "forecast_mape": lit(overall_mape).cast("double"),
            "forecast_mape_over_500": lit(large_amount_mape).cast("double"),
            "silhouette": lit(silhouette).cast("double"),
        }
    )
