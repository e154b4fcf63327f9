"""Demand forecasting and forecast evaluation jobs."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, row_number

from tillbook.columns import SALES_KEY, SERIES_KEY
from tillbook.functions.aggregates import mae, mape, rmse
from tillbook.operators.as_of import FactorTimeline
from tillbook.operators.forecasting import fine_tuning, holdout, outlook
from tillbook.operators.forecasting.ensembles import (
    BoostedTrees,
    RandomForest,
    TreeModel,
    sharing_training_set,
)
from tillbook.operators.forecasting.holdout import TEST_WEEKS
from tillbook.operators.forecasting.learning import Learner, Model, train, with_forecast
from tillbook.operators.forecasting.sarima import Sarima, forecast_holdout
from tillbook.operators.forecasting.shapley import explain_predictions
from tillbook.operators.layout import whole_stores
from tillbook.operators.preparation.features import assemble_panel, encode_stores
from tillbook.operators.preparation.quality import extent
from tillbook.operators.time_series.weekly_calendar import resample_to_weeks
from tillbook.plans.anomalies import detect_anomalies
from tillbook.plans.inputs import (
    load_train_test_panels,
    load_sales,
    materialize_panel,
    materialize_panel_inputs,
    materialize_sales,
)
from tillbook.session import create_local_dataframe, map_concurrently, run_concurrently
from tillbook.sources.storage import Output, materialize
from tillbook.sources.tables import read_features, read_stores

TOP_FEATURES = 15
PLANNING_WEEKS = 8
TREE_LEARNERS: Mapping[str, Learner] = {
    "random_forest": RandomForest(),
    "boosted_trees": BoostedTrees(),
}

# For jobs that retrain frequently: fewer, shallower trees, still trained on all rows.
QUICK_LEARNER = RandomForest(n_trees=16, max_depth=10, trees_per_part=4)


def _select_actuals_and_forecasts(
    forecasts: DataFrame, *extra_columns: str
) -> DataFrame:
    return forecasts.select(
        *SALES_KEY, col("weekly_sales").alias("actual"), "forecast", *extra_columns
    )


def _get_top_features(
    spark: SparkSession, models: Mapping[str, Model], top_n: int
) -> DataFrame:
    records = [
        (name, *item)
        for name, model in models.items()
        for item in model.importances().items()
    ]
    model_names, features, importances = zip(*records)
    importance_df = create_local_dataframe(
        spark, model=model_names, feature=features, importance=importances
    )
    rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("importance"), "feature")
    )
    ranked = importance_df.select(
        "model", rank.alias("feature_rank"), "feature", "importance"
    )
    return ranked.filter(col("feature_rank") <= top_n)


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_weeks: int = TEST_WEEKS,
) -> DataFrame:
    """Label sales on the latest ``test_weeks`` dates as the test set and earlier sales as the training set.

    Raises an error if there are fewer dates. Reports the row count and date range of both sets as ``split``.
    """
    sales = materialize_sales(spark, data_dir)
    labelled_sales = holdout.with_split(sales, holdout.cutoff_date(sales, test_weeks))
    Output.for_job(spark, "temporal_split", out_dir).report(
        split=extent(labelled_sales, ["split"])
    )
    return labelled_sales.select(*SALES_KEY, "weekly_sales", "split")


def baseline_forecast_metrics(
    spark: SparkSession, data_dir: str, *, test_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Evaluate the training mean and the lag features as baseline forecasts on the holdout set."""
    sales = materialize_sales(spark, data_dir)
    forecasts = holdout.benchmark_forecasts(
        sales, holdout.cutoff_date(sales, test_weeks)
    )
    return holdout.forecast_errors(forecasts, ["model"], decimals=2)


def cold_start_priors(
    spark: SparkSession, data_dir: str, *, test_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Forecast holdout series with no training history, using stores of the same type and size."""
    sales = materialize_sales(spark, data_dir)
    attributes = encode_stores(read_stores(spark, data_dir))
    return holdout.cold_start_forecasts(
        sales, attributes, holdout.cutoff_date(sales, test_weeks)
    )


def sarima_series_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon: int = TEST_WEEKS,
    model: Sarima = Sarima(),
    store: int | None = None,
    dept: int | None = None,
) -> DataFrame:
    """Fit a seasonal ARIMA model to every series and forecast its last ``horizon`` weeks.

    Writes and returns ``forecasts`` and reports per-series ``errors``. ``store`` and
    ``dept`` optionally filter the series.
    """
    output = Output.for_job(spark, "sarima_series_forecast", out_dir)
    weekly_sales = resample_to_weeks(load_sales(spark, data_dir, store, dept))
    forecasts = output.write(
        "forecasts", forecast_holdout(weekly_sales, horizon, model)
    )
    output.report(errors=holdout.forecast_errors(forecasts, [*SERIES_KEY, "method"]))
    return forecasts


def train_and_evaluate(
    learner: Learner, train_df: DataFrame, test_df: DataFrame, output: Output
) -> tuple[Model, DataFrame]:
    """Fit a model, save it as ``model``, write its ``forecasts`` and report their ``errors``."""
    model = train(learner, train_df)
    forecasts, _ = run_concurrently(
        output.spark,
        lambda: output.write(
            "forecasts", _select_actuals_and_forecasts(model.forecast(test_df))
        ),
        lambda: model.save(output.child("model")),
    )
    output.report(errors=holdout.forecast_errors(forecasts))
    return model, forecasts


def random_forest_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_weeks: int = TEST_WEEKS,
    learner: Learner = RandomForest(),
) -> DataFrame:
    """Train one random forest across all series in the panel and forecast the holdout weeks.

    Writes and returns ``forecasts``, reports their ``errors`` and saves the ``model``.
    """
    output = Output.for_job(spark, "random_forest_forecast", out_dir)
    _, forecasts = train_and_evaluate(
        learner, *load_train_test_panels(spark, data_dir, test_weeks), output
    )
    return forecasts


def boosted_trees_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_weeks: int = TEST_WEEKS,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Train gradient-boosted trees across all series in the panel and forecast the holdout weeks.

    Writes and returns ``forecasts``, reports their ``errors`` and saves the ``model``.
    """
    output = Output.for_job(spark, "boosted_trees_forecast", out_dir)
    _, forecasts = train_and_evaluate(
        learner, *load_train_test_panels(spark, data_dir, test_weeks), output
    )
    return forecasts


def forecast_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_FEATURES,
    models_dir: str | None = None,
    learners: Mapping[str, Learner] = TREE_LEARNERS,
) -> DataFrame:
    """Return the ``top_n`` features of each tree model, ranked by importance.

    Set ``models_dir`` to the ``out_dir`` of ``forecast_demand`` to load its saved models and skip training.
    """
    if models_dir is not None:
        models = [
            TreeModel.load(Output(spark, models_dir).child(f"{name}/model"))
            for name in learners
        ]
    else:
        with sharing_training_set(
            load_train_test_panels(spark, data_dir)[0]
        ) as train_df:
            models = map_concurrently(
                spark, lambda learner: train(learner, train_df), learners.values()
            )
    return _get_top_features(spark, dict(zip(learners, models)), top_n)


def rolling_eight_week_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_weeks: int = PLANNING_WEEKS,
    learner: Learner = QUICK_LEARNER,
) -> DataFrame:
    """Forecast the next ``n_weeks`` weeks for every series with a record on the latest sales date.

    Writes ``forecasts``, partitioned by that date as ``origin_date``. A rerun overwrites only the
    partition for its own origin date.
    """
    output = Output.for_job(spark, "rolling_eight_week_forecast", out_dir)
    sales, store_weeks = materialize_panel_inputs(spark, data_dir)
    origin_date = holdout.cutoff_date(sales, test_weeks=1)

    def build_future_store_weeks() -> DataFrame:
        timeline = FactorTimeline.build(store_weeks, output.child("factor_timeline"))
        return materialize(
            outlook.coming_store_weeks(
                timeline, read_features(spark, data_dir), origin_date, n_weeks
            )
        )

    def get_recent_sales() -> DataFrame:
        with whole_stores(sales) as partitioner:
            return materialize(outlook.recent_amounts(partitioner(sales), origin_date))

    # Finish these before training so their shuffle files and the training ones are not on disk at the same time.
    recent_sales, future_store_weeks = run_concurrently(
        spark, get_recent_sales, build_future_store_weeks
    )
    model = train(learner, assemble_panel(sales, store_weeks))
    forecasts = outlook.roll_forward(
        model, recent_sales, future_store_weeks, n_weeks
    ).withColumn("origin_date", lit(origin_date))
    stored_forecasts = output.replace_partitions("forecasts", forecasts, "origin_date")
    return stored_forecasts.filter(col("origin_date") == origin_date).drop(
        "origin_date"
    )


def weekly_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    test_weeks: int = TEST_WEEKS,
    learner: Learner = QUICK_LEARNER,
) -> DataFrame:
    """Run a walk-forward backtest: for each holdout date, train on all earlier rows and evaluate on that date.

    A date without earlier rows has ``n_train`` 0 and null error metrics.
    """
    panel = materialize_panel(spark, data_dir)

    def evaluate_fold(test_date: date) -> DataFrame:
        train_df, holdout_df = holdout.train_test_split(panel, test_date)
        n_train, train_mean = train_df.agg(count("*"), avg("weekly_sales")).first()
        test_df = holdout_df.filter(col("week_date") == test_date)
        null_forecast = lit(None).cast("double")
        forecasts = (
            train(learner, train_df).forecast(test_df)
            if n_train
            else with_forecast(test_df, null_forecast)
        )
        errors = (
            _select_actuals_and_forecasts(forecasts)
            .groupBy("week_date")
            .agg(
                lit(n_train).cast("long").alias("n_train"),
                count("*").alias("n_rows"),
                avg(F.abs(col("actual") - train_mean)).alias("baseline_mae"),
                rmse().alias("rmse"),
                mae().alias("mae"),
                mape().alias("mape"),
            )
        )
        return materialize(errors)

    return reduce(
        DataFrame.unionByName,
        map_concurrently(
            spark, evaluate_fold, holdout.holdout_dates(panel, test_weeks)
        ),
    )


def global_local_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_weeks: int = TEST_WEEKS,
    learner: Learner = QUICK_LEARNER,
) -> DataFrame:
    """Forecast the holdout set with a global model, then apply per-store adjustments.

    Writes and returns the global and adjusted ``forecasts``. Also writes ``store_adjustments``
    and reports each store's MAE before and after adjustment as ``store_errors``.
    """
    output = Output.for_job(spark, "global_local_forecast", out_dir)
    train_df, test_df = load_train_test_panels(spark, data_dir, test_weeks)
    model = train(learner, train_df)

    def with_global_forecast(df: DataFrame) -> DataFrame:
        return model.forecast(df).withColumnRenamed("forecast", "global_forecast")

    adjustments = output.write(
        "store_adjustments",
        fine_tuning.fit_store_adjustments(with_global_forecast(train_df)),
    )
    adjusted = fine_tuning.adjust_forecasts(with_global_forecast(test_df), adjustments)
    forecasts = output.write(
        "forecasts", _select_actuals_and_forecasts(adjusted, "global_forecast")
    )
    global_mae = avg(F.abs(col("global_forecast") - col("actual")))
    output.report(
        store_errors=forecasts.groupBy("store").agg(
            global_mae.alias("global_mae"), mae().alias("mae")
        )
    )
    return forecasts


def explain_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_weeks: int = TEST_WEEKS,
    model_dir: str | None = None,
    learner: BoostedTrees | RandomForest = BoostedTrees(),
) -> DataFrame:
    """Compute per-feature Shapley values and a text summary for each holdout forecast.

    Uses the random forest or boosted trees model saved in ``model_dir``. If none is given, trains the
    same model as ``boosted_trees_forecast`` by default and saves it as ``model``.
    """
    train_df, test_df = load_train_test_panels(spark, data_dir, test_weeks)
    if model_dir is None:
        model_output = Output.for_job(spark, "explain_forecasts", out_dir).child(
            "model"
        )
        train(learner, train_df).save(model_output)
    else:
        model_output = Output(spark, model_dir)
    return _select_actuals_and_forecasts(
        explain_predictions(model_output, test_df),
        "base_value",
        "contributions",
        "summary",
    )


def run_forecast_stage(
    panel: DataFrame,
    output: Output,
    test_weeks: int = TEST_WEEKS,
    learners: Mapping[str, Learner] = TREE_LEARNERS,
) -> DataFrame:
    """Fit all models on a materialized panel, write the stage's tables and return ``model_comparison``."""
    spark = panel.sparkSession
    cutoff = holdout.cutoff_date(panel, test_weeks)

    def evaluate_learners() -> list[tuple[Model, DataFrame]]:
        train_df, test_df = holdout.train_test_split(panel, cutoff)
        with sharing_training_set(train_df) as shared_train_df:
            return map_concurrently(
                spark,
                lambda name: train_and_evaluate(
                    learners[name], shared_train_df, test_df, output.child(name)
                ),
                learners,
            )

    learner_results, sarima_forecasts, _ = run_concurrently(
        spark,
        evaluate_learners,
        lambda: output.child("sarima").write(
            "forecasts", forecast_holdout(resample_to_weeks(panel), test_weeks)
        ),
        lambda: output.report(
            split=extent(holdout.with_split(panel, cutoff), ["split"])
        ),
    )
    models = {name: model for name, (model, _) in zip(learners, learner_results)}
    forecasts = {"sarima": sarima_forecasts} | {
        name: df for name, (_, df) in zip(learners, learner_results)
    }
    labelled_forecasts = [
        df.select(lit(name).alias("model"), "actual", "forecast")
        for name, df in forecasts.items()
    ]
    tables = output.report(
        model_comparison=holdout.forecast_errors(
            reduce(DataFrame.unionByName, labelled_forecasts), ["model"], decimals=2
        ),
        feature_importance=_get_top_features(spark, models, TOP_FEATURES),
    )
    return tables["model_comparison"]


def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_weeks: int = TEST_WEEKS,
    learners: Mapping[str, Learner] = TREE_LEARNERS,
) -> DataFrame:
    """Cap anomalies, then compare seasonal ARIMA and the tree models on the holdout weeks.

    Writes each model's ``forecasts``, and each fitted tree ``model``, to a directory named after the model.
    Reports ``split``, ``feature_importance`` and ``model_comparison``.
    """
    output = Output.for_job(spark, "forecast_demand", out_dir)
    detect_anomalies(spark, data_dir, output.path("anomalies"), strategy="cap")
    comparison = run_forecast_stage(
        output.read("anomalies/treated_panel"), output, test_weeks, learners
    )
    return comparison.select("model", "n_rows", "rmse", "mae", "mape")
