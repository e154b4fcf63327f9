"""End-to-end pipeline from the three raw sources to result tables, models and a run summary."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from tillbook import __version__
from tillbook.operators.forecasting.learning import Learner
from tillbook.operators.market_basket.association import TOP_RECOMMENDATIONS
from tillbook.operators.outliers.anomalies import require_treatment
from tillbook.operators.segmentation.clustering import MAX_WARD_LEAVES
from tillbook.operators.segmentation.profiles import store_profiles
from tillbook.operators.segmentation.silhouette import EXACT_UP_TO
from tillbook.plans.anomalies import anomaly_stage
from tillbook.plans.baskets import basket_stage
from tillbook.plans.factors import run_factor_stage
from tillbook.plans.forecasting import TREE_LEARNERS, run_forecast_stage
from tillbook.plans.preparation import preprocess_panel
from tillbook.plans.segmentation import run_evaluation_stage, run_segmentation_stage
from tillbook.plans.strategy import run_strategy_stage
from tillbook.plans.time_series import run_time_series_stage
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.schemas import CSV_SOURCES
from tillbook.sources.storage import Output
from tillbook.sources.tables import resolve_source_path

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


def _run_stage(
    output: Output, run_id: str, stage: Callable[[Output], object]
) -> Output:
    """Run a stage in its output directory, skipping it if the completion marker matches ``run_id``."""
    marker_path = output.path(FINISHED_MARKER)
    if files.read_text(output.spark, marker_path) == run_id:
        log.info("%s is up to date", output.folder)
        return output
    # Clear any stale marker first so that partial output from a failed run is not treated as complete.
    files.write_text(output.spark, marker_path, "")
    stage(output)
    files.write_text(output.spark, marker_path, run_id)
    return output


def _build_summary_section(
    name: str, df: DataFrame, item: Column, metrics: list[str]
) -> DataFrame:
    metric_columns = [col(metric).cast("double") for metric in metrics]
    section_df = df.select(
        lit(name).alias("section"), item.alias("item"), *metric_columns
    )
    return section_df.unpivot(["section", "item"], metrics, "metric", "value")


def _build_run_summary(output: Output) -> DataFrame:
    """Build a summary of key metrics from the run's output tables."""
    consensus = output.read("anomalies/method_counts").filter(
        col("method") == "consensus"
    )
    scores = ["silhouette", "davies_bouldin", "calinski_harabasz", "adjusted_rand"]
    evaluation = output.read("evaluation/segment_scores").agg(
        *[F.max(score).alias(score) for score in scores]
    )
    pairs = output.read("baskets/correlated_pairs").filter(
        col("pair_rank") <= TOP_RECOMMENDATIONS
    )
    sections = [
        _build_summary_section(
            "anomalies",
            consensus.withColumnRenamed("n_flagged", "flagged"),
            lit("all"),
            ["flagged"],
        ),
        _build_summary_section("segmentation", evaluation, lit("all"), scores),
        _build_summary_section(
            "forecast",
            output.read("forecasting/model_comparison"),
            col("model"),
            ["rmse", "mae", "mape"],
        ),
        _build_summary_section(
            "basket", pairs, format_string("%d-%d", "dept_a", "dept_b"), ["correlation"]
        ),
        _build_summary_section(
            "factors",
            output.read("factors/chain_correlations"),
            col("factor"),
            ["correlation"],
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def full_analytics_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strategy: str = "cap",
    learners: Mapping[str, Learner] = TREE_LEARNERS,
    max_ward_leaves: int = MAX_WARD_LEAVES,
    max_exact_silhouettes: int = EXACT_UP_TO,
) -> DataFrame:
    """Run every stage on the sources in ``data_dir`` and return the ``run_summary``.

    Each stage writes its tables and models to its own subdirectory of ``out_dir``. Stages downstream of
    anomaly detection use the treated sales, and independent stages run concurrently. A rerun skips
    stages already completed with the same source files and settings. The segmentation and evaluation stages
    report in ``methods`` whether the store count exceeds ``max_ward_leaves`` and ``max_exact_silhouettes``.
    """
    require_treatment(strategy)
    output = Output.for_job(spark, "full_analytics_run", out_dir)
    source_fingerprints = [
        files.get_fingerprint(spark, resolve_source_path(spark, data_dir, source))
        for source in CSV_SOURCES
    ]
    run_id = repr(
        [
            __version__,
            source_fingerprints,
            strategy,
            dict(learners),
            max_ward_leaves,
            max_exact_silhouettes,
        ]
    )

    def run(name: str, stage: Callable[[Output], object]) -> Output:
        return _run_stage(output.child(name), run_id, stage)

    preprocessed_panel = run(
        "preprocessing", lambda out: preprocess_panel(spark, data_dir, out.folder)
    ).read("panel")
    panel = run(
        "anomalies", lambda out: anomaly_stage(preprocessed_panel, out, strategy)
    ).read("treated_panel")

    def segment_stores(out: Output) -> DataFrame:
        return run_segmentation_stage(
            store_profiles(panel), out, max_ward_leaves=max_ward_leaves
        )

    def run_segmentation_pipeline() -> None:
        store_segments = run("segmentation", segment_stores).read("store_segments")
        run(
            "evaluation",
            lambda out: run_evaluation_stage(
                store_segments, out, max_exact_silhouettes
            ),
        )
        run("strategy", lambda out: run_strategy_stage(store_segments, out))

    run_concurrently(
        spark,
        lambda: run(
            "forecasting", lambda out: run_forecast_stage(panel, out, learners=learners)
        ),
        run_segmentation_pipeline,
        lambda: run("time_series", lambda out: run_time_series_stage(panel, out)),
        lambda: run("baskets", lambda out: basket_stage(panel, out)),
        lambda: run("factors", lambda out: run_factor_stage(panel, out)),
    )
    return output.report(run_summary=_build_run_summary(output))["run_summary"]
