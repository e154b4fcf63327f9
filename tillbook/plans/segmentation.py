"""Jobs for store profiling, clustering and cluster evaluation.

Exact silhouette scores, and exact Ward clustering in the worst case, are quadratic in the number of stores. Above
``max_ward_leaves`` stores, Ward's method merges k-means micro-clusters instead of individual stores,
and above ``max_exact_silhouettes`` stores, silhouette scores are approximated. The jobs take both limits as
parameters and record the methods used in the ``methods`` report.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit

from tillbook.columns import PROFILE_METRICS
from tillbook.functions.labels import lookup
from tillbook.operators.layout import whole_stores
from tillbook.operators.preparation.cleaning import clean
from tillbook.operators.preparation.features import SIZE_BUCKETS, encode_stores
from tillbook.operators.preparation.feed import upsert_reports
from tillbook.operators.ranking import top_ranked
from tillbook.operators.segmentation import clustering, profiles, validity
from tillbook.operators.segmentation.clustering import MAX_WARD_LEAVES
from tillbook.operators.segmentation.methods import methods_used
from tillbook.operators.segmentation.segments import (
    N_SEGMENTS,
    SegmentModel,
    learn_segments,
    locate_stores,
)
from tillbook.operators.segmentation.silhouette import (
    EXACT_UP_TO,
    silhouette_report,
    store_silhouettes,
)
from tillbook.operators.segmentation.ward import TILE_SIZE, WardTree
from tillbook.plans.inputs import (
    load_daily_sales_with_factors,
    load_profiles,
    load_latest_reports,
    load_profiles_with_store_type,
    materialize_profiles,
)
from tillbook.session import run_concurrently
from tillbook.sources.storage import Output, materialize
from tillbook.sources.tables import read_stores
from tillbook.sources.tables import read_sales

SWEEP_SIZES = range(2, 8)
SWEEP_STARTS = 10


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten per-store metrics used by the segmentation and strategy jobs."""
    return load_profiles(spark, data_dir)


def _load_points_with_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    with whole_stores(read_sales(spark, data_dir)) as partition_by_store:
        profiles_with_type = materialize(
            load_profiles_with_store_type(spark, data_dir, partition_by_store)
        )
    _, points = locate_stores(profiles_with_type)
    return points


def scaled_store_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the complete store profiles so that all features have equal weight in distance calculations.

    Saves the ``scaling`` for reuse on new profiles and reports stores with incomplete profiles as ``left_out``.
    """
    output = Output.for_job(spark, "scaled_store_profile", out_dir)
    all_profiles = materialize(store_profile(spark, data_dir))
    scaler, points = locate_stores(all_profiles)
    scaler.save(output)
    output.report(left_out=profiles.incomplete_profiles(all_profiles))
    return scaler.transform(points).select("store", *PROFILE_METRICS)


def _sweep_cluster_counts(
    points: DataFrame, sizes: Sequence[int], max_exact_silhouettes: int
) -> DataFrame:
    n_distinct = clustering.count_distinct_points(points)
    models = clustering.best_kmeans(
        points, [k for k in sizes if k < n_distinct], SWEEP_STARTS
    )
    if not models:
        schema = (
            "k int, n_stores long, inertia double, silhouette double, is_best boolean"
        )
        return points.sparkSession.createDataFrame([], schema)

    labelled = points.select("store", "point")
    for k, model in models.items():
        labelled = clustering.assign_clusters(labelled, model).withColumnRenamed(
            "cluster", str(k)
        )
    scores = (
        store_silhouettes(
            materialize(labelled), [str(k) for k in models], max_exact_silhouettes
        )
        .groupBy(col("grouping").cast("int").alias("k"))
        .agg(count("*").alias("n_stores"), avg("silhouette").alias("silhouette"))
    )
    inertia = lookup(
        "k", {k: model.summary.trainingCost for k, model in models.items()}
    )
    return top_ranked(scores, [desc("silhouette"), "k"], len(models), "place").select(
        "k",
        "n_stores",
        inertia.alias("inertia"),
        "silhouette",
        (col("place") == 1).alias("is_best"),
    )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sizes: Sequence[int] = SWEEP_SIZES,
    max_exact_silhouettes: int = EXACT_UP_TO,
) -> DataFrame:
    """Compute inertia and silhouette score for each cluster count, and flag the highest silhouette score.

    Above ``max_exact_silhouettes`` stores, the score is approximate; ``methods`` records which method was used.
    """
    points = _load_points_with_store_type(spark, data_dir)
    output = Output.for_job(spark, "cluster_count_sweep", out_dir)
    output.report(methods=methods_used(points, silhouette=max_exact_silhouettes))
    return _sweep_cluster_counts(points, sizes, max_exact_silhouettes)


def ward_store_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_clusters: int = N_SEGMENTS,
    max_ward_leaves: int = MAX_WARD_LEAVES,
) -> DataFrame:
    """Run Ward hierarchical clustering on the stores as a cross-check of the segmentation.

    Above ``max_ward_leaves`` stores, k-means pre-clustering runs first; ``methods`` records whether it was used.
    """
    points = _load_points_with_store_type(spark, data_dir)
    Output.for_job(spark, "ward_store_clusters", out_dir).report(
        methods=methods_used(points, ward=max_ward_leaves)
    )
    return clustering.ward_clusters(points, n_clusters, max_ward_leaves)


def ward_merge_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_clusters: int = N_SEGMENTS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build the full Ward dendrogram, with one row per merge. The result is exact for any number of stores.

    A cluster is identified by its lowest store ID, and ``cost`` is the increase in within-cluster sum of squares.
    Writes ``merges`` (returned) and ``store_clusters``, the assignments from cutting the tree at ``n_clusters``.
    No task holds more than twice ``tile_size`` clusters at a time.
    """
    output = Output.for_job(spark, "ward_merge_tree", out_dir)
    tree = WardTree.grow(
        clustering.single_stores(_load_points_with_store_type(spark, data_dir)),
        tile_size,
    )
    column_mapping = {
        "kept": "kept_cluster",
        "joined": "joined_cluster",
        "size": "n_stores",
    }
    merges, _ = run_concurrently(
        spark,
        lambda: output.write(
            "merges", tree.merges().withColumnsRenamed(column_mapping)
        ),
        lambda: output.write(
            "store_clusters", tree.cut(n_clusters).toDF("store", "ward_cluster")
        ),
    )
    return merges


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the store profiles per size bucket and label the buckets by sales rank."""
    encoded_profiles = encode_stores(
        load_profiles_with_store_type(spark, data_dir)
    ).dropna(subset=["size_bucket"])
    return profiles.label_segments_by_sales(
        profiles.mean_profiles(encoded_profiles, "size_bucket"),
        lookup("size_bucket", SIZE_BUCKETS),
    )


def cluster_validity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin and Calinski-Harabasz scores, using store type as the cluster label."""
    return validity.separation_scores(
        _load_points_with_store_type(spark, data_dir), "store_type"
    )


def silhouette_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store type's exact silhouette score, which measures its separation from the other types.

    The cost is quadratic in the number of stores; ``approx_silhouette`` is the linear alternative.
    """
    return silhouette_report(
        _load_points_with_store_type(spark, data_dir),
        "store_type",
        exact_up_to=math.inf,
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each store type's silhouette score, for chains too large to compute all pairwise distances."""
    return silhouette_report(
        _load_points_with_store_type(spark, data_dir), "store_type", exact_up_to=0
    ).drop("min_silhouette")


def type_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the size buckets against the store types and measure their purity."""
    return validity.type_crosstab(
        encode_stores(read_stores(spark, data_dir)), "size_bucket"
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index (chance-corrected agreement) between store type and size bucket."""
    return validity.compute_adjusted_rand_index(
        encode_stores(read_stores(spark, data_dir)), "type_encoded", "size_bucket"
    )


def _cluster_kmeans_and_ward(
    all_profiles: DataFrame, n_segments: int, max_ward_leaves: int
) -> tuple[SegmentModel | None, DataFrame]:
    scaler, points = locate_stores(materialize(all_profiles))
    (model, kmeans_df), ward_df = run_concurrently(
        points.sparkSession,
        lambda: learn_segments(scaler, points, n_segments),
        lambda: clustering.ward_clusters(points, n_segments, max_ward_leaves),
    )
    return model, kmeans_df.join(ward_df, "store")


def run_segmentation_stage(
    all_profiles: DataFrame,
    output: Output,
    n_segments: int = N_SEGMENTS,
    sweep: bool = False,
    max_ward_leaves: int = MAX_WARD_LEAVES,
    max_exact_silhouettes: int = EXACT_UP_TO,
) -> DataFrame:
    """Segment stores by their profiles, write the stage's tables and return ``store_segments``."""
    model, segmented = _cluster_kmeans_and_ward(
        all_profiles, n_segments, max_ward_leaves
    )
    limits = {"ward": max_ward_leaves} | (
        {"silhouette": max_exact_silhouettes} if sweep else {}
    )

    def write_tables() -> DataFrame:
        stores = output.write("store_segments", segmented)
        summary = profiles.label_segments_by_sales(
            profiles.mean_profiles(stores, "cluster"), "cluster"
        )
        output.report(segment_summary=summary, methods=methods_used(stores, **limits))
        if sweep:
            output.report(
                cluster_count_sweep=_sweep_cluster_counts(
                    stores, SWEEP_SIZES, max_exact_silhouettes
                )
            )
        return stores

    def save_model() -> None:
        if model is not None:
            model.save(output.child("model"))

    return run_concurrently(output.spark, write_tables, save_model)[0]


def segment_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_segments: int = N_SEGMENTS,
    sweep: bool = False,
    max_ward_leaves: int = MAX_WARD_LEAVES,
    max_exact_silhouettes: int = EXACT_UP_TO,
) -> DataFrame:
    """Cluster the stores with k-means and Ward's method, and label the k-means segments by sales rank.

    Writes ``store_segments`` with the full profiles, reports ``segment_summary`` and saves the
    ``model``. With ``sweep``, it also reports inertia and silhouette scores for two to seven clusters.
    ``methods`` records whether the store count exceeds the limits for exact Ward clustering and silhouette scores.
    """
    output = Output.for_job(spark, "segment_stores", out_dir)
    all_profiles = materialize_profiles(spark, data_dir)
    stores = run_segmentation_stage(
        all_profiles, output, n_segments, sweep, max_ward_leaves, max_exact_silhouettes
    )
    return stores.select(
        "store",
        "total_sales",
        "avg_weekly_sales",
        "store_size",
        "cluster",
        "ward_cluster",
        "segment",
    )


def run_evaluation_stage(
    points: DataFrame,
    output: Output,
    max_exact_silhouettes: int = EXACT_UP_TO,
    **limits,
) -> DataFrame:
    """Evaluate materialized, segmented points and return ``segment_scores``; ``limits`` come from upstream steps."""
    comparison_col = "ward_cluster" if "ward_cluster" in points.columns else None
    return output.report(
        segment_scores=validity.evaluate_clustering(
            points, "segment", comparison_col, max_exact_silhouettes
        ),
        methods=methods_used(points, silhouette=max_exact_silhouettes, **limits),
    )["segment_scores"]


def evaluate_segmentation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clustering_path: str | None = None,
    max_ward_leaves: int = MAX_WARD_LEAVES,
    max_exact_silhouettes: int = EXACT_UP_TO,
) -> DataFrame:
    """Evaluate the segments for cohesion, alignment with store types and stability.

    ``clustering_path`` points to a Parquet table with ``store`` and ``segment`` to evaluate instead of
    fitting a new segmentation. The stability metrics are null unless it also has ``ward_cluster``.
    Reports ``segment_scores`` and ``methods``, which records whether exact or approximate methods were used.
    """
    output = Output.for_job(spark, "evaluate_segmentation", out_dir)
    if clustering_path is None:
        _, points = _cluster_kmeans_and_ward(
            materialize_profiles(spark, data_dir), N_SEGMENTS, max_ward_leaves
        )
        return run_evaluation_stage(
            materialize(points), output, max_exact_silhouettes, ward=max_ward_leaves
        )
    saved_segments = spark.read.parquet(clustering_path).dropna(subset=["segment"])
    label_cols = [
        name for name in ("segment", "ward_cluster") if name in saved_segments.columns
    ]
    points = _load_points_with_store_type(spark, data_dir).join(
        saved_segments.select("store", *label_cols), "store"
    )
    return run_evaluation_stage(materialize(points), output, max_exact_silhouettes)


def assign_saved_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign stores to the existing segments, using profiles that include the live feed's sales.

    The model is loaded from ``model_dir``, as saved by ``segment_stores``. If none is given, a ``model``
    is first fitted on historical sales and saved. The feed's sales are never used for fitting.
    ``previous_segment`` is the assignment saved with the model, or null if the store had none.
    """

    def load_or_fit_model() -> SegmentModel | None:
        if model_dir is not None:
            return SegmentModel.load(Output(spark, model_dir))
        fitted_model, _ = learn_segments(
            *locate_stores(materialize_profiles(spark, data_dir))
        )
        if fitted_model is None:
            return None
        model_output = Output.for_job(spark, "assign_saved_segments", out_dir).child(
            "model"
        )
        fitted_model.save(model_output)
        return SegmentModel.load(model_output)

    def rebuild_profiles() -> DataFrame:
        raw_sales = read_sales(spark, data_dir)
        latest_reports = load_latest_reports(spark, data_dir)
        with whole_stores(
            raw_sales.select("store").union(latest_reports.select("store"))
        ) as partition_by_store:
            sales = upsert_reports(
                clean(partition_by_store(raw_sales)), partition_by_store(latest_reports)
            )
            return materialize(
                profiles.build_profiles_from_daily(
                    load_daily_sales_with_factors(
                        spark, data_dir, sales, partition_by_store
                    )
                )
            )

    model, current_profiles = run_concurrently(
        spark, load_or_fit_model, rebuild_profiles
    )
    if model is None:
        schema = "store long, avg_weekly_sales double, previous_segment string, segment string, has_moved boolean"
        return spark.createDataFrame([], schema)
    has_moved = coalesce(col("segment") != col("previous_segment"), lit(False))
    assignments = model.assign(current_profiles).join(
        model.members.withColumnRenamed("segment", "previous_segment"), "store", "left"
    )
    return assignments.select(
        "store",
        "avg_weekly_sales",
        "previous_segment",
        "segment",
        has_moved.alias("has_moved"),
    )
