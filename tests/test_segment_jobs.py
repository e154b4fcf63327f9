"""Tests for the store segmentation jobs and the downstream jobs that must be consistent with them."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.running import Results
from tillbook.columns import PROFILE_METRICS
from tillbook.operators.influences.factors import EXTERNAL_FACTORS
from tillbook.operators.segmentation.methods import APPROXIMATIONS
from tillbook.operators.segmentation.profiles import SEGMENT_NAMES
from tillbook.plans import segmentation, segmentation_sql
from tillbook.plans.factors import factor_correlation_by_segment
from tillbook.plans.feed_sql import MERGE_SALES_FEED
from tillbook.plans.preparation_sql import CLEAN_SALES, PREPROCESS_PANEL
from tillbook.plans.strategy import formulate_segment_strategy
from tillbook.sources.storage import Output


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Output(spark, str(tmp_path_factory.mktemp("segments")))


@pytest.fixture(scope="module")
def results(spark, medium_dir, output):
    return Results(
        {
            "sweep": partial(
                segmentation.cluster_count_sweep,
                spark,
                medium_dir,
                sizes=[2, 3, 5, 500],
            ),
            "segments": partial(
                segmentation.segment_stores,
                spark,
                medium_dir,
                output.folder,
                sweep=True,
            ),
            "strategy": partial(
                formulate_segment_strategy, spark, medium_dir, output.path("strategy")
            ),
            "correlations": partial(factor_correlation_by_segment, spark, medium_dir),
            "ward": partial(segmentation.ward_store_clusters, spark, medium_dir),
            "estimate": partial(segmentation.approx_silhouette, spark, medium_dir),
        }
    )


@pytest.fixture(scope="module")
def later_results(spark, medium_dir, output, results):
    """Run the downstream jobs both from the saved ``segment_stores`` output and from scratch."""
    output.write(
        "labels_only", output.read("store_segments").select("store", "segment")
    )
    evaluate = partial(segmentation.evaluate_segmentation, spark, medium_dir)
    assign = partial(segmentation.assign_saved_segments, spark, medium_dir)
    return Results(
        {
            "evaluation": partial(evaluate, output.path("exact")),
            "approximation": partial(
                evaluate,
                output.path("approximate"),
                max_ward_leaves=40,
                max_exact_silhouettes=40,
            ),
            "stored evaluation": partial(
                evaluate, clustering_path=output.path("labels_only")
            ),
            "assigned": assign,
            "assigned by stored model": partial(assign, model_dir=output.path("model")),
        }
    )


@pytest.fixture(scope="module")
def stores(results, medium_dir):
    """Return the SQL reference store profiles that have no nulls, joined to their cluster labels."""
    labels = results["segments"][["store", "cluster", "ward_cluster", "segment"]]
    complete_profiles = (
        run_sql(segmentation_sql.STORE_PROFILE, medium_dir).to_pandas().dropna()
    )
    assert sorted(labels.store) == sorted(complete_profiles.store)
    return complete_profiles.merge(labels).set_index("store").sort_index()


@pytest.fixture(scope="module")
def scale(stores):
    metrics = stores[PROFILE_METRICS]
    return lambda pdf: (
        (pdf[PROFILE_METRICS] - metrics.mean()) / metrics.std(ddof=0)
    ).to_numpy()


def nearest_segments(points, stores, scale) -> list[str]:
    centroids = stores.groupby("segment").mean()
    return list(
        centroids.index[
            np.linalg.norm(points[:, None] - scale(centroids), axis=2).argmin(axis=1)
        ]
    )


def test_clusters_converge_with_low_inertia_and_are_named_by_sales(stores, scale):
    points = scale(stores)
    assert nearest_segments(points, stores, scale) == list(stores.segment)
    inertia = brute_force.sum_of_squares(points, stores.cluster.to_numpy())
    assert inertia <= 1.02 * brute_force.best_kmeans_inertia(points, 4, n_starts=20)
    assert (
        tuple(stores.groupby("segment").avg_weekly_sales.mean().sort_values().index)
        == SEGMENT_NAMES
    )


def test_ward_clusters_match_brute_force(results, stores, scale):
    expected = list(brute_force.ward_labels(scale(stores), 4))
    assert (
        list(stores.ward_cluster)
        == list(results["ward"].sort_values("store").ward_cluster)
        == expected
    )


def test_sweep_scores_each_feasible_cluster_count(results, stores, scale):
    sweep = results["sweep"].sort_values("k")
    assert list(sweep.k) == [2, 3, 5] and set(sweep.n_stores) == {len(stores)}
    expected = [
        brute_force.best_kmeans_inertia(scale(stores), k, n_starts=10) for k in sweep.k
    ]
    np.testing.assert_allclose(sweep.inertia, expected, rtol=0.05)
    assert sweep.is_best.equals(sweep.silhouette == sweep.silhouette.max())


def test_approx_silhouette_is_close_to_exact(results, medium_dir):
    exact = (
        run_sql(segmentation_sql.SILHOUETTE_BY_GROUP, medium_dir)
        .to_pandas()
        .set_index("store_type")
    )
    estimate = results["estimate"].set_index("store_type")
    np.testing.assert_allclose(
        estimate, exact.loc[estimate.index, estimate.columns], atol=0.02
    )


def test_evaluation_is_consistent_with_segments(later_results, stores, scale):
    scores = later_results["evaluation"].set_index("segment").sort_index()
    scored_stores = stores.assign(
        silhouette=brute_force.silhouettes(scale(stores), stores.cluster.to_numpy())
    )
    type_counts = (
        scored_stores.groupby("segment")
        .type_encoded.value_counts()
        .unstack(fill_value=0)[[2, 1, 0]]
    )

    expected = scored_stores.groupby("segment").silhouette.agg(["size", "mean", "min"])
    np.testing.assert_allclose(
        scores[["n_stores", "mean_silhouette", "min_silhouette"]], expected, atol=5.1e-5
    )
    np.testing.assert_allclose(
        scores.silhouette, scored_stores.silhouette.mean(), atol=5.1e-5
    )
    np.testing.assert_array_equal(scores[["type_a", "type_b", "type_c"]], type_counts)
    np.testing.assert_allclose(
        scores.purity, (type_counts.max(axis=1) / type_counts.sum(axis=1)).mean()
    )
    np.testing.assert_allclose(
        scores.adjusted_rand,
        brute_force.adjusted_rand(stores.cluster, stores.ward_cluster),
    )


def test_jobs_select_methods_by_size_limit_and_report_them(later_results, output):
    def read_methods(job_dir: str) -> dict[str, str]:
        return dict(
            output.read(f"{job_dir}/methods").select("step", "method").collect()
        )

    assert (
        read_methods(".")
        == read_methods("exact")
        == {"ward": "exact", "silhouette": "exact"}
    )
    assert read_methods("approximate") == APPROXIMATIONS
    exact, approximate = (
        later_results[name].sort_values("segment")
        for name in ("evaluation", "approximation")
    )
    np.testing.assert_allclose(
        approximate.mean_silhouette, exact.mean_silhouette, atol=0.02
    )


def test_segment_stores_writes_sweep_when_enabled(results, output):
    sweep_df = output.read("cluster_count_sweep").drop("is_best")
    assert sorted(row.k for row in sweep_df.collect()) == [2, 3, 4, 5, 6, 7]
    assert_same_rows(
        sweep_df.where("k IN (2, 3, 5)").toArrow(),
        results.table("sweep").drop_columns(["is_best"]),
    )


def test_previous_segments_are_loaded_from_saved_model(
    spark, results, stores, output, medium_dir, tmp_path
):
    low_store, high_store = (
        stores.avg_weekly_sales[stores.segment == SEGMENT_NAMES[i]].idxmax()
        for i in (0, -1)
    )
    remapped_id = when(col("store") == int(high_store), int(low_store)).when(
        col("store") == int(low_store), 10**6
    )
    for name in ("dept_sales", "stores", "store_features", "sales_feed"):
        source_df = spark.read.parquet(f"{medium_dir}/{name}.parquet")
        source_df.withColumn(
            "store", remapped_id.otherwise(col("store"))
        ).write.parquet(str(tmp_path / f"{name}.parquet"))
    assigned_df = segmentation.assign_saved_segments(
        spark, str(tmp_path), model_dir=output.path("model")
    )
    remapped_df = assigned_df.where(col("store").isin(int(low_store), 10**6)).orderBy(
        "store"
    )
    assert remapped_df.select("previous_segment", "has_moved").collect() == [
        (SEGMENT_NAMES[0], True),
        (None, False),
    ]


def test_stability_is_null_for_saved_clustering_without_ward_labels(later_results):
    stability_cols = ["adjusted_rand", "verdict"]
    recomputed = later_results.table("evaluation")
    stored = later_results.table("stored evaluation")
    assert_same_rows(
        stored.drop_columns(stability_cols), recomputed.drop_columns(stability_cols)
    )
    assert all(stored[name].null_count == len(SEGMENT_NAMES) for name in stability_cols)


def test_updated_stores_are_assigned_to_nearest_saved_centroid(
    later_results, stores, scale, medium_dir
):
    updated_profiles = run_sql(
        segmentation_sql.STORE_PROFILE.replace(CLEAN_SALES, MERGE_SALES_FEED),
        medium_dir,
    )
    updated_profiles = updated_profiles.to_pandas().dropna().sort_values("store")
    assigned = later_results["assigned"].set_index("store").sort_index()

    np.testing.assert_allclose(
        assigned.avg_weekly_sales, updated_profiles.avg_weekly_sales
    )
    assert list(assigned.segment) == nearest_segments(
        scale(updated_profiles), stores, scale
    )
    assert assigned.previous_segment.dropna().equals(stores.segment)
    assert assigned.has_moved.equals(
        assigned.previous_segment.fillna(assigned.segment) != assigned.segment
    )
    assert_same_rows(
        later_results.table("assigned by stored model"), later_results.table("assigned")
    )


def test_strategy_is_consistent_with_segments(results, stores, output):
    strategy = results["strategy"].set_index("segment").loc[list(SEGMENT_NAMES)]
    metric_cols = [
        "avg_weekly_sales",
        "holiday_lift",
        "avg_markdown",
        "avg_unemployment",
    ]
    means = stores.groupby("segment").mean().loc[strategy.index]
    np.testing.assert_allclose(strategy[metric_cols], means[metric_cols], atol=0.0051)
    assert list(strategy.pricing_advice) == [
        "markdown_driven",
        "markdown_driven",
        "premium",
        "premium",
    ]
    for name in (
        "strategy/inventory",
        "strategy/pricing",
        "strategy/marketing",
        "segment_summary",
    ):
        assert sorted(row.segment for row in output.read(name).collect()) == sorted(
            SEGMENT_NAMES
        )


def test_correlations_are_consistent_with_segments(results, stores, medium_dir):
    panel = (
        run_sql(PREPROCESS_PANEL, medium_dir)
        .to_pandas()
        .join(stores.segment, on="store", how="inner")
    )
    actual = results["correlations"].set_index("segment")
    for segment, group in panel.groupby("segment"):
        expected = [
            group.store.nunique(),
            len(group),
            *group[list(EXTERNAL_FACTORS)].corrwith(group.weekly_sales),
        ]
        np.testing.assert_allclose(actual.loc[segment], expected, atol=0.00051)
