"""Cluster validation metrics: separation, store type purity and stability."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    first,
    greatest,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillbook.functions.points import centroid, squared_distance
from tillbook.operators.preparation.features import TYPE_CODES
from tillbook.operators.segmentation.silhouette import EXACT_UP_TO, silhouette_report
from tillbook.session import create_local_dataframe, run_concurrently
from tillbook.sources.storage import materialize

# Limit the cluster count because Davies-Bouldin compares all pairs of centroids on the driver.
MAX_GROUPS = 10_000

STRONG_AGREEMENT = 0.6
MODERATE_AGREEMENT = 0.3


def _collect_cluster_stats(points_df: DataFrame, cluster_col: str) -> pa.Table:
    centroids_df = materialize(
        points_df.groupBy(cluster_col).agg(centroid("point").alias("centre"))
    )
    if centroids_df.count() > MAX_GROUPS:
        raise ValueError(
            f"{cluster_col} has more than {MAX_GROUPS} values, too many to be a segmentation"
        )
    distances_df = points_df.join(broadcast(centroids_df), cluster_col).withColumn(
        "squared", squared_distance("point", "centre")
    )
    stats_df = distances_df.groupBy(cluster_col).agg(
        F.count("*").alias("size"),
        first("centre").alias("centre"),
        avg(sqrt("squared")).alias("spread"),
        F.sum("squared").alias("sum_of_squares"),
    )
    return stats_df.toArrow()


def _davies_bouldin(centroids: np.ndarray, dispersions: np.ndarray) -> float:
    max_ratios = []
    for cluster_centroid, dispersion in zip(centroids, dispersions):
        distances = np.linalg.norm(centroids - cluster_centroid, axis=1)
        max_ratios.append(
            np.max(
                (dispersions + dispersion)
                / np.where(np.isclose(distances, 0), np.inf, distances)
            )
        )
    return float(np.mean(max_ratios))


def _calinski_harabasz(
    centroids: np.ndarray, sizes: np.ndarray, within_ss: float
) -> float:
    if np.isclose(np.sqrt(within_ss), 0):
        return 1.0
    between_ss = sizes @ (
        (centroids - np.average(centroids, axis=0, weights=sizes)) ** 2
    ).sum(axis=1)
    return float(
        between_ss * (sizes.sum() - len(sizes)) / (within_ss * (len(sizes) - 1))
    )


def separation_scores(points_df: DataFrame, cluster_col: str) -> DataFrame:
    """Return one row with the Davies-Bouldin (lower is better) and Calinski-Harabasz (higher is better) scores.

    Both are null unless there are at least two clusters and more stores than clusters.
    """
    cluster_stats = _collect_cluster_stats(points_df, cluster_col)
    sizes = cluster_stats["size"].to_numpy()
    centroids = np.array(cluster_stats["centre"].to_pylist())
    davies_bouldin = calinski_harabasz = None
    if 2 <= len(sizes) < sizes.sum():
        davies_bouldin = _davies_bouldin(centroids, cluster_stats["spread"].to_numpy())
        calinski_harabasz = _calinski_harabasz(
            centroids, sizes, cluster_stats["sum_of_squares"].to_numpy().sum()
        )
    return create_local_dataframe(
        points_df.sparkSession,
        n_stores=[int(sizes.sum())],
        n_groups=pa.array([len(sizes)], pa.int32()),
        davies_bouldin=pa.array([davies_bouldin], pa.float64()),
        calinski_harabasz=pa.array([calinski_harabasz], pa.float64()),
    )


def type_crosstab(stores_df: DataFrame, cluster_col: str) -> DataFrame:
    """Return each cluster's store counts by type, its dominant type's share, and the mean share as ``purity``."""
    counts = {
        f"type_{name.lower()}": count_if(col("type_encoded") == code)
        for name, code in TYPE_CODES.items()
    }
    valid_df = stores_df.dropna(subset=[cluster_col, "type_encoded"])
    crosstab_df = valid_df.groupBy(cluster_col).agg(
        *[count.alias(name) for name, count in counts.items()],
        (greatest(*counts.values()) / F.count("*")).alias("dominant_share"),
    )
    global_window = Window.partitionBy()
    return crosstab_df.withColumn("purity", avg("dominant_share").over(global_window))


def compute_adjusted_rand_index(
    stores_df: DataFrame, cluster_col_a: str, cluster_col_b: str
) -> DataFrame:
    """Return one row with the adjusted Rand index of two clusterings and an agreement label in ``verdict``.

    Pair counts are derived from the contingency table, without enumerating store pairs.
    """
    labels_df = stores_df.select(
        col(cluster_col_a).alias("a"), col(cluster_col_b).alias("b")
    ).dropna()
    contingency_df = labels_df.cube("a", "b").agg(F.count("*").alias("size"))
    size = col("size")
    has_a = isnotnull("a")
    has_b = isnotnull("b")

    def count_pairs(condition: Column) -> Column:
        return F.sum(when(condition, size * (size - 1) / 2))

    pairs_ab = count_pairs(has_a & has_b)
    n_pairs = count_pairs(~has_a & ~has_b)
    pairs_a = count_pairs(has_a & ~has_b)
    pairs_b = count_pairs(~has_a & has_b)
    # Multiply through by the total pair count so that the denominator is exactly 0 in degenerate cases.
    ari = try_divide(
        2 * (pairs_ab * n_pairs - pairs_a * pairs_b),
        pairs_a * (n_pairs - pairs_b) + pairs_b * (n_pairs - pairs_a),
    )
    score_df = contingency_df.agg(
        coalesce(F.max(size), lit(0)).alias("n_stores"),
        coalesce(ari, lit(1.0)).alias("adjusted_rand"),
    )
    return score_df.withColumn(
        "verdict",
        when(col("adjusted_rand") > STRONG_AGREEMENT, "Strong agreement")
        .when(col("adjusted_rand") > MODERATE_AGREEMENT, "Moderate agreement")
        .otherwise("Weak agreement"),
    )


def evaluate_clustering(
    points_df: DataFrame,
    cluster_col: str,
    reference_col: str | None = None,
    exact_up_to: int = EXACT_UP_TO,
) -> DataFrame:
    """Return all validation metrics, one row per cluster, with the overall metrics repeated on each row.

    Stability is the adjusted Rand index against the clustering in ``reference_col``, or null if none is
    given. Silhouette scores are approximate when there are more than ``exact_up_to`` stores.
    """
    silhouette_df, separation, stability = run_concurrently(
        points_df.sparkSession,
        lambda: materialize(silhouette_report(points_df, cluster_col, exact_up_to)),
        lambda: separation_scores(points_df, cluster_col).first(),
        lambda: (
            compute_adjusted_rand_index(points_df, cluster_col, reference_col)
            .first()
            .asDict()
            if reference_col
            else {}
        ),
    )
    return silhouette_df.join(
        type_crosstab(points_df, cluster_col), cluster_col
    ).select(
        cluster_col,
        "n_stores",
        "mean_silhouette",
        "min_silhouette",
        "type_a",
        "type_b",
        "type_c",
        "silhouette",
        lit(separation.davies_bouldin).cast("double").alias("davies_bouldin"),
        lit(separation.calinski_harabasz).cast("double").alias("calinski_harabasz"),
        "purity",
        lit(stability.get("adjusted_rand")).cast("double").alias("adjusted_rand"),
        lit(stability.get("verdict")).cast("string").alias("verdict"),
    )
