import numpy as np
import pytest
from tests.builders import create_df
from tillbook.operators.segmentation import profiles, validity


def create_points_df(spark, points, labels=None):
    labels = [0] * len(points) if labels is None else labels
    rows = [
        (store, list(point), int(label))
        for store, (point, label) in enumerate(zip(points, labels))
    ]
    return create_df(spark, rows, "store long, point array<double>, label int")


def make_blobs(n_points: int, cluster_std: float) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    labels = rng.choice(4, n_points, p=[0.55, 0.3, 0.13, 0.02])
    return (
        rng.normal(size=(4, 5))[labels] + cluster_std * rng.normal(size=(n_points, 5)),
        labels,
    )


@pytest.mark.parametrize(
    "pairs", [["ax", "ax", "by", "cz"], ["ax", "ax"], ["ax", "by"], ["ax"]]
)
def test_adjusted_rand_index_is_one_for_identical_clusterings_with_different_labels(
    spark, pairs
):
    labels_df = create_df(
        spark, [tuple(pair) for pair in pairs], "first string, second string"
    )
    assert validity.compute_adjusted_rand_index(
        labels_df, "first", "second"
    ).collect() == [(len(pairs), 1.0, "Strong agreement")]


def test_non_default_cluster_count_gets_unique_generic_names(spark):
    clusters_df = create_df(
        spark, [(0, 5.0), (1, 5.0), (2, 1.0)], "cluster int, avg_weekly_sales double"
    )
    segments_df = profiles.label_segments_by_sales(clusters_df, "cluster").orderBy(
        "cluster"
    )
    assert [row.segment for row in segments_df.collect()] == [
        "Segment 2",
        "Segment 3",
        "Segment 1",
    ]
