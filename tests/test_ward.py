from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.builders import create_df
from tests.running import Results
from tillbook.columns import PROFILE_METRICS
from tillbook.operators.ranking import with_positions
from tillbook.operators.segmentation import cells, ward
from tillbook.operators.segmentation.ward import WardTree
from tillbook.plans.segmentation import scaled_store_profile, ward_merge_tree
from tillbook.session import create_local_dataframe, map_concurrently
from tillbook.sources.storage import materialize

RANDOM = np.random.default_rng(5)
GRID = np.array(list(product(range(4), repeat=2)), float)

# Each case is (points, tile size). The grid cases have many tied costs, and a third of their points are identical.
CASES = {
    "a thousand in tiles": (RANDOM.normal(size=(1000, 10)), 500),
    "ties in one tile": (
        RANDOM.permutation(np.vstack([GRID, GRID[:4], *[GRID[7]] * 10])),
        100,
    ),
    "ties in tiles": (RANDOM.permutation(np.vstack([GRID, *[GRID[7]] * 8])), 5),
    "one point": (np.ones((1, 3)), 2),
}


def _build_tree(spark, points: np.ndarray, tile_size: int) -> WardTree:
    leaves = [(leaf_id, 1, point.tolist()) for leaf_id, point in enumerate(points)]
    return WardTree.grow(
        create_df(spark, leaves, "name long, size long, centre array<double>"),
        tile_size,
    )


def _labels(merges: list[tuple], n_clusters: int) -> np.ndarray:
    roots = np.arange(len(merges) + 1)
    for _, target_id, source_id, *_ in merges[: max(len(roots) - n_clusters, 0)]:
        roots[roots == source_id] = target_id
    return np.unique(roots, return_inverse=True)[1]


@pytest.fixture(scope="module")
def trees(spark):
    return dict(
        zip(
            CASES,
            map_concurrently(
                spark, lambda case: _build_tree(spark, *case), CASES.values()
            ),
        )
    )


@pytest.fixture(scope="module")
def results(trees):
    cuts = {
        (name, n): partial(tree.cut, n) for name, tree in trees.items() for n in (4, 20)
    }
    return Results(cuts | {name: tree.merges for name, tree in trees.items()})


@pytest.mark.parametrize("name", CASES)
def test_merges_and_cuts_match_brute_force(trees, results, name):
    expected = brute_force.ward_merges(CASES[name][0])
    assert bool(trees[name].rounds) == name.endswith("in tiles")
    np.testing.assert_allclose(
        results[name].sort_values("merge_no"), np.reshape(expected, (-1, 5)), atol=1e-8
    )
    for n_clusters in (4, 20):
        assert list(results[name, n_clusters].sort_values("name").cluster) == list(
            _labels(expected, n_clusters)
        )


def _assert_cell_search_matches_brute_force(
    spark, points: np.ndarray, sizes: np.ndarray, depth: int, tile_size: int
) -> None:
    """Assert that the cell-based search returns the same neighbours and costs as an all-pairs comparison."""
    clusters = create_local_dataframe(
        spark, name=np.arange(len(points)), size=sizes, centre=list(points)
    )
    spatial_index = cells.Cells.fit(clusters, "name", "centre", depth + 1)
    null_columns = {"nearest": lit(None).cast("long"), "cost": lit(None).cast("double")}
    clusters = materialize(
        clusters.withColumns(null_columns | {"cell": spatial_index.of("centre")})
    )
    actual = (
        ward._with_neighbours(clusters, spatial_index, depth, tile_size)
        .toPandas()
        .sort_values("name")
    )
    costs = (
        np.square(points[:, None] - points).sum(axis=2)
        * np.outer(sizes, sizes)
        / np.add.outer(sizes, sizes)
    )
    np.fill_diagonal(costs, np.inf)
    assert list(actual.nearest) == list(costs.argmin(axis=1))
    np.testing.assert_allclose(actual.cost, costs.min(axis=1), rtol=1e-12)


def test_search_prunes_distant_cells_without_missing_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(1)
    query_counts = []
    original_offers = ward._offers

    def offers_spy(queries_df, *args):
        query_counts.append(queries_df.count())
        return original_offers(queries_df, *args)

    monkeypatch.setattr(ward, "_offers", offers_spy)
    _assert_cell_search_matches_brute_force(
        spark, rng.normal(size=(2000, 3)), np.ones(2000, int), depth=5, tile_size=60
    )
    n_same_cell, n_cross_cell = query_counts
    assert n_same_cell == 2000 and 0 < n_cross_cell < 2 * 2000


def test_large_cluster_finds_small_neighbour_several_cells_away(spark):
    rng = np.random.default_rng(1)
    _assert_cell_search_matches_brute_force(
        spark,
        rng.normal(size=(2000, 3)),
        rng.integers(1, 50, 2000),
        depth=5,
        tile_size=60,
    )


@pytest.mark.parametrize(
    "offset, depth",
    [(0, 2), (1e7, 6)],
    ids=["crowded cells", "lone points far from the origin"],
)
def test_breaks_cost_ties_by_lowest_cluster_id_across_cells(spark, offset, depth):
    points = np.random.default_rng(2).permutation(
        list(product(range(6), repeat=2))
    ) + float(offset)
    _assert_cell_search_matches_brute_force(
        spark, points, np.ones(36, int), depth, tile_size=4
    )


def test_tree_built_with_cell_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ward, "TILES_WITHOUT_CELLS", 1)
    points = (
        np.random.default_rng(3).normal(size=(120, 3))
        + 100 * (np.arange(120) % 2)[:, None]
    )
    merges = _build_tree(spark, points, 50).merges().toPandas().sort_values("merge_no")
    np.testing.assert_allclose(merges, brute_force.ward_merges(points), atol=1e-8)


def test_empty_input_returns_no_merges_or_clusters(spark):
    tree = _build_tree(spark, np.zeros((0, 2)), 2)
    assert tree.merges().collect() == tree.cut(4).collect() == []


def test_job_merge_costs_add_up_to_total_sum_of_squares(spark, messy_dir, tmp_path):
    tree_job = partial(ward_merge_tree, out_dir=str(tmp_path), n_clusters=3)
    profile_job = scaled_store_profile
    job_results = Results(
        {job: partial(job, spark, messy_dir) for job in (tree_job, profile_job)}
    )
    stores = job_results[profile_job].sort_values("store")
    merges = job_results[tree_job].sort_values("merge_no")
    expected = brute_force.ward_merges(stores[PROFILE_METRICS].to_numpy())
    assert list(merges.joined_cluster) == [
        stores.store.iloc[source_id] for _, _, source_id, *_ in expected
    ]
    assert merges.cost.sum() == pytest.approx(
        (stores[PROFILE_METRICS] ** 2).sum().sum()
    )
    clusters = (
        spark.read.parquet(str(tmp_path / "store_clusters")).orderBy("store").collect()
    )
    assert clusters == list(zip(stores.store, _labels(expected, 3)))


def test_numbers_rows_across_range_partitions_with_skewed_and_null_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sizes = {None: 40, "hot": 500, "lone": 1}
    expected = [
        (name, 3 * position, position, size)
        for name, size in sizes.items()
        for position in range(size)
    ]
    df = create_df(
        session, [row[:2] for row in reversed(expected)], "name string, value long"
    )
    assert (
        with_positions(df, ["value"], by=["name"]).orderBy("name", "value").collect()
        == expected
    )
