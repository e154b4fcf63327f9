from itertools import product

import numpy as np
import pytest

from tillbook.operators.segmentation import ward


def _assert_nearest_neighbours(points: np.ndarray, sizes: np.ndarray) -> None:
    clusters = ward._Clusters(np.arange(len(points)), sizes, points.T)
    costs = (
        np.square(points[:, None] - points).sum(axis=2)
        * np.outer(sizes, sizes)
        / np.add.outer(sizes, sizes)
    )
    np.fill_diagonal(costs, np.inf)
    nearest_indices, min_costs = ward._find_nearest(
        clusters, clusters.take(slice(5, -5))
    )
    assert list(nearest_indices) == list(costs[:, 5:-5].argmin(axis=1))
    np.testing.assert_allclose(min_costs, costs[:, 5:-5].min(axis=1), rtol=1e-12)


def test_search_computes_few_exact_costs_for_random_points(monkeypatch):
    rng = np.random.default_rng(0)
    computed_costs = []
    original_costs = ward._costs

    def costs_spy(*clusters):
        computed_costs.append(original_costs(*clusters))
        return computed_costs[-1]

    monkeypatch.setattr(ward, "_costs", costs_spy)
    _assert_nearest_neighbours(rng.normal(size=(500, 10)), rng.integers(1, 9, 500))
    assert sum(batch.size for batch in computed_costs) == 2 * 500


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_search_handles_ties_and_floating_point_cancellation(offset):
    grid = np.random.default_rng(0).permutation(list(product(range(7), repeat=3)))
    _assert_nearest_neighbours(grid + offset, np.ones(len(grid), int))
