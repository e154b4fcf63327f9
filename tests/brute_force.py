"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

import math
from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pandas as pd


def isolation_scores(
    train_points: np.ndarray, test_points: np.ndarray, n_trees: int = 200
) -> np.ndarray:
    rng = np.random.default_rng(7)

    def average_path_length(n: int) -> float:
        return 2 * sum(1 / i for i in range(2, n + 1))

    def path_lengths(sample: np.ndarray, indices: np.ndarray, depth: int) -> np.ndarray:
        if depth == 8 or len(sample) < 2 or not np.ptp(sample, axis=0).any():
            return np.full(len(indices), depth + average_path_length(len(sample)))
        feature = rng.choice(np.flatnonzero(np.ptp(sample, axis=0)))
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        result = np.empty(len(indices))
        for compare in (np.less, np.greater_equal):
            mask = compare(test_points[indices, feature], threshold)
            result[mask] = path_lengths(
                sample[compare(sample[:, feature], threshold)], indices[mask], depth + 1
            )
        return result

    samples = (rng.choice(train_points, 256, replace=False) for _ in range(n_trees))
    mean_depth = np.mean(
        [path_lengths(sample, np.arange(len(test_points)), 0) for sample in samples],
        axis=0,
    )
    return 2 ** (-mean_depth / average_path_length(256))


def sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def best_kmeans_inertia(points: np.ndarray, k: int, n_starts: int) -> float:
    rng, inertias = np.random.default_rng(7), []
    for _ in range(n_starts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(50):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(sum_of_squares(points, labels))
    return min(inertias)


def ward_labels(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return Ward cluster labels, numbered in order of each cluster's first point."""
    sse_cache: dict[tuple, float] = {}

    def sse(members: tuple) -> float:
        if members not in sse_cache:
            cluster_points = points[list(members)]
            sse_cache[members] = (
                (cluster_points - cluster_points.mean(axis=0)) ** 2
            ).sum()
        return sse_cache[members]

    clusters = [(i,) for i in range(len(points))]
    while len(clusters) > n_clusters:
        pair = min(
            combinations(clusters, 2),
            key=lambda ab: sse(ab[0] + ab[1]) - sse(ab[0]) - sse(ab[1]),
        )
        clusters = sorted(
            [cluster for cluster in clusters if cluster not in pair]
            + [pair[0] + pair[1]]
        )
    labels = np.empty(len(points), int)
    for label, members in enumerate(clusters):
        labels[list(members)] = label
    return labels


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        distances, same_cluster = (
            np.linalg.norm(points - point, axis=1),
            labels == label,
        )
        if same_cluster.sum() > 1:
            intra_dist = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            inter_dist = min(
                distances[labels == other].mean() for other in set(labels) - {label}
            )
            scores[i] = (
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if intra_dist or inter_dist
                else 0
            )
    return scores


def adjusted_rand(labels_a, labels_b) -> float:
    same_cluster = np.array(
        [
            (a == c, b == d)
            for (a, b), (c, d) in combinations(zip(labels_a, labels_b), 2)
        ]
    )
    n_pairs_a, n_pairs_b = same_cluster.sum(axis=0)
    expected = n_pairs_a * n_pairs_b / len(same_cluster)
    return (same_cluster.all(axis=1).sum() - expected) / (
        (n_pairs_a + n_pairs_b) / 2 - expected
    )


def shapley_values(value_fn, n_players: int) -> np.ndarray:
    """Return each player's marginal contribution to ``value_fn(coalition)``, averaged over all permutations."""
    values = np.zeros(n_players)
    for player in range(n_players):
        for size in range(n_players):
            for coalition in combinations(set(range(n_players)) - {player}, size):
                gain = value_fn({*coalition, player}) - value_fn(set(coalition))
                values[player] += gain / (n_players * math.comb(n_players - 1, size))
    return values


def ward_merges(points: np.ndarray) -> list[tuple]:
    """Repeatedly merge the lowest-cost pair and return (step, target cluster, source cluster, size, cost) rows."""
    members = {i: [i] for i in range(len(points))}
    merges = []
    centroids = points.astype(float)
    sizes = np.ones(len(points))
    costs = np.full((len(points), len(points)), np.inf)

    def update_costs(cluster_id: int) -> None:
        others = np.array([other for other in members if other != cluster_id], int)
        weights = (
            sizes[cluster_id] * sizes[others] / (sizes[cluster_id] + sizes[others])
        )
        sse_increase = weights * ((centroids[others] - centroids[cluster_id]) ** 2).sum(
            axis=1
        )
        costs[np.minimum(others, cluster_id), np.maximum(others, cluster_id)] = (
            sse_increase.round(10)
        )

    for cluster_id in members:
        update_costs(cluster_id)
    while len(members) > 1:
        target, source = divmod(int(costs.argmin()), len(points))
        members[target] += members.pop(source)
        merges.append(
            (
                len(merges) + 1,
                target,
                source,
                len(members[target]),
                costs[target, source],
            )
        )
        centroids[target], sizes[target] = points[members[target]].mean(axis=0), len(
            members[target]
        )
        costs[source] = costs[:, source] = np.inf
        update_costs(target)
    return merges


def changepoint_bounds(
    values: np.ndarray, min_weeks: int, penalty_factor: float = 3.0
) -> list[int]:
    """Find the optimal segment boundaries of a series by exhaustive search."""

    def segmentations(start: int) -> list[list[int]]:
        ends = range(start + min_weeks, len(values) - min_weeks + 1)
        return [[start, len(values)]] + [
            [start, *rest] for end in ends for rest in segmentations(end)
        ]

    penalty = penalty_factor * math.log(len(values)) * values.var()
    candidates = segmentations(0)
    segment_sse = {
        (a, b): (b - a) * values[a:b].var()
        for a, b in combinations(range(len(values) + 1), 2)
    }
    costs = [
        sum(map(segment_sse.get, pairwise(seg))) + penalty * (len(seg) - 2)
        for seg in candidates
    ]
    min_cost = min(costs)
    return min(
        (len(seg), seg)
        for seg, cost in zip(candidates, costs)
        if cost <= min_cost * (1 + 1e-9) + 1e-20
    )[1]


def fixed_effects_regression(
    df: pd.DataFrame, terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit OLS with series and date dummies; return the terms' coefficients and store-clustered standard errors."""
    dummies = [
        pd.get_dummies(df.groupby(keys).ngroup())
        for keys in (["store", "dept"], ["week_date"])
    ]
    design = np.hstack([df[terms], *dummies]).astype(float)
    design_pinv = np.linalg.pinv(design, rcond=1e-11)
    coefficients = design_pinv @ df.weekly_sales.to_numpy()
    residuals = df.weekly_sales.to_numpy() - design @ coefficients
    influences = (
        pd.DataFrame((design_pinv[: len(terms)] * residuals).T)
        .groupby(df.store.to_numpy())
        .sum()
        .to_numpy()
    )
    return coefficients[: len(terms)], np.sqrt(
        (influences**2).sum(axis=0) * len(influences) / (len(influences) - 1)
    )


def exponentially_weighted_forecasts(
    examples: pd.DataFrame, cutoff_date: date
) -> pd.DataFrame:
    """Forecast by refitting weighted least squares for every department and date after ``cutoff_date``."""
    forecasts = []
    for (dept, day), test in examples[examples.week_date > cutoff_date].groupby(
        ["dept", "week_date"]
    ):
        train = examples[(examples.dept == dept) & (examples.week_date < day)]
        x_train, x_test = [
            df.filter(like="sales_").assign(intercept=1.0).to_numpy()
            for df in (train, test)
        ]
        sqrt_weights = np.sqrt(
            [0.5 ** ((day - train_date).days / 91) for train_date in train.week_date]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(
            x_train * sqrt_weights[:, None], train.weekly_sales * sqrt_weights
        )
        forecast = (
            np.maximum(x_test @ coefficients, 0)
            if len(train) >= 30 and rank == 4
            else test.sales_roll4
        )
        keys = test[["store", "dept", "week_date"]]
        forecasts.append(
            keys.assign(actual=test.weekly_sales, n_train=len(train), forecast=forecast)
        )
    return pd.concat(forecasts)
