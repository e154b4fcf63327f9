"""Exact Ward hierarchical clustering at any scale, using rounds of reciprocal nearest neighbour merges.

Under Ward's cost, a merged cluster is never closer to a third cluster than the nearer of its two parts was
(Murtagh, 1983). Reciprocal nearest neighbours therefore merge regardless of other merges, and each round merges
all such pairs at once. Only clusters whose nearest neighbour was merged need a new search. Searches run in tiles
of bounded size and never materialize pairs as rows. Once the clusters fit in one tile, a single task finishes
the tree.

With many clusters, a search starts in the cluster's own spatial cell. It then visits only the cells whose members
are close enough to match the best cost found there, so the result equals that of a brute-force search.

A cluster is identified by the smallest ``name`` among its members. Cost ties are broken by the smaller names.
In a search, ``seekers`` are the query clusters and ``targets`` are their candidate neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillbook.operators.ranking import with_positions
from tillbook.operators.segmentation.cells import (
    Cells,
    to_coordinate_array,
    compute_tree_depth,
)
from tillbook.sources.storage import drop_materialized, materialize

TILE_SIZE = 2048
TILES_PER_TASK = 64
COSTS_PER_STEP = 2**15

# Costs are rounded to this many significant bits so that floating-point noise does not break ties.
COST_BITS = 44

# Relative safety margin subtracted from cost lower bounds; much larger than any rounding error.
BOUND_SLACK = 1e-10

# Up to this many tiles of clusters, one brute-force pass is faster than the two-pass cell search.
TILES_WITHOUT_CELLS = 8

CLUSTER_COLUMNS = ["name", "size", "centre", "height"]
MERGE_COLUMNS = ["kept", "joined", "size", "cost"]
MERGE_ORDER = ["cost", "kept", "joined"]


class _Clusters(NamedTuple):
    """Clusters sorted by ascending name; ``centre`` has one row per dimension."""

    name: np.ndarray
    size: np.ndarray
    centre: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Clusters":
        return cls(
            table["name"].to_numpy(),
            table["size"].to_numpy().copy(),
            to_coordinate_array(table["centre"]),
        )

    def take(self, indices: np.ndarray | slice) -> "_Clusters":
        return self._make(values[..., indices] for values in self)


def _steps(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split the rows of a cost matrix into batches that fit in the CPU cache."""
    batch_size = COSTS_PER_STEP // n_columns + 1
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _costs(firsts: _Clusters, seconds: _Clusters) -> np.ndarray:
    """Compute merge costs with NumPy broadcasting. Merging a cluster with itself has infinite cost."""
    sq_distances = sum(
        np.square(left - right) for left, right in zip(firsts.centre, seconds.centre)
    )
    mantissa, exponent = np.frexp(sq_distances / (1 / firsts.size + 1 / seconds.size))
    costs = np.ldexp(np.rint(mantissa * 2.0**COST_BITS), exponent - COST_BITS)
    return np.where(firsts.name == seconds.name, np.inf, costs)


def _estimate_nearest(
    seekers: _Clusters, targets: _Clusters
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each query cluster's nearest target using a matrix product.

    Return that target's index and a lower bound on the cost of all other targets.
    """
    query_sq, target_sq = (
        (1 - BOUND_SLACK) * np.square(side.centre).sum(axis=0)
        for side in (seekers, targets)
    )
    left = np.column_stack([-2 * seekers.centre.T, query_sq, np.ones_like(query_sq)])
    right = np.vstack([targets.centre, np.ones_like(target_sq), target_sq])
    self_idx = np.searchsorted(targets.name[:-1], seekers.name)
    is_target = targets.name[self_idx] == seekers.name
    inv_target_sizes = 1 / targets.size
    indices = np.zeros(len(left), int)
    runner_up = np.zeros(len(left))
    for batch in _steps(len(left), len(targets.name)):
        bounds = left[batch] @ right
        bounds /= np.add.outer(1 / seekers.size[batch], inv_target_sizes)
        bounds[is_target[batch], self_idx[batch][is_target[batch]]] = np.inf
        indices[batch] = bounds.argmin(axis=1)
        bounds[np.arange(len(bounds)), indices[batch]] = np.inf
        runner_up[batch] = bounds.min(axis=1)
    return indices, runner_up


def _find_nearest(
    seekers: _Clusters, targets: _Clusters
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and merge cost of each query cluster's lowest-cost target, excluding itself."""
    indices, runner_up = _estimate_nearest(seekers, targets)
    ambiguous = np.flatnonzero(~(_costs(seekers, targets.take(indices)) < runner_up))
    for batch in _steps(len(ambiguous), len(targets.name)):
        indices[ambiguous[batch]] = _costs(
            seekers.take(ambiguous[batch, None]), targets
        ).argmin(axis=1)
    return indices, _costs(seekers, targets.take(indices))


def _search_tile(tile: pa.Table) -> pa.Table:
    seekers, targets = [
        tile.filter(tile["seeks"].to_numpy() == is_query).sort_by("name")
        for is_query in (True, False)
    ]
    if not len(seekers) or not len(targets):
        return pa.table(
            {"name": tile["name"][:0], "cost": np.zeros(0), "nearest": tile["name"][:0]}
        )
    indices, costs = _find_nearest(_Clusters.of(seekers), _Clusters.of(targets))
    return pa.table(
        {
            "name": seekers["name"],
            "cost": costs,
            "nearest": targets["name"].take(indices),
        }
    )


def _merge_final_tile(last: pa.Table) -> pa.Table:
    """Run the remaining merge rounds within a single tile.

    A merge's ``line`` is its path to the root: the joined cluster, then each cluster it is merged into in turn.
    """
    last = last.sort_by("name")
    clusters = _Clusters.of(last)
    height = last["height"].to_numpy().copy()
    active = np.arange(len(last))
    parent = np.zeros(len(last), int)
    nearest = np.zeros(len(last), int)
    cost = np.zeros(len(last))
    seekers = active
    while len(active) > 1:
        indices, cost[seekers] = _find_nearest(
            clusters.take(seekers), clusters.take(active)
        )
        nearest[seekers] = active[indices]
        kept = active[(nearest[nearest[active]] == active) & (active < nearest[active])]
        joined = nearest[kept]
        size = clusters.size[kept] + clusters.size[nearest[kept]]
        delta = clusters.centre[:, joined] - clusters.centre[:, kept]
        clusters.centre[:, kept] += delta * (clusters.size[joined] / size)
        clusters.size[kept] = clusters.size[joined] = size
        height[kept] = height[joined] = np.maximum.reduce(
            [cost[kept], height[kept], height[joined]]
        )
        parent[joined], active = kept, np.setdiff1d(active, joined)
        seekers = active[np.isin(nearest[active], [kept, joined])]

    paths = [clusters.name[:1]]
    for idx in range(1, len(last)):
        paths.append(np.append(clusters.name[idx], paths[parent[idx]]))
    merges = [clusters.name[parent], clusters.name, clusters.size, height, paths]
    return pa.table(merges, [*MERGE_COLUMNS, "line"])


def _offers(seekers: DataFrame, targets: DataFrame, tile_size: int) -> DataFrame:
    """Return a candidate ``nearest`` and ``cost`` for each query ``name`` from every target tile in its ``cell``."""
    spark = targets.sparkSession
    seekers, targets = (
        df.select("cell", "name", "size", "centre", lit(is_query).alias("seeks"))
        for df, is_query in ((seekers, True), (targets, False))
    )
    n_rows, n_columns = (
        ceil(count_if(col("seeks") == is_query) / tile_size)
        for is_query in (True, False)
    )
    grids = (
        seekers.union(targets)
        .groupBy("cell")
        .agg(n_rows.alias("n_rows"), n_columns.alias("n_columns"))
        .toArrow()
    )
    # Safe to broadcast because the number of cells is bounded. Large cells are split into as many tiles as needed.
    active_grids = broadcast(spark.createDataFrame(grids).filter("n_rows > 0"))

    def assign_tiles(df: DataFrame, axis: str, cross_axis: str) -> DataFrame:
        block = pmod(xxhash64("name"), f"n_{axis}s")
        others = sequence(lit(0), col(f"n_{cross_axis}s") - 1)
        return df.join(active_grids, "cell").select(
            *df.columns, block.alias(axis), explode(others).alias(cross_axis)
        )

    tiles = assign_tiles(seekers, "row", "column").unionByName(
        assign_tiles(targets, "column", "row")
    )
    # Tiles are small but CPU-intensive, so they must not be coalesced into a few partitions based on byte size.
    n_tiles = int(np.dot(grids["n_rows"], grids["n_columns"]))
    n_tasks = max(
        min(n_tiles, spark.sparkContext.defaultParallelism),
        n_tiles // TILES_PER_TASK,
        1,
    )
    tiles = tiles.repartition(n_tasks, "cell", "row", "column").groupBy(
        "cell", "row", "column"
    )
    return tiles.applyInArrow(_search_tile, "name long, cost double, nearest long")


def _select_min_cost_neighbours(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("name")
        .agg(F.min(struct("cost", "nearest")).alias("best"))
        .select("name", "best.*")
    )


def _candidate_cells(clusters: DataFrame) -> Column:
    """Return the cells, other than a cluster's own, that may contain a neighbour at its ``cost`` or less.

    Cells are pruned with a cost lower bound based on the distance to their bounding box and their minimum
    cluster size.
    """
    coordinates = [col("centre")[axis] for axis in range(len(clusters.first().centre))]
    corners = [
        array(*map(agg_fn, coordinates)).alias(name)
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    boxes = (
        clusters.groupBy("cell").agg(F.min("size").alias("size"), *corners).toArrow()
    )
    cells = boxes["cell"].to_numpy()
    min_sizes = boxes["size"].to_numpy()
    lows = to_coordinate_array(boxes["low"])
    highs = to_coordinate_array(boxes["high"])

    @arrow_udf("array<long>")
    def prune_cells(
        cell: pa.Array, size: pa.Array, centre: pa.Array, cost: pa.Array
    ) -> pa.Array:
        candidates, centre = [], to_coordinate_array(centre)[..., None]
        cell, size, cost = (column.to_numpy()[:, None] for column in (cell, size, cost))
        for batch in _steps(len(cell), len(cells)):
            sq_distances = sum(
                np.square(x - x.clip(low, high))
                for x, low, high in zip(centre[:, batch], lows, highs)
            )
            is_too_far = (1 - BOUND_SLACK) * sq_distances / (
                1 / size[batch] + 1 / min_sizes
            ) > cost[batch]
            candidates += [cells[mask] for mask in ~is_too_far & (cell[batch] != cells)]
        return pa.array(candidates, pa.list_(pa.int64()))

    return prune_cells("cell", "size", "centre", "cost")


def _search_depth(n_clusters: int, tile_size: int) -> int:
    return (
        compute_tree_depth(n_clusters, tile_size)
        if n_clusters > TILES_WITHOUT_CELLS * tile_size
        else 0
    )


def _with_neighbours(
    clusters: DataFrame, cells: Cells, depth: int, tile_size: int
) -> DataFrame:
    """Fill in ``nearest`` and its merge ``cost`` where ``nearest`` is null, and materialize the result."""
    seekers = clusters.filter(isnull("nearest")).drop("nearest", "cost")
    cell_seekers, targets = (
        df.withColumn("cell", cells.around("cell", depth)) for df in (seekers, clusters)
    )
    candidates = _offers(cell_seekers, targets, tile_size)
    intermediates = []
    if depth:
        best_in_cell = cell_seekers.join(
            _select_min_cost_neighbours(candidates), "name"
        ).withColumn("further", _candidate_cells(targets))
        intermediates.append(best_in_cell := materialize(best_in_cell))
        cross_cell = _offers(
            best_in_cell.withColumn("cell", explode("further")), targets, tile_size
        )
        candidates = cross_cell.union(best_in_cell.select(*cross_cell.columns))
    linked = materialize(
        clusters.filter(isnotnull("nearest")).unionByName(
            seekers.join(_select_min_cost_neighbours(candidates), "name")
        )
    )
    drop_materialized(*intermediates)
    return linked


def _merge_reciprocal(linked: DataFrame) -> DataFrame:
    """Return one row per pair of reciprocal nearest neighbours, with the merged cluster's ``centre``."""
    first, second = col("first"), col("second")
    sides = [linked.select(struct("*").alias(side)) for side in ("first", "second")]
    pairs = sides[0].join(
        sides[1],
        (first["nearest"] == second["name"]) & (second["nearest"] == first["name"]),
    )
    size = first["size"] + second["size"]
    centre = zip_with(
        first["centre"],
        second["centre"],
        lambda a, b: a + (b - a) * (second["size"] / size),
    )
    return pairs.filter(first["name"] < first["nearest"]).select(
        first["name"].alias("kept"),
        second["name"].alias("joined"),
        size.alias("size"),
        greatest(first["cost"], first["height"], second["height"]).alias("cost"),
        centre.alias("centre"),
    )


def _apply_merges(linked: DataFrame, merges: DataFrame, cells: Cells) -> DataFrame:
    merged_names = merges.select(explode(array("kept", "joined")).alias("gone"))
    unmerged = linked.join(merged_names, col("name") == col("gone"), "left_anti")
    unmerged = unmerged.join(merged_names, col("nearest") == col("gone"), "left")
    unmerged = unmerged.withColumn(
        "nearest", when(isnull("gone"), col("nearest"))
    ).drop("gone")
    merged = merges.select(
        col("kept").alias("name"), "size", "centre", col("cost").alias("height")
    )
    return unmerged.unionByName(
        merged.withColumn("cell", cells.of("centre")), allowMissingColumns=True
    )


@dataclass(frozen=True)
class WardTree:
    """A Ward dendrogram stored as layers of merges.

    ``copies`` holds the merges of duplicate points, ``rounds`` those of each distributed round, and ``top`` those
    of the final tile, plus a row for the root itself.
    """

    copies: DataFrame
    rounds: list[DataFrame]
    top: DataFrame

    @classmethod
    def grow(cls, leaves: DataFrame, tile_size: int = TILE_SIZE) -> "WardTree":
        """Build the tree from materialized ``leaves``, each with a unique ``name``, a ``size`` and a ``centre``.

        The work is distributed over all cores. It scales with the number of leaves times the candidate cells per
        leaf, so it is quadratic only for evenly spread, high-dimensional data. A round merges a sizeable fraction
        of scattered points, but only one pair if the points are collinear with increasing gaps.
        """
        if tile_size < 1:
            raise ValueError(f"tile_size must be at least 1, not {tile_size}")
        # Deduplicate first, since identical points would otherwise merge one per round.
        distinct = leaves.groupBy("centre").agg(
            F.min("name").alias("name"), F.sum("size").alias("size")
        )
        defaults = {
            "height": lit(0.0),
            "nearest": lit(None).cast("long"),
            "cost": lit(None).cast("double"),
        }
        clusters = materialize(distinct.withColumns(defaults))
        rounds = []
        duplicates = leaves.join(
            clusters.select("centre", col("name").alias("kept")), "centre"
        ).filter("name <> kept")
        duplicates = materialize(
            duplicates.select(
                "kept", col("name").alias("joined"), lit(0.0).alias("cost")
            )
        )

        cells = Cells.fit(
            clusters, "name", "centre", _search_depth(clusters.count(), tile_size)
        )
        unassigned = clusters
        clusters = materialize(clusters.withColumn("cell", cells.of("centre")))
        drop_materialized(unassigned)
        while (n_clusters := clusters.count()) > tile_size:
            linked = _with_neighbours(
                clusters, cells, _search_depth(n_clusters, tile_size), tile_size
            )
            rounds.append(materialize(_merge_reciprocal(linked)))
            previous = clusters
            clusters = materialize(_apply_merges(linked, rounds[-1], cells))
            drop_materialized(previous, linked)
        schema = "kept long, joined long, size long, cost double, line array<long>"
        final_tile = clusters.select(*CLUSTER_COLUMNS).groupBy(lit("all").alias("tile"))
        return cls(
            duplicates,
            rounds,
            materialize(final_tile.applyInArrow(_merge_final_tile, schema)),
        )

    def _unordered(self, duplicates: DataFrame) -> DataFrame:
        layers = [duplicates, *self.rounds, self.top.filter("kept <> joined")]
        return reduce(
            DataFrame.unionByName,
            [layer.select(*duplicates.columns) for layer in layers],
        )

    def merges(self) -> DataFrame:
        """Return one row per merge: 1-based ``merge_no``, ``kept`` and ``joined`` names, merged ``size`` and ``cost``.

        The cost is the increase in the within-cluster sum of squares. Duplicate leaves are assumed to have size 1.
        """
        duplicates = with_positions(self.copies, ["joined"], by=["kept"])
        duplicates = duplicates.withColumn("size", col("position") + 2).select(
            *MERGE_COLUMNS
        )
        numbered = with_positions(self._unordered(duplicates), MERGE_ORDER)
        return numbered.select((col("position") + 1).alias("merge_no"), *MERGE_COLUMNS)

    def cut(self, n_clusters: int) -> DataFrame:
        """Cut the tree into ``n_clusters`` and return each leaf's ``name`` and ``cluster`` (0-based, in name order)."""
        if n_clusters < 1:
            raise ValueError(f"n_clusters must be at least 1, not {n_clusters}")
        cut_merges = (
            self._unordered(self.copies)
            .orderBy(*map(desc, MERGE_ORDER))
            .limit(n_clusters - 1)
        )
        roots = cut_merges.select("joined").union(
            self.top.filter("kept = joined").select("joined")
        )
        roots = lit(sorted(row.joined for row in roots.collect())).cast("array<long>")

        labels = self.top.select(
            col("joined").alias("name"), array_intersect("line", roots)[0].alias("root")
        )
        for depth, layer in enumerate([*reversed(self.rounds), self.copies]):
            root = when(array_contains(roots, col("joined")), col("joined")).otherwise(
                col("root")
            )
            child_labels = layer.join(
                labels.withColumnRenamed("name", "kept"), "kept"
            ).select("joined", root)
            previous = labels
            labels = materialize(labels.union(child_labels))
            if depth:
                drop_materialized(previous)
        return labels.select(
            "name",
            (array_position(roots, col("root")) - 1).cast("int").alias("cluster"),
        )
