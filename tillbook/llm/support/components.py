"""Connected components of a graph represented as an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tillbook.llm.support.skew import skew_aware_lookup
from tillbook.sources.storage import drop_materialized, materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 2**20


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place; on entry and exit, ``roots`` maps each item to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the fewest edges that keep each set connected."""
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([batch["node"], batch["parent"]]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *np.split(endpoints, 2))
        yield build_star_edges(nodes, roots)


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract materialized edges into star graphs, in partitions of about a million edges.

    This preserves the components and reduces the number of iterations needed to find them.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            yield from _contract_batches(iter([pa.concat_batches(partition_batches)]))

    return edges.repartition(edges.count() // EDGES_PER_TASK + 1).mapInArrow(
        contract_partition, EDGE_SCHEMA
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, with their smallest parent as ``least``."""
    endpoints = edges.unionByName(
        edges.select(col("parent").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("least"), count("*").alias("n_rows")
    )
    return nodes.filter(col("least").isNotNull() & (col("n_rows") > 1))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite (``node``, ``parent``) edges until each points to the smallest node in its component.

    The root itself has no output row. Each iteration keeps a node's edge to its smallest parent, moves its
    other edges to that parent and applies pointer jumping, so the number of iterations is logarithmic in
    the path length (Liu and Tarjan, 2019). Each iteration is materialized and the previous one is dropped.
    """
    stale_dfs = ()
    while True:
        edges = materialize(edges.mapInArrow(_contract_batches, EDGE_SCHEMA))
        drop_materialized(*stale_dfs)
        unconverged = materialize(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        stale_dfs = edges, unconverged
        parents = unconverged.withColumnsRenamed(
            {"node": "parent", "least": "grandparent"}
        )
        joined = skew_aware_lookup(
            skew_aware_lookup(edges, unconverged, "node", "least"),
            parents,
            "parent",
            "grandparent",
        )
        edges = joined.select(
            when(col("least") < col("parent"), col("least"))
            .otherwise(col("node"))
            .alias("node"),
            coalesce("grandparent", "parent").alias("parent"),
        ).distinct()
