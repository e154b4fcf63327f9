"""Link members within groups of any size using a pairwise predicate, without materializing pairs as rows.

A group too large for one task is hash-partitioned into blocks, and one member, the pivot, is replicated to all
of them. The first pass searches each block independently. Members connected to the pivot are also connected
across blocks, so a large cluster of near-duplicates takes linear time. Only members not connected to the pivot
(``is_loose``) are compared against all other blocks in a second pass. The resulting components are the same as
those of an all-pairs comparison within each group.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook.llm.support.components import union_sets
from tillbook.llm.support.skew import skew_aware_lookup
from tillbook.sources.storage import materialize

# Takes a table of members and returns a vectorized predicate that tests which pairs of row indices are linked.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

RESIDENT, VISITOR, PEER = range(3)
SEARCH_RESULT_SCHEMA = "group long, node long, parent long, is_loose boolean"


def _search_tiles(members: pa.Table, make_predicate: PairPredicateFactory) -> pa.Table:
    """Link the members of each tile, vectorized across tiles.

    Compare each tile's first member with the rest, then each member with those at offsets 1, 2 and so on.
    """
    sort_keys = [
        ("tile", "ascending"),
        ("role", "descending"),
        ("is_pivot", "descending"),
        ("node", "ascending"),
    ]
    members = members.sort_by(sort_keys).combine_chunks()
    are_linked = make_predicate(members)
    role = members["role"].to_numpy()
    nodes, node_idx = np.unique(members["node"].to_numpy(), return_inverse=True)
    _, starts, tile_idx, sizes = np.unique_all(members["tile"].to_numpy())
    roots = np.arange(len(nodes))
    heads = starts[tile_idx]
    ends = (starts + sizes)[tile_idx]

    def link_pairs(left: np.ndarray, right: np.ndarray) -> None:
        eligible = (
            (roots[node_idx[left]] != roots[node_idx[right]])
            & (role[left] != RESIDENT)
            & (role[right] != VISITOR)
        )
        left, right = left[eligible], right[eligible]
        linked = are_linked(left, right)
        union_sets(roots, node_idx[left[linked]], node_idx[right[linked]])

    link_pairs(heads, np.arange(len(members)))
    probe_rows = np.flatnonzero((role != RESIDENT) & (np.arange(len(members)) != heads))
    for offset in range(1, sizes.max()):
        if offset.bit_count() == 1:
            is_disconnected = np.logical_or.reduceat(
                roots[node_idx] != roots[node_idx[heads]], starts
            )
            probe_rows = probe_rows[is_disconnected[tile_idx[probe_rows]]]
        probe_rows = probe_rows[probe_rows + offset < ends[probe_rows]]
        if not len(probe_rows):
            break
        link_pairs(probe_rows, probe_rows + offset)

    parent = nodes[roots[node_idx]]
    is_loose = (
        (role == PEER)
        & (members["n_blocks"].to_numpy() > 1)
        & (parent != parent[heads])
    )
    edges = pa.table(
        {
            "group": members["group"],
            "node": members["node"],
            "parent": parent,
            "is_loose": is_loose,
        }
    )
    return edges.filter(is_loose | (parent != nodes[node_idx]))


def _assigned_block_ids(n_blocks_col: str) -> Column:
    return array(pmod(xxhash64("node"), col(n_blocks_col)))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def link_within_groups(
    members: DataFrame,
    payload: list[str],
    make_predicate: PairPredicateFactory,
    block_weight: int,
    n_buckets: int | None = None,
) -> DataFrame:
    """Return (``node``, ``parent``) edges that connect the directly or transitively linked members of each group.

    ``members`` must have ``group``, ``node``, ``weight``, ``group_weight`` (the group's total), ``is_pivot`` (true
    for one member per group) and the ``payload`` columns that the predicate reads. It is read again if a second
    pass is needed. ``block_weight`` is the target weight per block. Each call to ``make_predicate`` receives one
    tile or, if ``n_buckets`` is set, all tiles in one hash bucket.
    """
    members = members.withColumn("n_blocks", ceil(col("group_weight") / block_weight))

    def assign_tiles(
        df: DataFrame,
        role: int,
        blocks: Column,
        probe_blocks: Column,
        node_col: str = "node",
    ) -> DataFrame:
        exploded = df.withColumn("block", explode(blocks)).withColumn(
            "loose_block", explode(probe_blocks)
        )
        tile = xxhash64("group", "block", "loose_block").alias("tile")
        return exploded.select(
            tile,
            lit(role).alias("role"),
            "group",
            col(node_col).alias("node"),
            "is_pivot",
            "n_blocks",
            *payload
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        buckets = tiles.groupBy(
            pmod("tile", lit(n_buckets)).alias("lot") if n_buckets else "tile"
        )
        return materialize(
            buckets.applyInArrow(
                lambda bucket: _search_tiles(bucket, make_predicate),
                SEARCH_RESULT_SCHEMA,
            )
        )

    blocks = when(col("is_pivot"), _all_block_ids("n_blocks")).otherwise(
        _assigned_block_ids("n_blocks")
    )
    edges = find_edges(assign_tiles(members, PEER, blocks, lit([0])))
    if edges.filter("is_loose").isEmpty():
        return edges.select("node", "parent")

    oversized = members.filter(col("n_blocks") > 1).join(
        edges, ["group", "node"], "left"
    )
    oversized = materialize(oversized.withColumn("parent", coalesce("parent", "node")))
    n_loose_blocks = ceil(
        F.sum(when(col("is_loose"), col("weight"))) / block_weight
    ).alias("n_loose_blocks")
    counts = materialize(
        oversized.groupBy("group").agg(n_loose_blocks, count("*").alias("n_rows"))
    )
    oversized = skew_aware_lookup(oversized, counts, "group", "n_loose_blocks").filter(
        col("n_loose_blocks").isNotNull()
    )
    targets = assign_tiles(
        oversized,
        RESIDENT,
        _assigned_block_ids("n_blocks"),
        _all_block_ids("n_loose_blocks"),
        "parent",
    )
    probes = assign_tiles(
        oversized.filter("is_loose"),
        VISITOR,
        _all_block_ids("n_blocks"),
        _assigned_block_ids("n_loose_blocks"),
        "parent",
    )
    return edges.unionByName(find_edges(targets.unionByName(probes))).select(
        "node", "parent"
    )
