"""Build a Merkle tree over a dataset: one root digest covering all rows, and a short inclusion proof per row.

The rows of each group, such as a language, form a subtree, and a top-level tree over the subroots gives the
root. All digests are lowercase hex SHA-256, and a parent is the hash of its children's concatenated hex digests.

The tree is built level by level with window functions. A run is a set of consecutive nodes that share a parent.
Siblings are read with lag and lead, masked by the node's index in the run and the run's length, and the first
node of each run computes the parent hash. Windows are partitioned by blocks of runs rather than whole groups, so
a skewed group, such as a dominant language, is spread across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    when,
)

from tillbook.llm.support.skew import skew_aware_lookup
from tillbook.operators.ranking import with_positions
from tillbook.sources.storage import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
RUNS_PER_BLOCK = 16
PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's digest. Each field is encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    encoded = [
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*encoded), 256)


def _parent_hash(node: Column, siblings: Column) -> Column:
    return sha2(concat(siblings["before"], node, siblings["after"]), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its inclusion proof, without reading any other row."""
    return aggregate(proof, leaf, _parent_hash)


def _with_siblings(level: DataFrame, fanout: int) -> DataFrame:
    """Add each node's ``run`` and its preceding and following ``siblings`` (null for a group's only node)."""
    position = col("position")
    group_size = col("group_size")
    child_index = position % fanout
    run_length = least(group_size - (position - child_index), lit(fanout))
    window = Window.partitionBy("group", "block").orderBy("position")
    offsets = range(1, fanout)
    before = [
        when(child_index >= offset, lag("node", offset).over(window))
        for offset in reversed(offsets)
    ]
    after = [
        when(child_index + offset < run_length, lead("node", offset).over(window))
        for offset in offsets
    ]
    siblings = struct(
        concat_ws("", *before).alias("before"), concat_ws("", *after).alias("after")
    )
    with_blocks = level.withColumn(
        "block", expr(f"position DIV {fanout * RUNS_PER_BLOCK}")
    )
    return with_blocks.withColumns(
        {
            "run": expr(f"position DIV {fanout}"),
            "siblings": when(group_size > 1, siblings),
        }
    )


def _build_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build levels bottom-up until each group has one node. Shallower groups carry their subroot up unchanged."""
    levels = [nodes]
    width = nodes.agg(F.max("group_size")).first()[0] or 0
    while width > 1:
        first_children = _with_siblings(levels[-1], fanout).filter(
            col("position") % fanout == 0
        )
        parents = first_children.select(
            "group",
            coalesce(_parent_hash(col("node"), col("siblings")), "node").alias("node"),
            col("run").alias("position"),
            expr(f"(group_size + {fanout - 1}) DIV {fanout}").alias("group_size"),
        )
        levels.append(materialize(parents))
        width = -(-width // fanout)
    return levels


def _propagate_proof_paths(
    paths: DataFrame, levels: Sequence[DataFrame], fanout: int
) -> DataFrame:
    """Propagate ``paths`` down from the level above ``levels`` and return the lowest level with its ``path``."""
    for level in reversed(levels):
        parents = paths.select("group", col("position").alias("run"), "path")
        proof = concat(array_compact(array("siblings")), "path.proof")
        paths = _with_siblings(level, fanout).join(parents, ["group", "run"])
        paths = paths.select(
            *level.columns, col("path").withField("proof", proof).alias("path")
        )
    return paths


def _subroot_paths(subroots: DataFrame, fanout: int) -> DataFrame:
    """Return the proof path from each group's subroot to the root."""
    ordered = with_positions(
        subroots.select(col("group").alias("owner"), "node"), ["owner"]
    )
    *levels, root_level = _build_levels(ordered.withColumn("group", lit(0)), fanout)
    path = struct(col("node").alias("root"), array().cast(PROOF_TYPE).alias("proof"))
    paths = _propagate_proof_paths(root_level.withColumn("path", path), levels, fanout)
    path = col("path").withField("subroot", col("node")).alias("path")
    return materialize(
        paths.select(
            col("owner").alias("group"), lit(0).cast("long").alias("position"), path
        )
    )


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree's materialized levels. Proofs are assembled on demand to avoid shuffling one per row."""

    fields: Sequence[str]
    fanout: int
    levels: list[DataFrame]
    subroot_paths: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        group_by: str = "lang",
        fanout: int = FANOUT,
    ) -> "MerkleTree":
        """Build a tree over the ``fields`` of all rows, without shuffling any text.

        Each group's leaves are sorted by ``doc_id``. Every run of ``fanout`` nodes, including a shorter final
        run, is hashed into a parent until one node remains, so a single leaf is its own subroot. Groups are
        sorted in byte order.

        Nulls form their own group, which sorts first, and null ids sort first within a group. Null and empty
        fields hash differently, and texts may be any length. Ties on id are broken by digest, and duplicate rows
        each get a leaf, so the root is independent of row order. Extra columns are ignored. Empty input
        produces no root and an empty manifest.
        """
        if fanout < 2:
            raise ValueError(f"fanout must be at least 2, not {fanout}")
        # The struct makes the join key null-safe. The serial number lets duplicate rows span range partitions.
        leaves = docs.select(
            struct(col(group_by).alias("name")).alias("group"),
            col("doc_id").cast("long"),
            leaf_digest(fields).alias("node"),
            monotonically_increasing_id().alias("serial"),
        )
        indexed_leaves = with_positions(
            materialize(leaves), ["doc_id", "node", "serial"], by=["group"]
        )
        levels = _build_levels(indexed_leaves.drop("serial"), fanout)
        return cls(fields, fanout, levels, _subroot_paths(levels[-1], fanout))

    def root(self) -> str | None:
        row = self.subroot_paths.select("path.root").first()
        return row and row.root

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add each leaf's subroot, root and inclusion proof.

        If every group has a single leaf, there are no intermediate levels and each leaf is its own parent.
        """
        with_paths = _propagate_proof_paths(
            self.subroot_paths, [leaves, *self.levels[1:-1]], self.fanout
        )
        renamed = with_paths.withColumn("group", col("group.name")).withColumnRenamed(
            "node", "leaf"
        )
        return renamed.select("*", "path.subroot", "path.root", "path.proof").drop(
            "path", "group_size"
        )

    def manifest(self) -> DataFrame:
        """Return ``group``, ``doc_id``, ``leaf``, ``position``, ``subroot``, ``root`` and ``proof`` for each row.

        ``position`` is the index within the group. The proof lists the siblings ``before`` and ``after`` each
        node on the path from the leaf to the root.
        """
        return self._with_proofs(self.levels[0])

    def audit(self, received: DataFrame) -> DataFrame:
        """Verify ``received`` against the tree and return the manifest with ``folded_root`` and ``verified``.

        Each row is matched to a received row with identical fields, falling back to the one with the same id and
        the smallest digest. ``folded_root`` is the root recomputed from that match. If there is no match, it is
        null and the row fails verification. Any other received rows are ignored.
        """
        keys = array(col("node"), concat_ws("", col("doc_id").cast("string")))
        received_leaves = materialize(
            received.select(
                col("doc_id").cast("long"), leaf_digest(self.fields).alias("node")
            )
        )
        # Digests and ids cannot collide, so one lookup table serves both join keys.
        received_keys = received_leaves.select(
            explode(keys).alias("key"), col("node").alias("copy")
        )
        expected_keys = self.levels[0].select(explode(keys).alias("key"))
        lookup = received_keys.unionByName(
            expected_keys, allowMissingColumns=True
        ).groupBy("key")
        lookup = materialize(
            lookup.agg(
                F.min("copy").alias("copy"), count_if(isnull("copy")).alias("n_rows")
            )
        )

        by_digest = skew_aware_lookup(
            self.levels[0].withColumn("key", keys[0]), lookup, "key", "copy"
        )
        by_id = skew_aware_lookup(
            by_digest.withColumnRenamed("copy", "equal").withColumn("key", keys[1]),
            lookup,
            "key",
            "copy",
        )
        matched = self._with_proofs(
            by_id.withColumn("copy", coalesce("equal", "copy")).drop("equal", "key")
        )
        recomputed = matched.withColumn(
            "folded_root", compute_root_from_proof(col("copy"), col("proof"))
        ).drop("copy")
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )
