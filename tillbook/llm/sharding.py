"""Partition a corpus into evenly sized shards while co-locating linked documents.

Uses balanced label propagation (Ugander and Backstrom, 2013): linked documents are first distributed
evenly, then iteratively moved to the shard with most of their neighbours, subject to its capacity.
Two heavy hubs in one shard would compete for capacity, and neither would gain by moving. Each such hub
is therefore initialised together with its leaf documents in a shard that can fit them all.
Unlinked documents never affect the edge cut, so they are assigned last to balance the shards.

Assignments are decided per hash bucket of documents (the ``lot`` column). Only bucket totals are
collected to the driver, and the number of buckets depends only on the number of shards.
"""

import heapq
import logging
import math
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    explode,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.support.documents import wrap_documents
from tillbook.llm.support.expressions import text_digest
from tillbook.llm.support.skew import skew_aware_lookup, replicate_rows
from tillbook.session import create_local_dataframe, run_concurrently
from tillbook.sources.storage import drop_materialized, materialize

log = logging.getLogger(__name__)

N_SHARDS = 8
TOLERANCE = 0.01
MAX_STEPS = 10
BUCKETS_PER_SHARD = 512
MANIFEST_KEY = ("doc_id", "size", "text_crc32")


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate ``doc_id`` to ``neighbour``, the smallest id with the same text, forming a star per group."""
    digests = materialize(
        wrap_documents(docs).select("doc_id", text_digest(col("text")).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("neighbour"), count("*").alias("n_rows")
    )
    linked = skew_aware_lookup(
        digests, materialize(groups.filter(col("n_rows") > 1)), "digest", "neighbour"
    )
    return linked.filter(col("neighbour") != col("doc_id")).select(
        "doc_id", "neighbour"
    )


def _with_size_and_checksum(docs: DataFrame) -> DataFrame:
    return wrap_documents(docs).withColumns(
        {"size": octet_length("text").cast("long") + 1, "text_crc32": crc32("text")}
    )


def _hash_bucket(n_buckets: int, seed: int = -1) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id", "size"), lit(n_buckets))


def _balance_buckets(
    df: DataFrame, loads: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Assign buckets, largest first, to the least loaded shard. Return the rows with ``shard`` and the new loads."""
    bucketed = df.withColumn("lot", _hash_bucket(BUCKETS_PER_SHARD * len(loads)))
    buckets = sorted(
        bucketed.groupBy("lot")
        .agg(F.sum("size").alias("size"))
        .select("size", "lot")
        .collect(),
        reverse=True,
    )
    load_heap, shards, loads = (
        sorted((load, shard) for shard, load in enumerate(loads)),
        [],
        list(loads),
    )
    for size, _ in buckets:
        _, shard = load_heap[0]
        loads[shard] += size
        shards.append(shard)
        heapq.heapreplace(load_heap, (loads[shard], shard))
    assignments = create_local_dataframe(
        df.sparkSession,
        lot=pa.array([bucket for _, bucket in buckets], pa.int64()),
        shard=pa.array(shards, pa.int32()),
    )
    return bucketed.join(broadcast(assignments), "lot").drop("lot"), loads


def _assign_initial_shards(
    nodes: DataFrame, n_shards: int, capacity: float
) -> tuple[DataFrame, list[int]]:
    """Return the nodes with an initial ``shard``, and the shard loads.

    Heavy stars (a hub and its leaves) are assigned first, each as a unit to the least loaded shard if it fits.
    A star is heavy if it is larger than the average bucket, so there are no more heavy stars than buckets.
    """
    heavy_stars = (
        nodes.groupBy("hub")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > capacity / BUCKETS_PER_SHARD)
    )
    loads, shard_by_hub = [0] * n_shards, {}
    for size, hub in sorted(heavy_stars.select("size", "hub").collect(), reverse=True):
        if min(loads) + size <= capacity:
            shard_by_hub[hub] = loads.index(min(loads))
            loads[shard_by_hub[hub]] += size
    hubs = pa.array(shard_by_hub, pa.int64())
    shards = pa.array(shard_by_hub.values(), pa.int32())
    with_shard = nodes.join(
        broadcast(create_local_dataframe(nodes.sparkSession, hub=hubs, shard=shards)),
        "hub",
        "left",
    ).drop("hub")
    remaining_nodes, loads = _balance_buckets(
        with_shard.filter(col("shard").isNull()).drop("shard"), loads
    )
    return (
        remaining_nodes.unionByName(with_shard.filter(col("shard").isNotNull())),
        loads,
    )


def _with_candidate_moves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``target`` shard with most of a node's neighbours, and the ``gain`` in co-located links of moving there.

    ``follows`` is true if one of those neighbours ranks higher than the node, by degree and then by id.
    """
    rank = struct("n_rows", "doc_id")
    label = struct("shard", rank.alias("rank")).alias("label")
    neighbours = skew_aware_lookup(
        edges,
        nodes.select(col("doc_id").alias("neighbour"), "n_rows", label),
        "neighbour",
        "label",
    )
    votes = neighbours.filter(col("label").isNotNull()).groupBy(
        "doc_id", col("label.shard").alias("shard")
    )
    votes = votes.agg(
        count("*").alias("n_links"), F.max("label.rank").alias("top_rank")
    )
    votes_by_node = votes.groupBy("doc_id").agg(
        collect_list(struct("n_links", "top_rank", "shard")).alias("votes")
    )
    n_local_links = get(
        F.filter("votes", lambda vote: vote["shard"] == col("shard"))["n_links"], 0
    )
    best_vote = array_max("votes")
    return nodes.join(votes_by_node, "doc_id").select(
        *nodes.columns,
        best_vote["shard"].alias("target"),
        (best_vote["n_links"] - coalesce(n_local_links, lit(0))).alias("gain"),
        (best_vote["top_rank"] > rank).alias("follows"),
    )


def select_feasible_moves(
    moves: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[Row], list[int]]:
    """Return the moves that satisfy the capacity constraints, and the resulting shard loads.

    All moves are accepted initially, so that moves in opposite directions offset each other. While a shard
    is over capacity, its inbound move with the lowest gain per byte is reverted.
    """
    limits, loads, inbound = (
        [max(capacity, load) for load in loads],
        list(loads),
        defaultdict(list),
    )
    for move in sorted(moves, key=lambda move: (-move.gain / move.size, move)):
        inbound[move.target].append(move)
        loads[move.shard] -= move.size
        loads[move.target] += move.size
    while overloaded := [
        shard for shard, load in enumerate(loads) if load > limits[shard]
    ]:
        for move in [inbound[shard].pop() for shard in overloaded]:
            loads[move.shard] += move.size
            loads[move.target] -= move.size
    return [move for accepted in inbound.values() for move in accepted], loads


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: float,
    max_steps: int,
) -> tuple[DataFrame, list[int]]:
    """Run label propagation, alternating between followers and non-followers so that neighbours do not oscillate."""
    bucket_key = ["shard", "target", "follows", "lot"]
    n_buckets = math.ceil(BUCKETS_PER_SHARD / len(loads))
    n_idle_steps = 0
    candidates = None
    for step in range(max_steps):
        if n_idle_steps == 0:
            previous = candidates
            candidates = materialize(
                _with_candidate_moves(nodes, edges).withColumn(
                    "lot", _hash_bucket(n_buckets, step)
                )
            )
            if previous is not None:
                nodes = candidates.select(*nodes.columns)
                drop_materialized(previous)
            buckets = candidates.filter(col("gain") > 0).groupBy(*bucket_key)
            moves = buckets.agg(
                F.sum("size").alias("size"), F.sum("gain").alias("gain")
            ).collect()
        accepted, loads = select_feasible_moves(
            [move for move in moves if move.follows == (step % 2 == 0)], loads, capacity
        )
        log.info(
            "Step %d moves %d of %d lots that would gain.",
            step,
            len(accepted),
            len(moves),
        )
        n_idle_steps = 0 if accepted else n_idle_steps + 1
        if n_idle_steps == 2:
            break
        if accepted:
            columns = {name: [move[name] for move in accepted] for name in bucket_key}
            accepted_df = create_local_dataframe(
                nodes.sparkSession, **columns
            ).withColumn("is_granted", lit(True))
            shard = when(
                col("is_granted") & (col("gain") > 0), col("target")
            ).otherwise(col("shard"))
            nodes = (
                candidates.join(broadcast(accepted_df), bucket_key, "left")
                .withColumn("shard", shard)
                .select(*nodes.columns)
            )
    else:
        log.warning(
            "Propagation was not seen to settle in %d steps; more may cut fewer links.",
            max_steps,
        )
    return nodes, loads


def _with_slots(assigned: DataFrame, n_shards: int) -> DataFrame:
    """Number each shard's rows by bucket, treating identical rows as one run, so that no task sorts a whole shard."""

    def count_preceding_rows(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col("count")

    runs = (
        assigned.groupBy(*assigned.columns)
        .count()
        .withColumn("lot", _hash_bucket(BUCKETS_PER_SHARD * n_shards))
    )
    bucket_counts = runs.groupBy("shard", "lot").agg(F.sum("count").alias("count"))
    bucket_offsets = bucket_counts.select(
        "shard", "lot", count_preceding_rows(["shard"], ["lot"]).alias("lot_start")
    )
    numbered = runs.withColumn(
        "run_start", count_preceding_rows(["shard", "lot"], MANIFEST_KEY)
    ).join(bucket_offsets, ["shard", "lot"])
    slot = (col("lot_start") + col("run_start") + col("copy")).alias("slot")
    return replicate_rows(numbered, MANIFEST_KEY, "count").select(
        *assigned.columns, slot
    )


def shard_documents(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int = N_SHARDS,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Build the shard manifest, with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``links`` holds undirected ``doc_id`` and ``neighbour`` pairs. ``size`` is the text's length in UTF-8 bytes
    plus one for a separator, and ``slot`` numbers a shard's rows from 0 without gaps. No move takes a
    shard more than ``tolerance`` above the mean size, so a group too large for one shard is split.
    Propagation stops when no feasible move has a positive gain, or with a warning after ``max_steps``;
    ``find_cross_shard_links`` returns the links that still cross shards.

    Null text is treated as empty. Every row gets its own slot, including duplicates, and linked rows
    that share an id are co-located. Duplicate links, self-loops and links with a null or unknown id are ignored.
    Ties are broken deterministically by hash. A very long text skews the shards by at most its own
    size, and rows with the same id and size by at most their total. Extra columns are ignored, and
    empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    endpoints = [col("doc_id").cast("long"), col("neighbour").cast("long")]
    both_directions = array(
        *[
            struct(src.alias("doc_id"), dst.alias("neighbour"))
            for src, dst in (endpoints, endpoints[::-1])
        ]
    )
    rows, edges = run_concurrently(
        docs.sparkSession,
        lambda: materialize(_with_size_and_checksum(docs).select(*MANIFEST_KEY)),
        lambda: materialize(
            links.filter(endpoints[0] != endpoints[1])
            .select(inline(both_directions))
            .distinct()
        ),
    )
    sizes = rows.groupBy("doc_id").agg(F.sum("size").alias("size"))
    hub = (
        when(count("*") == 1, F.min("neighbour")).otherwise(col("doc_id")).alias("hub")
    )
    nodes = materialize(
        edges.groupBy("doc_id")
        .agg(count("*").alias("n_rows"), hub)
        .join(sizes, "doc_id")
    )
    capacity = (1 + tolerance) * (rows.agg(F.sum("size")).first()[0] or 0) / n_shards

    initial_nodes, loads = _assign_initial_shards(nodes, n_shards, capacity)
    final_nodes, loads = _propagate_labels(
        initial_nodes, edges, loads, capacity, max_steps
    )
    rows = materialize(
        rows.join(final_nodes.select("doc_id", "shard"), "doc_id", "left")
    )
    unlinked, _ = _balance_buckets(
        rows.filter(col("shard").isNull()).drop("shard"), loads
    )
    return _with_slots(
        rows.filter(col("shard").isNotNull()).unionByName(unlinked), n_shards
    )


def find_cross_shard_links(manifest: DataFrame, links: DataFrame) -> DataFrame:
    """Return links whose ``doc_id`` and ``neighbour`` are in different shards, with ``shard`` and ``other_shard``."""
    links = links.select(
        col("doc_id").cast("long"), col("neighbour").cast("long")
    ).dropna()
    endpoints = links.select(explode(array("doc_id", "neighbour")).alias("doc_id"))
    doc_shards = endpoints.unionByName(
        manifest.select("doc_id", "shard"), allowMissingColumns=True
    ).groupBy("doc_id")
    doc_shards = materialize(
        doc_shards.agg(F.min("shard").alias("shard"), count("*").alias("n_rows"))
    )
    neighbour_shards = doc_shards.withColumnsRenamed(
        {"doc_id": "neighbour", "shard": "other_shard"}
    )
    with_shards = skew_aware_lookup(
        skew_aware_lookup(links, doc_shards, "doc_id", "shard"),
        neighbour_shards,
        "neighbour",
        "other_shard",
    )
    return with_shards.filter(col("shard") != col("other_shard"))


def write_shards(docs: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write the rows as Parquet, sharded according to ``manifest``, to ``output_dir``, which must not exist yet.

    Each shard is the partition directory ``shard=N``. Multiple tasks write it, and reading its files in name
    order yields rows in ``slot`` order. Each row is nested in the ``document`` struct to avoid name collisions.

    Null texts and ids are written unchanged. Rows with the same id and text all get the lowest of their
    slots. A row missing from the manifest fails the job; empty input produces a directory with no shards.
    """
    join_key = struct(*MANIFEST_KEY).alias("key")
    assignments = materialize(
        manifest.groupBy(join_key, "shard").agg(F.min("slot").alias("slot"))
    )
    shard = coalesce(
        "shard", raise_error("The manifest was made of other documents.")
    ).alias("shard")
    assigned = (
        _with_size_and_checksum(docs)
        .select(join_key, "document")
        .join(assignments, "key", "left")
        .select(shard, "slot", "document")
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(output_dir, "errorifexists", "shard")
