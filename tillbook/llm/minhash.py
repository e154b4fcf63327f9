"""Detect near-duplicate documents with b-bit MinHash (Li and König, 2010).

1. Sketch each text map-side and deduplicate texts with identical shingle sets.
2. Treat sets that share an LSH band as candidates. Only the band keys are shuffled.
3. Cluster candidates whose similarity, estimated from their packed signatures, is high enough.
4. Shuffle each clustered text once and verify the links within each cluster against the full sets.

Verification rules out false positives. With the defaults, the false negative probability is about four in a
million for a pair with similarity exactly 0.8, and less than one in a hundred million at 0.85.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillbook.llm.shingle_sets import MinHash, IntersectionIndex, shingle_sets
from tillbook.llm.support.batches import split_batches_by_bytes, flatten_to_bytes
from tillbook.llm.support.components import connected_components, contract_edges
from tillbook.llm.support.documents import (
    ROW_KEY_TYPE,
    unwrap_documents,
    wrap_documents,
)
from tillbook.llm.support.group_search import link_within_groups
from tillbook.llm.support.skew import skew_aware_lookup
from tillbook.sources.storage import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
MAX_MISS_CHANCE = 1e-3
BYTES_PER_STEP = 2**21

SIGNATURES_PER_BLOCK = 2048
SIGNATURES_PER_LOT = 2**14
SHINGLES_PER_BLOCK = 2**19
TEXTS_PER_BLOCK = 2048

# With up to this many candidates, broadcast their keys (8 bytes each) to filter out other texts before the shuffle.
MAX_BROADCAST_KEYS = 2**21

SKETCH_SCHEMA = f"row_key {ROW_KEY_TYPE}, set_key binary, n_shingles long, signature binary, bands array<long>"


def _compute_sketches(
    wrapped: DataFrame, shingle_words: int, scheme: MinHash
) -> DataFrame:
    """Compute each row's signature, band keys and ``set_key``, a 128-bit hash of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BYTES_PER_STEP):
            sets = shingle_sets(batch["text"], shingle_words)
            min_hashes = scheme.minima(sets)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "signature": [
                        signature.tobytes()
                        for signature in scheme.signatures(min_hashes)
                    ],
                    "bands": pa.array(list(scheme.bands(min_hashes))),
                }
            )

    return wrapped.select("row_key", "text").mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _make_similarity_filter(
    members: pa.Table, scheme: MinHash, min_percent: int
) -> Callable:
    packed, _ = flatten_to_bytes(members["signature"].combine_chunks())
    signatures = packed.view(np.uint64).reshape(len(members), scheme.n_bits, -1)
    threshold = scheme.least_estimate(min_percent / 100)
    return (
        lambda left, right: scheme.estimate(signatures[left], signatures[right])
        >= threshold
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per set and LSH bucket (``group``) with the set's signature, skipping singleton buckets."""
    band_keys = sketches.select(explode("bands").alias("group"), "node")
    n_rows = count("*")
    bucket = struct(F.min("node").alias("pivot"), n_rows.alias("size")).alias("bucket")
    buckets = materialize(
        band_keys.groupBy("group")
        .agg(bucket, n_rows.alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    collisions = skew_aware_lookup(band_keys, buckets, "group", "bucket").filter(
        col("bucket").isNotNull()
    )
    return collisions.join(sketches.select("node", "signature"), "node").select(
        "group",
        "node",
        lit(1).alias("weight"),
        col("bucket.size").alias("group_weight"),
        (col("bucket.pivot") == col("node")).alias("is_pivot"),
        "signature",
    )


def _find_candidate_groups(
    sketches: DataFrame, scheme: MinHash, min_percent: int
) -> DataFrame:
    """Assign sets connected by candidate links to a ``group``. The pivot is the set with the most band collisions."""
    members = materialize(_bucket_members(sketches))
    n_batches = math.ceil((members.count() + 1) / SIGNATURES_PER_LOT)
    candidate_links = link_within_groups(
        members,
        ["signature"],
        lambda batch: _make_similarity_filter(batch, scheme, min_percent),
        SIGNATURES_PER_BLOCK,
        n_batches,
    )
    components = connected_components(contract_edges(candidate_links))
    candidates = components.select(
        explode(array("node", "parent")).alias("node"), "parent"
    )
    by_node = candidates.unionByName(
        members.select("node", "group_weight"), allowMissingColumns=True
    ).groupBy("node")
    candidates = by_node.agg(
        F.min("parent").alias("group"), F.sum("group_weight").alias("n_mates")
    ).dropna()
    weight = greatest("n_shingles", lit(SHINGLES_PER_BLOCK // TEXTS_PER_BLOCK))
    # Cap the weight at half a block so large texts cannot create more blocks than there are texts to fill them.
    weight = least(weight, lit(SHINGLES_PER_BLOCK // 2)).alias("weight")
    candidates = materialize(
        candidates.join(sketches.select("node", "row_key", weight, "signature"), "node")
    )

    group_stats = struct(
        F.max(struct("n_mates", "node"))["node"].alias("pivot"),
        F.sum("weight").alias("weight"),
    )
    groups = materialize(
        candidates.groupBy("group").agg(
            group_stats.alias("family"), count("*").alias("n_rows")
        )
    )
    return skew_aware_lookup(candidates, groups, "group", "family").withColumns(
        {
            "group_weight": col("family.weight"),
            "is_pivot": col("family.pivot") == col("node"),
        }
    )


def _with_texts(candidates: DataFrame, wrapped: DataFrame) -> DataFrame:
    candidates = materialize(candidates)
    texts = wrapped.select("row_key", "text")
    if candidates.count() <= MAX_BROADCAST_KEYS:
        candidate_keys = broadcast(
            candidates.select(xxhash64("row_key").alias("wanted"))
        )
        texts = texts.join(
            candidate_keys, xxhash64("row_key") == col("wanted"), "left_semi"
        )
    # Deduplicate before the shuffle so a heavily duplicated row does not cause skew.
    return candidates.join(texts.distinct(), "row_key")


def _verify_candidate_links(
    candidates: DataFrame, shingle_words: int, min_percent: int, scheme: MinHash
) -> DataFrame:
    def make_verifier(members: pa.Table) -> Callable:
        is_candidate = _make_similarity_filter(members, scheme, min_percent)
        index = IntersectionIndex(
            shingle_sets(members["text"].combine_chunks(), shingle_words)
        )

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = is_candidate(left, right)
            left, right = left[is_match], right[is_match]
            intersection_size = index.count(left, right)
            union_size = index.sizes[left] + index.sizes[right] - intersection_size
            is_match[np.flatnonzero(is_match)] = (
                100 * intersection_size >= min_percent * union_size
            )
            return is_match

        return verify_pairs

    return link_within_groups(
        candidates, ["signature", "text"], make_verifier, SHINGLES_PER_BLOCK
    )


def _find_components(
    wrapped: DataFrame, shingle_words: int, min_percent: int, scheme: MinHash
) -> DataFrame:
    """Return each row's ``component``, a struct of its ``first`` row and ``size``, or null for singletons."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and min_percent above 0 and at most 100."
        )
    if scheme.miss_chance(min_percent / 100) > MAX_MISS_CHANCE:
        raise ValueError(
            f"{scheme} would miss links at {min_percent}%; give it more hashes or smaller bands."
        )
    sketches = _compute_sketches(wrapped, shingle_words, scheme).withColumn(
        "node", monotonically_increasing_id()
    )
    sketches = materialize(sketches)
    first_row = F.min(
        struct(isnull("row_key.doc_id").alias("lacks_id"), "row_key", "node")
    ).alias("first")
    set_counts = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(first_row, count("*").alias("n_rows"))
    )
    set_counts = materialize(set_counts.withColumn("node", col("first.node")))
    unique_sketches = materialize(
        sketches.drop("set_key").join(set_counts, "node", "left_semi")
    )

    candidates = _with_texts(
        _find_candidate_groups(unique_sketches, scheme, min_percent), wrapped
    )
    parents = connected_components(
        contract_edges(
            _verify_candidate_links(candidates, shingle_words, min_percent, scheme)
        )
    )

    with_roots = materialize(
        set_counts.join(parents, "node", "left").withColumn(
            "root", coalesce("parent", "node")
        )
    )
    component = struct(
        F.min("first").alias("first"), F.sum("n_rows").alias("size")
    ).alias("component")
    components = with_roots.groupBy("root").agg(component, count("*").alias("n_rows"))
    components = materialize(components.filter(col("component.size") > 1))
    set_components = skew_aware_lookup(
        with_roots.select("set_key", "n_rows", "root"), components, "root", "component"
    ).dropna()
    rows = sketches.select("row_key", "n_shingles", "set_key", "node")
    return skew_aware_lookup(rows, materialize(set_components), "set_key", "component")


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    scheme: MinHash = MinHash(),
) -> DataFrame:
    """Return ``doc_id``, the distinct count ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent. Each
    connected component is identified by its smallest ``doc_id``. ASCII letters are lowercased, and
    shingles are compared by 64-bit hash.

    A text with fewer than ``shingle_words`` words is a single shingle. Null, empty or blank text has no shingles
    and is never linked. The threshold is inclusive. Duplicate rows each get a result. Rows with null ids are
    included, but ``component_id`` is null only if every id in the component is null. Texts may be any length,
    extra columns are ignored, and empty input returns no rows.
    """
    return _find_components(
        wrap_documents(docs), shingle_words, min_percent, scheme
    ).select(
        "row_key.doc_id",
        "n_shingles",
        coalesce("component.first.row_key.doc_id", "row_key.doc_id").alias(
            "component_id"
        ),
        coalesce("component.size", lit(1)).alias("component_size"),
    )


def drop_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    scheme: MinHash = MinHash(),
) -> DataFrame:
    """Keep exactly one row, with the smallest ``doc_id``, from each ``find_similar_documents`` component.

    Rows with no words are singleton components, so they are all kept. All columns pass through unchanged.
    """
    wrapped = wrap_documents(docs)
    members = _find_components(wrapped, shingle_words, min_percent, scheme).filter(
        col("component").isNotNull()
    )
    duplicates = members.filter(col("node") != col("component.first.node"))
    has_canonical_key = (col("row_key") == col("component.first.row_key")).alias(
        "repeats_winner"
    )
    duplicates = materialize(duplicates.select("row_key", has_canonical_key).distinct())

    # Only rows with the same id and text as the canonical row need a second shuffle to deduplicate.
    deduped = wrapped.join(duplicates, "row_key", "left_anti")
    canonical_copies = duplicates.filter("repeats_winner")
    if not canonical_copies.isEmpty():
        deduped = deduped.unionByName(
            wrapped.join(canonical_copies, "row_key", "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return unwrap_documents(deduped)
