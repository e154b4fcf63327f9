"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.pigeonhole import link_codes
from tillbook.llm.support.batches import slice_by_size
from tillbook.llm.support.components import connected_components
from tillbook.llm.support.documents import (
    ROW_KEY_TYPE,
    unwrap_documents,
    wrap_documents,
)
from tillbook.llm.support.expressions import ascii_lower, let, extract_words
from tillbook.llm.support.skew import skew_aware_lookup
from tillbook.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASHES_PER_STEP = 2**16


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    def hash_shingles(words: Column) -> Column:
        def hash_shingle(word: Column, start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    word,
                    *[get(words, start + offset) for offset in range(1, shingle_words)],
                )
            )

        return transform(
            F.slice(words, 1, greatest(size(words) - shingle_words + 1, lit(1))),
            hash_shingle,
        )

    return let(extract_words(ascii_lower(text)), hash_shingles)


def _majority_bits(hash_lists: pa.Array) -> np.ndarray:
    """Compute the bitwise majority of each hash list, deriving the votes for all 64 bits from byte histograms."""
    lengths = pc.list_value_length(hash_lists).to_numpy()
    bin_offsets = np.repeat(np.arange(len(lengths)) * 256, lengths)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(lengths)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hash_lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(votes) > lengths[:, None], bitorder="little").view(
        np.int64
    )


def _compute_fingerprints(wrapped: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's ``code``: a long where a bit is set if over half of the shingles' XXH64 hashes set it."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = slice_by_size(
                pc.list_value_length(batch["hashes"]).to_numpy() + 256, HASHES_PER_STEP
            )
            codes = np.concatenate(
                [_majority_bits(batch["hashes"][chunk]) for chunk in chunks]
            )
            yield pa.record_batch({"row_key": batch["row_key"], "code": codes})

    hashed = wrapped.select(
        "row_key", _shingle_hashes(col("text"), shingle_words).alias("hashes")
    )
    return hashed.mapInArrow(fingerprint_batches, f"row_key {ROW_KEY_TYPE}, code long")


def _find_components(
    wrapped: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Find each row's connected component. Fingerprints are deduplicated first, so exact copies add no search cost."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")
    fingerprints = materialize(_compute_fingerprints(wrapped, shingle_words))
    n_rows = count("*").alias("n_rows")
    distinct_codes = materialize(
        fingerprints.groupBy("code").agg(
            F.min("row_key.doc_id").alias("doc_id"), n_rows
        )
    )
    parents = connected_components(
        link_codes(distinct_codes.withColumn("node", col("code")), max_distance)
    )

    with_root = distinct_codes.join(
        parents.withColumnRenamed("node", "code"), "code", "left"
    )
    with_root = materialize(
        with_root.select(
            *distinct_codes.columns, coalesce("parent", "code").alias("root")
        )
    )
    component = struct(
        "root",
        F.min("doc_id").alias("component_id"),
        F.sum("n_rows").alias("component_size"),
    )
    components = materialize(
        with_root.groupBy("root").agg(component.alias("component"), n_rows)
    )
    component_by_code = materialize(
        skew_aware_lookup(with_root.drop("doc_id"), components, "root", "component")
    )
    return skew_aware_lookup(
        fingerprints, component_by_code, "code", "component"
    ).select("row_key", "code", "component.*")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Rows are linked if the Hamming distance between their fingerprints is at most ``max_distance``. Each
    connected component is identified by its smallest ``doc_id``. ASCII letters are lowercased before hashing.

    A text shorter than one shingle is treated as a single shingle. Null, empty or blank text has
    fingerprint 0 and is linked like any other; tied bits are 0. Duplicate rows each get a result. Null ids
    are included, but ``component_id`` is null only if all ids in the component are. Texts may be of any
    length, extra columns are ignored, and empty input returns no rows.
    """
    components = _find_components(wrap_documents(docs), shingle_words, max_distance)
    return components.select(
        "row_key.doc_id",
        col("code").alias("fingerprint"),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, choosing one with the smallest ``doc_id``."""
    wrapped = wrap_documents(docs)
    eligible = _find_components(wrapped, shingle_words, max_distance).filter(
        col("row_key.doc_id").eqNullSafe(col("component_id"))
    )
    candidates = eligible.groupBy("root", "row_key").agg(
        (count("*") > 1).alias("is_repeated")
    )
    selected_keys = (
        candidates.groupBy("root")
        .agg(F.min(struct("row_key", "is_repeated")).alias("chosen"))
        .select("chosen.*")
    )
    selected_keys = materialize(selected_keys)

    # Only rows with the same id and text need a second shuffle to deduplicate.
    deduplicated = wrapped.join(
        selected_keys.filter("NOT is_repeated"), "row_key", "left_semi"
    )
    duplicate_keys = selected_keys.filter("is_repeated")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            wrapped.join(duplicate_keys, "row_key", "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return unwrap_documents(deduplicated)
