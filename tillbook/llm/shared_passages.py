"""Group candidate duplicate passages in a corpus and filter out the rest.

The anchor of a byte window is the minimum hash of its fixed-length substrings, also known as a
minimiser (Roberts et al., 2004). Identical windows have the same anchor, and adjacent windows usually
do too. A window can therefore occur in another document only if its anchor does, and partitioning by
any function of the anchor co-locates identical windows. Hash collisions add work but never lose a match.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from tillbook.llm.support.batches import (
    split_batches_by_bytes,
    extract_byte_ranges,
    flatten_to_bytes,
    stable_argsort,
)
from tillbook.llm.support.documents import ROW_KEY_TYPE

PASSAGE_SCHEMA = f"row_key {ROW_KEY_TYPE}, start long, route long, bytes binary"
TALLY_SCHEMA = "bucket long, anchor array<long>, witness array<long>, doc_id array<long>, is_followed array<boolean>"

ANCHOR_MASK = 2**48 - 1
MIXER = np.uint64(0x9E3779B97F4A7C15)
BYTES_PER_STEP = 2**17
BYTES_PER_TALLY = 2**23
MAX_PASSAGE_WINDOWS = 2**15


class Stretches(NamedTuple):
    """Spans of consecutive windows, as parallel arrays of text row index, start offset, window count and key."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> "Stretches":
        return Stretches(*(column[selection] for column in self))


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each offset, reading eight bytes at a time."""
    padded = np.pad(data, (0, length + 8))
    words = np.ndarray(len(data) + length, "<u8", padded, strides=1) << np.uint64(
        8 * max(8 - length, 0)
    )
    hashes = np.full(len(data), length, np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes ^= words[offset : offset + len(data)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIXER
    return hashes


def find_anchor_spans(texts: pa.Array, window: int, anchor_bytes: int) -> Stretches:
    """Group all windows of the texts into spans of consecutive windows with the same anchor."""
    data, offsets = flatten_to_bytes(texts)
    min_hashes = _window_hashes(data, anchor_bytes)
    n_covered = 1
    n_candidates = window - anchor_bytes + 1
    while n_covered < n_candidates:
        stride = min(n_covered, n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-stride], min_hashes[stride:])
        n_covered = n_covered + stride

    ends = offsets[1:] - window + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(min_hashes)] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[offsets] = is_boundary[ends[ends > offsets[:-1]]] = is_boundary[
        ::MAX_PASSAGE_WINDOWS
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid = np.flatnonzero(boundaries[:-1] < ends[rows])
    anchors = (
        (min_hashes[boundaries[valid]] >> np.uint64(8)) & np.uint64(ANCHOR_MASK)
    ).astype(np.int64)
    return Stretches(
        rows[valid],
        boundaries[valid] - offsets[rows[valid]],
        np.diff(boundaries)[valid],
        anchors,
    )


def _to_passage_batch(
    batch: pa.RecordBatch, spans: Stretches, window: int
) -> pa.RecordBatch:
    data, offsets = flatten_to_bytes(batch["bytes"])
    content = extract_byte_ranges(
        data, offsets[spans.rows] + spans.starts, spans.n_windows + window - 1
    )
    starts = batch["start"].to_numpy()[spans.rows] + spans.starts
    return pa.record_batch(
        {
            "row_key": batch["row_key"].take(spans.rows),
            "start": starts,
            "route": spans.keys,
            "bytes": content,
        }
    )


def _find_anchor_owners(
    anchors: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded anchors and, per distinct anchor, its smallest doc id and whether it has others."""
    encoded = anchors.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return (
        encoded,
        min_doc_ids,
        np.bincount(codes[doc_ids != min_doc_ids[codes]], minlength=len(min_doc_ids))
        > 0,
    )


def _bucket_anchors(
    batch: pa.RecordBatch, window: int, anchor_bytes: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's anchors into one row of arrays per bucket, avoiding the overhead of a Spark row per anchor."""
    chunks = list(split_batches_by_bytes([batch], "bytes", BYTES_PER_STEP))
    chunk_spans = [
        find_anchor_spans(chunk["bytes"], window, anchor_bytes) for chunk in chunks
    ]
    doc_ids = np.concatenate(
        [
            chunk["doc_id"].to_numpy()[spans.rows]
            for chunk, spans in zip(chunks, chunk_spans)
        ]
    )
    anchors, witnesses, is_followed = _find_anchor_owners(
        pa.array(np.concatenate([spans.keys for spans in chunk_spans])), doc_ids
    )
    is_non_witness = doc_ids != witnesses[anchors.indices.to_numpy()]
    codes = np.concatenate(
        [np.arange(len(witnesses)), anchors.indices.to_numpy()[is_non_witness]]
    )
    occurrences = {
        "anchor": anchors.dictionary.to_numpy()[codes],
        "witness": witnesses[codes],
        "doc_id": np.concatenate([witnesses, doc_ids[is_non_witness]]),
        "is_followed": is_followed[codes],
    }
    buckets = (
        occurrences["anchor"] + occurrences["doc_id"] - occurrences["witness"]
    ) % n_buckets
    order = stable_argsort(buckets)
    bucket_starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    offsets = np.append(bucket_starts, len(order)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in occurrences.items()
    }
    return pa.record_batch({"bucket": buckets[order[bucket_starts]], **list_columns})


def _find_shared_anchors_in_bucket(bucket: pa.Table) -> pa.Table:
    occurrences = pa.table(
        {
            name: bucket[name].combine_chunks().flatten()
            for name in bucket.column_names[1:]
        }
    )
    anchors, owners, has_multiple_witnesses = _find_anchor_owners(
        occurrences["anchor"].combine_chunks(), occurrences["witness"].to_numpy()
    )
    codes = anchors.indices.to_numpy()
    is_shared = has_multiple_witnesses[codes] | occurrences["is_followed"].to_numpy()
    return (
        occurrences.drop_columns("is_followed")
        .append_column("owner", [owners[codes]])
        .filter(is_shared)
    )


def find_shared_anchors(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return, per ``doc_id``, the ``anchors`` shared with other documents, each with its smallest doc id as ``owner``.

    Within a batch, only the smallest doc id containing an anchor (the ``witness``) goes to the anchor's
    bucket. The others are salted across buckets and resolve the owner through their witness, so even a hot
    anchor found in a third of the corpus overloads no task. A bucket receives about one batch's worth of anchors.
    """
    n_buckets = math.ceil(
        (texts.agg(F.sum(F.length("bytes"))).first()[0] or 1) / BYTES_PER_TALLY
    )

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", BYTES_PER_TALLY):
            yield _bucket_anchors(batch, window, anchor_bytes, n_buckets)

    bucketed = texts.select("row_key.doc_id", "bytes").mapInArrow(
        bucket_batches, TALLY_SCHEMA
    )
    shared = bucketed.groupBy("bucket").applyInArrow(
        _find_shared_anchors_in_bucket,
        "anchor long, witness long, doc_id long, owner long",
    )
    with_owner = shared.withColumn(
        "owner", F.min("owner").over(Window.partitionBy("anchor", "witness"))
    )
    return with_owner.groupBy("doc_id").agg(
        collect_list(struct("anchor", "owner")).alias("anchors")
    )


def passages_by_owner(
    texts: DataFrame, anchors: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Extract windows with anchors from ``find_shared_anchors``, keyed by owner to keep long duplicates contiguous."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", BYTES_PER_STEP):
            shared_keys, owners = (
                field.to_numpy() for field in batch["anchors"].flatten().flatten()
            )
            shared_keys, first_indices = np.unique(shared_keys, return_index=True)
            spans = find_anchor_spans(batch["bytes"], window, anchor_bytes)
            positions = np.searchsorted(shared_keys, spans.keys) % len(shared_keys)
            shared = spans._replace(keys=owners[first_indices[positions]]).take(
                shared_keys[positions] == spans.keys
            )

            is_start = np.ones(len(shared.rows), bool)
            is_start[1:] = np.diff(shared.starts) != shared.n_windows[:-1]
            for column in (
                shared.rows,
                shared.keys,
                shared.starts // MAX_PASSAGE_WINDOWS,
            ):
                is_start[1:] |= column[1:] != column[:-1]
            merged = shared.take(is_start)._replace(
                n_windows=np.add.reduceat(shared.n_windows, np.flatnonzero(is_start))
            )
            yield _to_passage_batch(batch, merged, window)

    with_anchors = texts.withColumn("doc_id", col("row_key.doc_id")).join(
        anchors, "doc_id"
    )
    return with_anchors.withColumn("start", lit(0)).mapInArrow(
        extract_passages, PASSAGE_SCHEMA
    )


def passages_by_anchor(
    passages: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split passages into shorter ones that cover the same windows, keyed by anchor."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", BYTES_PER_STEP):
            yield _to_passage_batch(
                batch, find_anchor_spans(batch["bytes"], window, anchor_bytes), window
            )

    return passages.select("row_key", "start", "bytes").mapInArrow(
        split_passages, PASSAGE_SCHEMA
    )
