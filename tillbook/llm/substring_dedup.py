"""Exact substring deduplication: remove long byte strings found in an earlier document (Lee et al., 2022).

An index of the whole corpus would not fit on one machine. Instead, candidate duplicate passages are
grouped and partitioned into small shards, each searched with its own run-length indexes. An oversized
group is split into parts that are searched separately, which removes most of its duplicates. Unresolved
spans are regrouped by longer anchors and searched again, and any that remain are checked window by window.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.repeat_search import find_repeats
from tillbook.llm.shared_passages import (
    passages_by_anchor,
    passages_by_owner,
    find_shared_anchors,
)
from tillbook.llm.support.batches import (
    extract_byte_ranges,
    flatten_to_bytes,
    concat_ranges,
)
from tillbook.llm.support.documents import (
    ROW_KEY_TYPE,
    replace_text,
    join_row_results,
    wrap_documents,
)
from tillbook.llm.support.expressions import let, merge_spans, span
from tillbook.llm.support.skew import skew_aware_lookup
from tillbook.sources.storage import materialize, shuffle_cleanup

MIN_BYTES = 50
SHARD_BYTES = 2**20
MIN_SHARD_WINDOWS = 32

FINDING_SCHEMA = f"row_key {ROW_KEY_TYPE}, start long, end long, bytes binary"


def _short_anchor_length(window: int) -> int:
    """Return the first-pass anchor length. Short anchors are sparse, so they are cheap to aggregate corpus-wide."""
    return math.ceil(0.45 * window)


def _long_anchor_length(window: int) -> int:
    """Return the anchor length for refined searches. Long anchors rarely match by chance."""
    return math.ceil(0.75 * window)


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    passages = shard.sort_by("doc_id").combine_chunks().to_batches()[0]
    data, offsets = flatten_to_bytes(passages["bytes"])
    is_duplicate = find_repeats(
        passages["bytes"],
        passages["doc_id"].to_numpy(),
        window,
        _long_anchor_length(window),
    )
    split_rows = np.flatnonzero(passages["is_part"].to_numpy(zero_copy_only=False))
    in_split_group = np.zeros(len(data), bool)
    in_split_group[
        concat_ranges(offsets[split_rows], np.diff(offsets)[split_rows] - window + 1)
    ] = True

    def build_spans(mask: np.ndarray, with_bytes: bool) -> pa.Table:
        starts, n_windows = _find_true_runs(mask)
        rows = np.searchsorted(offsets, starts, "right") - 1
        lengths = n_windows + window - 1
        text_offsets = passages["start"].to_numpy()[rows] + starts - offsets[rows]
        content = (
            extract_byte_ranges(data, starts, lengths)
            if with_bytes
            else pa.nulls(len(rows), pa.binary())
        )
        row_keys = passages["row_key"].take(rows)
        return pa.table(
            {
                "row_key": row_keys,
                "start": text_offsets,
                "end": text_offsets + lengths,
                "bytes": content,
            }
        )

    return pa.concat_tables(
        [
            build_spans(is_duplicate, with_bytes=False),
            build_spans(in_split_group & ~is_duplicate, with_bytes=True),
        ]
    )


def _search(
    passages: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Search materialized passages. Return the duplicate spans, and the unresolved spans with their ``bytes``."""
    loads = passages.groupBy("route").agg(
        F.sum(length("bytes")).alias("load"), count("*").alias("n_rows")
    )
    loads = materialize(
        loads.withColumn("n_parts", ceil(2 * col("load") / shard_bytes))
    )
    n_shards = math.ceil((loads.agg(F.sum("load")).first()[0] or 1) / shard_bytes)
    with_part_counts = skew_aware_lookup(
        passages, materialize(loads.filter(col("n_parts") > 1)), "route", "n_parts"
    )
    salted_key = xxhash64("route", pmod(xxhash64("row_key", "start"), col("n_parts")))
    sharded = with_part_counts.select(
        "row_key",
        "row_key.doc_id",
        "start",
        "bytes",
        col("n_parts").isNotNull().alias("is_part"),
        pmod(salted_key, lit(n_shards)).alias("shard"),
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    results = materialize(
        sharded.groupBy("shard").applyInArrow(search_shard, FINDING_SCHEMA)
    )
    return results.filter(col("bytes").isNull()).drop("bytes"), results.filter(
        col("bytes").isNotNull()
    )


def _search_windows(passages: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find duplicate spans in groups that stay oversized with long anchors, partitioning by a hash of each window.

    Windows are deduplicated per document, and each part leaves only a window's earliest document unresolved.
    Each pass therefore shrinks an oversized group by a factor of the number of windows that fit in a part.
    """
    offsets = passages.withColumn(
        "offset", explode(sequence(lit(0), length("bytes") - window))
    )
    content = substr("bytes", col("offset") + 1, lit(window)).alias("bytes")
    windows = offsets.select(
        "row_key",
        "row_key.doc_id",
        (col("start") + col("offset")).alias("start"),
        content,
    )
    first_occurrences = windows.groupBy("doc_id", "bytes").agg(
        F.min(struct("row_key", "start")).alias("first")
    )
    distinct_windows = materialize(
        first_occurrences.select("doc_id", "bytes", "first.*")
    )

    duplicates_by_pass = []
    unresolved = distinct_windows
    while not unresolved.isEmpty():
        routed = unresolved.withColumn("route", xxhash64("bytes"))
        duplicates, unresolved = _search(
            routed, window, max(shard_bytes, MIN_SHARD_WINDOWS * window)
        )
        duplicates_by_pass.append(duplicates)
    duplicate_windows = distinct_windows.join(
        reduce(DataFrame.unionByName, duplicates_by_pass),
        ["row_key", "start"],
        "left_semi",
    )
    all_occurrences = windows.join(duplicate_windows, ["doc_id", "bytes"], "left_semi")
    return all_occurrences.select(
        "row_key", "start", (col("start") + window).alias("end")
    )


def _encode_texts(docs: DataFrame) -> DataFrame:
    return wrap_documents(docs).select(
        "row_key", col("text").cast("binary").alias("bytes")
    )


def _find_repeated_spans(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    if window < 2:
        raise ValueError(f"min_bytes must be at least 2, not {window}")
    texts = _encode_texts(docs).filter(col("row_key.doc_id").isNotNull())
    with shuffle_cleanup(docs.sparkSession):
        anchors = materialize(
            find_shared_anchors(texts, window, _short_anchor_length(window))
        )
        passages = passages_by_owner(
            texts, anchors, window, _short_anchor_length(window)
        )
        duplicates, unresolved = _search(materialize(passages), window, shard_bytes)
        if not unresolved.isEmpty():
            regrouped = materialize(
                passages_by_anchor(unresolved, window, _long_anchor_length(window))
            )
            new_duplicates, unresolved = _search(regrouped, window, shard_bytes)
            duplicates = duplicates.unionByName(new_duplicates)
        if not unresolved.isEmpty():
            duplicates = duplicates.unionByName(
                _search_windows(unresolved, window, shard_bytes)
            )
        spans = collect_set(span(col("start"), col("end")))
        return materialize(
            duplicates.groupBy("row_key").agg(merge_spans(spans).alias("removed_spans"))
        )


def _align_spans_to_char_boundaries(content: Column, spans: Column) -> Column:
    """Shrink each span to the UTF-8 characters it fully contains, dropping spans that become empty."""

    def find_char_boundary(offset: Column, direction: int) -> Column:
        """Skip UTF-8 continuation bytes (0x80 to 0xBF), of which a character has at most three."""
        candidates = sequence(offset, offset + 3 * direction)
        return get(
            F.filter(
                candidates,
                lambda pos: ~substr(content, pos + 1, lit(1)).between(b"\x80", b"\xbf"),
            ),
            0,
        )

    aligned = transform(
        spans,
        lambda s: span(
            find_char_boundary(s["start"], 1), find_char_boundary(s["end"], -1)
        ),
    )
    return F.filter(aligned, lambda s: s["start"] < s["end"])


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. They are cast to string only for concatenation, never decoded."""
    starts = array_prepend(spans["end"], lit(0))
    ends = array_append(spans["start"], length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substr(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the merged ``removed_spans`` as byte offsets, and ``kept_bytes`` for each row.

    A byte of the UTF-8 text is removed if it is in a substring of ``min_bytes`` bytes that also occurs in a
    document with a smaller id. Matching uses the original input, and a span boundary may split a character.
    ``shard_bytes`` bounds per-task memory and does not affect the result.

    Null or empty text has no bytes. Duplicates within a document, or between rows that share an id, are
    kept; each such row gets its own result. Rows with a null id have no ordering, so they are left
    unchanged and cause no removals in other rows. Texts may be of any length, extra columns are
    ignored, and empty input returns no rows.
    """
    texts = _encode_texts(docs)
    removed = _find_repeated_spans(docs, min_bytes, shard_bytes)
    spans = col("removed_spans")
    deduplicated = let(col("bytes"), lambda content: _remove_spans(content, spans))
    return texts.join(removed, "row_key", "left").select(
        "row_key.doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        coalesce(spans, array()).alias("removed_spans"),
        when(spans.isNull(), col("bytes")).otherwise(deduplicated).alias("kept_bytes"),
    )


def drop_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_substrings``, keeping all rows and columns. Null text stays null.

    A character only partly covered by a removed span is kept intact, so the output remains valid UTF-8.
    """
    with_spans = join_row_results(
        wrap_documents(docs), _find_repeated_spans(docs, min_bytes, shard_bytes)
    )
    spans = col("removed_spans")
    deduplicated = let(
        col("text").cast("binary"),
        lambda content: _remove_spans(
            content, _align_spans_to_char_boundaries(content, spans)
        ),
    )
    return replace_text(
        with_spans,
        when(spans.isNull(), col("text")).otherwise(deduplicated.cast("string")),
    )
