"""Find the windows in one shard of passages that also occur in a document with a smaller id.

Anchors select the candidate spans to compare. Spans from earlier documents are added to a run-length
index, and spans from later documents are queried against it. A matching statistic equal to the window
length marks a repeat.
"""

import numpy as np
import pyarrow as pa

from tillbook.llm.run_length_index import RunLengthIndex, Strings
from tillbook.llm.shared_passages import Stretches, find_anchor_spans
from tillbook.llm.support.batches import flatten_to_bytes, concat_ranges, stable_argsort

# Queries are split into vectorized lanes of this many windows, so a long query does not become a straggler.
WINDOWS_PER_LANE = 256


def _split_into_lanes(strings: Strings, window: int) -> Strings:
    n_lanes = (strings.lengths - window) // WINDOWS_PER_LANE + 1
    sources = strings.take(np.repeat(np.arange(len(n_lanes)), n_lanes))
    offsets = concat_ranges(np.zeros_like(n_lanes), n_lanes) * WINDOWS_PER_LANE
    lengths = np.minimum(sources.lengths - offsets, WINDOWS_PER_LANE + window - 1)
    return Strings(sources.starts + offsets, lengths, sources.cells)


def _rank_anchor_documents(
    anchors: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense-rank the documents that contain each anchor. ``anchors`` must be sorted by document.

    For each occurrence, return the anchor's first document, this document's rank and the anchor's maximum rank.
    """
    anchor_ids = pa.array(anchors).dictionary_encode().indices.to_numpy()
    order = stable_argsort(anchor_ids)
    counts = np.bincount(anchor_ids)
    first_idx = order[np.cumsum(counts) - counts][anchor_ids]
    last_idx = order[np.cumsum(counts) - 1][anchor_ids]
    n_changes = np.empty_like(order)
    n_changes[order] = np.cumsum(np.diff(doc_idx[order], prepend=0) != 0)
    return (
        doc_idx[first_idx],
        n_changes - n_changes[first_idx],
        n_changes[last_idx] - n_changes[first_idx],
    )


def _mark_repeats(
    is_repeat: np.ndarray,
    data: np.ndarray,
    spans: Stretches,
    group_ids: np.ndarray,
    window: int,
) -> None:
    """Update ``is_repeat`` by querying each odd group's unmarked windows against those of the preceding even group."""
    positions = concat_ranges(spans.starts, spans.n_windows)
    group_ids = np.repeat(group_ids, spans.n_windows)
    positions, group_ids = (
        positions[~is_repeat[positions]],
        group_ids[~is_repeat[positions]],
    )
    if len(positions) == 0:
        return
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) != 1) | (np.diff(group_ids, prepend=-1) != 0)
    )
    cells = np.unique(group_ids[run_starts] >> 1, return_inverse=True)[1]
    is_query = group_ids[run_starts] % 2 == 1
    strings = Strings(
        positions[run_starts],
        np.diff(run_starts, append=len(positions)) + window - 1,
        cells,
    )
    index = RunLengthIndex.build(data, strings.take(~is_query))
    lanes = _split_into_lanes(strings.take(is_query), window)
    is_repeat[
        concat_ranges(lanes.starts, lanes.lengths)[
            index.matching_statistics(data, lanes, window) == window
        ]
    ] = True


def find_repeats(
    passages: pa.Array, doc_ids: np.ndarray, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return a per-byte mask of where repeated windows start. ``passages`` must be sorted by document id.

    All later documents with an anchor are first matched against the first document that contains it, which
    finds most repeats. Documents with unmarked windows are then compared in pairs, then pairs of pairs, as in
    a merge sort. Marked repeats are excluded from later rounds, since their first occurrence represents them.
    """
    data, offsets = flatten_to_bytes(passages)
    doc_idx = np.unique(doc_ids, return_inverse=True)[1]
    is_repeat = np.zeros(len(data), bool)
    spans = find_anchor_spans(passages, window, anchor_bytes)
    spans = spans._replace(starts=offsets[spans.rows] + spans.starts)

    first_docs, ranks, max_ranks = _rank_anchor_documents(
        spans.keys, doc_idx[spans.rows]
    )
    is_shared = max_ranks > 0
    _mark_repeats(
        is_repeat,
        data,
        spans.take(is_shared),
        (2 * first_docs + (ranks > 0))[is_shared],
        window,
    )

    bounds = np.column_stack([spans.starts, spans.starts + spans.n_windows]).ravel()
    spans = spans.take((ranks > 0) & ~np.logical_and.reduceat(is_repeat, bounds)[::2])
    first_docs, ranks, max_ranks = _rank_anchor_documents(
        spans.keys, doc_idx[spans.rows]
    )
    n_levels = int(ranks.max(initial=0)).bit_length()
    for level in range(n_levels):
        is_paired = ((ranks >> level) | 1) <= max_ranks >> level
        group_ids = (first_docs << n_levels | ranks) >> level
        _mark_repeats(
            is_repeat, data, spans.take(is_paired), group_ids[is_paired], window
        )
    return is_repeat
