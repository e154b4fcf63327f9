"""Helpers for processing Arrow batches as NumPy arrays, in chunks that limit per-task memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each exceeding ``limit`` in total size by at most the size of its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with about ``limit`` bytes in ``column``, which must have no nulls."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of integers in [0, 2**31).

    Sorting the values packed with their indices is several times faster than a regular stable ``argsort``.
    """
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract the given ranges of ``data`` into an Arrow binary array."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data[concat_ranges(starts, lengths)]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
