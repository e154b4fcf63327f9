"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

This is the r-index (Gagie, Navarro and Prezza, 2018), queried for matching statistics in a single
right-to-left pass (Boucher et al., 2021). Each task builds it over a bounded subset of the corpus. One index
serves many independent collections, called cells. The cell id is encoded in every symbol, so each cell
occupies its own range of the BWT, and queries for all cells advance in lockstep.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.support.batches import concat_ranges

# Two terminators sort before all byte values. END_OF_CELL occurs once per cell, so comparisons never cross cells.
END_OF_CELL, END_OF_STRING, FIRST_BYTE = 0, 1, 2
LETTER_BITS = 9


class Strings(NamedTuple):
    """Ranges of a byte array, each assigned to a cell."""

    starts: np.ndarray
    lengths: np.ndarray
    cells: np.ndarray

    def take(self, selection: np.ndarray) -> "Strings":
        return Strings(*(column[selection] for column in self))


def suffix_array(letters: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Build the suffix array, ordered by cell first. Uses prefix doubling and re-sorts only tied suffixes."""
    size = len(letters)
    prefix_length = (63 - int(cells.max()).bit_length()) // LETTER_BITS
    keys = cells.copy()
    padded = np.pad(letters, (0, prefix_length))
    for offset in range(prefix_length):
        keys <<= LETTER_BITS
        keys |= padded[offset : offset + size]

    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.zeros(size, np.int64)
    while len(tied_rows):
        order = np.argsort(keys)
        keys, suffixes[tied_rows] = keys[order], suffixes[tied_rows[order]]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes[tied_rows]] = np.maximum.accumulate(
            tied_rows * is_group_start[:-1]
        )
        tied_rows = tied_rows[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            ranks[suffixes[tied_rows]] * size
            + ranks[suffixes[tied_rows] + prefix_length]
        )
        prefix_length *= 2
    return suffixes


@dataclass(frozen=True)
class RunLengthIndex:
    """BWT runs sorted by symbol and row, with a sentinel at each end, plus the text for comparing samples.

    Keys are encoded as ``symbol * n_rows + row``. A run covers the keys in ``[first_key, end_key)``. Adding
    its ``shift`` to a key gives the row of the suffix that starts one position earlier (the LF mapping).
    """

    letters: np.ndarray
    first_key: np.ndarray
    end_key: np.ndarray
    shift: np.ndarray
    first_sample: np.ndarray
    last_sample: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, strings: Strings) -> "RunLengthIndex":
        strings = strings.take(np.argsort(strings.cells))
        content = (
            data[concat_ranges(strings.starts, strings.lengths)].astype(np.uint16)
            + FIRST_BYTE
        )
        terminators = np.where(
            np.diff(strings.cells, append=-1) == 0, END_OF_STRING, END_OF_CELL
        )
        letters = np.insert(content, np.cumsum(strings.lengths), terminators)
        cells = np.repeat(strings.cells, strings.lengths + 1)
        suffixes = suffix_array(letters, cells)
        bwt = ((cells << LETTER_BITS) | np.roll(letters, 1))[suffixes]

        keys = np.sort(bwt * len(letters) + np.arange(len(letters)))
        run_starts = np.flatnonzero(
            (np.diff(keys, prepend=-2) != 1) | (keys % len(letters) == 0)
        )
        first_key = keys[run_starts]
        last_key = keys[np.roll(run_starts, -1) - 1]
        samples = [suffixes[key % len(letters)] for key in (first_key, last_key)]
        run_columns = [first_key, last_key + 1, run_starts - first_key, *samples]
        return cls(
            letters, *(np.pad(column, 1, constant_values=-1) for column in run_columns)
        )

    def matching_statistics(
        self, data: np.ndarray, queries: Strings, limit: int
    ) -> np.ndarray:
        """Return the length of the longest same-cell match starting at each query byte, capped at ``limit``.

        Results are concatenated in query order.
        """
        n_rows = len(self.letters)
        run_starts = self.first_key[1:-1]
        prefixes = sliding_window_view(np.pad(self.letters, (0, limit)), limit + 1)

        def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_mismatch = prefixes[left] != prefixes[right]
            is_mismatch[..., -1] = True
            return is_mismatch.argmax(axis=-1)

        longest_first = np.lexsort((queries.cells, -queries.lengths))
        starts, lengths, cells = queries.take(longest_first)
        ends = starts + lengths
        result_ends = np.cumsum(queries.lengths)[longest_first]
        symbol_offsets = (cells << LETTER_BITS) + FIRST_BYTE
        statistics = np.zeros(lengths.sum(), np.int32)
        # Per-query state: the current BWT row, its text position and the match length at that position.
        row, position, match_length = (
            np.full(len(ends), initial)
            for initial in (run_starts[0] % n_rows, self.first_sample[1], 0)
        )
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))), start=1
        ):
            row = row[:n_active]
            position = position[:n_active]
            match_length = match_length[:n_active]
            symbol = symbol_offsets[:n_active] + data[ends[:n_active] - step]
            key = symbol * n_rows + row
            run = run_starts.searchsorted(key, "right")
            next_row = key + self.shift[run]

            # On a mismatch, jump to the symbol's nearest run boundary above or below, whichever has the longer common prefix.
            if len(mismatched := np.flatnonzero(key >= self.end_key[run])):
                prev_run = run[mismatched]
                next_run = run[mismatched] + 1
                boundary_keys = np.array(
                    [self.end_key[prev_run] - 1, self.first_key[next_run]]
                )
                samples = np.array(
                    [self.last_sample[prev_run], self.first_sample[next_run]]
                )
                lcp = np.where(
                    boundary_keys // n_rows == symbol[mismatched],
                    common_prefix_length(position[mismatched], samples),
                    -1,
                )
                best = lcp.argmax(axis=0), np.arange(len(mismatched))
                has_symbol = lcp[best] >= 0
                next_row[mismatched] = np.where(
                    has_symbol,
                    boundary_keys[best] + self.shift[prev_run + best[0]],
                    row[mismatched],
                )
                position[mismatched] = np.where(
                    has_symbol, samples[best], position[mismatched] + 1
                )
                match_length[mismatched] = np.minimum(
                    match_length[mismatched], lcp[best]
                )

            row = next_row
            position = position - 1
            match_length = match_length + 1
            statistics[result_ends[:n_active] - step] = match_length
        return np.minimum(statistics, limit)
