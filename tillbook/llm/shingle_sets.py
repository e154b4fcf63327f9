"""Word shingle sets and b-bit MinHash signatures for exact and approximate text similarity."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.support.words import extend_hashes, hash_words, mix64, split_words

# Hash this many shingles at a time so that all their hash values fit in the CPU cache.
SHINGLES_PER_STEP = 512
WORDS_PER_STEP = 2**20


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    words = split_words(texts)
    hashes = hash_words(words.vocabulary)[words.places]
    ngram_hashes = [hashes]
    for offset in range(1, shingle_words):
        ngram_hashes.append(extend_hashes(ngram_hashes[-1][:-1], hashes[offset:]))

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        n_extra_words = max(min(shingle_words, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[n_extra_words][start : end - n_extra_words])
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    return [
        get_distinct_shingles(*bounds)
        for bounds in pairwise(words.text_starts.tolist())
    ]


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``n_hashes`` values per set, in LSH bands of ``band_size``; signatures keep ``n_bits`` per value.

    A pair is rejected by signature only if its estimate is over ``safety`` standard errors below the threshold.
    """

    n_hashes: int = 256
    band_size: int = 6
    n_bits: int = 2
    safety: float = 5.0
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.n_hashes % 64
            or not 1 <= self.band_size <= self.n_hashes
            or not 1 <= self.n_bits <= 8
        ):
            raise ValueError(
                "n_hashes must be a multiple of 64 that holds a band, and n_bits lie from 1 to 8."
            )

    @property
    def n_bands(self) -> int:
        return self.n_hashes // self.band_size

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given similarity share no band (a false negative)."""
        return (1 - similarity**self.band_size) ** self.n_bands

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute a row of MinHash values per set, mixed so the low bits of different values match only by chance."""
        salts = mix64(np.arange(self.n_hashes, dtype=np.uint64) + (self.seed << 32))
        multipliers = (salts.astype(np.uint32) | 1)[:, None]
        minima = np.full((len(sets), self.n_hashes), 2**32 - 1, np.uint32)
        for set_minima, shingles in zip(minima, sets):
            hashes32 = shingles.astype(np.uint32)
            for start in range(0, len(hashes32), SHINGLES_PER_STEP):
                np.minimum(
                    set_minima,
                    (multipliers * hashes32[start : start + SHINGLES_PER_STEP]).min(
                        axis=1
                    ),
                    out=set_minima,
                )
        return mix64(minima + salts)

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """Compute an LSH key per set and band. Two sets share a key if all MinHash values in the band match."""
        banded = minima[:, : self.n_bands * self.band_size].reshape(
            len(minima), self.n_bands, self.band_size
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into one bit vector per set and bit position."""
        low_bits = (
            minima.astype(np.uint8)[:, None, :]
            >> np.arange(self.n_bits, dtype=np.uint8)[:, None]
            & 1
        )
        return np.packbits(low_bits, axis=2).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs from their match rate, corrected for random collisions."""
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        return 1 - n_mismatches / (self.n_hashes * (1 - 0.5**self.n_bits))

    def least_estimate(self, similarity: float) -> float:
        """Return the lowest plausible estimate for the given similarity: ``safety`` standard errors below it."""
        no_collision_prob = 1 - 0.5**self.n_bits
        mismatch_prob = (1 - similarity) * no_collision_prob
        return (
            similarity
            - self.safety
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.n_hashes)
            / no_collision_prob
        )


class IntersectionIndex:
    """Bitmap index for exact pairwise intersection sizes, covering only elements that occur in two or more sets."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(elements) for elements in sets])
        distinct, frequencies = np.unique(np.concatenate(sets), return_counts=True)
        is_shared = frequencies > 1
        bit_positions = np.cumsum(is_shared) - 1
        width = is_shared.sum() // 64 + 1
        self._bitmaps = np.zeros((len(sets), width), np.uint64)
        for bitmap, elements in zip(self._bitmaps, sets):
            indices = np.searchsorted(distinct, elements)
            is_member = np.zeros(64 * width, bool)
            is_member[bit_positions[indices[is_shared[indices]]]] = True
            bitmap[:] = np.packbits(is_member).view(np.uint64)

    def count(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(left), np.int64)
        chunk_size = WORDS_PER_STEP // self._bitmaps.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        ):
            counts[chunk] = np.bitwise_count(
                self._bitmaps[left[chunk]] & self._bitmaps[right[chunk]]
            ).sum(axis=1)
        return counts
