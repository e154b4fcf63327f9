"""Batch word tokenization and 64-bit hashing of words and word n-grams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.support.batches import flatten_to_bytes

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

_TO_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts; ``places`` indexes into ``vocabulary``.

    ``text_starts`` holds the offset of each text's first word, followed by the total word count.
    ``piece_starts`` holds the offsets of the words that follow a delimiter.
    """

    vocabulary: pa.Array
    places: np.ndarray
    text_starts: np.ndarray
    piece_starts: np.ndarray


def _byte_mask(data: bytes, target_bytes: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(target_bytes)] = True
    return np.frombuffer(data.translate(table.tobytes()), bool)


def split_words(texts: pa.Array, delimiters: bytes = b"") -> TokenizedTexts:
    """Split non-null texts on whitespace and the ASCII ``delimiters``, lowercasing ASCII letters."""
    data, bounds = flatten_to_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = data.tobytes()
    separators = WHITESPACE_BYTES + delimiters
    word_bounds = np.flatnonzero(np.diff(_byte_mask(data, separators), prepend=True))
    starts = word_bounds[::2].copy()
    offsets = np.concatenate([[0], np.cumsum(word_bounds[1::2] - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(_TO_LOWER, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    piece_starts = np.searchsorted(
        starts, np.flatnonzero(_byte_mask(data, delimiters)) if delimiters else []
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, bounds),
        piece_starts,
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    words = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(ngram_hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return mix64(ngram_hashes) + next_word_hashes
