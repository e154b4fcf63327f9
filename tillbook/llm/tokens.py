"""Tokenize text with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The first unused token id in the default vocabulary.
END_TOKEN = 50256

# The default vocabulary's pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHARS_PER_CALL = 2**14


# A pre-token boundary that holds regardless of wider context: the end of a run of letters, digits or symbols.
_PIECE_END = regex.compile(
    r"\p{L}(?!\p{L})|\p{N}(?!\p{N})|\P{White_Space}(?=\p{White_Space})"
)

# The pre-tokenizer overflows its stack on about a million consecutive whitespace characters.
MAX_BLANKS = 2**19
_ENDLESS_BLANKS = regex.compile(rf"\p{{White_Space}}{{1,{MAX_BLANKS + 1}}}")


def _split_text(text: str) -> Iterator[str]:
    """Chunk a long text, splitting only at token boundaries or in whitespace runs longer than ``MAX_BLANKS``."""
    start = 0
    while len(text) - start > CHARS_PER_CALL:
        min_end = start + CHARS_PER_CALL
        whitespace = _ENDLESS_BLANKS.match(text, min_end)
        boundary = (
            whitespace
            if whitespace and len(whitespace[0]) > MAX_BLANKS
            else _PIECE_END.search(text, min_end)
        )
        if boundary is None:
            break
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def vocabulary_path(vocabulary: str | None = None) -> Path:
    """Return the path of the given rank file, falling back to the default file in ``TOKENIZER_DIR``."""
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a rank file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}."
        )
    return Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


def _load_encoder(rank_file: bytes) -> Callable[[pa.Scalar], Iterator[list[int]]]:
    """Return a function that encodes a text into token ids, one chunk at a time."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: map(encoding.encode_ordinary, _split_text(text.as_py() or ""))


def token_count(text: Column, vocabulary: str | None = None) -> Column:
    """Return the number of tokens in a text, or 0 for null.

    ``vocabulary`` is a rank file on the driver, in ``TOKENIZER_DIR`` by default. Its contents are serialized
    with the UDF. Special tokens are encoded as ordinary text. Results match the tokenizer's for any text length,
    except that runs of over ``MAX_BLANKS`` whitespace characters are chunked because they can crash it.
    """
    rank_file = vocabulary_path(vocabulary).read_bytes()

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _load_encoder(rank_file)
        for texts in batches:
            yield pa.array([sum(map(len, encode(text))) for text in texts], pa.int64())

    return count_tokens(text)


def token_ids(text: Column, vocabulary: str | None = None) -> Column:
    """Return the token ids of a text, using the same tokenization as ``token_count``."""
    rank_file = vocabulary_path(vocabulary).read_bytes()

    @arrow_udf("array<int>")
    def list_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _load_encoder(rank_file)
        for texts in batches:
            ids = [
                np.fromiter(chain.from_iterable(encode(text)), np.int32)
                for text in texts
            ]
            yield pa.array(ids, pa.list_(pa.int32()))

    return list_tokens(text)
