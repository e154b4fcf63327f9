"""Frequent phrase mining with dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is hash-partitioned into a few shards, which are scanned round-robin, one per step. A phrase gets a
counter as soon as both of its subphrases that are one word shorter have reached the threshold, even mid-cycle,
so all lengths are counted concurrently. A counter closes once it has seen every shard, and is pruned if it is
still below the threshold. The scan ends when no counter can still be open.

Counters are stored in a table keyed by a 64-bit hash of the language and words. Tasks look up the step at which
a phrase became frequent in a broadcast step table of bounded size. Hash collisions can make it report too early
a step, which opens a counter early or unnecessarily but never changes a count. As the table saturates, more
phrases are counted in the first cycle, but the result stays the same.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.llm.support.batches import slice_by_size
from tillbook.llm.support.words import extend_hashes, hash_words, mix64, split_words
from tillbook.session import default_setting
from tillbook.sources.storage import drop_materialized, materialize

log = logging.getLogger(__name__)

# Phrases never span these delimiters.
STOPS = b".,;:!?\n\x0b\x0c\r"

N_SHARDS = 3
BYTES_PER_CHUNK = 2**20
KEYS_PER_TALLY = 2**21
ROWS_PER_BATCH = 2**14

# Default Arrow batch and Parquet page sizes assume small rows. Dozens of chunks per batch or page would need
# off-heap buffers, which accumulate on the executors over repeated scans.
ARROW_BATCH_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
PAGE_OPTIONS = {"parquet.page.size.row.check.min": 1}

# The step table uses one byte per slot and two slots per phrase. TIMETABLE_BITS bounds the log2 of its size.
SLOTS_PER_FREQUENT_WORD = 8
TIMETABLE_BITS = (12, 26)
NEVER = 255

CHUNK_SCHEMA = "shard int, lang string, n_words long, vocabulary binary, hashes binary, codes binary"


class _PhraseOccurrences(NamedTuple):
    """Occurrences of phrases of ``length`` words, each with a start position, hash key and step."""

    length: int
    starts: np.ndarray
    keys: np.ndarray
    steps: np.ndarray


def _encode_corpus(docs: DataFrame, n_shards: int) -> DataFrame:
    """Dictionary-encode the corpus into chunks by shard and language, so it is tokenized only once.

    A word's code is twice its index in the chunk's vocabulary, plus 1 if it continues the previous word's phrase.
    """

    def encode_chunk(rows: pa.RecordBatch) -> dict:
        words = split_words(rows["text"], STOPS)
        is_continuation = np.ones(len(words.places) + 1, np.int32)
        is_continuation[words.text_starts] = is_continuation[words.piece_starts] = 0
        return {
            "shard": rows["shard"][:1],
            "lang": rows["lang"][:1],
            "n_words": [len(words.places)],
            "vocabulary": [b" ".join(words.vocabulary.to_numpy(zero_copy_only=False))],
            "hashes": [
                mix64(
                    hash_words(words.vocabulary)
                    + rows["salt"][:1].to_numpy().view(np.uint64)
                ).tobytes()
            ],
            "codes": [(2 * words.places + is_continuation[:-1]).tobytes()],
        }

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            salts = batch["salt"].to_numpy()
            order = np.lexsort([salts, shards])
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for group_rows in np.split(
                order,
                np.flatnonzero(np.diff(shards[order]) | np.diff(salts[order])) + 1,
            ):
                for chunk_slice in slice_by_size(sizes[group_rows], BYTES_PER_CHUNK):
                    yield pa.record_batch(
                        encode_chunk(batch.take(group_rows[chunk_slice]))
                    )

    shard = pmod(F.hash("text"), lit(n_shards)).alias("shard")
    return docs.select(
        shard, "lang", xxhash64("lang").alias("salt"), "text"
    ).mapInArrow(encode_partition, CHUNK_SCHEMA)


def _first_frequent_step(step_table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys.view(np.uint32) & (len(step_table) - 1)
    entries = step_table.take(slots)
    return np.maximum(entries[::2], entries[1::2])


def _iter_phrase_occurrences(
    chunk: dict, step_table: np.ndarray, max_words: int
) -> Iterator[tuple[_PhraseOccurrences, _PhraseOccurrences]]:
    """Yield the candidate occurrences and the frequent occurrences for each phrase length.

    Candidates carry the step at which their counter opened, frequent phrases the step at which they became frequent.
    """
    hashes = np.frombuffer(chunk["hashes"], np.uint64)
    codes = np.frombuffer(chunk["codes"], np.int32)
    word_ids = codes >> 1
    is_continuation = (codes & 1).astype(bool)
    word_hashes = hashes[word_ids]
    frequent_since = _first_frequent_step(step_table, hashes)[word_ids]
    starts = np.arange(len(codes))
    keys = word_hashes
    opened_at = np.zeros(len(codes), np.uint8)
    for length in range(1, max_words + 1):
        frequent_idx = np.flatnonzero(frequent_since != NEVER)
        frequent = _PhraseOccurrences(
            length,
            starts[frequent_idx],
            keys[frequent_idx],
            frequent_since[frequent_idx],
        )
        yield _PhraseOccurrences(length, starts, keys, opened_at), frequent
        prefix_idx = np.flatnonzero(
            (np.diff(frequent.starts) == 1) & is_continuation[frequent.starts[1:]]
        )
        starts = frequent.starts[prefix_idx]
        opened_at = np.maximum(
            frequent.steps[prefix_idx], frequent.steps[prefix_idx + 1]
        )
        keys = extend_hashes(frequent.keys[prefix_idx], word_hashes[starts + length])
        # An entry that is too early must not open a counter before its subphrases have made it a candidate.
        frequent_since = np.maximum(_first_frequent_step(step_table, keys), opened_at)


def _group_chunks_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    """Stream the chunks one at a time, grouped by the hash of their source file."""
    chunks = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    return groupby(chunks, lambda chunk: chunk["file"])


def _count_shard(
    shard: DataFrame, step_table_bc: Broadcast, open_steps: range, max_words: int
) -> DataFrame:
    """Return partial counts ``n`` per ``file`` of the shard for phrases whose counters ``opened`` in ``open_steps``."""

    def flush_counts(
        pending: dict[int, list[np.ndarray]], file_hash: int
    ) -> Iterator[pa.RecordBatch]:
        while pending:
            step, key_arrays = pending.popitem()
            keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
            for batch_slice in (
                slice(start, start + ROWS_PER_BATCH)
                for start in range(0, len(keys), ROWS_PER_BATCH)
            ):
                constants = {
                    "opened": np.full_like(counts[batch_slice], step),
                    "file": np.full_like(counts[batch_slice], file_hash),
                }
                yield pa.record_batch(
                    {"key": keys[batch_slice].view(np.int64), "n": counts[batch_slice]}
                    | constants
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_hash, chunks in _group_chunks_by_file(batches):
            pending, n_pending = defaultdict(list), 0
            for candidates, _ in (
                pair
                for chunk in chunks
                for pair in _iter_phrase_occurrences(
                    chunk, step_table_bc.value, max_words
                )
            ):
                for step in open_steps:
                    pending[step].append(candidates.keys[candidates.steps == step])
                    n_pending += len(pending[step][-1])
                if n_pending >= KEYS_PER_TALLY:
                    yield from flush_counts(pending, file_hash)
                    n_pending = 0
            yield from flush_counts(pending, file_hash)

    return shard.select("file", "hashes", "codes").mapInArrow(
        count_partition, "key long, n long, opened long, file long"
    )


def _resolve_phrase_keys(
    chunks: DataFrame, counters: DataFrame, step_table: np.ndarray, max_words: int
) -> DataFrame:
    """Resolve each frequent counter's key to its ``lang`` and ``phrase`` and add them as columns.

    A frequent phrase occurs in nearly every file. A Bloom filter on key and file, laid out like the step table,
    restricts decoding to the file recorded on the counter.
    """
    bloom_filter = np.full(len(step_table), NEVER, np.uint8)
    bloom_filter[
        _collect_slots(
            counters.select(col("key").bitwiseXOR(col("file")).alias("key")),
            len(bloom_filter),
        )
    ] = 0
    lookups_bc = chunks.sparkSession.sparkContext.broadcast((step_table, bloom_filter))

    def decode_file(file_hash: int, chunks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        (step_table, bloom_filter), seen_keys = lookups_bc.value, np.zeros(0, np.int64)
        for chunk in chunks:
            vocabulary = pc.split_pattern(pa.scalar(chunk["vocabulary"]), b" ").values
            word_ids = np.frombuffer(chunk["codes"], np.int32) >> 1
            for _, frequent in _iter_phrase_occurrences(chunk, step_table, max_words):
                hit_idx = np.flatnonzero(
                    _first_frequent_step(
                        bloom_filter, frequent.keys.view(np.int64) ^ file_hash
                    )
                    != NEVER
                )
                keys, first_idx = np.unique(
                    frequent.keys[hit_idx].view(np.int64), return_index=True
                )
                is_new = np.isin(keys, seen_keys, assume_unique=True, invert=True)
                keys, starts = keys[is_new], frequent.starts[hit_idx[first_idx[is_new]]]
                seen_keys = np.concatenate([seen_keys, keys])
                words = [
                    vocabulary.take(word_ids[starts + offset])
                    for offset in range(frequent.length)
                ]
                phrases = pc.binary_join_element_wise(*words, b" ")
                yield pa.record_batch(
                    {
                        "key": keys,
                        "lang": pa.repeat(chunk["lang"], len(keys)),
                        "phrase": phrases,
                    }
                )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for file_group in _group_chunks_by_file(batches)
            for batch in decode_file(*file_group)
        )

    decoded = chunks.drop("shard").mapInArrow(
        decode_partition, "key long, lang string, phrase binary"
    )
    return (
        decoded.withColumn("phrase", col("phrase").cast("string"))
        .distinct()
        .join(counters, "key")
    )


def _collect_slots(counters: DataFrame, n_slots: int) -> np.ndarray:
    """Return the step table slots for the given keys, collected as a bitmap whose size is bounded by ``n_slots``."""
    key_halves = explode(array("key", shiftrightunsigned("key", 32))).alias("half")
    slots = counters.select(key_halves).select(
        col("half").bitwiseAND(n_slots - 1).alias("slot")
    )
    slots_by_word = slots.groupBy(shiftright("slot", 6).alias("word"))
    bitmap = slots_by_word.agg(
        expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits")
    ).toArrow()
    set_bits = np.flatnonzero(
        np.unpackbits(bitmap["bits"].to_numpy().view(np.uint8), bitorder="little")
    )
    return bitmap["word"].to_numpy()[set_bits >> 6] << 6 | set_bits & 63


def _count_in_cycles(
    chunks: DataFrame, min_count: int, max_words: int, n_shards: int
) -> DataFrame:
    spark = chunks.sparkSession
    chunks = chunks.withColumn("file", xxhash64("_metadata.file_path"))
    totals = materialize(
        chunks.groupBy("lang").agg(lit("").alias("phrase"), F.sum("n_words").alias("n"))
    )
    target_slots = (
        SLOTS_PER_FREQUENT_WORD * (totals.agg(F.sum("n")).first()[0] or 0) // min_count
    )
    step_table = np.full(
        2 ** sorted([*TIMETABLE_BITS, target_slots.bit_length() - 1])[1],
        NEVER,
        np.uint8,
    )

    counters, step, last_open_step = None, 0, 0
    while step < last_open_step + n_shards:
        step_table_bc = spark.sparkContext.broadcast(step_table)
        open_steps = range(max(step - n_shards + 1, 0), step + 1)
        counts = _count_shard(
            chunks.filter(col("shard") == step % n_shards),
            step_table_bc,
            open_steps,
            max_words,
        )
        counts = counts.withColumn("n_before", lit(0).cast("long"))
        if counters is not None:
            counts = counts.unionByName(counters.withColumn("n_before", col("n")))
        counts = counts.groupBy("key", "opened").agg(
            F.sum("n").alias("n"),
            F.sum("n_before").alias("n_before"),
            F.min("file").alias("file"),
        )
        is_frequent = col("n") >= min_count
        stays_open = col("opened") + n_shards > step + 1
        prev_counters = counters
        counters = materialize(counts.filter(is_frequent | stays_open))
        if prev_counters is not None:
            drop_materialized(prev_counters)
        step_table_bc.unpersist()

        step += 1
        slots = _collect_slots(
            counters.filter(is_frequent & (col("n_before") < min_count)),
            len(step_table),
        )
        slots = slots[step_table[slots] == NEVER]
        step_table[slots] = step
        # Each cycle finalizes one more phrase length, and phrases of the maximum length open no new counters.
        if len(slots) and step <= n_shards * (max_words - 1):
            last_open_step = step
        log.info(
            "Step %d fills %d further slots of %d with frequent phrases.",
            step,
            len(slots),
            len(step_table),
        )

    return (
        _resolve_phrase_keys(
            chunks, counters.filter(is_frequent), step_table, max_words
        )
        .select(*totals.columns)
        .union(totals)
    )


def count_frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return, per ``lang``, every ``phrase`` of up to ``max_words`` words whose count ``n`` is at least ``min_count``.

    ``docs`` must have non-null ``lang`` and ``text`` columns. The empty phrase holds its language's total word count.
    The result and the latest step's counters are materialized, so losing an executor recomputes only part of a step.
    """
    if min(min_count, max_words, n_shards) < 1 or n_shards * (max_words + 1) >= NEVER:
        raise ValueError(
            f"All settings must be at least 1, and n_shards * (max_words + 1) below {NEVER}."
        )
    chunks = materialize(_encode_corpus(docs, n_shards), "shard", PAGE_OPTIONS)
    with default_setting(docs.sparkSession, *ARROW_BATCH_SETTING):
        return materialize(_count_in_cycles(chunks, min_count, max_words, n_shards))
