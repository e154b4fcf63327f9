"""Detect benchmark contamination in training documents using spaced seeds, tolerating word substitutions.

A seed is the hash of the words at the 1 positions of a mask; words at the 0 positions may differ. Documents
and benchmark items are joined on seed, and each hit is verified by comparing its context word by word.
The masks are lossless, so no overlap is missed (Kucherov, Noé and Roytberg, 2005).

A seed from a template shared by many items is a hot key: each hit would fan out to all of those items.
Around hot seeds, both sides are instead hashed with one mask per overlap shape, and equal hashes confirm
the match. This keeps the cost per document word independent of the benchmark size.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.functions.labels import lookup
from tillbook.llm.support.documents import unwrap_documents, wrap_documents
from tillbook.llm.support.expressions import (
    let,
    merge_spans,
    bit_mask,
    span,
    extract_words,
)
from tillbook.llm.support.skew import salted_join
from tillbook.sources.storage import materialize

log = logging.getLogger(__name__)

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{323AF}"
)

# Matches a run of letters and digits (the most common are tested first), or one character of an unspaced script.
TOKEN_PATTERN = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"

# Seeds are extracted from overlapping blocks to bound the row size for long texts.
WORDS_PER_BLOCK = 1024

# The benchmark's Bloom filter stores one row of two longs for every few seeds, up to 2**22 rows.
SEEDS_PER_FILTER_ROW = 4
MAX_FILTER_ADDRESS_BITS = 22


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _require_lossless(masks: Sequence[str], window: int, n_substitutions: int) -> None:
    if any(set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11" for mask in masks):
        raise ValueError("A mask consists of 0 and 1, and begins and ends with 1.")
    placements = [
        {shift + i for i in _mask_offsets(mask)}
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    for replaced in combinations(range(window), n_substitutions):
        if not any(placement.isdisjoint(replaced) for placement in placements):
            raise ValueError(
                f"The masks miss an overlap in which the words {replaced} are replaced."
            )


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching configuration. An overlap is ``window`` aligned words with at most ``max_substitutions`` mismatches.

    Shorter items must match in full, with one mismatch allowed if they have at least ``short_window`` words.
    Items with fewer than ``min_words`` words are ignored because they could match by chance; set it to 1 to
    include every item that has any words.

    A seed is hot (``is_crowded``) if it occurs in more than ``max_contexts`` distinct benchmark contexts.
    Benchmark seeds (about 300 bytes each) are broadcast if there are at most ``max_broadcast`` of them.
    Both settings affect only the query plan, not the results.
    """

    masks: tuple[str, ...] = ("1011111", "1110001101")
    window: int = 13
    max_substitutions: int = 2
    short_mask: str = "11011"
    short_window: int = 7
    min_words: int = 4
    max_contexts: int = 32
    max_broadcast: int = 2**17

    def __post_init__(self) -> None:
        _require_lossless(self.masks, self.window, self.max_substitutions)
        _require_lossless(
            [self.short_mask], self.short_window, min(self.max_substitutions, 1)
        )
        if not 1 <= self.min_words <= self.window:
            raise ValueError("min_words must lie between 1 and the window.")

    @property
    def margin(self) -> int:
        return self.window - 1

    def n_needed(self, length: int) -> int:
        """Return how many words must match for an item of ``length`` words, where ``length`` is at most ``window``."""
        if length == self.window:
            return length - self.max_substitutions
        return length - min(self.max_substitutions, int(length >= self.short_window))

    def masks_for(self, length: int) -> tuple[str, ...]:
        if length == self.window:
            return self.masks
        return (self.short_mask if length >= len(self.short_mask) else "1" * length,)

    def shapes_for(self, length: int) -> list[tuple[int, ...]]:
        """Return every possible arrangement of an overlap's matching words, as offsets from the first match."""
        return [
            (0, *offsets)
            for offsets in combinations(range(1, length), self.n_needed(length) - 1)
        ]


def _tokenize() -> Column:
    return extract_words(lower("text"), TOKEN_PATTERN)


def _extract_seeds(
    texts: DataFrame, key_col: str, seeds: SpacedSeeds, masks: Sequence[str]
) -> DataFrame:
    """Return one row per word ``position`` and ``mask``, with its ``seed`` and the word hashes in its ``context``."""
    padding = array_repeat(lit(None).cast("long"), seeds.margin)
    hashed_words = transform(_tokenize(), lambda word: xxhash64(word))

    def split_into_blocks(padded: Column) -> Column:
        n_words = size(padded) - 2 * seeds.margin

        def build_block(start: Column) -> Column:
            tokens = F.slice(padded, start + 1, WORDS_PER_BLOCK + 2 * seeds.margin)
            return struct(
                n_words.alias("n_words"), start.alias("first"), tokens.alias("tokens")
            )

        return when(
            n_words > 0,
            transform(sequence(lit(0), n_words - 1, lit(WORDS_PER_BLOCK)), build_block),
        )

    def compute_seed(mask_index: int, mask: str) -> Column:
        tokens = [
            get("tokens", col("place") + seeds.margin + offset)
            for offset in _mask_offsets(mask)
        ]
        return when(tokens[-1].isNotNull(), xxhash64(lit(mask_index), *tokens))

    return (
        texts.select(
            key_col,
            inline(let(concat(padding, hashed_words, padding), split_into_blocks)),
        )
        .withColumn(
            "place", explode(sequence(lit(0), size("tokens") - 2 * seeds.margin - 1))
        )
        .select(
            "*",
            posexplode(
                array(*[compute_seed(*mask) for mask in enumerate(masks)])
            ).alias("mask", "seed"),
        )
        .filter(col("seed").isNotNull())
        .select(
            key_col,
            "n_words",
            "mask",
            "seed",
            (col("first") + col("place")).alias("position"),
            F.slice("tokens", col("place") + 1, 2 * seeds.margin + 1).alias("context"),
        )
    )


def _apply_bloom_filter(
    doc_seeds: DataFrame, item_seeds: DataFrame, n_seeds: int
) -> DataFrame:
    """Use a Bloom filter to drop seeds that are definitely not in the benchmark before any shuffle."""
    address_bits = min(
        (n_seeds // SEEDS_PER_FILTER_ROW).bit_length() + 1, MAX_FILTER_ADDRESS_BITS
    )
    address = shiftrightunsigned("seed", 64 - address_bits)
    first_bit, second_bit, third_bit = [
        bit_mask(shiftrightunsigned("seed", shift)) for shift in (0, 6, 12)
    ]
    bits = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = item_seeds.groupBy(address.alias("address")).agg(
        bit_or(bits).alias("set_bits")
    )
    might_contain = (address == col("address")) & (
        col("set_bits").bitwiseAND(bits) == bits
    )
    return doc_seeds.join(broadcast(bloom_filter), might_contain, "left_semi")


def _join_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join on ``seed``, broadcasting the benchmark side if it is small and otherwise salting to handle skew."""
    if (n_seeds := item_seeds.count()) <= seeds.max_broadcast:
        return doc_seeds.join(broadcast(item_seeds), "seed")
    return salted_join(
        materialize(_apply_bloom_filter(doc_seeds, item_seeds, n_seeds)),
        item_seeds,
        "seed",
    )


def _verified_overlap(seeds: SpacedSeeds) -> Column:
    """Return the document word span covering all overlaps that contain the hit's first word, or null if none do."""
    is_equal = zip_with(
        "context", "item_context", lambda doc_token, item_token: doc_token == item_token
    )
    match_positions = array_compact(
        transform(is_equal, lambda is_match, pos: when(is_match, pos))
    )
    context_start = col("position") - seeds.margin
    last_offset = col("n_needed") - 1

    def build_overlap_span(positions: Column) -> Column:
        def is_valid_window(first: Column, last: Column) -> Column:
            return (
                (last - first < seeds.window)
                & (first <= seeds.margin)
                & (last >= seeds.margin)
            )

        starts = F.filter(
            positions,
            lambda pos, i: is_valid_window(pos, get(positions, i + last_offset)),
        )
        ends = F.filter(
            positions,
            lambda pos, i: is_valid_window(get(positions, i - last_offset), pos),
        )
        overlap = span(
            context_start + array_min(starts), context_start + array_max(ends) + 1
        )
        return let(overlap, lambda bounds: when(bounds["start"].isNotNull(), bounds))

    return let(match_positions, build_overlap_span)


def _overlaps_by_comparison(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    # Use explode instead of a filter so that Spark does not evaluate the verification twice per hit.
    overlap = explode(array_compact(array(_verified_overlap(seeds)))).alias("overlap")
    hits = _join_seeds(
        doc_seeds, item_seeds.withColumnRenamed("context", "item_context"), seeds
    )
    return hits.select("row_key", "n_words", "item_id", overlap)


def _shape_seeds(
    seed_df: DataFrame, keep_cols: list[str], seeds: SpacedSeeds, lengths: Sequence[int]
) -> DataFrame:
    """Expand seeds into candidate overlaps, each with a ``position``, a ``shape`` and its hash as the new ``seed``."""
    shapes = sorted({shape for length in lengths for shape in seeds.shapes_for(length)})
    max_lead = max(
        length - len(mask) for length in lengths for mask in seeds.masks_for(length)
    )
    with_lead = seed_df.withColumn("lead", explode(sequence(lit(0), lit(max_lead))))
    words = F.slice("context", seeds.margin - col("lead") + 1, seeds.window).alias(
        "words"
    )
    windows = with_lead.select(
        *keep_cols, (col("position") - col("lead")).alias("position"), words
    ).distinct()
    return (
        windows.withColumn(
            "shape", explode(from_json(lit(json.dumps(shapes)), "array<array<int>>"))
        )
        .filter(
            get("words", 0).isNotNull() & get("words", array_max("shape")).isNotNull()
        )
        .withColumn(
            "seed",
            xxhash64("shape", transform("shape", lambda offset: get("words", offset))),
        )
    )


def _overlaps_by_shape(
    doc_seeds: DataFrame, hot_seeds: DataFrame, seeds: SpacedSeeds, lengths: list[int]
) -> DataFrame:
    """Find overlaps around hot seeds by shape hash. Both joins have unique benchmark-side keys, avoiding fan-out."""
    items = _shape_seeds(
        hot_seeds.withColumn("position", lit(0)),
        ["item_id", "n_needed"],
        seeds,
        lengths,
    )
    hashes = (
        items.filter(size("shape") == col("n_needed"))
        .groupBy("seed")
        .agg(F.min("item_id").alias("item_id"))
    )
    hits = _join_seeds(doc_seeds, hot_seeds.select("seed").distinct(), seeds)
    candidates = _shape_seeds(hits, ["row_key", "n_words"], seeds, lengths)
    overlap = span(col("position"), col("position") + array_max("shape") + 1).alias(
        "overlap"
    )
    candidate_spans = candidates.select("row_key", "n_words", "seed", overlap)
    return _join_seeds(candidate_spans, materialize(hashes), seeds).select(
        "row_key", "n_words", "item_id", "overlap"
    )


def _item_seeds(
    benchmark: DataFrame, seeds: SpacedSeeds, lengths: Sequence[int], masks: list[str]
) -> DataFrame:
    """Return each distinct benchmark ``seed`` and context, with its lowest item id and the ``is_crowded`` flag."""
    items = _extract_seeds(
        benchmark.select("item_id", col("text").cast("string")), "item_id", seeds, masks
    )
    length = least("n_words", lit(seeds.window))
    mask_indices = lookup(
        length, {n: [masks.index(mask) for mask in seeds.masks_for(n)] for n in lengths}
    )
    n_needed = lookup(length, {n: seeds.n_needed(n) for n in lengths}).alias("n_needed")
    items = items.filter(array_contains(mask_indices, col("mask")))
    contexts = materialize(
        items.groupBy("seed", "context", n_needed).agg(
            F.min("item_id").alias("item_id")
        )
    )
    hot_seed_flags = contexts.groupBy("seed").agg(
        (F.count("*") > seeds.max_contexts).alias("is_crowded")
    )
    return materialize(contexts.join(materialize(hot_seed_flags), "seed"))


def _item_lengths(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        "item_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    return items.select("item_id", size(_tokenize()).alias("n_words"))


def find_ignored_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items too short to search for, including those with null or empty text."""
    return _item_lengths(benchmark).filter(col("n_words") < seeds.min_words)


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Find the leaked spans of each wrapped document, using only the masks required by the item lengths."""
    item_counts = dict(
        _item_lengths(benchmark)
        .groupBy(least("n_words", lit(seeds.window)))
        .count()
        .collect()
    )
    if n_ignored := sum(
        count for length, count in item_counts.items() if length < seeds.min_words
    ):
        log.warning(
            "%d benchmark items have fewer than %d words and are ignored.",
            n_ignored,
            seeds.min_words,
        )
    lengths = [
        length for length in sorted(item_counts) if length >= seeds.min_words
    ] or [seeds.window]
    masks = sorted({mask for length in lengths for mask in seeds.masks_for(length)})
    doc_seeds = _extract_seeds(docs, "row_key", seeds, masks)
    item_seeds = _item_seeds(benchmark, seeds, lengths, masks)
    overlaps = _overlaps_by_comparison(
        doc_seeds, item_seeds.filter("NOT is_crowded"), seeds
    )
    hot_seeds = item_seeds.filter("is_crowded")
    if not hot_seeds.isEmpty():
        overlaps = overlaps.unionByName(
            _overlaps_by_shape(doc_seeds, hot_seeds, seeds, lengths)
        )
    return overlaps.groupBy("row_key", "n_words").agg(
        F.min("item_id").alias("first_item"),
        merge_spans(collect_set("overlap")).alias("leaked_spans"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per document that overlaps an item in ``benchmark`` (columns ``item_id`` and ``text``).

    The output has ``doc_id``, ``n_words``, ``n_leaked_words``, ``leaked_spans`` (word offsets) and
    ``first_item`` (the lowest matching item id). Words are case-insensitive runs of letters and digits;
    in scripts without spaces, each character is a word. Positions past the end of a text count as
    substitutions. See ``SpacedSeeds`` for how short items are matched. Items that are too short are
    counted in a warning and can be listed with ``find_ignored_items``.

    Null and empty texts never match, and empty inputs produce no rows. Rows with the same id and text
    are reported once, including those with null ids. Texts may be any length; extra columns are ignored.
    """
    n_leaked = aggregate(
        "leaked_spans", lit(0), lambda acc, leak: acc + leak["end"] - leak["start"]
    )
    return _find_contaminated_rows(wrap_documents(docs), benchmark, seeds).select(
        "row_key.doc_id",
        col("n_words").cast("long"),
        n_leaked.cast("long").alias("n_leaked_words"),
        "leaked_spans",
        "first_item",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    wrapped = wrap_documents(docs)
    contaminated = materialize(
        _find_contaminated_rows(wrapped, benchmark, seeds).select("row_key")
    )
    return unwrap_documents(wrapped.join(contaminated, "row_key", "left_anti"))
