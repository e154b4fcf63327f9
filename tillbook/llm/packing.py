"""Pack documents into training sequences of several allowed lengths, splitting as few documents as possible.

Uses best-fit decreasing for variable size and cost bin packing (Crainic et al., 2011). Document chunks are
hash-partitioned into groups that are packed independently. Each group has the same size distribution, so the
padding overhead is nearly independent of corpus size.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.support.documents import wrap_documents
from tillbook.llm.support.expressions import let
from tillbook.llm.support.skew import replicate_rows
from tillbook.llm.tokens import END_TOKEN, token_count, token_ids
from tillbook.sources.storage import materialize

# Training cost per sequence: a fixed overhead, a linear token term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 2**15 for length in (512, 1024, 2048, 4096, 8192)
}

PIECES_PER_GROUP = 2048
PIECE_KEY = ("doc_id", "text_hash", "doc_tokens", "copy", "token_start")
PACKED_SCHEMA = (
    "doc_id long, text_hash long, doc_tokens long, copy long, token_start long, n_tokens long, "
    "sequence_id long, sequence_length long, offset long"
)


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items into bins and return each item's bin, each item's offset and each bin's final length.

    Each item goes into the open bin with the tightest fit. If none has room, a new bin is opened at the
    length with the lowest cost per remaining token it could hold. Finally, each bin shrinks to the cheapest
    length that fits its contents. Ties go to the shorter length and the earlier bin.
    """
    lengths, remaining_tokens = sorted(costs), sum(sizes)
    open_bins: list[tuple[int, int]] = []
    bins, offsets, loads = [], [], []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            feasible_lengths = lengths[bisect_left(lengths, size) :]
            _, free_space = min(
                (costs[length] / min(length, remaining_tokens), length)
                for length in feasible_lengths
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        insort(open_bins, (free_space - size, bin_id))
    return (
        bins,
        offsets,
        [min(lengths[bisect_left(lengths, load) :], key=costs.get) for load in loads],
    )


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    count_tokens: Callable[[Column], Column] = token_count,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return one row per document chunk with its assigned sequence and offset.

    ``costs`` maps each allowed sequence length to its cost. ``doc_tokens`` is a document's token count plus
    one end token. Only documents over the maximum length are split, into chunks of that length and a
    remainder. The ``n_tokens`` tokens starting at ``token_start`` are placed at ``offset`` in sequence
    ``sequence_id``, which is padded to ``sequence_length``. No text is shuffled.

    Null or empty text consists of just the end token. Every row is packed, including those with null ids; rows
    with the same id and ``text_hash`` get distinct ``copy`` numbers. Ties on size are broken by id, so the
    result is independent of partitioning. See ``token_count`` for how very long texts are tokenized.
    Extra columns are ignored, and empty input returns no rows.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "costs needs at least one sequence length, and lengths and costs must be positive."
        )
    costs, max_length = dict(costs), max(costs)

    def pack_group(group: pa.Table) -> pa.Table:
        chunks = group.sort_by(
            [("n_tokens", "descending"), *[(name, "ascending") for name in PIECE_KEY]]
        )
        bins, offsets, lengths = map(
            np.array, best_fit(chunks["n_tokens"].to_pylist(), costs)
        )
        assignments = {
            "sequence_id": (chunks["group"].to_numpy() << 32) + bins,
            "sequence_length": lengths[bins],
        }
        return pa.table(
            {name: chunks[name] for name in (*PIECE_KEY, "n_tokens")}
            | assignments
            | {"offset": offsets}
        )

    doc_lengths = wrap_documents(docs).select(
        "row_key.*", (count_tokens(col("text")) + 1).cast("long").alias("doc_tokens")
    )
    unique_docs = materialize(
        doc_lengths.groupBy(*doc_lengths.columns).agg(count("*").alias("n_copies"))
    )
    n_chunks = (
        unique_docs.agg(
            F.sum(col("n_copies") * ceil(col("doc_tokens") / max_length))
        ).first()[0]
        or 1
    )
    chunks = (
        replicate_rows(unique_docs, ["doc_id", "text_hash"], "n_copies")
        .withColumn(
            "token_start",
            explode(sequence(lit(0), col("doc_tokens") - 1, lit(max_length))),
        )
        .withColumn(
            "n_tokens", least(col("doc_tokens") - col("token_start"), lit(max_length))
        )
        .withColumn(
            "group",
            pmod(xxhash64(*PIECE_KEY), lit(math.ceil(n_chunks / pieces_per_group))),
        )
    )
    return chunks.groupBy("group").applyInArrow(pack_group, PACKED_SCHEMA)


def fill_sequences(
    docs: DataFrame,
    packed: DataFrame,
    tokenize: Callable[[Column], Column] = token_ids,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """Build training sequences from the output of ``pack_documents``, or from a subset of complete sequences.

    For each ``sequence_id``, returns ``token_ids``, padded with ``end_token`` after the first ``n_tokens``, and the
    chunks' ``doc_ids`` and ``offsets``, from which attention masks can be derived. Each text is tokenized once,
    regardless of how many chunks or copies it has, and no aggregation group holds more than one sequence.

    Null or empty texts, null ids and duplicate rows are placed as ``packed`` specifies. The job fails if a
    chunk's text is missing or has changed, or if ``tokenize`` returns a different number of tokens than was
    packed. Extra columns are ignored, and an empty ``packed`` returns no rows.
    """
    assignments = materialize(packed).withColumn(
        "row_key", struct("doc_id", "text_hash")
    )
    spans = assignments.groupBy("row_key").agg(
        collect_set(struct("token_start", "n_tokens")).alias("cuts")
    )
    texts = (
        wrap_documents(docs)
        .select("row_key", "text")
        .dropDuplicates(["row_key"])
        .join(spans, "row_key")
    )

    def split_into_chunks(tokens: Column) -> Column:
        def slice_chunk(span: Column) -> Column:
            chunk_tokens = F.slice(
                tokens,
                span["token_start"].cast("int") + 1,
                span["n_tokens"].cast("int"),
            )
            return span.withField("tokens", chunk_tokens).withField(
                "doc_tokens", F.size(tokens).cast("long")
            )

        return transform("cuts", slice_chunk)

    chunks = texts.select(
        "row_key",
        inline(let(array_append(tokenize(col("text")), end_token), split_into_chunks)),
    )
    joined = assignments.join(
        chunks, ["row_key", "doc_tokens", "token_start", "n_tokens"], "left"
    )
    tokens = coalesce(
        "tokens",
        raise_error("The packing was made of other texts or with another tokenizer."),
    )
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", tokens.alias("tokens")))
    ).alias("pieces")
    sequences = joined.groupBy("sequence_id", "sequence_length").agg(
        sorted_chunks, F.sum("n_tokens").alias("n_tokens")
    )
    padding = array_repeat(
        lit(end_token), (col("sequence_length") - col("n_tokens")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(flatten("pieces.tokens"), padding).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
