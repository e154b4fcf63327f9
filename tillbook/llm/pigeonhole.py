"""Link 64-bit codes within a Hamming distance using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m parts and give each a threshold of at least -1, such that the thresholds sum
to distance - (m - 1). Two codes within the distance are then within the threshold in at least one part.
This holds for any such allocation, so each code uses the one that minimizes its expected candidates.

Codes are indexed in cells, keyed by a part and that part's leading bits. A code probes the cells within
its threshold, and applies the remaining distance budget (slack) to the part's other bits inside each cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.support.batches import slice_by_size, concat_ranges
from tillbook.llm.support.components import EDGE_SCHEMA, build_star_edges, union_sets
from tillbook.llm.support.skew import skew_aware_lookup
from tillbook.sources.storage import materialize

BITS = 64
MIN_CELL_BITS = 8
CODES_PER_CELL = 2**12

# Approximate per-task limits: TILE_ROWS indexed codes and as many probes, and CANDIDATES_PER_STEP candidates at a time.
TILE_ROWS = 2**18
CANDIDATES_PER_STEP = 2**20

ENTRY_SCHEMA = "cell long, rest long, slack int, code long, node long"
INDEXED = -1


def _unpack_bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _key_from_bits(bits: np.ndarray, positions: list[int]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _bit_flip_masks(width: int, n_bits: int) -> list[int]:
    return [
        sum(1 << bit for bit in positions)
        for positions in combinations(range(width), n_bits)
    ]


def _split_in_half(part: list[int]) -> tuple[list[int], list[int]]:
    return part[: len(part) // 2], part[len(part) // 2 :]


def _aggregate_bit_counts(codes: DataFrame, count_fn, size: int) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the resulting ``size`` counters over all codes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_fn(_unpack_bits(batch["code"].to_numpy())) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"counter": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_counts = codes.select("code").mapInArrow(
        count_partition, "counter long, total long"
    )
    total_counts = (
        partial_counts.groupBy("counter").agg(F.sum("total").alias("total")).toArrow()
    )
    return np.bincount(
        total_counts["counter"].to_numpy(), total_counts["total"].to_numpy(), size
    )


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily group the bits into parts of near-equal width, seeding each from the most correlated remaining bits.

    ``cooccurrence[i, j]`` is the fraction of codes with both bits i and j set. Keeping correlated bits
    together confines the skew to a few parts, which a code can then skip when probing.
    """
    mean = np.diag(cooccurrence)
    std_product = np.sqrt(np.outer(mean * (1 - mean), mean * (1 - mean)))
    correlation = np.abs(cooccurrence - np.outer(mean, mean)) / np.maximum(
        std_product, 1e-12
    )
    np.fill_diagonal(correlation, 0)
    unassigned, parts = list(range(BITS)), []
    for n_remaining in range(n_parts, 0, -1):
        width = len(unassigned) // n_remaining
        part = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part)].sum(axis=1).argmax()
                )
            )
        parts.append(part)
    return parts


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each distance and key, sum the histogram counts at exactly that Hamming distance from the key."""
    counts = np.zeros((max_distance + 1, len(histogram)))
    counts[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return counts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds per part and code, using dynamic programming over the parts.

    ``costs[part, budget, code]`` is the cost of the threshold ``budget - 1``. The budgets of a code's
    parts must sum to the maximum budget.
    """
    n_parts, n_budgets, n_codes = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(n_budgets)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    budgets = np.full((n_parts, n_codes), n_budgets - 1)
    for part in range(n_parts - 1, 0, -1):
        budgets[part] = choices[part - 1][budgets[0], np.arange(n_codes)]
        budgets[0] -= budgets[part]
    return budgets - 1


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning, with histograms for each half of a part. At most 16 bits per half bounds the plan's size."""

    max_distance: int
    n_codes: int
    parts: list[list[int]]
    nearby: list[np.ndarray]

    @classmethod
    def fit(cls, codes: DataFrame, n_codes: int, max_distance: int) -> "SearchPlan":
        def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
            float_bits = bits.astype(np.float64)
            return (float_bits.T @ float_bits).astype(np.int64).ravel()

        # Each part should be about log2(n_codes) bits wide, enough to distinguish the codes.
        n_parts = max(
            2,
            min(max_distance + 1, round(BITS / max(math.log2(n_codes), MIN_CELL_BITS))),
        )
        parts = group_correlated_bits(
            _aggregate_bit_counts(codes, count_bit_pairs, BITS**2).reshape(BITS, BITS)
            / n_codes,
            n_parts,
        )
        halves = [half for part in parts for half in _split_in_half(part)]
        ends = np.cumsum([2 ** len(half) for half in halves])

        def count_keys(bits: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(_key_from_bits(bits, half), minlength=2 ** len(half))
                    for half in halves
                ]
            )

        histograms = np.split(
            _aggregate_bit_counts(codes, count_keys, ends[-1]), ends[:-1]
        )
        return cls(
            max_distance,
            n_codes,
            parts,
            [_counts_by_distance(counts, max_distance) for counts in histograms],
        )

    def _costs(self, bits: np.ndarray, part_idx: int) -> np.ndarray:
        """Estimate lookups plus candidates for each threshold from -1 up, assuming the halves are independent."""
        part = self.parts[part_idx]
        low, high = [
            self.nearby[2 * part_idx + side][:, _key_from_bits(bits, half)]
            for side, half in enumerate(_split_in_half(part))
        ]
        marginal_costs = [
            math.comb(len(part), distance)
            + (low[: distance + 1] * high[distance::-1]).sum(axis=0) / self.n_codes
            for distance in range(self.max_distance + 1)
        ]
        return np.cumsum([np.zeros(len(bits)), *marginal_costs], axis=0)

    def entries(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield index entries and probes for the codes. A probe's ``slack`` is its distance budget within the cell."""
        codes = batch["code"].to_numpy()
        nodes = batch["node"].to_numpy()
        bits = _unpack_bits(codes)
        thresholds = allocate_thresholds(
            np.stack(
                [self._costs(bits, part_idx) for part_idx in range(len(self.parts))]
            )
        )
        cell_bits = max(MIN_CELL_BITS, (self.n_codes // CODES_PER_CELL).bit_length())
        for part_idx, (part, threshold) in enumerate(zip(self.parts, thresholds)):
            cell = _key_from_bits(bits, part[:cell_bits]) + (part_idx << BITS // 2)
            suffixes = _key_from_bits(bits, part[cell_bits:])
            entry_groups = [(np.arange(len(codes)), [0], np.full(len(codes), INDEXED))]
            for distance in range(threshold.max() + 1):
                slack = threshold - distance
                entry_groups.append(
                    (
                        np.flatnonzero(slack >= 0),
                        _bit_flip_masks(len(part[:cell_bits]), distance),
                        slack,
                    )
                )
            for rows, masks, slack in entry_groups:
                shared_columns = {
                    "rest": suffixes[rows],
                    "slack": slack[rows].astype(np.int32),
                    "code": codes[rows],
                }
                for mask in masks:
                    yield pa.record_batch(
                        {
                            "cell": cell[rows] ^ mask,
                            **shared_columns,
                            "node": nodes[rows],
                        }
                    )


def _split_skewed_cells(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed cells into a grid of tiles, so each pair of probe and indexed code lands in exactly one tile."""
    is_indexed = col("slack") == INDEXED
    sides = {"indexed": is_indexed, "probing": ~is_indexed}
    grid = struct(
        *[
            ceil(count_if(condition) / tile_rows).alias(side)
            for side, condition in sides.items()
        ]
    )
    cell_stats = entries.groupBy("cell").agg(
        count("*").alias("n_rows"), grid.alias("grid")
    )
    tiled = skew_aware_lookup(
        entries,
        materialize(cell_stats.filter(col("n_rows") > tile_rows)),
        "cell",
        "grid",
    )

    def assign_tiles(side: str) -> Column:
        n_tiles = greatest(col("grid")[side], lit(1))
        hashed_tile = array(pmod(xxhash64("code"), n_tiles))
        return when(sides[side], hashed_tile).otherwise(sequence(lit(0), n_tiles - 1))

    for side in sides:
        tiled = tiled.withColumn(f"{side}_tile", explode(assign_tiles(side)))
    return tiled.drop("grid")


def _link_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    suffixes, slack, codes, nodes = (
        tile[name].to_numpy() for name in ("rest", "slack", "code", "node")
    )
    indexed = np.flatnonzero(slack == INDEXED)
    indexed = indexed[np.argsort(suffixes[indexed])]
    keys = suffixes[indexed]
    distinct_nodes, node_idx = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(distinct_nodes))
    for distance in range(slack.max() + 1):
        probes = np.flatnonzero(slack >= distance)
        for mask in _bit_flip_masks(int(suffixes.max()).bit_length(), distance):
            starts = np.searchsorted(keys, suffixes[probes] ^ mask)
            counts = np.searchsorted(keys, suffixes[probes] ^ mask, "right") - starts
            for batch in slice_by_size(counts, CANDIDATES_PER_STEP):
                probe_rows = np.repeat(probes[batch], counts[batch])
                candidate_rows = indexed[concat_ranges(starts[batch], counts[batch])]
                is_match = (
                    np.bitwise_count(
                        (codes[probe_rows] ^ codes[candidate_rows]).view(np.uint64)
                    )
                    <= max_distance
                )
                union_sets(
                    roots,
                    node_idx[probe_rows[is_match]],
                    node_idx[candidate_rows[is_match]],
                )
    return pa.table(build_star_edges(distinct_nodes, roots))


def link_codes(
    codes: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``node`` to ``parent`` edges with the same connected components as all pairs within ``max_distance``.

    ``codes`` must be a materialized table of distinct ``code`` longs, each with a unique ``node`` id.
    Every candidate pair is verified, but each task emits only a spanning forest of its matches.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be between 0 and {BITS - 1}, not {max_distance}"
        )
    n_codes = codes.count()
    if n_codes == 0:
        return codes.select("node", col("node").alias("parent"))
    plan = SearchPlan.fit(codes, n_codes, max_distance)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.entries(batch)

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, max_distance)

    tiles = _split_skewed_cells(
        codes.select("code", "node").mapInArrow(generate_entries, ENTRY_SCHEMA),
        tile_rows,
    )
    return tiles.groupBy("cell", "indexed_tile", "probing_tile").applyInArrow(
        link_tile, EDGE_SCHEMA
    )
