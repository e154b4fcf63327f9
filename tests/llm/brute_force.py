"""Brute-force reference implementations of the corpus operators, on lists of (doc_id, text)."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_common_lines(rows: list[tuple]) -> list[tuple]:
    def line_key(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids[line_key(line)].add(-math.inf if doc_id is None else doc_id)

    def is_kept(doc_id: int | None, line: str) -> bool:
        return (
            len(line_key(line)) < 20
            or len(doc_ids[line_key(line)]) < 3
            or doc_id == max(doc_ids[line_key(line)])
        )

    return [
        (
            doc_id,
            "\n".join(
                line for line in (text or "").split("\n") if is_kept(doc_id, line)
            ),
        )
        for doc_id, text in rows
    ]


def simhash(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = (
        [
            " ".join(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    components, unvisited = [], set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                candidate
                for candidate in unvisited
                if (candidate ^ member).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        components.append(set(members))
    return components


class PPMModel:
    """Prediction by partial matching, one symbol at a time, with an explicit set of excluded symbols."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.successors = defaultdict(Counter)
        for text in texts:
            for context, symbol in self._steps(text):
                for offset in range(order + 1):
                    self.successors[context[offset:]][symbol] += 1

    def _steps(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = b"\xff" * self.order + lower(text).encode() + b"\xff"
        return [
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        excluded, prob = set(), 1.0
        for offset in range(self.order + 1):
            counts = {
                next_: n
                for next_, n in self.successors[context[offset:]].items()
                if next_ not in excluded
            }
            if counts:
                prob *= counts.get(symbol, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if symbol in counts:
                return prob
            excluded |= counts.keys()
        return prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(*step))
            for step, n in Counter(self._steps(text)).items()
        )


def contaminated_word_positions(
    text: str, items: list[str | None], min_words: int = 4
) -> set[int]:
    """Find contaminated word positions by checking every 13-word window at every item-to-text alignment."""
    tokens, *tokenized_items = [
        re.findall(r"[一-鿿]|[^\W_一-鿿]+", (raw or "").lower())
        for raw in (text, *items)
    ]
    contaminated = set()
    for item in (item for item in tokenized_items if len(item) >= min_words):
        min_matches = (
            11 if len(item) >= 13 else len(item) - 1 if len(item) >= 7 else len(item)
        )
        for offset in range(-len(item), len(tokens)):
            matches = [
                pos
                for pos, word in enumerate(item, offset)
                if 0 <= pos < len(tokens) and tokens[pos] == word
            ]
            for start in matches:
                window_matches = [pos for pos in matches if start <= pos < start + 13]
                if len(window_matches) >= min_matches:
                    contaminated |= set(range(start, window_matches[-1] + 1))
    return contaminated


def best_fit(sizes: list[int], costs: dict[int, float]) -> tuple[list[int], list[int]]:
    """Run best-fit packing by scanning all bins per item. Return each item's bin and each bin's final length."""
    lengths, loads, assignments = [], [], []
    for i, size in enumerate(sizes):
        candidate_bins = [
            bin_id
            for bin_id, length in enumerate(lengths)
            if loads[bin_id] + size <= length
        ]
        if not candidate_bins:
            candidate_bins = [len(loads)]
            valid_lengths = [length for length in sorted(costs) if length >= size]
            lengths.append(
                min(
                    valid_lengths,
                    key=lambda length: costs[length] / min(length, sum(sizes[i:])),
                )
            )
            loads.append(0)
        assignments.append(
            min(candidate_bins, key=lambda bin_id: lengths[bin_id] - loads[bin_id])
        )
        loads[assignments[-1]] += size
    return assignments, [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in loads
    ]


def optimal_packing_cost(
    sizes: list[int], costs: dict[int, float], loads: tuple = ()
) -> float:
    """Return the minimum packing cost over all partitions of the items."""
    if not sizes:
        return sum(
            min((costs[length] for length in costs if length >= load), default=math.inf)
            for load in loads
        )
    candidates = [
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_packing_cost(sizes[1:], costs, candidate) for candidate in candidates
    )


def min_cut_size(n_nodes: int, edges: list[tuple], max_nodes: int) -> int:
    """Return the minimum edge cut over all partitions into two shards of at most ``max_nodes`` nodes each."""
    partitions = [
        mask
        for mask in range(2**n_nodes)
        if n_nodes - max_nodes <= mask.bit_count() <= max_nodes
    ]
    return min(
        sum((mask >> src ^ mask >> dst) & 1 for src, dst in edges)
        for mask in partitions
    )


def remove_duplicate_substrings(rows: list[tuple], window: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(
        (row for row in encoded if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            {data[pos : pos + window]: doc_id for pos in range(len(data) - window + 1)}
        )

    def deduplicate(doc_id: int | None, data: bytes) -> bytes:
        is_removed = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if doc_id is not None and min_doc_ids[data[pos : pos + window]] < doc_id:
                is_removed[pos : pos + window] = b"\x01" * window
        return bytes(byte for byte, removed in zip(data, is_removed) if not removed)

    return [(doc_id, deduplicate(doc_id, data)) for doc_id, data in encoded]


def shingles(text: str | None, n_words: int) -> set[tuple]:
    tokens = words(lower(text))
    return {
        tuple(tokens[start : start + n_words])
        for start in range(max(len(tokens) - n_words + 1, bool(tokens)))
    }


def similar_components(
    rows: list[tuple], n_words: int, min_percent: int = 80
) -> list[tuple]:
    """Cluster by pairwise Jaccard similarity. Return (id, shingle count, component min id, component size) rows."""
    sets = [shingles(text, n_words) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(sets[i] & sets[j])
        if n_shared and 100 * n_shared >= min_percent * (
            len(sets[i]) + len(sets[j]) - n_shared
        ):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    ids = [{rows[index][0] for index in component} - {None} for component in components]
    return [
        (doc_id, len(doc_shingles), min(member_ids, default=None), len(component))
        for (doc_id, _), doc_shingles, member_ids, component in zip(
            rows, sets, ids, components
        )
    ]


def collocations(
    rows: list[tuple], min_count: int, max_words: int, absorbing_percent: int = 100
) -> list[tuple]:
    """Find collocations by counting every word n-gram in the (lang, text) rows."""
    counts = Counter()
    n_words = Counter()
    results = []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in map(words, re.split(r"[.,;:!?\x0A-\x0D]", lower(text))):
            n_words[lang] += len(segment)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, *segment[start : start + size])
                    for start in range(len(segment) - size + 1)
                )
    candidates = [
        (lang, ngram, n)
        for (lang, *ngram), n in counts.items()
        if len(ngram) > 1 and n >= min_count
    ]
    max_enclosing_count = Counter()
    for lang, ngram, n in candidates:
        for start, end in combinations(range(len(ngram) + 1), 2):
            if end - start < len(ngram):
                max_enclosing_count[lang, *ngram[start:end]] = max(
                    max_enclosing_count[lang, *ngram[start:end]], n
                )
    for lang, ngram, n in candidates:
        splits = [
            (pos, counts[lang, *ngram[:pos]], counts[lang, *ngram[pos:]])
            for pos in range(1, len(ngram))
        ]
        min_split = min(
            (1000 * n * n_words[lang] // (left * right), pos, left, right)
            for pos, left, right in splits
        )
        if 100 * max_enclosing_count[lang, *ngram] < absorbing_percent * n:
            results.append((lang, " ".join(ngram), n, n_words[lang], *min_split))
    return results


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def merkle_leaf(row: tuple) -> str:
    return sha256(
        *[
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in row
        ]
    )


def merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's inclusion proof: its left and right siblings at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group, offset = divmod(leaf_index // span, fanout)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        nodes, span = [sha256(*group) for group in groups], span * fanout
    return nodes[0], proofs


def merkle_manifest(rows: list[tuple], fanout: int = 8) -> list[tuple]:
    """Return (lang, id, leaf, position, subroot, root, proof) for each (id, source, lang, length, text) row."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, merkle_leaf(row))
    ):
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [
        merkle_tree([merkle_leaf(row) for row in groups[lang]], fanout)
        for lang in langs
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (
            lang,
            row[0],
            merkle_leaf(row),
            position,
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for lang, (subroot, proofs), subroot_proof in zip(langs, trees, subroot_proofs)
        for position, row in enumerate(groups[lang])
    ]
