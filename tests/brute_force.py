"""Pure-Python reference implementation of the library, using brute-force pairwise comparison.

Nothing here imports the library, so it serves as an independent test oracle.
"""

import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations, product
from operator import eq

PRIME = 4294967311


def to_signed(value, bits):
    value &= (1 << bits) - 1
    return value - (1 << bits) if value >> (bits - 1) else value


def crc(text):
    return to_signed(zlib.crc32(text.encode()), 32)


def words(text, sep=" "):
    return [token for token in (text or "").split(sep) if token]


def word_ngrams(tokens, size):
    return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]


def shingles(tokens, size=3):
    return frozenset(crc(";".join(ngram)) for ngram in word_ngrams(tokens, size))


@cache
def coefficients(count):
    state, ints = PRIME ^ 0x5DEECE66D, []
    for _ in range(4 * count):
        state = (state * 0x5DEECE66D + 11) % 2**48
        ints.append(to_signed(state >> 16, 32))
    longs = [
        to_signed(ints[i] * 2**32 + ints[i + 1], 64) for i in range(0, len(ints), 2)
    ]
    return list(zip(longs[:count], longs[count:]))


def affine_hash(a, b, x):
    wrapped = (a * x + b + 2**63) % 2**64 - 2**63
    remainder = wrapped % PRIME if wrapped >= 0 else -(-wrapped % PRIME)
    return (remainder + 2**31) % 2**32 - 2**31


@cache
def signature(shingle_set, count=100):
    return tuple(
        min(affine_hash(a, b, x) for x in shingle_set) for a, b in coefficients(count)
    )


def split_into_chunks(values, size):
    return [values[start : start + size] for start in range(0, len(values), size)]


@cache
def bands(values, size=4):
    return tuple(
        crc(f"List({', '.join(map(str, (j, *band)))})")
        for j, band in enumerate(split_into_chunks(values, size))
    )


def equal_positions(first, second):
    return sum(map(eq, first, second))


def printed(score):
    return "---" if score is None else f"{int(score * 100000) / 100000:.5f}"


def join_with_commas(numbers):
    return ",".join(map(str, numbers))


@dataclass(frozen=True)
class Pair:
    """Two shingle sets and their similarity scores."""

    a: str
    b: str
    set_a: frozenset
    set_b: frozenset

    @cached_property
    def shared(self):
        return len(self.set_a & self.set_b)

    @property
    def union(self):
        return len(self.set_a) + len(self.set_b) - self.shared

    @property
    def jaccard(self):
        return self.shared / self.union

    def equal(self, count=100):
        return equal_positions(
            signature(self.set_a, count), signature(self.set_b, count)
        )

    def estimate(self, count=100):
        return self.equal(count) / count

    def buckets(self, count=100, size=4):
        return equal_positions(
            bands(signature(self.set_a, count), size),
            bands(signature(self.set_b, count), size),
        )

    @property
    def is_banded_match(self):
        return self.estimate() >= 0.8 and self.buckets() > 0


def all_pairs(sets, other_sets=None):
    """Generate all pairs within ``sets``, smaller id first, or its cross product with ``other_sets``."""
    id_pairs = (
        combinations(sorted(sets), 2)
        if other_sets is None
        else product(sets, other_sets)
    )
    return (
        Pair(a, b, sets[a], (sets if other_sets is None else other_sets)[b])
        for a, b in id_pairs
    )


def shingle_texts(bodies, size=3):
    return {
        key: shingle_set
        for key, body in bodies.items()
        if (shingle_set := shingles(words(body), size))
    }


def parse_line_records(lines_and_separators, size=3):
    """Map each id to the tokens of its lexicographically smallest valid line."""
    records = {}
    for line, sep in sorted(lines_and_separators):
        tokens = words(line, sep) if sep else []
        if len(tokens) > size:
            records.setdefault(tokens[0], tokens[1:])
    return records


def shingle_lines(lines_and_separators, size=3):
    return {
        key: shingles(tokens, size)
        for key, tokens in parse_line_records(lines_and_separators, size).items()
    }


def build_comparison_rows(
    sets, threshold=0.8, count=100, band_size=4, exact=True, estimated=True
):
    rows = []
    for pair in all_pairs(sets):
        estimate = pair.estimate(count)
        scores = (
            pair.jaccard if exact and pair.jaccard >= threshold else None,
            estimate if estimated and estimate >= threshold else None,
            (
                estimate
                if estimate >= threshold and pair.buckets(count, band_size)
                else None
            ),
        )
        if scores != (None, None, None):
            rows.append((pair.a, pair.b, *scores))
    return rows


def format_report_lines(rows):
    def utf16_length(text):
        return len(text.encode("utf-16-be")) // 2

    keyed_rows = sorted(
        (f"{a},{b}", a, *map(printed, scores)) for a, b, *scores in rows
    )
    key_width = max((utf16_length(row[0]) for row in keyed_rows), default=10)

    def format_line(key, *cells):
        return " ".join(
            [
                key + " " * (key_width - utf16_length(key)),
                *(cell.rjust(20) for cell in cells),
            ]
        )

    header = format_line("Pair", "Jaccard", "minHash", "lsh")
    return [
        header,
        "-" * len(header),
        *(format_line(key, *cells) for key, _, *cells in keyed_rows),
        "-" * len(header),
    ]


def build_adjacency(edges):
    """Build an undirected, weighted adjacency map from (a, b, weight) edges."""
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    return adjacency


def shortest_distances(adjacency, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def find_components(ids, adjacency):
    components = {}
    for node in sorted(ids):
        if node not in components:
            components |= dict.fromkeys(shortest_distances(adjacency, node), node)
    return components


def group_by_key(pairs):
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
