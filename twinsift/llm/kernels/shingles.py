"""Build and sketch sets of hashed word shingles, and compare them one tile at a time."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from twinsift.kernels.edges import least_connected
from twinsift.llm.kernels.texts import (
    WHITESPACE_TRANSLATION,
    TokenizedBatch,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    positions_within_segments,
)

# Number of columns of a tile's incidence matrices held in memory at a time.
_COLUMNS_PER_STEP = 4096


def sketches(texts: pa.Array, shingle_size: int, sketch_size: int) -> pa.Array:
    """Return the 128-bit ``content`` hash, ``size`` and bottom-k ``sketch`` of each text's shingle set."""
    values, offsets = _build_sorted_shingle_sets(texts, shingle_size)
    sizes = np.diff(offsets)
    unsigned = values.view(np.uint64)
    prefix_sums = np.cumsum(
        np.pad(np.stack((unsigned, splitmix64(unsigned))), ((0, 0), (1, 0))), axis=1
    )
    sums = np.ascontiguousarray(np.diff(prefix_sums[:, offsets]).T)
    content_hashes = pa.Array.from_buffers(
        pa.binary(16), len(sizes), [None, pa.py_buffer(sums)]
    ).cast(pa.binary())
    bottom_k = to_list_array(
        values[positions_within_segments(sizes) < sketch_size],
        lengths_to_offsets(np.minimum(sizes, sketch_size)),
    )
    return pa.StructArray.from_arrays(
        [content_hashes, sizes, bottom_k], ["content", "size", "sketch"]
    )


def whole_sets(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return the full set of shingle hashes for each text."""
    return to_list_array(*_build_sorted_shingle_sets(texts, shingle_size))


def spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Match ``is_probe`` sets to the rest by Jaccard similarity. Return one edge per matched node, not per pair."""
    probes, members = (
        tile.filter(tile["is_probe"].to_numpy() == is_probe)
        for is_probe in (True, False)
    )
    intersection = _intersection_sizes(
        probes["shingles"].combine_chunks(), members["shingles"].combine_chunks()
    )
    union = (
        probes["size"].to_numpy()[:, None] + members["size"].to_numpy() - intersection
    )
    probe_indices, member_indices = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    edges = {
        "id_a": probes["node"].to_numpy()[probe_indices],
        "id_b": members["node"].to_numpy()[member_indices],
    }
    return least_connected(pa.table(edges))


def _build_sorted_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with their offsets."""
    words = TokenizedBatch(texts, WHITESPACE_TRANSLATION)
    counts = np.diff(words.offsets)
    # Zero-pad short, non-empty texts so that they produce one shingle.
    padding = np.where(counts > 0, np.maximum(shingle_size - counts, 0), 0)
    word_hashes = np.pad(
        np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0),
        (0, shingle_size),
    )
    shingle_hashes = np.zeros(len(word_hashes) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        shingle_hashes = splitmix64(
            shingle_hashes + word_hashes[shift : shift + len(shingle_hashes)]
        )

    shingle_counts = np.maximum(counts + padding - (shingle_size - 1), 0)
    positions = positions_within_segments(shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    values = shingle_hashes.view(np.int64)[
        np.repeat(lengths_to_offsets(counts + padding)[:-1], shingle_counts) + positions
    ]
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first_occurrence = (positions == 0) | (values != np.roll(values, 1))
    return values[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices restricted to values on both sides."""
    common = np.intersect1d(
        left.flatten().unique(), right.flatten().unique(), assume_unique=True
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_block, right_block in zip(
        _iter_incidence_blocks(left, common), _iter_incidence_blocks(right, common)
    ):
        sizes += (left_block @ right_block.T).astype(np.int64)
    return sizes


def _iter_incidence_blocks(sets: pa.Array, columns: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the incidence matrix in column blocks. An entry is 1 if the set contains the column's value."""
    values = sets.flatten().to_numpy()
    rows = np.arange(len(sets)).repeat(sets.value_lengths().to_numpy())
    column_indices = np.searchsorted(columns, values)
    block_ids = np.where(
        column_indices < np.searchsorted(columns, values, "right"),
        column_indices // _COLUMNS_PER_STEP,
        -1,
    )
    for block_id, start in enumerate(range(0, len(columns), _COLUMNS_PER_STEP)):
        matrix = np.zeros(
            (len(sets), min(_COLUMNS_PER_STEP, len(columns) - start)), np.float32
        )
        value_indices = np.flatnonzero(block_ids == block_id)
        matrix[rows[value_indices], column_indices[value_indices] - start] = 1
        yield matrix
