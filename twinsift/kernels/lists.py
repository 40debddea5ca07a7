"""Kernels for batches of integer lists."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Number of values hashed at a time, small enough that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 16_384


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values as an int64 array, and the length of each list (0 for null)."""
    return (
        lists.flatten().to_numpy().astype(np.int64),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths)))


def _signed_remainder(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``np.fmod`` in place using division by a constant, which is several times faster in NumPy."""
    multiple = values >> 63
    multiple &= modulus - 1
    multiple += values
    multiple //= modulus
    multiple *= modulus
    values -= multiple
    return values


def min_hashes(
    sets: pa.Array, a: Sequence[int], b: Sequence[int], modulus: int | None
) -> pa.Array:
    """Return each set's MinHash signature (the minimum ``a[i] * x + b[i]`` for each ``i``), or null for an empty set.

    Arithmetic wraps at 64 bits. With a modulus, the hash is the low 32 bits of the signed remainder.
    """
    values, lengths = _flatten_lists(sets)
    non_empty = lengths > 0
    starts = _lengths_to_offsets(lengths[non_empty])
    signatures = np.empty((len(starts) - 1, len(a)), np.int32 if modulus else np.int64)
    chunk_start_rows = np.unique(starts[:-1] // _CHUNK_SIZE, return_index=True)[1]
    for start_row, end_row in pairwise([*chunk_start_rows, len(signatures)]):
        chunk = values[starts[start_row] : starts[end_row]]
        set_offsets = starts[start_row:end_row] - starts[start_row]
        for position, (multiplier, addend) in enumerate(zip(a, b)):
            hashes = chunk * multiplier
            hashes += addend
            if modulus:
                hashes = _signed_remainder(hashes, modulus).astype(np.int32)
            signatures[start_row:end_row, position] = np.minimum.reduceat(
                hashes, set_offsets
            )
    offsets = pa.array(_lengths_to_offsets(non_empty * len(a)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(signatures.ravel()), mask=pa.array(~non_empty)
    )


def count_equal_min_hashes(
    keys: pa.Array,
    sets: pa.Array,
    a: Sequence[int],
    b: Sequence[int],
    modulus: int | None,
) -> pa.Array:
    """Count matching ``min_hashes`` between each set in the first half of ``sets`` and its counterpart in the second.

    All sets must be non-empty. Sets with the same key are assumed to be equal and are hashed only once.
    """
    _, first_indices, inverse = np.unique(
        keys.to_numpy(), return_index=True, return_inverse=True
    )
    signatures = (
        min_hashes(sets.take(first_indices), a, b, modulus)
        .flatten()
        .to_numpy()
        .reshape(-1, len(a))
    )
    left, right = np.split(inverse, 2)
    return pa.array((signatures[left] == signatures[right]).sum(axis=1), pa.int32())


def find_member_spans(sequences: pa.Array, sets: pa.Array) -> pa.Array:
    """For each row, return the maximal spans (1-based) of consecutive sequence elements that are in the row's set."""
    values, lengths = _flatten_lists(sequences)
    members, set_sizes = _flatten_lists(sets)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    member_rows = np.repeat(np.arange(len(lengths)), set_sizes)
    match_indices = np.flatnonzero(
        np.isin((row_indices << 32) + values, (member_rows << 32) + members)
    )
    match_rows = row_indices[match_indices]
    positions = (match_indices - _lengths_to_offsets(lengths)[match_rows] + 1).astype(
        np.int32
    )
    # Adding the row index leaves a gap between consecutive rows, so spans never cross a row boundary.
    is_span_start = np.diff(match_indices + match_rows, prepend=-2) != 1
    is_span_end = np.roll(is_span_start, -1)
    spans = pa.StructArray.from_arrays(
        [positions[is_span_start], positions[is_span_end]], ["first", "last"]
    )
    spans_per_row = np.bincount(match_rows[is_span_start], minlength=len(lengths))
    return pa.ListArray.from_arrays(
        pa.array(_lengths_to_offsets(spans_per_row), pa.int32()), spans
    )
