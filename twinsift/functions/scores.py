"""Similarity scores for shingle sets and signatures. Every score is null if either input is null."""

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.functions.evaluation import bind_once
from twinsift.kernels.lists import find_member_spans


def intersection_size(set_a: Column | str, set_b: Column | str) -> Column:
    """Return the size of the intersection of two sets."""
    return F.array_size(F.array_intersect(set_a, set_b))


def jaccard(set_a: str, set_b: str) -> Column:
    """Return the Jaccard similarity: intersection size divided by union size."""
    return bind_once(
        intersection_size(set_a, set_b),
        lambda shared: shared / (F.size(set_a) + F.size(set_b) - shared),
    )


def equal_positions(array_a: str, array_b: str) -> Column:
    """Count the matching positions of two arrays, up to the shorter length. The arrays must not contain nulls."""
    return F.expr(
        f"array_size(array_remove(zip_with({array_a}, {array_b}, (a, b) -> a <=> b), FALSE))"
    )


def find_matching_spans(sequence: Column | str, members: Column | str) -> Column:
    """Return the maximal spans (1-based ``first`` and ``last``) of consecutive elements that are in ``members``.

    Uses an Arrow UDF because ``array_contains`` would rescan the set for every position.
    """

    def find_spans(sequences: pa.Array, sets: pa.Array) -> pa.Array:
        return find_member_spans(sequences, sets)

    return F.arrow_udf(find_spans, "array<struct<first: int, last: int>>")(
        sequence, members
    )


def min_equal_positions(hash_count: int, threshold: float) -> int:
    """Return the minimum matching positions needed to reach the threshold, or ``hash_count + 1`` if unreachable.

    Uses binary search because ``ceil(0.55 * 100)`` is 56 in floating point, even though ``55 / 100 >= 0.55``.
    """
    return bisect_left(
        range(hash_count + 1), threshold, key=lambda n_equal: n_equal / hash_count
    )
