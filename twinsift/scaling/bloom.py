"""Blocked Bloom filters built and probed using only SQL functions.

A key sets a few bits within one 64-bit word, so a probe reads one array element (Putze, Sanders and Singler, 2007).
The array is passed to tasks as a scalar subquery and has at most ``MAX_FILTER_WORDS`` elements.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.scaling.staging import Staged, stage

# Cap the filter at 8 MB. A filter that would need more has a higher false positive rate instead.
MAX_FILTER_WORDS = 2**20

_BITS_SET_PER_KEY = 4


def build_bloom_filter(
    keys_df: DataFrame, expected_count: int, bits_per_key: float, seed: int = 0
) -> DataFrame:
    """Build a Bloom filter over the ``key`` column, sized for ``expected_count`` values, as one row of ``words``."""
    num_words = min(
        max(math.ceil(expected_count * bits_per_key / 64), 1), MAX_FILTER_WORDS
    )
    index, mask = _word_index_and_mask(F.col("key"), F.lit(seed), F.lit(num_words))
    zero_words = keys_df.sparkSession.range(0, num_words, numPartitions=1).selectExpr(
        "id AS index", "0L AS mask"
    )
    words = (
        zero_words.union(keys_df.select(index, mask))
        .groupBy("index")
        .agg(F.bit_or("mask").alias("word"))
    )
    return stage(
        words.agg(F.expr("sort_array(collect_list(struct(index, word))).word AS words"))
    ).frame


def might_contain(words: Column, key: Column, seed: Column) -> Column:
    """Test whether the Bloom filter might contain ``key``. ``seed`` must match the seed used to build the filter."""
    index, mask = _word_index_and_mask(key, seed, F.size(words))
    return F.bitwise_not(words[index]).bitwiseAND(mask) == 0


def build_bloom_predicate(
    table: Staged, column: str, key: Column, bits_per_key: float = 16
) -> Column:
    """Build a predicate that is true for every key in the table's column, with possible false positives.

    ``key`` and ``column`` must have the same type. Applying the predicate before a join keeps unmatched rows out of
    the shuffle. If the table would saturate the filter, the predicate is always true.
    """
    if table.rows * _BITS_SET_PER_KEY > MAX_FILTER_WORDS * 64:
        return F.lit(True)
    words = build_bloom_filter(table.select(key=column).frame, table.rows, bits_per_key)
    return might_contain(words.scalar(), key, F.lit(0))


def _word_index_and_mask(
    key: Column, seed: Column, num_words: Column
) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask within that word."""
    key_hash = F.xxhash64(seed, key)
    bit_positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(_BITS_SET_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.expr("1L"), position.cast("int"))
        for position in bit_positions
    )
    return F.pmod(key_hash, num_words), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
