"""Sort each set's tokens by document frequency without shuffling one row per token.

Sets are hash-partitioned into slabs and tokens into shards. Each slab sends packed partial counts to the shards, which
aggregate them and return the totals. A token is shuffled once per slab, regardless of its frequency.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.kernels.frequencies import (
    partial_counts,
    select_rarest_tokens,
    total_counts,
)
from twinsift.scaling.limits import SLAB_BYTES, get_task_count

_PACKED_SHARD_SCHEMA = "slab bigint, shard bigint, contents binary"

# Slabs may shrink below their size limit by up to this factor to keep all cores busy.
_MAX_SHRINK_FACTOR = 16


def rarest_tokens(
    sets_df: DataFrame,
    set_bytes: int,
    scope_cols: Sequence[str] = (),
    *,
    least: int = 2,
    across: bool = False,
    keep_rare: bool = False,
) -> DataFrame:
    """Sort each set's ``tokens`` by descending frequency, then by value, and drop the first ``skipped`` tokens.

    Exact counts are added as ``frequencies`` and other columns are preserved. Sets with no tokens left are dropped.

    Args:
        sets_df: One row per ``node``, with an array of 32-bit or 64-bit ``tokens`` and a ``skipped`` count.
        set_bytes: Approximate total size of the arrays. Determines the number of slabs without affecting the result.
        scope_cols: Columns to group token counts by. Different scopes share a count only on a hash collision.
        least: Minimum document frequency. Tokens in fewer sets are treated as rare and get a frequency of 0.
        across: If True, a token is also rare unless it occurs in both a negative and a non-negative node.
        keep_rare: Whether to include rare tokens in the output.
    """
    slabs_by_size = set_bytes / SLAB_BYTES.of(sets_df)
    num_cores = sets_df.sparkSession.sparkContext.defaultParallelism
    num_slabs = math.ceil(
        max(slabs_by_size, min(slabs_by_size * _MAX_SHRINK_FACTOR, 4 * num_cores), 1)
    )
    num_partitions = max(num_slabs, get_task_count(sets_df))

    def count_tokens(slab: pa.Table) -> pa.Table:
        return partial_counts(slab, num_slabs, across)

    def merge_counts(partials: pa.Table) -> pa.Table:
        return total_counts(partials, least)

    def select_tokens(slab: pa.Table, totals: pa.Table) -> pa.Table:
        return select_rarest_tokens(slab, totals, keep_rare)

    hash_cols = {
        "slab": F.pmod(F.xxhash64("node"), num_slabs),
        "salt": F.xxhash64(F.lit(0), *scope_cols),
    }
    sets_by_slab = (
        sets_df.where("size(tokens) > 0")
        .withColumns(hash_cols)
        .repartition(num_partitions, "slab")
        .groupBy("slab")
    )
    partials = sets_by_slab.applyInArrow(
        count_tokens, _PACKED_SHARD_SCHEMA
    ).repartition(num_partitions, "shard")
    totals = (
        partials.groupBy("shard")
        .applyInArrow(merge_counts, _PACKED_SHARD_SCHEMA)
        .repartition(num_partitions, "slab")
    )
    schema_df = sets_df.select(
        *sets_df.drop("tokens").columns,
        "tokens",
        F.lit(None).cast("array<bigint>").alias("frequencies"),
    )
    return sets_by_slab.cogroup(totals.groupBy("slab")).applyInArrow(
        select_tokens, schema_df.schema.toNullable()
    )
