"""Skew-aware equi-joins that distribute hot keys across tasks without dropping rows."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.limits import (
    CARRIED_BYTES,
    ROWS_PER_KEY,
    TILE_SIDE,
    get_task_count,
)
from twinsift.scaling.staging import Staged, stage

# Hot key hashes are broadcast, so their number is capped. Keys beyond the cap are joined unsalted,
# but each accounts for less than one row in 100,000.
_MAX_HOT_KEYS = 100_000

# Maximum splits of a key per task. More would only increase replication of the other side.
_SPLITS_PER_TASK = 4

# Below this lookup table size, repartitioning the pairs costs more than it saves on comparisons.
_MIN_BYTES_TO_REPARTITION = 2 * 1024**2

# Below this size, shuffling a table is faster than building a Bloom filter for it.
_MIN_BYTES_TO_PREFILTER = 2 * 1024**2

# Packing adds a shuffle of the right side, so it only pays off if the pair payload exceeds this fraction of a table.
_MIN_FRACTION_TO_PACK = 0.5


def lookup_join(
    df: DataFrame,
    table: Staged,
    on: Sequence[str],
    how: str = "inner",
    *,
    count_in: DataFrame | None = None,
    weight: str = "1",
    skewed: bool = True,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    The table is broadcast if its measured size allows. Otherwise hot keys are salted: their rows are spread across
    partitions and the matching lookup rows are replicated to each. Detecting hot keys rescans the join keys of ``df``,
    unless a cheaper DataFrame is passed as ``count_in``, where each row represents ``weight`` rows.
    Pass ``skewed=False`` to skip that scan when there are known to be no hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    on = list(on)
    if table.fits_broadcast:
        return df.join(F.broadcast(table.frame), on, how)

    hot_keys = (
        _find_hot_keys(df if count_in is None else count_in, on, weight)
        if skewed
        else None
    )
    if hot_keys is None or not hot_keys.rows:
        return df.join(table.frame.hint("merge"), on, how)

    def with_salt_counts(side: DataFrame) -> DataFrame:
        return (
            side.withColumn("_key", _key_hash(on))
            .join(F.broadcast(hot_keys.frame), "_key", "left")
            .drop("_key")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    # Null join keys never match, so their rows can go to any partition.
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in on))
    row_hash = _row_hash(df)
    salted_df = with_salt_counts(df).withColumn(
        "_salt", F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
    )
    replicated_df = with_salt_counts(table.frame).withColumn(
        "_salt", _explode_range(num_salts)
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def lookup_join_pairs(
    pairs: DataFrame,
    left: Staged,
    right: Staged,
    key: str,
    how: str = "inner",
    *,
    skewed: bool = True,
    distinct: bool = False,
) -> DataFrame:
    """Join pairs to ``left`` on ``<key>_a`` and ``right`` on ``<key>_b``, suffixing their columns ``_a`` and ``_b``.

    If the pairs are ``distinct`` and have no other columns, an inner join can avoid shuffling a wide row per pair.
    """
    if left.fits_broadcast and right.fits_broadcast:
        if max(left.bytes, right.bytes) > _MIN_BYTES_TO_REPARTITION:
            # Spark sizes partitions by the narrow pair rows, which would leave all comparisons to a few tasks.
            pairs = pairs.repartition(
                pairs.sparkSession.sparkContext.defaultParallelism
            )
    else:
        staged = stage(pairs)
        pairs = staged.frame
        if staged.select(f"{key}_a", f"{key}_b").fits_broadcast:
            # A small set of pairs references few rows, so semi-join first to avoid shuffling the rest of a large table.
            pair_keys = F.broadcast(
                pairs.selectExpr(
                    f"explode(array({key}_a, {key}_b)) AS {key}"
                ).distinct()
            )
            left, right = (
                replace(side, frame=side.frame.join(pair_keys, key, "left_semi"))
                for side in (left, right)
            )
        elif left is right and left.frame.inputFiles():
            # A shared filter lets both joins reuse one shuffle. This works for Parquet tables but not for checkpoints.
            left = right = _prefilter_by_pair_keys(left, staged, key, "_a", "_b")
        else:
            left, right = (
                _prefilter_by_pair_keys(side, staged, key, suffix)
                for side, suffix in ((left, "_a"), (right, "_b"))
            )
        if (
            distinct
            and how == "inner"
            and len(pairs.columns) == 2
            and _should_pack(staged, left)
        ):
            return _packed_lookup_join(
                pairs, left.suffixed("_a"), right.suffixed("_b"), f"{key}_a", f"{key}_b"
            )
    with_left = lookup_join(
        pairs, left.suffixed("_a"), [f"{key}_a"], how, skewed=skewed
    )
    return lookup_join(
        with_left,
        right.suffixed("_b"),
        [f"{key}_b"],
        how,
        count_in=pairs,
        skewed=skewed,
    )


def find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> Staged | None:
    """Return join keys that exceed one tile, with row counts ``n_left`` and ``n_right``, or None if there are none."""
    if left is right:
        tagged_keys = left.selectExpr(*on, "1 AS n_left", "1 AS n_right")
    else:
        tagged_keys = left.selectExpr(*on, "1 AS n_left", "0 AS n_right").union(
            right.selectExpr(*on, "0", "1")
        )
    key_counts = tagged_keys.groupBy(*on).agg(
        F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right")
    )
    oversized_keys = key_counts.where(
        f"greatest(n_left, n_right) > {TILE_SIDE.of(left)}"
    )
    skewed_keys = stage(oversized_keys, pairs="sum(DOUBLE(n_left) * n_right)")
    return skewed_keys if skewed_keys.rows else None


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], skewed_keys: Staged | None
) -> DataFrame:
    """Perform a many-to-many inner join, splitting each key from ``find_skewed_keys`` into a grid of tiles.

    Each left row is hashed to one grid row and replicated along it; each right row likewise to one grid column.
    Every pair of rows is joined in exactly one tile, and the tiles are distributed across tasks.
    """
    join_keys = list(on)
    num_partitions = get_task_count(
        left, skewed_keys.measures["pairs"] if skewed_keys else 0
    )
    if skewed_keys is not None:
        left = _assign_tiles(left, on, skewed_keys, dealt="left", copied="right")
        right = _assign_tiles(right, on, skewed_keys, dealt="right", copied="left")
        join_keys += ["_tile_left", "_tile_right"]
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_tile_left", "_tile_right")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by position. Their columns must be in the same order."""
    return reduce(lambda acc, df: acc.union(df), dfs)


def _should_pack(pairs: Staged, left: Staged) -> bool:
    return pairs.rows * left.bytes > left.rows * max(
        CARRIED_BYTES.of(pairs.frame), left.bytes * _MIN_FRACTION_TO_PACK
    )


def _packed_lookup_join(
    pairs: DataFrame, left: Staged, right: Staged, key_a: str, key_b: str
) -> DataFrame:
    """Group right rows into packs of about ``TILE_SIDE`` rows, and replicate each left row once per pack it joins to.

    Right rows share a pack when their paired left keys have the same minimum hash. A cluster of near-duplicates
    therefore spans few packs, and its rows are shuffled a few times each instead of once per pair.
    """
    tile_size = TILE_SIDE.of(pairs)
    packs = stage(pairs.groupBy(key_b).agg(F.min(F.xxhash64(key_a)).alias("_pack")))
    oversized_packs = stage(
        packs.frame.groupBy("_pack").count().where(f"count > {tile_size}")
    )
    if oversized_packs.rows:
        salt = F.pmod(F.xxhash64(key_b), F.ceil(F.col("count") / tile_size))
        packs_with_counts = lookup_join(packs.frame, oversized_packs, ["_pack"], "left")
        packs = stage(
            packs_with_counts.select(key_b, F.xxhash64("_pack", salt).alias("_pack"))
        )
    packed_pairs = stage(
        lookup_join(pairs, packs, [key_b])
        .groupBy(key_a, "_pack")
        .agg(F.collect_list(key_b).alias("_partners"))
    )
    packed_left = lookup_join(packed_pairs.frame, left, [key_a])
    packed_right = lookup_join(right.frame, packs, [key_b], skewed=False)
    joined = tiled_join(
        packed_left,
        packed_right,
        ["_pack"],
        find_skewed_keys(packed_pairs.frame, packs.frame, ["_pack"]),
    )
    return joined.where(F.array_contains("_partners", F.col(key_b))).drop(
        "_pack", "_partners"
    )


def _prefilter_by_pair_keys(
    table: Staged, pairs: Staged, key: str, *suffixes: str
) -> Staged:
    """Prefilter the table with a Bloom filter on the pair keys, without shuffling it. False positives may remain."""
    key_cols = [key + suffix for suffix in suffixes]
    dtypes = dict(pairs.frame.dtypes)
    if table.bytes < _MIN_BYTES_TO_PREFILTER or any(
        dtypes[name] != dict(table.frame.dtypes)[key] for name in key_cols
    ):
        return table
    keys_df = pairs.frame.select(F.explode(F.array(*key_cols)).alias(key_cols[0]))
    pair_keys = replace(
        pairs, frame=keys_df, rows=min(len(suffixes) * pairs.rows, table.rows)
    )
    return replace(
        table,
        frame=table.frame.where(
            build_bloom_predicate(pair_keys, key_cols[0], F.col(key))
        ),
    )


def _assign_tiles(
    df: DataFrame, on: Sequence[str], skewed_keys: Staged, dealt: str, copied: str
) -> DataFrame:
    tile_size = TILE_SIDE.of(df)
    return (
        lookup_join(df, skewed_keys, on, "left")
        .withColumn(
            f"_tile_{dealt}",
            F.pmod(_row_hash(df), _num_splits(df, f"n_{dealt}", tile_size)),
        )
        .withColumn(
            f"_tile_{copied}", _explode_range(_num_splits(df, f"n_{copied}", tile_size))
        )
        .drop("n_left", "n_right")
    )


def _find_hot_keys(df: DataFrame, on: list[str], weight: str) -> Staged:
    limit = ROWS_PER_KEY.of(df)
    key_counts = df.groupBy(_key_hash(on).alias("_key")).agg(
        F.expr(f"sum({weight}) AS count")
    )
    hot_keys = key_counts.where(f"count > {limit}").orderBy(F.desc("count"), "_key")
    return stage(
        hot_keys.limit(_MAX_HOT_KEYS).select(
            "_key", _num_splits(df, "count", limit).alias("_salts")
        )
    )


def _key_hash(on: list[str]) -> Column:
    """Hash the join keys as strings, so both sides get the same hash even if their integer widths differ."""
    return F.xxhash64(*(F.col(key).cast("string") for key in on))


def _num_splits(df: DataFrame, count_col: str, limit: int) -> Column:
    """Return the number of splits for a key based on its row count, or 1 if the count is null."""
    return F.expr(
        f"least(greatest(ceil({count_col} / {limit}), 1), {_SPLITS_PER_TASK * get_task_count(df)})"
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _row_hash(df: DataFrame) -> Column:
    """Hash a row's atomic columns. Unlike a random salt, this keeps partitioning deterministic across task retries."""
    return F.xxhash64(
        *(field.name for field in df.schema if isinstance(field.dataType, AtomicType))
    )
