"""Range-partition a table into shards balanced by byte size, using sampled key boundaries.

Boundaries are quantiles of a size-weighted sample of the keys. The exact size of each range is then computed, and
oversized ranges are resampled and split again (Harsh, Kale and Solomonik, 2019). Planning shuffles only keys and
sizes; the records themselves are shuffled once.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructType

from twinsift.llm.rows import unused_column_name
from twinsift.scaling.limits import get_task_count
from twinsift.scaling.staging import Staged, stage
from twinsift.validation import require_positive

# Number of sampled keys per range boundary.
_OVERSAMPLING = 4

# Minimum sample size per range, regardless of how many ranges share the sample budget.
_MIN_SAMPLE_SIZE = 16


@dataclass(frozen=True)
class _KeyRange:
    """Key, row and byte counts for the range from the JSON-encoded key ``first`` up to the start of the next range."""

    first: str
    keys: int
    rows: int
    bytes: int


def shard_records(
    records: DataFrame,
    shards: int,
    key: Sequence[Column | str],
    size: Column,
    sample_size: int = 8192,
) -> DataFrame:
    """Assign each record a zero-based ``shard`` and ``slot`` (its position within the shard), in key order.

    The total size is divided into equal byte ranges, and each record goes to the shard containing its midpoint. As a
    result, no shard deviates from the mean size by more than the largest record, and the assignment is independent of
    the sample and the input partitioning. Shards may be empty if there are too few records or a single record exceeds
    the target shard size.

    Args:
        records: The input table, which may be empty. It is scanned twice, so it must be deterministic.
        shards: The number of shards.
        key: Integer or string sort columns, with nulls first. End with an id so that a hot key can span shards.
            Records with identical keys are treated as one large record and get consecutive slots.
        size: The record size in bytes. Nulls and values below 1 are treated as 1.
        sample_size: The approximate number of keys sampled per planning iteration.
    """
    require_positive(shards=shards, sample_size=sample_size)
    key_cols = [F.col(col) if isinstance(col, str) else col for col in key]
    composite_key = F.struct(*(col.alias(f"k{i}") for i, col in enumerate(key_cols)))
    sizes_df = records.select(
        composite_key.alias("key"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("bytes"),
    )
    key_type = sizes_df.schema["key"].dataType
    if not all(
        isinstance(field.dataType, IntegralType | StringType) for field in key_type
    ):
        raise TypeError(
            f"a shard key must consist of whole numbers and strings, not {key_type.simpleString()}"
        )

    key_stats = stage(
        sizes_df.groupBy("key").agg(
            F.count("*").alias("records"), F.sum("bytes").alias("bytes")
        ),
        first="coalesce(to_json(min(key)), '{}')",
        records="zeroifnull(sum(records))",
        bytes="coalesce(sum(bytes), 1)",
    )
    full_range = _KeyRange(
        key_stats.measures["first"],
        key_stats.rows,
        key_stats.measures["records"],
        key_stats.measures["bytes"],
    )
    planner = _RangePlanner(
        full_range, key_type, shards, max(shards, get_task_count(records))
    )
    partitions = list(planner.parts(planner.subdivided(key_stats, sample_size)))

    temp_col = unused_column_name(records, "_part")
    partition_id = F.col(temp_col)
    assigned_df = records.withColumn(
        temp_col,
        planner.place(
            composite_key, [key_range.first for key_range, _, _ in partitions]
        ),
    )
    start_position = _array_literal(
        [(shard, slot) for _, shard, slot in partitions], "array<array<bigint>>"
    )[partition_id]
    row_number = F.row_number().over(Window.partitionBy(partition_id).orderBy(*key))
    partitioned_df = assigned_df.repartitionById(len(partitions), partition_id)
    return partitioned_df.withColumns(
        {
            "shard": start_position[0].cast("int"),
            "slot": start_position[1] + row_number - 1,
        }
    ).drop(temp_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``shard_records`` as Parquet under ``<output_dir>/shard=<n>/``, and read it back.

    ``output_dir`` must not already exist. Reading a shard's files in filename order yields its records in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


@dataclass(frozen=True)
class _RangePlanner:
    """Splits the key space ``whole`` into partitions that each lie within one shard and are sized for one task."""

    whole: _KeyRange
    key_type: StructType
    shards: int
    tasks: int

    def subdivided(self, key_stats: Staged, sample_size: int) -> list[_KeyRange]:
        """Split ranges until none is oversized. Each iteration reads only the keys of ranges that still need splitting."""
        ranges, pending_df = [self.whole], key_stats.frame
        for iteration in count():
            needs_split = [
                self._is_overfull(key_range, offset)
                for key_range, offset in _with_byte_offsets(ranges)
            ]
            if not any(needs_split):
                return ranges
            pending_df = pending_df.withColumn(
                "range",
                self.place(F.col("key"), [key_range.first for key_range in ranges]),
            )
            if iteration:
                pending_df = stage(
                    pending_df.where(
                        _array_literal(needs_split, "array<boolean>")[F.col("range")]
                    )
                ).frame
            sampled_bounds = _sample_range_boundaries(
                pending_df,
                ranges,
                max(sample_size // sum(needs_split), _MIN_SAMPLE_SIZE),
                iteration,
            )
            lower_bounds = [
                bound
                for i, key_range in enumerate(ranges)
                for bound in (key_range.first, *sampled_bounds.get(i, ()))
            ]
            totals_df = pending_df.groupBy(self.place(F.col("key"), lower_bounds)).agg(
                F.count("*"), F.sum("records"), F.sum("bytes")
            )
            ranges_by_bound = {key_range.first: key_range for key_range in ranges}
            ranges_by_bound |= {
                lower_bounds[i]: _KeyRange(lower_bounds[i], *totals)
                for i, *totals in totals_df.collect()
            }
            ranges = [ranges_by_bound[bound] for bound in dict.fromkeys(lower_bounds)]

    def parts(self, ranges: list[_KeyRange]) -> Iterator[tuple[_KeyRange, int, int]]:
        """Merge adjacent ranges within a shard while they fit one task, yielding (partition, shard, first slot)."""
        partition = ranges[0]
        shard = self._shard(ranges[0], 0)
        slot = 0
        for key_range, offset in list(_with_byte_offsets(ranges))[1:]:
            merged = _KeyRange(
                partition.first,
                partition.keys + key_range.keys,
                partition.rows + key_range.rows,
                partition.bytes + key_range.bytes,
            )
            next_shard = self._shard(key_range, offset)
            if next_shard == shard and self._fits_task(merged):
                partition = merged
            else:
                yield partition, shard, slot
                partition, shard, slot = (
                    key_range,
                    next_shard,
                    slot + partition.rows if next_shard == shard else 0,
                )
        yield partition, shard, slot

    def place(self, key: Column, lower_bounds: list[str]) -> Column:
        """Binary search the ascending ``lower_bounds`` for the index of the last bound that is at most ``key``."""
        boundaries = F.from_json(
            F.lit(f"[{','.join(lower_bounds)}]"), ArrayType(self.key_type)
        )
        strides = F.lit(
            [2**power for power in reversed(range(len(lower_bounds).bit_length()))]
        )

        def advance_search(acc: Column, stride: Column) -> Column:
            next_index = acc["index"] + stride
            return F.when(
                F.get(boundaries, next_index) <= acc["key"],
                acc.withField("index", next_index),
            ).otherwise(acc)

        # Store the key in the accumulator so that it is evaluated once rather than at every step.
        return F.aggregate(
            strides, F.struct(F.lit(0).alias("index"), key.alias("key")), advance_search
        )["index"]

    def _shard(self, key_range: _KeyRange, offset: int) -> int:
        return (2 * offset + key_range.bytes) * self.shards // (2 * self.whole.bytes)

    def _fits_task(self, key_range: _KeyRange) -> bool:
        return (
            key_range.bytes * self.tasks <= 2 * self.whole.bytes
            and key_range.rows * self.tasks <= 2 * self.whole.rows
        )

    def _is_overfull(self, key_range: _KeyRange, offset: int) -> bool:
        """Return whether a range is splittable and either crosses a shard boundary or is too large for one task."""
        first_shard = offset * self.shards // self.whole.bytes
        crosses_boundary = (offset + key_range.bytes) * self.shards > (
            first_shard + 1
        ) * self.whole.bytes
        return key_range.keys > 1 and (
            crosses_boundary or not self._fits_task(key_range)
        )


def _sample_range_boundaries(
    keys_df: DataFrame, ranges: list[_KeyRange], sample_size: int, seed: int
) -> dict[int, list[str]]:
    """Return quantiles of about ``sample_size`` keys per ``range``, or all keys for ranges no larger than that.

    Keys are sampled in proportion to their byte size, but never below the uniform rate, so that ranges with many small
    records are also split. This at most doubles the sample size.
    """
    totals = _array_literal(
        [(key_range.keys, key_range.bytes) for key_range in ranges],
        "array<array<bigint>>",
    )[F.col("range")]
    probability = sample_size * F.greatest(F.col("bytes") / totals[1], 1 / totals[0])
    sampled_df = keys_df.where(
        F.pmod(F.xxhash64(F.lit(seed), "key"), 2**53) < probability * 2**53
    )
    stride = F.when(totals[0] > sample_size, _OVERSAMPLING).otherwise(1)
    quantiles = F.filter(
        F.sort_array(F.collect_list("key")), lambda _, i: (i + 1) % stride == 0
    )
    return dict(
        sampled_df.groupBy("range")
        .agg(F.transform(quantiles, lambda key: F.to_json(key)))
        .collect()
    )


def _with_byte_offsets(ranges: list[_KeyRange]) -> Iterator[tuple[_KeyRange, int]]:
    """Pair each range with its starting byte offset."""
    return zip(ranges, accumulate((key_range.bytes for key_range in ranges), initial=0))


def _array_literal(values: list, array_type: str) -> Column:
    """Build an array column from a single JSON literal, since ``lit`` would create one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), array_type)
