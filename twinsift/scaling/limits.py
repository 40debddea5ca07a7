"""Size limits read from the Spark session config. They select between equivalent plans and never affect results."""

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def of(self, df_or_spark: DataFrame | SparkSession) -> int:
        """Return the configured limit for the given session, or for the given DataFrame's session."""
        spark = (
            df_or_spark.sparkSession
            if isinstance(df_or_spark, DataFrame)
            else df_or_spark
        )
        return int(spark.conf.get(self.key, str(self.default)))


# A join key with more rows than this is salted.
ROWS_PER_KEY = Limit("spark.twinsift.rowsPerKey", 10_000)

# A bucket with more entries than this is treated as skewed and split into tiles with this side length.
TILE_SIDE = Limit("spark.twinsift.tileSide", 500)

# Approximate size in bytes of each batch of sets (slab) that a task processes when counting tokens.
SLAB_BYTES = Limit("spark.twinsift.slabBytes", 8 * 2**20)

# Use the packed lookup join when shuffling one row per pair would exceed this many bytes.
CARRIED_BYTES = Limit("spark.twinsift.carriedBytes", 16 * 2**20)

# Maximum number of edges from one graph that a single task may process.
EDGES_PER_TASK = Limit("spark.twinsift.edgesPerTask", 250_000)

# Number of shards for keyed tables in a new store; 0 uses the number of shuffle partitions.
SHARDS = Limit("spark.twinsift.shards", 0)

# A stream compacts a shard once more commits than this have written to it.
PARTS_BEFORE_COMPACTION = Limit("spark.twinsift.commitsBeforeCompaction", 16)

# Target number of pairs per task, and the cap on the task count derived from it.
_PAIRS_PER_TASK, _MOST_TASKS = 20_000_000, 100_000


def broadcast_bytes(df: DataFrame) -> int:
    """Return Spark's auto-broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_task_count(df: DataFrame, num_pairs: float = 0) -> int:
    """Return the task count for a compute-heavy stage whose partitions must not be coalesced by input size.

    A large measured ``num_pairs`` raises the count above the session's usual parallelism.
    """
    spark = df.sparkSession
    tasks_for_pairs = min(math.ceil(num_pairs / _PAIRS_PER_TASK), _MOST_TASKS)
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        tasks_for_pairs,
    )
