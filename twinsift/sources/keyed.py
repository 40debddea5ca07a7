"""Tables sharded and sorted by the hash of a key column, so that a batch reads only the shards it needs.

A lookup prunes shards by key. Small key sets are pushed down to the scan, which then skips most Parquet pages;
larger sets are broadcast, covering as many shards per pass as their size allows. Neither shuffles the table.
If the keys are too large to broadcast in a few passes, the lookup falls back to a shuffle join on the selected shards.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.scaling.bloom import build_bloom_predicate
from twinsift.scaling.joins import lookup_join, union_all
from twinsift.scaling.limits import (
    PARTS_BEFORE_COMPACTION,
    SHARDS,
    broadcast_bytes,
    get_task_count,
)
from twinsift.scaling.staging import Staged, stage, stage_table
from twinsift.sources.files import Folder
from twinsift.sources.store import PendingCommit, Part, Store, newest_rows

# Parquet page skipping only works for IN lists up to this length, so longer lists are split.
_KEYS_PER_LIST = 10
_MAX_PUSHDOWN_KEYS = 200

# A lookup reads at least one page per key per file.
_ROWS_PER_PAGE = 1000

# Key sets too large for one broadcast are looked up in sequential passes. Above this many passes, a single
# Bloom-filtered scan is faster, even though it shuffles the rows that pass the filter.
_MAX_PASSES = 4

# Merges rows from consecutive commits, each tagged with its ``commit``, into the equivalent of a single commit.
CombineFn = Callable[[DataFrame], DataFrame]


def all_rows(history: DataFrame) -> DataFrame:
    """Combine the commits of an append-only table, keeping every row."""
    return history.drop("commit")


def keep_latest_by(*columns: str) -> CombineFn:
    """Return a combine function with upsert semantics, keeping the latest row for each key in ``columns``."""
    return partial(newest_rows, key=columns)


def net_entries(history: DataFrame) -> DataFrame:
    """Sum ``weight`` per entry (1 for an insert, -1 for a retraction) and drop entries that net to zero."""
    entry_columns = [
        name for name in history.columns if name not in ("weight", "commit")
    ]
    return (
        history.groupBy(entry_columns)
        .agg(F.sum("weight").cast("int").alias("weight"))
        .where("weight != 0")
    )


def build_entry_changes(
    inserts: DataFrame, retractions: DataFrame | None = None
) -> DataFrame:
    """Build weighted insert and retraction rows for a table combined with ``net_entries``."""
    changes = inserts.withColumn("weight", F.lit(1))
    return (
        changes
        if retractions is None
        else net_entries(
            changes.unionByName(retractions.withColumn("weight", F.lit(-1)))
        )
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table in a store, sharded by a non-null lookup key column."""

    store: Store
    name: str
    key: str
    combine: CombineFn = all_rows

    @property
    def exists(self) -> bool:
        """Whether the table has been committed, even if it is empty."""
        return self.name in self.store.newest().schemas

    def add(
        self, pending: PendingCommit, df: DataFrame, replaced: Sequence[Part] = ()
    ) -> DataFrame:
        """Write rows, which must already be combined, and return a DataFrame backed by the written files."""
        num_shards = pending.commit.properties.setdefault(
            "shards", SHARDS.of(df) or get_task_count(df)
        )
        spark = self.store.spark
        path = pending.path(self.name)
        # Rebalancing writes a small shard as one file and splits a shard with a hot key across many tasks.
        rebalanced = self._located(df, num_shards).hint("rebalance", "shard")
        writer = rebalanced.sortWithinPartitions("shard", "key_hash").write.partitionBy(
            "shard"
        )
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(path)
        parts = [
            Part(
                pending.commit.name,
                int(name.removeprefix("shard=")),
                Folder(spark, f"{path}/{name}").total_bytes(),
            )
            for name in Folder(spark, path).names()
            if name.startswith("shard=")
        ]
        pending.enlist(self.name, df.schema, parts, replaced)
        return spark.read.schema(df.schema).parquet(path).select(df.columns)

    def rows(self) -> DataFrame:
        """Read the full table, combining only the shards that were written by multiple commits."""
        shard_parts = self._parts_by_shard().values()
        compacted = self.store.history(
            self.name, [parts[0] for parts in shard_parts if len(parts) == 1]
        ).drop("commit")
        parts_to_merge = [
            part for parts in shard_parts if len(parts) > 1 for part in parts
        ]
        return (
            compacted.unionByName(
                self.combine(self.store.history(self.name, parts_to_merge))
            )
            if parts_to_merge
            else compacted
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return rows whose key appears in ``keys``, which must have a key column of the same name and type."""
        sharded_keys = self._located(
            keys.select(self.key).distinct(), self.store.properties["shards"]
        )
        lookup_keys = stage(sharded_keys, shards="sort_array(collect_set(shard))")
        shards = lookup_keys.measures["shards"]
        broadcast_limit = broadcast_bytes(keys)
        # Target half the broadcast limit to leave headroom for skewed shards.
        shards_per_pass = math.floor(
            len(shards) * broadcast_limit / 2 / max(lookup_keys.broadcast_bytes, 1)
        )
        if (
            lookup_keys.fits_broadcast
            or lookup_keys.rows <= _MAX_PUSHDOWN_KEYS
            or shards_per_pass * _MAX_PASSES < len(shards)
        ):
            return self._among(lookup_keys, shards)
        return union_all(
            stage_table(
                self._among(
                    stage(
                        lookup_keys.frame.where(
                            F.col("shard").between(shard_batch[0], shard_batch[-1])
                        )
                    ),
                    shard_batch,
                )
            ).frame
            for shard_batch in batched(shards, shards_per_pass)
        )

    def due_parts(self, fully: bool) -> list[Part]:
        """Select parts to compact from shards over the part limit, or from all multi-part shards if ``fully`` is set.

        Partial compaction skips old parts that are larger than all newer parts combined. A row is therefore rewritten
        only once the data around it has doubled, and a small batch never triggers a rewrite of a large table.
        """
        max_parts = 1 if fully else PARTS_BEFORE_COMPACTION.of(self.store.spark)
        parts_to_compact = []
        for parts in self._parts_by_shard().values():
            if len(parts) > max_parts:
                while (
                    not fully
                    and len(parts) > 2
                    and parts[0].bytes > sum(part.bytes for part in parts[1:])
                ):
                    parts = parts[1:]
                parts_to_compact += parts
        return parts_to_compact

    def _among(self, lookup_keys: Staged, shards: Iterable[int]) -> DataFrame:
        by_shard = self._parts_by_shard()
        shard_parts = [by_shard[shard] for shard in shards]
        history = self.store.history(
            self.name,
            [part for parts in shard_parts for part in parts],
            key_hash="integer",
        )
        if lookup_keys.rows <= _MAX_PUSHDOWN_KEYS:
            key_rows = lookup_keys.frame.collect()
            hash_batches = batched((row.key_hash for row in key_rows), _KEYS_PER_LIST)
            matched = history.where(
                reduce(
                    or_,
                    (F.col("key_hash").isin(*hashes) for hashes in hash_batches),
                    F.lit(False),
                )
            )
            matched = matched.where(
                F.col(self.key).isin([row[self.key] for row in key_rows])
            )
        else:
            candidates = history
            if not lookup_keys.fits_broadcast:
                candidates = history.where(
                    build_bloom_predicate(lookup_keys, "key_hash", F.col("key_hash"))
                )
            matched = lookup_join(
                candidates,
                lookup_keys.select(self.key),
                [self.key],
                "left_semi",
                skewed=False,
            )
        combined = (
            self.combine(matched)
            if any(len(parts) > 1 for parts in shard_parts)
            else matched
        )
        return combined.select(history.drop("commit", "key_hash").columns)

    def _parts_by_shard(self) -> dict[int, list[Part]]:
        by_shard = defaultdict(list)
        for part in self.store.newest().parts.get(self.name, ()):
            by_shard[part.shard].append(part)
        return by_shard

    def _located(self, df: DataFrame, shards: int) -> DataFrame:
        """Add ``key_hash`` and ``shard`` columns. Each shard is a contiguous hash range, which enables data skipping."""
        hashed = df.withColumn("key_hash", F.hash(self.key))
        return hashed.withColumn(
            "shard", F.expr(f"INT(shiftright((key_hash + {2**31}L) * {shards}, 32))")
        )


def compact(tables: Sequence[KeyedTable], *, fully: bool) -> None:
    """Compact the ``due_parts`` of tables from the same store in a single commit, leaving other files untouched."""
    if compaction_plan := [
        (table, parts) for table in tables if (parts := table.due_parts(fully))
    ]:
        with tables[0].store.append() as pending:
            for table, parts in compaction_plan:
                history = table.store.history(table.name, parts)
                table.add(
                    pending,
                    table.combine(history).select(history.drop("commit").columns),
                    replaced=parts,
                )
