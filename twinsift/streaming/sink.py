"""``foreachBatch`` sinks that commit each micro-batch's output exactly once.

The jobs keep no state in Spark. State is stored in keyed tables, from which each batch reads only the data it needs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import stage
from twinsift.sources.keyed import KeyedTable, compact
from twinsift.sources.store import PendingCommit, Store
from twinsift.streaming.arrivals import epoch_hour_sql

WriteFn = Callable[[DataFrame, PendingCommit], None]


def for_each_batch(
    stream_df: DataFrame, store: Store, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that checkpoints to the store's folder. The last batch may be replayed after a crash."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(_rebind_to_session(batch_df, store.spark), batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.folder}/_stream"
    )


def commit_each_batch(
    stream_df: DataFrame, tables: Sequence[KeyedTable], write_fn: WriteFn
) -> DataStreamWriter:
    """Return a writer that stores the output of ``write_fn`` in one commit per batch. All tables must share a store.

    The writer skips batches that are already committed and compacts shards with too many small parts.
    """
    store = tables[0].store

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        properties = store.properties
        if properties.get("stream_id", stream_id) != stream_id:
            raise ValueError(
                f"{store.folder} was written by a stream whose progress has been lost"
            )
        if batch_id > properties.get("last_batch", -1):
            with store.append(
                stream_id=stream_id, last_batch=batch_id
            ) as pending_commit:
                write_fn(batch_df, pending_commit)
        compact(tables, fully=False)

    return for_each_batch(stream_df, store, commit_batch)


def commit_new_submissions(
    stream_df: DataFrame, tables: Sequence[KeyedTable], write_fn: WriteFn
) -> DataStreamWriter:
    """Like ``commit_each_batch``, but deduplicate submissions by id across batches, however late they are redelivered.

    A redelivered submission keeps its original ``received_at``, so the ``seen`` table stores ids keyed by that hour
    and each batch reads only the hours it contains.
    """
    seen = KeyedTable(tables[0].store, "seen", "received_hour")

    def deduplicate_and_write(
        batch_df: DataFrame, pending_commit: PendingCommit
    ) -> None:
        received_hour = F.zeroifnull(F.expr(epoch_hour_sql("received_at")))
        new = stage(
            batch_df.dropDuplicates(["id"]).withColumn("received_hour", received_hour)
        )
        if seen.exists:
            dupes = stage(
                lookup_join(
                    seen.matching(new.frame),
                    new.select("id"),
                    ["id"],
                    "left_semi",
                    skewed=False,
                )
            )
            if dupes.rows:
                new = stage(
                    lookup_join(
                        new.frame, dupes.select("id"), ["id"], "left_anti", skewed=False
                    )
                )
        seen.add(pending_commit, new.frame.select("received_hour", "id"))
        write_fn(new.frame.drop("received_hour"), pending_commit)

    return commit_each_batch(stream_df, [*tables, seen], deduplicate_and_write)


def process_available(writer: DataStreamWriter) -> None:
    """Run the streaming query until all available data is processed. Use ``writer.start()`` to keep it running."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind the batch to the caller's session, because the streaming session has some optimisations disabled."""
    return spark.range(0).drop("id").unionByName(batch_df, allowMissingColumns=True)
