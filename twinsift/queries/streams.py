"""Queries that replay a stored backlog through the streaming jobs.

The backlog is written to a landing directory in batches. After each batch the job starts, processes all available
data and stops, as it would under a scheduler. Each query returns the final state of the job's store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from twinsift.functions.formats import comma_list
from twinsift.plans.index import SignatureIndex
from twinsift.plans.pair_index import PairIndex
from twinsift.queries.inputs import articles, resolve_empty_work_dir
from twinsift.settings import Settings
from twinsift.sources.store import Store
from twinsift.sources.tables import read_table
from twinsift.sources.text_files import write_lines
from twinsift.streaming.archive import (
    count_daily_copies,
    read_daily_copy_rates,
    merge_change_stream,
    write_match_alerts,
)
from twinsift.streaming.arrivals import (
    read_change_stream,
    read_line_stream,
    read_submission_stream,
    split_into_batches,
)
from twinsift.streaming.bursts import read_current_bursts, detect_bucket_bursts
from twinsift.streaming.recent_pairs import match_recent_submissions
from twinsift.streaming.signature_store import (
    read_current_signatures,
    upsert_line_signatures,
)
from twinsift.streaming.sink import process_available

_NUM_BATCHES = 3


def stream_signature_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the corpus lines as text files and return the current signature for each id."""
    store_dir = resolve_empty_work_dir(spark, work_dir)
    store = Store(spark, store_dir)
    landing_dir = f"{store_dir}/landing"
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "corpus_lines"), _NUM_BATCHES, "hash(corpus, line)"
    ):
        write_lines(batch_df, landing_dir)
        process_available(
            upsert_line_signatures(
                read_line_stream(spark, landing_dir), store, Settings()
            )
        )
    return read_current_signatures(store).withColumn(
        "signature", comma_list("signature")
    )


def stream_archive_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one alert for each match between a streamed submission and an archived article."""
    store = Store(spark, resolve_empty_work_dir(spark, work_dir))
    archive_index = _build_archive_index(data_dir, store)
    _replay_submissions(
        data_dir,
        store,
        lambda stream_df: write_match_alerts(stream_df, archive_index, store),
    )
    return store.read("alerts")


def stream_daily_copy_rate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the running fraction of submissions that copy an archived article, per feed and day.

    A copy has an estimated similarity of at least 0.8 with some article. Their signatures differ in at most
    20 positions, so 25 bands guarantee no false negatives.
    """
    store = Store(spark, resolve_empty_work_dir(spark, work_dir))
    archive_index = _build_archive_index(data_dir, store)
    _replay_submissions(
        data_dir,
        store,
        lambda stream_df: count_daily_copies(stream_df, archive_index, store),
    )
    return read_daily_copy_rates(store)


def stream_similar_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return matching pairs of streamed submissions written within one day of each other."""
    store = Store(spark, resolve_empty_work_dir(spark, work_dir))
    _replay_submissions(
        data_dir,
        store,
        lambda stream_df: match_recent_submissions(stream_df, store, Settings()),
    )
    return store.read("pairs")


def stream_bucket_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return LSH buckets with at least five submissions written in a one-hour window, using a band size of 10."""
    store = Store(spark, resolve_empty_work_dir(spark, work_dir))
    _replay_submissions(
        data_dir,
        store,
        lambda stream_df: detect_bucket_bursts(
            stream_df, store, Settings(band_size=10), 5
        ),
    )
    return read_current_bursts(store)


def stream_maintained_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the change log into the pair index and return the current matching article pairs."""
    store_dir = resolve_empty_work_dir(spark, work_dir)
    index = PairIndex(spark, store_dir)
    landing_dir = f"{store_dir}/landing"
    index.build(articles(spark, data_dir))
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "article_changes"), _NUM_BATCHES
    ):
        batch_df.write.parquet(landing_dir, mode="append")
        process_available(
            merge_change_stream(read_change_stream(spark, landing_dir), index)
        )
    return index.pairs()


def _build_archive_index(data_dir: str, store: Store) -> SignatureIndex:
    index = SignatureIndex(store.spark, f"{store.folder}/archive")
    index.build(articles(store.spark, data_dir))
    return index


def _replay_submissions(
    data_dir: str, store: Store, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    landing_dir = f"{store.folder}/landing"
    for batch_df in split_into_batches(
        read_table(store.spark, data_dir, "submissions"), _NUM_BATCHES
    ):
        batch_df.write.parquet(landing_dir, mode="append")
        process_available(job(read_submission_stream(store.spark, landing_dir)))
