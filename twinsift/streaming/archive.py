"""Streaming jobs that query or update the archive's signature index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from twinsift.analysis.texts import build_signatures
from twinsift.operators.grouping import find_matched_left_variants
from twinsift.operators.search import Search, banded_search
from twinsift.plans.index import SignatureIndex
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import stage
from twinsift.sources.keyed import KeyedTable, keep_latest_by
from twinsift.sources.store import PendingCommit, Store
from twinsift.streaming.sink import commit_new_submissions, for_each_batch

_FEED_DAY_KEY = ("feed", "day")


def write_match_alerts(
    submissions: DataFrame, archive: SignatureIndex, store: Store
) -> DataStreamWriter:
    """Append each matching (``submission_id``, ``article_id``) pair to ``alerts``, with ``feed`` and ``estimate``."""
    alerts = KeyedTable(store, "alerts", "submission_id")

    def write_batch(batch: DataFrame, pending: PendingCommit) -> None:
        search = _search_archive(batch, archive, "feed")
        matches = search.sides.members(
            search.variant_pairs(), "estimate", of_left=["feed"]
        )
        alerts.add(
            pending,
            matches.selectExpr(
                "id_a AS submission_id",
                "id_b AS article_id",
                "feed_a AS feed",
                "estimate",
            ),
        )

    return commit_new_submissions(submissions, [alerts], write_batch)


def count_daily_copies(
    submissions: DataFrame, archive: SignatureIndex, store: Store
) -> DataStreamWriter:
    """Upsert counts of all submissions and of those matching the archive, per feed and ``written_at`` date.

    Late submissions count toward their event date. Only the days present in a batch are read and rewritten.
    """
    daily_counts = _daily_counts_table(store)

    def write_batch(batch: DataFrame, pending: PendingCommit) -> None:
        search = _search_archive(batch, archive, *_FEED_DAY_KEY)
        matched = stage(find_matched_left_variants(search))
        copies = lookup_join(
            search.sides.left.members.frame, matched, ["content"], "left_semi"
        )
        batch_counts = stage(
            batch.groupBy(*_FEED_DAY_KEY).agg(F.count("*").alias("n_submissions"))
        )
        counts = batch_counts.frame.selectExpr("*", "0 AS n_copies").union(
            copies.selectExpr(*_FEED_DAY_KEY, "0", "1")
        )
        if daily_counts.exists:
            existing_counts = lookup_join(
                daily_counts.matching(batch_counts.frame),
                batch_counts,
                _FEED_DAY_KEY,
                "left_semi",
                skewed=False,
            )
            counts = counts.unionByName(existing_counts.drop("copy_rate"))
        totals = counts.groupBy(*_FEED_DAY_KEY).agg(
            *(F.sum(name).alias(name) for name in ("n_submissions", "n_copies"))
        )
        daily_counts.add(
            pending, totals.selectExpr("*", "n_copies / n_submissions AS copy_rate")
        )

    dated_submissions = submissions.selectExpr("*", "DATE(written_at) AS day").dropna(
        subset=list(_FEED_DAY_KEY)
    )
    return commit_new_submissions(dated_submissions, [daily_counts], write_batch)


def read_daily_copy_rates(store: Store) -> DataFrame:
    """Read the current daily metrics: ``feed``, ``day``, ``n_submissions``, ``n_copies`` and ``copy_rate``."""
    return _daily_counts_table(store).rows()


def merge_change_stream(changes: DataFrame, index: SignatureIndex) -> DataStreamWriter:
    """Merge streaming updates and deletes into an index, including any stored pairs, and compact it as needed.

    The merge skips changes that were already applied, so reprocessing a batch is idempotent.
    """

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        if index.merge(batch):
            index.compact(fully=False)

    return for_each_batch(changes, index.store, merge_batch)


def _daily_counts_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "figures", "day", keep_latest_by(*_FEED_DAY_KEY))


def _search_archive(
    batch: DataFrame, archive: SignatureIndex, *extra_columns: str
) -> Search:
    settings = archive.settings
    sides = archive.against(
        build_signatures(batch, settings, *extra_columns), settings.fewest_shared_bands
    )
    return banded_search(sides, settings)
