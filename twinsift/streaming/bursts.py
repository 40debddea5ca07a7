"""Detect bursts of near-duplicate submissions from LSH bucket sizes, without enumerating pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from twinsift.analysis.texts import build_signatures
from twinsift.operators.buckets import BUCKET_COLUMNS, lsh_bands
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import stage
from twinsift.settings import Settings
from twinsift.sources.keyed import KeyedTable, keep_latest_by
from twinsift.sources.store import PendingCommit, Store
from twinsift.streaming.arrivals import epoch_hour_sql
from twinsift.streaming.sink import commit_new_submissions

_BURST_KEY = ("hour_number", *BUCKET_COLUMNS)


def detect_bucket_bursts(
    submissions: DataFrame, store: Store, settings: Settings, least_size: int
) -> DataStreamWriter:
    """Upsert into ``bursts`` every bucket with at least ``least_size`` submissions written in the same hour.

    Submissions count toward their event-time hour however late they arrive, so state lives in the ``sizes`` table
    rather than in executor memory. Each batch appends its own counts and reads existing counts for the affected hours.
    """
    sizes = KeyedTable(store, "sizes", "hour_number", _sum_bucket_sizes)
    bursts = _bursts_table(store)

    def write_batch(batch: DataFrame, pending: PendingCommit) -> None:
        hourly = batch.selectExpr(
            "id", f"{epoch_hour_sql('written_at')} AS hour_number", "body"
        )
        bucket_entries = lsh_bands(
            build_signatures(hourly, settings, "hour_number"),
            settings.band_size,
            settings.band_hash,
        )
        totals = sizes.add(
            pending,
            _sum_bucket_sizes(
                bucket_entries.selectExpr(
                    *_BURST_KEY, "1 AS n_submissions", "id AS first_id"
                )
            ),
        )
        if sizes.exists:
            existing_counts = lookup_join(
                sizes.matching(totals),
                stage(totals.select(*_BURST_KEY)),
                _BURST_KEY,
                "left_semi",
                skewed=False,
            )
            totals = _sum_bucket_sizes(totals.unionByName(existing_counts))
        bursts.add(pending, totals.where(f"n_submissions >= {least_size}"))

    return commit_new_submissions(
        submissions.where("written_at IS NOT NULL"), [sizes, bursts], write_batch
    )


def read_current_bursts(store: Store) -> DataFrame:
    """Read each burst's ``day``, ``hour``, ``band_idx``, ``band_hash``, ``n_submissions`` and ``first_id`` (min id)."""
    time_exprs = (
        "date_from_unix_date(INT(floor(hour_number / 24))) AS day",
        "INT(pmod(hour_number, 24)) AS hour",
    )
    return (
        _bursts_table(store)
        .rows()
        .selectExpr(*time_exprs, *BUCKET_COLUMNS, "n_submissions", "first_id")
    )


def _bursts_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "bursts", "hour_number", keep_latest_by(*_BURST_KEY))


def _sum_bucket_sizes(sizes: DataFrame) -> DataFrame:
    aggregates = F.sum("n_submissions").alias("n_submissions"), F.min("first_id").alias(
        "first_id"
    )
    return sizes.groupBy(*_BURST_KEY).agg(*aggregates)
