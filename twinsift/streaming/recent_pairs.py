"""Streaming detection of near-duplicate submissions written within 24 hours of each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from twinsift.analysis.texts import build_signatures
from twinsift.operators.buckets import lsh_bands
from twinsift.operators.copies import SearchSides
from twinsift.operators.search import banded_search, group_and_band_signatures
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import stage
from twinsift.settings import Settings
from twinsift.sources.keyed import KeyedTable
from twinsift.sources.store import PendingCommit, Store
from twinsift.streaming.sink import commit_new_submissions

_ONE_DAY_INTERVAL = "INTERVAL 24 HOURS"
_REJECTION_REASON_SQL = f"""
    CASE WHEN written_at IS NULL THEN 'undated'
         WHEN received_at - written_at > {_ONE_DAY_INTERVAL} THEN 'too_late'
         WHEN written_at - received_at > {_ONE_DAY_INTERVAL} THEN 'clock_ahead' END AS reason"""


def match_recent_submissions(
    submissions: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Append LSH matches written at most 24 hours apart to ``pairs``, with ``estimate`` and ``gap_seconds``.

    Rows whose ``written_at`` is null or more than 24 hours from ``received_at`` are quarantined in ``set_aside``.

    Bucket entries and signatures are persisted by day. Each batch scans the entries for its own and adjacent days
    and loads only submissions that share one of its buckets. This bounds the work like a watermark without dropping
    out-of-order rows, and lets a hot bucket be split across tasks, which a stream-stream join cannot do.
    """
    signatures, bands = (
        KeyedTable(store, name, "day") for name in ("signatures", "bands")
    )
    quarantine = KeyedTable(store, "set_aside", "reason")
    pairs = KeyedTable(store, "pairs", "id_a")

    def write_batch(batch: DataFrame, pending: PendingCommit) -> None:
        with_reason = batch.selectExpr("*", _REJECTION_REASON_SQL)
        quarantine.add(pending, with_reason.where("reason IS NOT NULL"))
        valid_submissions = with_reason.where("reason IS NULL").selectExpr(
            "*", "unix_date(DATE(written_at)) AS day"
        )
        new_signatures = signatures.add(
            pending, build_signatures(valid_submissions, settings, "day", "written_at")
        )
        bucket_entries = lsh_bands(
            new_signatures, settings.band_size, settings.band_hash
        ).select("day", "band_hash", "id")
        probe_keys = _explode_adjacent_days(bands.add(pending, bucket_entries)).drop(
            "id"
        )
        existing_signatures = None
        if bands.exists:
            buckets = stage(probe_keys.distinct())
            candidates = lookup_join(
                bands.matching(buckets.frame),
                buckets,
                ["day", "band_hash"],
                "left_semi",
                skewed=False,
            )
            candidates = stage(candidates.select("day", "id").distinct())
            existing_signatures = lookup_join(
                signatures.matching(candidates.frame),
                candidates.select("id"),
                ["id"],
                "left_semi",
                skewed=False,
            )
        pairs.add(
            pending, _find_new_pairs(new_signatures, existing_signatures, settings)
        )

    return commit_new_submissions(
        submissions, [signatures, bands, quarantine, pairs], write_batch
    )


def _explode_adjacent_days(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.expr("explode(array(day - 1, day, day + 1))"))


def _find_new_pairs(
    new_signatures: DataFrame, existing_signatures: DataFrame | None, settings: Settings
) -> DataFrame:
    """Find matches involving a new submission, searching its own day and both adjacent days."""
    all_signatures = new_signatures.withColumn("is_new", F.lit(True))
    if existing_signatures is not None:
        all_signatures = all_signatures.unionByName(
            existing_signatures.withColumn("is_new", F.lit(False))
        )
    sides = SearchSides(
        *(
            group_and_band_signatures(side, settings, scope=["day"])
            for side in (_explode_adjacent_days(new_signatures), all_signatures)
        )
    )
    variant_pairs = banded_search(sides, settings).variant_pairs()
    pairs = sides.members(
        variant_pairs,
        "estimate",
        of_left=["written_at"],
        of_right=["written_at", "is_new"],
    )
    gap_sql = "abs(written_at_a - written_at_b)"
    return pairs.where(
        f"{gap_sql} <= {_ONE_DAY_INTERVAL} AND (id_a < id_b OR NOT is_new_b)"
    ).selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "estimate",
        f"BIGINT({gap_sql}) AS gap_seconds",
    )
