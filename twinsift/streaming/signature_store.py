"""Compute MinHash signatures for a stream of corpus lines, keeping one current signature per id."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from twinsift.operators.records import split_lines, unique_records
from twinsift.settings import Settings
from twinsift.sources.keyed import KeyedTable, keep_latest_by
from twinsift.sources.store import PendingCommit, Store
from twinsift.streaming.sink import commit_each_batch


def upsert_line_signatures(
    lines: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Upsert the ``signatures`` of incoming lines and route lines without shingles to ``quarantine``.

    For each id, the line that sorts first in byte order is kept, regardless of arrival order. Each batch looks up
    the stored lines for its ids, then computes and writes signatures only for new ids or lines that sort earlier.
    """
    signatures = _signatures(store)
    quarantine = KeyedTable(store, "quarantine", "reason")

    def write_batch(batch: DataFrame, pending: PendingCommit) -> None:
        reason_sql = "CASE WHEN NOT has_separator THEN 'no_separator' WHEN id IS NULL THEN 'no_id' ELSE 'too_short' END"
        parsed_lines = split_lines(batch, settings.separator, regex=settings.regex)
        invalid_lines = parsed_lines.where(f"n_words < {settings.shingle_size}")
        quarantine.add(
            pending, invalid_lines.selectExpr("line", f"{reason_sql} AS reason")
        )
        records = unique_records(
            batch, settings.shingle_size, settings.separator, regex=settings.regex
        )
        if signatures.exists:
            existing_lines = signatures.matching(
                parsed_lines.where("id IS NOT NULL")
            ).selectExpr("id", "line AS rival")
            records = records.join(existing_lines.hint("merge"), "id", "left").where(
                "rival IS NULL OR line < rival"
            )
        new_signatures = records.withColumn(
            "signature", settings.signature(settings.shingles())
        )
        signatures.add(
            pending, new_signatures.select("id", "line", "n_words", "signature")
        )

    return commit_each_batch(lines, [signatures, quarantine], write_batch)


def read_current_signatures(store: Store) -> DataFrame:
    """Read ``id``, ``n_words`` and ``signature`` for the line currently kept for each id."""
    return _signatures(store).rows().drop("line")


def _signatures(store: Store) -> KeyedTable:
    return KeyedTable(store, "signatures", "id", keep_latest_by("id"))
