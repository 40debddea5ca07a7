"""Validate a corpus before a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.hashing import fingerprint
from twinsift.operators.records import drop_short, split_lines
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import stage
from twinsift.settings import Settings
from twinsift.sources.store import Store


def validate_lines(lines: DataFrame, output_dir: str, settings: Settings) -> DataFrame:
    """Split lines from multiple corpora into ``accepted`` (one per id) and ``quarantine``, and write their ``counts``.

    A line gets the first applicable status of ``no_separator``, ``no_id``, ``too_short``, ``id_taken`` (a valid line
    that sorts earlier has the same id) and ``accepted``. Return the counts: total ``n_rows`` and distinct
    ``n_lines`` per ``corpus`` and ``status``.
    """
    line_counts = lines.groupBy("corpus", "line").agg(F.count("*").alias("n_rows"))
    parsed = stage(
        split_lines(line_counts, settings.separator, regex=settings.regex).drop("words")
    ).frame

    with Store(lines.sparkSession, output_dir).replace() as commit:
        deduplicated = (
            drop_short(parsed, settings.shingle_size)
            .groupBy("id")
            .agg(F.expr("min(struct(line, corpus)) AS w"))
        )
        accepted = commit.write(
            "accepted", deduplicated.select("w.corpus", "id", "w.line")
        )
        accepted_hashes = stage(
            accepted.select("id", fingerprint("line").alias("owner"))
        )
        status = (
            F.when(~F.col("has_separator"), "no_separator")
            .when(F.isnull("id"), "no_id")
            .when(F.col("n_words") < settings.shingle_size, "too_short")
            .when(fingerprint("line") != F.col("owner"), "id_taken")
            .otherwise("accepted")
        )
        validated = lookup_join(parsed, accepted_hashes, ["id"], "left").select(
            "corpus", "line", status.alias("status"), "n_rows"
        )
        commit.write("quarantine", validated.where("status != 'accepted'"))
        counts = validated.groupBy("corpus", "status").agg(
            F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_lines")
        )
        return commit.write("counts", counts)
