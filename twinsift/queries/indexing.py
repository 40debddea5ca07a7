"""Queries that build, search and update the archive's persistent index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.formats import comma_list
from twinsift.plans.index import SignatureIndex
from twinsift.plans.pair_index import PairIndex
from twinsift.queries.inputs import (
    article_changes,
    articles,
    submissions,
    resolve_work_dir,
)
from twinsift.streaming.arrivals import split_into_batches


def build_signature_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index the archive and return each article's stored signature and band hashes."""
    return _list_index_entries(
        _build_archive_index(spark, data_dir, work_dir), "n_words"
    )


def probe_signature_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index the archive and return each submission's candidate count, match count and best match."""
    results = _build_archive_index(spark, data_dir, work_dir).probe(
        submissions(spark, data_dir)
    )
    return results.withColumnRenamed("id", "submission_id")


def merge_changes_into_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index the archive, merge the change log in three batches in arrival order, and return the compacted entries."""
    index = _build_archive_index(spark, data_dir, work_dir)
    for batch in split_into_batches(article_changes(spark, data_dir), 3):
        index.merge(batch)
    index.compact()
    return _list_index_entries(index, "change_id")


def pair_changes_after_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index the archive's pairs, apply the change log, and return the added, removed and rescored pairs.

    A pair with an estimate of 0.8 differs in at most 20 positions, so 25 bands produce no false negatives.
    """
    index = PairIndex(spark, resolve_work_dir(spark, work_dir))
    index.build(articles(spark, data_dir))
    return index.apply(article_changes(spark, data_dir))


def _build_archive_index(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> SignatureIndex:
    index = SignatureIndex(spark, resolve_work_dir(spark, work_dir))
    index.build(articles(spark, data_dir))
    return index


def _list_index_entries(index: SignatureIndex, extra_column: str) -> DataFrame:
    formatted_columns = (
        comma_list(name).alias(name) for name in ("signature", "band_hashes")
    )
    return index.entries().select(
        F.col("id").alias("article_id"), extra_column, *formatted_columns
    )
