"""Similarity and provenance queries over articles and submissions."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis import matches, provenance
from twinsift.analysis.texts import build_shingle_sets
from twinsift.operators.joins import jaccard_join
from twinsift.operators.records import shingle_sets, unique_records
from twinsift.queries.inputs import (
    article_changes,
    articles,
    pair_requests,
    submissions,
)
from twinsift.settings import Settings
from twinsift.sources.tables import read_table

_SUBMISSION_ARTICLE_RENAMES = {"id_a": "submission_id", "id_b": "article_id"}


def score_article_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity, MinHash estimate and shared buckets for each requested article pair."""
    scored = matches.score_text_pairs(
        pair_requests(spark, data_dir, "articles"),
        articles(spark, data_dir),
        Settings(),
    )
    return scored.drop("id_a", "id_b")


def batch_similarity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact and estimated similarity for all submission pairs in each batch, including unrelated pairs."""
    return matches.similarity_matrix(
        submissions(spark, data_dir), "batch_id", Settings()
    )


def lsh_exact_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs that share an LSH band of size five and have a Jaccard similarity of at least 0.7."""
    return matches.confirmed_pairs(
        articles(spark, data_dir), Settings(threshold=0.7, band_size=5)
    )


def submissions_against_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all submission-article pairs with a Jaccard similarity of at least 0.7."""
    submission_sets, article_sets = (
        build_shingle_sets(reader(spark, data_dir), Settings())
        for reader in (submissions, articles)
    )
    return (
        jaccard_join(submission_sets, 0.7, article_sets)
        .drop("n_union")
        .withColumnsRenamed(_SUBMISSION_ARTICLE_RENAMES)
    )


def nearest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's five nearest neighbours with a similarity of at least 0.5."""
    neighbours = matches.find_nearest_neighbours(
        articles(spark, data_dir), Settings(threshold=0.5), count=5
    )
    return neighbours.withColumnRenamed("id", "article_id")


def identical_shingle_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group corpus lines with identical shingle sets, returning one row per line rather than per pair."""
    return matches.find_identical_sets(
        shingle_sets(unique_records(read_table(spark, data_dir, "corpus_lines"), 3), 3)
    )


def contained_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find excerpts: articles at least 90% contained in a larger article but with a similarity to it below 0.8."""
    return matches.find_excerpts(articles(spark, data_dir), Settings(), containment=0.9)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages each submission shares with articles whose similarity to it is at least 0.3."""
    passages = matches.find_shared_passages(
        submissions(spark, data_dir), articles(spark, data_dir), Settings(threshold=0.3)
    )
    return passages.withColumnsRenamed(_SUBMISSION_ARTICLE_RENAMES)


def patchwork_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each submission's source articles, each covering at least an additional 15% of its shingles."""
    sources = provenance.find_covering_sources(
        submissions(spark, data_dir),
        articles(spark, data_dir),
        Settings(),
        least_percent=15,
    )
    return sources.withColumnsRenamed(
        {"id": "submission_id", "source_id": "article_id"}
    )


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article revision's similarity to the previous and original versions."""
    drift = provenance.revision_drift(
        articles(spark, data_dir), article_changes(spark, data_dir), Settings()
    )
    return drift.withColumnRenamed("id", "article_id")


def earliest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each copied article's earliest match and the publication lag between them."""
    return provenance.find_earliest_sources(
        articles(spark, data_dir), Settings()
    ).withColumnRenamed("id", "article_id")


def copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's most likely parent (similarity of at least 0.7), root ancestor and generation."""
    return provenance.trace_lineage(
        articles(spark, data_dir), Settings(threshold=0.7)
    ).withColumnRenamed("id", "article_id")


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each feed's articles that match articles in another feed or the same feed."""
    return provenance.feed_overlap(articles(spark, data_dir), Settings())
