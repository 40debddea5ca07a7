"""Approximate similarity search and counting queries based on 64-bit hashes."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis import sketches
from twinsift.operators.records import parse_records
from twinsift.queries.inputs import articles, submissions
from twinsift.settings import Settings
from twinsift.sources.tables import read_table


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs with a similarity of at least 0.8.

    With 16 bands of 5, the false negative rate is 1 in 600 at similarity 0.8 and 1 in a million at 0.9.
    """
    similar_pairs = sketches.find_similar_pairs(
        articles(spark, data_dir), Settings(hash_count=80, band_size=5)
    )
    return similar_pairs.withColumnRenamed("jaccard", "similarity")


def approx_best_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each submission's most likely source among articles with a similarity of at least 0.3.

    With 48 bands of 3, the false negative rate is 1 in 600 at similarity 0.5.
    """
    settings = Settings(threshold=0.3, hash_count=144, band_size=3)
    best_sources = sketches.find_best_sources(
        submissions(spark, data_dir), articles(spark, data_dir), settings
    )
    return best_sources.toDF("submission_id", "article_id", "jaccard")


def approx_distinct_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct one-, two- and three-word shingles in each corpus."""
    records = parse_records(read_table(spark, data_dir, "corpus_lines", spread=True))
    return sketches.estimate_distinct_shingles(records, sizes=(1, 2, 3))


def approx_mirror_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of feeds whose combined articles have an estimated similarity of at least 0.3."""
    return sketches.find_mirror_feeds(
        articles(spark, data_dir), Settings(threshold=0.3)
    )


def approx_background_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of all article pairs that meet each low similarity threshold, to predict report size."""
    articles_df = articles(spark, data_dir)
    percentages = (1, 2, 5, 10, 15)
    return sketches.estimate_background_similarity(
        articles_df, Settings(), sizes=(1, 2, 3), percentages=percentages, error=0.005
    )
