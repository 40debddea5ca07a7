"""Parameter tuning queries: data profiles, parameter sweeps and method comparisons."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.analysis import profiles, tuning
from twinsift.functions.minhash import HashFamily
from twinsift.operators.buckets import lsh_bands
from twinsift.operators.records import parse_records, shingle_sets, unique_records
from twinsift.operators.signatures import signatures
from twinsift.queries.inputs import articles
from twinsift.settings import Settings
from twinsift.sources.tables import read_table


def method_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of MinHash and LSH banding at threshold 0.7, with 200 hashes in bands of 10."""
    return tuning.method_accuracy(
        articles(spark, data_dir), Settings(threshold=0.7, hash_count=200, band_size=10)
    )


def missing_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs on which the methods in ``method_accuracy`` disagree, with their actual scores and the cause."""
    return tuning.find_method_disagreements(
        articles(spark, data_dir), Settings(threshold=0.7, hash_count=200, band_size=10)
    )


def estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure MinHash estimation error for 20, 100 and 200 hashes, in similarity bins of 0.1 starting at 0.5."""
    return tuning.estimate_error(
        articles(spark, data_dir), Settings(threshold=0.5), hash_counts=(20, 100, 200)
    )


def banding_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected LSH candidates for 20 bands of 10, in similarity bins of 0.05."""
    return tuning.banding_curve(
        articles(spark, data_dir), Settings(threshold=0.5, hash_count=200, band_size=10)
    )


def band_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates, matches and false negatives at threshold 0.7 for band sizes 4, 5, 10 and 20."""
    return tuning.band_size_sweep(
        articles(spark, data_dir), Settings(threshold=0.7), band_sizes=(4, 5, 10, 20)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and articles flagged at each threshold from 50% to 100%, in steps of five."""
    return tuning.threshold_sweep(
        articles(spark, data_dir), Settings(), percentages=range(50, 101, 5)
    )


def shingle_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comparable articles and matching pairs for one-, two- and three-word shingles."""
    return tuning.shingle_size_sweep(
        articles(spark, data_dir), Settings(), sizes=(1, 2, 3)
    )


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record, id, length and shingle statistics for each corpus."""
    return profiles.corpus_profile(
        parse_records(read_table(spark, data_dir, "corpus_lines", spread=True)), 3
    )


def bucket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile LSH bucket sizes and the resulting pair counts for the corpus lines, using one-word shingles."""
    sets_df = shingle_sets(
        unique_records(read_table(spark, data_dir, "corpus_lines"), 1), 1
    )
    return profiles.bucket_size_profile(
        lsh_bands(signatures(sets_df, HashFamily.seeded(100)), 4)
    )


def common_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 shingles by document frequency, to identify the boilerplate that skews buckets."""
    return profiles.common_shingles(articles(spark, data_dir), Settings(), count=1000)


def shingle_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 32-bit shingle hash collisions in the archive, which make different word sequences count as overlap."""
    return profiles.shingle_collisions(articles(spark, data_dir), Settings())
