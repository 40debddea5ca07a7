"""Scoring, similarity join and LSH bucket queries over precomputed shingle sets and signatures."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.hashing import wrap_int32
from twinsift.operators import buckets, joins
from twinsift.operators.scoring import score_jaccard, score_minhash, verify_candidates
from twinsift.operators.signatures import usable_signatures
from twinsift.queries.inputs import (
    pair_requests,
    shingled_records,
    signature_records,
    resolve_work_dir,
)
from twinsift.settings import Settings
from twinsift.sources.store import Store

_STORED_SIGNATURE_SETTINGS = Settings(threshold=0.7, hash_count=100, band_size=4)


def score_pairs_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Jaccard similarity of each requested pair of shingle sets, or the reason it cannot be scored."""
    return score_jaccard(
        pair_requests(spark, data_dir, "shingled_records"),
        shingled_records(spark, data_dir),
    )


def score_pairs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MinHash estimate for each requested pair of stored signatures, or the reason it cannot be scored."""
    return score_minhash(
        pair_requests(spark, data_dir, "signature_records"),
        signature_records(spark, data_dir),
    )


def verify_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested signature pairs with a MinHash estimate of at least 0.7, whether or not they share a bucket."""
    candidates = pair_requests(spark, data_dir, "signature_records")
    return verify_candidates(
        candidates,
        signature_records(spark, data_dir),
        _STORED_SIGNATURE_SETTINGS.threshold,
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of shingle sets with an exact Jaccard similarity of at least 0.8."""
    return joins.jaccard_join(shingled_records(spark, data_dir), 0.8)


def estimate_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return all pairs of stored signatures that match in at least 70 of 100 positions."""
    signatures_df = _read_comparable_signatures(spark, data_dir, work_dir)
    return joins.minhash_join(
        signatures_df,
        _STORED_SIGNATURE_SETTINGS.hash_count,
        _STORED_SIGNATURE_SETTINGS.threshold,
    )


def lsh_matches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return pairs of stored signatures that share an LSH bucket and match in at least 70 of 100 positions."""
    return joins.lsh_matches(
        _read_comparable_signatures(spark, data_dir, work_dir),
        _STORED_SIGNATURE_SETTINGS,
    )


def stored_signature_comparison(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare the results of ``estimate_join`` and ``lsh_matches``; a null marks a pair missed by LSH banding."""
    return joins.banding_losses(
        _read_comparable_signatures(spark, data_dir, work_dir),
        _STORED_SIGNATURE_SETTINGS,
    )


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band hashes of each stored signature, using a band size of 4."""
    return buckets.lsh_bands(
        _read_complete_signatures(spark, data_dir), 4
    ).withColumnRenamed("id", "record_id")


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per LSH bucket of the stored signatures, with all of its record ids."""
    buckets_df = buckets.lsh_buckets(
        buckets.lsh_bands(_read_complete_signatures(spark, data_dir), 4)
    )
    return buckets_df.selectExpr(
        *buckets.BUCKET_COLUMNS,
        "BIGINT(size(ids)) AS n_records",
        "array_join(ids, ',') AS record_ids"
    )


def lsh_bucket_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets of the stored signatures, paginated at 25 ids per row to support any bucket size."""
    pages_df = buckets.bucket_pages(
        buckets.lsh_bands(_read_complete_signatures(spark, data_dir), 4), page_size=25
    )
    return pages_df.selectExpr(
        *buckets.BUCKET_COLUMNS, "page", "array_join(ids, ',') AS record_ids"
    )


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of stored signatures that share an LSH bucket, with the number of shared buckets."""
    return joins.lsh_candidates(_read_complete_signatures(spark, data_dir), 4)


def lsh_custom_band_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buckets with multiple stored signatures, using a band size of 3 and a custom polynomial band hash."""
    bands = buckets.lsh_bands(
        _read_complete_signatures(spark, data_dir), 3, _polynomial_band_hash
    )
    return buckets.compute_bucket_sizes(bands).where("n_records > 1")


def lsh_custom_hash_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs with a match flag, using custom band hashes that each skip one value of the band."""

    def leave_one_out_hash(band_idx: int, values: Column) -> Column:
        return _polynomial_band_hash(
            F.lit(band_idx),
            F.array(*(values[i] for i in range(4) if i != band_idx % 4)),
        )

    settings = _STORED_SIGNATURE_SETTINGS
    signatures_df, _ = usable_signatures(
        signature_records(spark, data_dir), settings.hash_count
    )
    hash_functions = [
        partial(leave_one_out_hash, band_idx) for band_idx in range(settings.band_count)
    ]
    candidates = joins.lsh_candidates(
        signatures_df, settings.band_size, band_hash=hash_functions, scored=True
    )
    return candidates.withColumn("is_match", F.col("estimate") >= settings.threshold)


def _polynomial_band_hash(band_idx: Column, values: Column) -> Column:
    return F.aggregate(
        values, band_idx, lambda acc, value: wrap_int32(acc.cast("bigint") * 31 + value)
    )


def _read_complete_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    complete_df, _ = usable_signatures(signature_records(spark, data_dir))
    return complete_df


def _read_comparable_signatures(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    """Return complete signatures of the standard length; write the rest to ``set_aside`` with a rejection reason."""
    valid_df, rejected_df = usable_signatures(
        signature_records(spark, data_dir), _STORED_SIGNATURE_SETTINGS.hash_count
    )
    with Store(spark, resolve_work_dir(spark, work_dir)).replace() as transaction:
        transaction.write("set_aside", rejected_df)
    return valid_df
