"""Compute MinHash signatures from shingle sets."""

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_materialized_column
from twinsift.functions.hashing import wrap_int32
from twinsift.functions.minhash import HashFamily, signature_invalid_reason
from twinsift.functions.text import as_shingle_set
from twinsift.scaling.staging import new_scratch_folder


def usable_sets(
    shingles_df: DataFrame, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Remove null and duplicate shingles, and return the valid records and those rejected for having no shingles.

    With ``strict``, evaluating the first DataFrame raises an error on a record without shingles.
    """
    shingles = as_shingle_set("shingles")
    if strict:
        shingles = F.coalesce(shingles, _no_shingles_error())
    cleaned = with_materialized_column(shingles_df, "shingles", shingles)
    return cleaned.where("shingles IS NOT NULL"), cleaned.where(
        "shingles IS NULL"
    ).drop("shingles")


def usable_signatures(
    signatures_df: DataFrame, length: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split stored signatures into valid ones (of ``length``, if given) and rejected ones with a ``reason``."""
    validated = signatures_df.withColumn(
        "reason", signature_invalid_reason("signature", length)
    )
    return validated.where("reason IS NULL").drop("reason"), validated.where(
        "reason IS NOT NULL"
    )


def signatures(
    shingles_df: DataFrame, family: HashFamily, *, strict: bool = False
) -> DataFrame:
    """Replace ``shingles`` with its MinHash ``signature``, without a shuffle.

    A record without shingles gets a null signature, or raises an error if ``strict``.
    """
    signature = family.signature("shingles")
    if strict:
        signature = F.coalesce(signature, _no_shingles_error())
    return shingles_df.withColumn("signature", signature).drop("shingles")


def custom_signatures(
    shingles_df: DataFrame, hash_functions: Sequence[Callable[[Column], Column]]
) -> DataFrame:
    """Return ``id`` and ``signature`` for each record with shingles, using custom hash functions.

    Each function receives the shingle as a 64-bit column and may be any expression or vectorised UDF. Its result is
    wrapped to 32 bits. Minima are aggregated map-side, so only one row per record is shuffled.
    """
    if not hash_functions:
        raise ValueError("at least one hash function is needed")
    exploded = shingles_df.select(
        "id", F.explode(F.col("shingles").cast("array<bigint>")).alias("shingle")
    )
    min_hashes = [
        F.min(wrap_int32(hash_function(F.col("shingle"))))
        for hash_function in hash_functions
    ]
    return exploded.groupBy("id").agg(F.array(*min_hashes).alias("signature"))


def iter_stored_hash_families(
    coefficients: DataFrame, block_size: int = 1024
) -> Iterator[tuple[list[int], HashFamily]]:
    """Yield the ids and hash family for each block of ``hash_id``, ``coef_a`` and ``coef_b`` rows, in id order."""
    for rows in batched(coefficients.orderBy("hash_id").toLocalIterator(), block_size):
        hash_ids, a, b = zip(*((row.hash_id, row.coef_a, row.coef_b) for row in rows))
        yield list(hash_ids), HashFamily(a, b)


def compute_min_hashes_from_coefficients(
    shingles_df: DataFrame, coefficients: DataFrame, block_size: int = 1024
) -> DataFrame:
    """Return ``id``, ``hash_id`` and ``min_hash`` for records with shingles, using a stored hash family of any size.

    A block of hash functions is serialized with every task. Each block except the last is evaluated eagerly and
    written to shared storage, so at most two blocks are in memory at a time.
    """

    def compute_min_hashes(hash_ids: list[int], family: HashFamily) -> DataFrame:
        id_array = F.from_json(F.lit(json.dumps(hash_ids)), "array<bigint>")
        exploded = F.inline(F.arrays_zip(id_array, family.signature("shingles"))).alias(
            "hash_id", "min_hash"
        )
        return shingles_df.select("id", exploded)

    blocks = iter_stored_hash_families(coefficients, block_size)
    folder = new_scratch_folder(shingles_df.sparkSession)
    spilled = False
    last_df = compute_min_hashes(*next(blocks, ([], HashFamily((), ()))))
    for block in blocks:
        last_df.write.parquet(folder, mode="append")
        last_df = compute_min_hashes(*block)
        spilled = True
    return (
        last_df.union(shingles_df.sparkSession.read.parquet(folder))
        if spilled
        else last_df
    )


def _no_shingles_error() -> Column:
    return F.raise_error(F.format_string("record %s has no shingles", "id"))
