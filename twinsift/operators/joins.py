"""Similarity joins that find record pairs meeting a threshold without an all-pairs comparison.

Each runs as a self-join (``id_a < id_b``, bytewise), or joins with ``other``, which then supplies ``id_b``.
Records are compared only if their ``scope`` columns match. Thresholds are inclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.bands import BandHashes
from twinsift.operators.copies import GroupedRecords, SearchSides, collapse
from twinsift.operators.scoring import with_estimate, with_shared_bands
from twinsift.operators.search import (
    banded_search,
    group_and_band_signatures,
    bucket_search,
    estimate_search,
    jaccard_search,
)
from twinsift.operators.signatures import usable_sets
from twinsift.settings import Settings


def jaccard_join(
    shingled: DataFrame,
    threshold: float,
    other: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join on exact Jaccard similarity, returning pairs with ``n_shared``, ``n_union`` and ``jaccard``.

    Null and duplicate shingles are ignored, and records without shingles never match.
    """
    sides = _sides(
        shingled,
        other,
        lambda df: collapse(usable_sets(df)[0], "shingles", scope=scope),
    )
    return jaccard_search(sides, threshold).record_pairs(
        "n_shared", "n_union", "jaccard"
    )


def minhash_join(
    signatures: DataFrame,
    hash_count: int,
    threshold: float,
    other: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join on the MinHash ``estimate`` with no recall loss from banding.

    Fails if a signature's length is not ``hash_count``.
    """
    sides = _sides(
        signatures,
        other,
        lambda df: collapse(
            _require_signature_length(df, hash_count), "signature", scope=scope
        ),
    )
    return estimate_search(sides, hash_count, threshold).record_pairs("estimate")


def lsh_candidates(
    signatures: DataFrame,
    band_size: int,
    other: DataFrame | None = None,
    scope: Sequence[str] = (),
    *,
    band_hash: BandHashes | None = None,
    scored: bool = False,
) -> DataFrame:
    """Return distinct pairs that share an LSH bucket, with the shared count ``n_bands``.

    Set ``scored`` to include ``estimate``. ``band_hash`` overrides the default band hash and accepts the same
    forms as ``lsh_bands``.
    """

    def group_and_band(df: DataFrame) -> GroupedRecords:
        return group_and_band_signatures(
            df, Settings(band_size=band_size), scope, band_hash
        )

    search = bucket_search(_sides(signatures, other, group_and_band))
    if scored:
        return search.sides.expand(
            with_estimate(search.variant_pairs("signature")), "n_bands", "estimate"
        )
    return search.record_pairs("n_bands")


def lsh_matches(
    signatures: DataFrame,
    settings: Settings,
    other: DataFrame | None = None,
    scope: Sequence[str] = (),
    *,
    band_hash: BandHashes | None = None,
) -> DataFrame:
    """Return pairs that share an LSH bucket and whose ``estimate`` meets the threshold.

    Buckets use ``band_hash`` if given. Fails if a signature's length is not ``settings.hash_count``.
    """

    def group_and_band(df: DataFrame) -> GroupedRecords:
        return group_and_band_signatures(
            _require_signature_length(df, settings.hash_count),
            settings,
            scope,
            band_hash,
        )

    return banded_search(
        _sides(signatures, other, group_and_band), settings
    ).record_pairs("estimate")


def banding_losses(signatures: DataFrame, settings: Settings) -> DataFrame:
    """Return ``minhash_join`` pairs with their estimate as ``minhash``, and also as ``lsh`` if they share a bucket."""
    sides = SearchSides(
        group_and_band_signatures(
            _require_signature_length(signatures, settings.hash_count), settings
        )
    )
    matches = with_shared_bands(
        estimate_search(sides, settings.hash_count, settings.threshold).variant_pairs(
            "bands"
        )
    )
    scored = matches.selectExpr(
        "*", "estimate AS minhash", "IF(n_bands > 0, estimate, NULL) AS lsh"
    )
    return sides.expand(scored, "minhash", "lsh")


def _require_signature_length(signatures: DataFrame, length: int) -> DataFrame:
    """Validate signature lengths. The filters assume this length and would otherwise silently miss pairs."""
    length_error = F.raise_error(
        F.format_string(f"the signature of %s does not have {length} values", "id")
    )
    validated = F.when(F.size("signature") == length, F.col("signature")).otherwise(
        length_error
    )
    return signatures.withColumn("signature", validated)


def _sides(
    df: DataFrame,
    other: DataFrame | None,
    group_records: Callable[[DataFrame], GroupedRecords],
) -> SearchSides:
    return SearchSides(
        group_records(df), None if other is None else group_records(other)
    )
