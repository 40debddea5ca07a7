"""Similarity searches over variants: blocking generates candidate pairs, which are then scored and filtered."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.bands import BandHashes, band_hashes
from twinsift.operators import blocking
from twinsift.operators.blocking import Blocking
from twinsift.operators.copies import GroupedRecords, SearchSides, collapse
from twinsift.operators.scoring import with_estimate, with_jaccard, with_shared_bands
from twinsift.scaling.joins import lookup_join
from twinsift.scaling.staging import Staged
from twinsift.settings import Settings


@dataclass(frozen=True)
class Search:
    """A similarity search with its blocks already built.

    Attributes:
        sides: The variants to compare.
        blockings: Blocking schemes that together generate every pair that ``verify`` would keep.
        columns: The variant columns that ``verify`` reads.
        verify: Scores variant pairs and filters out non-matches.
    """

    sides: SearchSides
    blockings: Sequence[Blocking]
    columns: Sequence[str]
    verify: Callable[[DataFrame], DataFrame]

    def variant_pairs(
        self, *extra_cols: str, without: Staged | None = None
    ) -> DataFrame:
        """Return matching variant pairs with their scores and the ``extra_cols`` of both variants.

        Candidates in ``without`` are excluded before scoring. Their ``node_a`` and ``node_b`` must be in the order
        that the blockings generate.
        """
        candidates = blocking.generate_candidate_pairs(self.blockings)
        if without is not None:
            candidates = lookup_join(
                candidates, without, ["node_a", "node_b"], "left_anti", skewed=False
            )
        return self.verify(
            self.sides.pair_up(candidates, *self.columns, *extra_cols, distinct=True)
        )

    def record_pairs(self, *score_cols: str) -> DataFrame:
        """Return matching record pairs (``id_a``, ``id_b``) with the given score columns."""
        return self.sides.expand(self.variant_pairs(), *score_cols)

    def where(self, condition: Column) -> "Search":
        """Return a copy of this search with an additional filter on the scored pairs."""
        return replace(self, verify=lambda pairs: self.verify(pairs).where(condition))


def group_and_band_sets(
    shingled: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> GroupedRecords:
    """Group records by ``shingles`` and compute each variant's ``signature`` and ``bands``."""
    return collapse(
        shingled,
        "shingles",
        scope=scope,
        signature=settings.signature(),
        bands=settings.bands(),
    )


def group_and_band_signatures(
    signatures: DataFrame,
    settings: Settings,
    scope: Sequence[str] = (),
    band_hash: BandHashes | None = None,
) -> GroupedRecords:
    """Group records by ``signature`` and compute ``bands`` with ``band_hash`` (default: ``settings.band_hash``)."""
    bands = band_hashes(
        "signature", settings.band_size, band_hash or settings.band_hash
    )
    return collapse(signatures, "signature", scope=scope, bands=bands)


def jaccard_search(
    sides: SearchSides, threshold: float, single_words: str | None = None
) -> Search:
    """Build a search for pairs whose exact ``jaccard`` meets the threshold.

    See ``block_by_jaccard`` for ``single_words``.
    """

    def verify(pairs: DataFrame) -> DataFrame:
        return with_jaccard(pairs).where(F.col("jaccard") >= threshold)

    return Search(
        sides,
        [blocking.block_by_jaccard(sides, threshold, single_words=single_words)],
        ["shingles"],
        verify,
    )


def containment_search(sides: SearchSides, threshold: float) -> Search:
    """Build a search for pairs whose ``containment`` meets the threshold.

    Containment is the fraction of the left set found in the right set. In a self-join, the left set is the smaller.
    """

    def verify(pairs: DataFrame) -> DataFrame:
        scored = with_jaccard(
            pairs if sides.right else pairs.where("size(shingles_a) < size(shingles_b)")
        )
        scored = scored.selectExpr("*", "n_shared / size(shingles_a) AS containment")
        return scored.where(F.col("containment") >= threshold)

    return Search(
        sides, [blocking.block_by_containment(sides, threshold)], ["shingles"], verify
    )


def estimate_search(sides: SearchSides, hash_count: int, threshold: float) -> Search:
    """Build a search for pairs whose ``estimate`` meets the threshold, whichever signature positions differ."""

    def verify(pairs: DataFrame) -> DataFrame:
        return with_estimate(pairs).where(F.col("estimate") >= threshold)

    return Search(
        sides,
        [blocking.by_estimate(sides, hash_count, threshold)],
        ["signature"],
        verify,
    )


def bucket_search(sides: SearchSides) -> Search:
    """Build a search for pairs that share an LSH bucket, adding ``n_bands``."""

    def verify(pairs: DataFrame) -> DataFrame:
        return with_shared_bands(pairs).where("n_bands > 0")

    return Search(sides, [blocking.block_by_bucket(sides)], ["bands"], verify)


def banded_search(sides: SearchSides, settings: Settings) -> Search:
    """Build a search for pairs that share a bucket and whose ``estimate`` meets the threshold, adding ``n_bands``."""
    blockings = blocking.block_by_bucket_and_estimate(
        sides, settings.hash_count, settings.threshold
    )
    return Search(
        sides,
        blockings,
        ["signature", "bands"],
        lambda pairs: verify_banded_pairs(pairs, settings.threshold),
    )


def verify_banded_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Apply the ``banded_search`` verification to pairs that have signatures and bands for both sides."""
    similar_pairs = with_estimate(pairs).where(F.col("estimate") >= threshold)
    return with_shared_bands(similar_pairs).where("n_bands > 0")


def bucket_jaccard_search(sides: SearchSides, threshold: float) -> Search:
    """Build a search for pairs that share a bucket and whose exact ``jaccard`` meets the threshold."""

    def verify(pairs: DataFrame) -> DataFrame:
        return with_jaccard(with_shared_bands(pairs).where("n_bands > 0")).where(
            F.col("jaccard") >= threshold
        )

    return Search(
        sides,
        blocking.block_by_bucket_and_jaccard(sides, threshold),
        ["shingles", "bands"],
        verify,
    )
