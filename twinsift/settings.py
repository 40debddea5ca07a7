"""Similarity search configuration."""

import math
from dataclasses import dataclass

from pyspark.sql import Column

from twinsift.functions.bands import (
    BandHash,
    band_hashes,
    crc_band_hash,
    wide_band_hash,
)
from twinsift.functions.minhash import HashFamily
from twinsift.functions.scores import min_equal_positions
from twinsift.functions.text import NgramFunction, narrow_hash, shingle_set, wide_hash
from twinsift.validation import require_positive


@dataclass(frozen=True)
class Settings:
    """Similarity threshold, MinHash/LSH parameters and enabled search methods.

    Attributes:
        threshold: Minimum similarity score for a pair to match, inclusive.
        shingle_size: Words per shingle.
        hash_count: Positions per MinHash signature.
        band_size: Positions per LSH band (not the number of bands).
        do_jaccard: Also find every pair whose exact Jaccard similarity meets the threshold.
        do_all_minhash: Also find every pair whose MinHash estimate meets the threshold, including those LSH misses.
        separator: Word delimiter.
        wide_hashes: Hash shingles, signatures and bands to 64 bits instead of the standard 32. Beyond about a
            billion distinct shingles, 32-bit collisions are frequent enough to distort scores and inflate joins.
        regex: Treat the separator as a Java regular expression instead of literal text.
    """

    threshold: float = 0.8
    shingle_size: int = 3
    hash_count: int = 100
    band_size: int = 4
    do_jaccard: bool = False
    do_all_minhash: bool = False
    separator: str = " "
    wide_hashes: bool = False
    regex: bool = False

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value is None:
                raise ValueError(f"{name} is missing")
        if math.isnan(self.threshold):
            raise ValueError("threshold is not a number")
        if not self.separator:
            raise ValueError("separator is empty")
        require_positive(
            shingle_size=self.shingle_size,
            hash_count=self.hash_count,
            band_size=self.band_size,
        )

    def shingles(self, words: Column | str = "words") -> Column:
        """Build the shingle set from a word array, or null if there are too few words."""
        return shingle_set(words, self.shingle_size, self.run_hash)

    def signature(self, shingles: Column | str = "shingles") -> Column:
        """Compute the MinHash signature of a shingle set."""
        return self.family.signature(shingles)

    def bands(self, signature: Column | str = "signature") -> Column:
        """Compute the LSH band hashes of a signature."""
        return band_hashes(signature, self.band_size, self.band_hash)

    @property
    def run_hash(self) -> NgramFunction:
        """Hash function that maps a word n-gram to a shingle."""
        return wide_hash if self.wide_hashes else narrow_hash

    @property
    def family(self) -> HashFamily:
        """Hash family used to compute MinHash signatures."""
        return (
            HashFamily.wide(self.hash_count)
            if self.wide_hashes
            else HashFamily.seeded(self.hash_count)
        )

    @property
    def band_hash(self) -> BandHash:
        """Hash function that maps a band to its bucket key."""
        return wide_band_hash if self.wide_hashes else crc_band_hash

    @property
    def band_count(self) -> int:
        """Number of bands per signature, including a partial last band."""
        return math.ceil(self.hash_count / self.band_size)

    @property
    def fewest_shared_bands(self) -> int:
        """Minimum number of buckets an LSH match shares, given that each differing position affects only one band."""
        return max(
            self.band_count
            - self.hash_count
            + min_equal_positions(self.hash_count, self.threshold),
            1,
        )

    @property
    def banding_is_lossless(self) -> bool:
        """Whether every match must share a bucket, because it differs in fewer positions than there are bands."""
        return (
            self.hash_count - min_equal_positions(self.hash_count, self.threshold)
            < self.band_count
        )
