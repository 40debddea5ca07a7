"""LSH banding of signatures. Records with the same band index and band hash share a bucket."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.functions.evaluation import bind_once
from twinsift.functions.hashing import signed_crc32
from twinsift.validation import require_positive

# Maps a band's index and array of values to its hash.
BandHash = Callable[[Column, Column], Column]

# A single ``BandHash``, or one function per band that hashes the band's array of values.
BandHashes = BandHash | Sequence[Callable[[Column], Column]]


def crc_band_hash(index: Column, values: Column) -> Column:
    """Return the default band hash: the signed CRC-32 of the string ``List(index, v1, v2, ...)``."""
    joined_values = F.array_join(values.cast("array<string>"), ", ")
    return signed_crc32(
        F.concat(
            F.lit("List("), index.cast("string"), F.lit(", "), joined_values, F.lit(")")
        )
    )


def wide_band_hash(index: Column, values: Column) -> Column:
    """Return a 64-bit band hash, which keeps accidental collisions rare across billions of records."""
    return F.xxhash64(index, values)


def make_per_band_hash(
    hash_functions: Sequence[Callable[[Column], Column]],
) -> BandHash:
    """Build a band hash that applies ``hash_functions[j]`` to band ``j`` and raises for a band with no function."""

    def hash_band(index: Column, values: Column) -> Column:
        missing_function_error = F.raise_error(
            F.format_string("no hash function for band %d", index)
        )
        case_expr = F.when(index >= len(hash_functions), missing_function_error)
        for band_idx, hash_fn in enumerate(hash_functions):
            case_expr = case_expr.when(index == band_idx, hash_fn(values))
        return case_expr

    return hash_band


def band_hashes(
    signature: Column | str, band_size: int, band_hash: BandHashes = crc_band_hash
) -> Column:
    """Hash each band of ``band_size`` positions, including a partial last band. Return null for an empty signature."""
    require_positive(band_size=band_size)
    band_hash = band_hash if callable(band_hash) else make_per_band_hash(band_hash)

    def hash_bands(values: Column) -> Column:
        length = F.size(values)
        band_indices = F.sequence(F.lit(0), ((length - 1) / band_size).cast("int"))
        hashes = F.transform(
            band_indices,
            lambda j: band_hash(j, F.slice(values, j * band_size + 1, band_size)),
        )
        return F.when(length > 0, hashes)

    return bind_once(signature, hash_bands)
