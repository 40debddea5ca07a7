"""MinHash signatures (Broder, 1997). Each position matches with probability equal to the sets' Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.kernels.lists import count_equal_min_hashes, min_hashes
from twinsift.validation import require_positive

# The smallest prime above 2^32, used as the hash modulus and as the seed for the coefficients.
PRIME = 4294967311

# Multiplier, increment and state width of the linear congruential generator documented for java.util.Random.
_MULTIPLIER = 25214903917
_INCREMENT = 11
_STATE_BITS = 48


def _to_signed(value: int, bits: int) -> int:
    sign_bit = 1 << (bits - 1)
    return (value + sign_bit) % (2 * sign_bit) - sign_bit


def _random_ints(seed: int) -> Iterator[int]:
    state = seed ^ _MULTIPLIER
    while True:
        state = (state * _MULTIPLIER + _INCREMENT) % (1 << _STATE_BITS)
        yield _to_signed(state >> (_STATE_BITS - 32), 32)


def _random_longs(seed: int) -> Iterator[int]:
    ints = _random_ints(seed)
    return (_to_signed((high << 32) + low, 64) for high, low in zip(ints, ints))


@dataclass(frozen=True)
class HashFamily:
    """A family of hash functions ``a[i] * x + b[i]``, wrapped to 64 bits, one per signature position.

    With a ``modulus``, the hash is the low 32 bits of the remainder, which takes the sign of the dividend.
    Without one, all 64 bits are kept. Signatures are only comparable if they come from the same family.
    """

    a: tuple[int, ...]
    b: tuple[int, ...]
    modulus: int | None = PRIME

    def __post_init__(self) -> None:
        if len(self.a) != len(self.b):
            raise ValueError(
                f"{len(self.a)} values of a do not pair with {len(self.b)} values of b"
            )

    @classmethod
    def seeded(cls, hash_count: int, seed: int = PRIME) -> "HashFamily":
        """Create the default family. ``a`` is drawn before ``b``, so short signatures are not prefixes of long ones."""
        require_positive(hash_count=hash_count)
        coefficients = tuple(islice(_random_longs(seed), 2 * hash_count))
        return cls(coefficients[:hash_count], coefficients[hash_count:])

    @classmethod
    def wide(cls, hash_count: int) -> "HashFamily":
        """Create a family for 64-bit shingles. An odd ``a`` makes each function a collision-free permutation."""
        base_family = cls.seeded(hash_count)
        return cls(
            tuple(multiplier | 1 for multiplier in base_family.a),
            base_family.b,
            modulus=None,
        )

    def signature(self, shingles: Column | str) -> Column:
        """Return the MinHash signature of a shingle set, or null if the set is null or empty.

        Uses an Arrow UDF because Spark interprets nested array lambdas one element at a time, which is
        dozens of times slower at 100 hashes per shingle.
        """
        a, b, modulus = self.a, self.b, self.modulus

        def compute_signatures(sets: pa.Array) -> pa.Array:
            return min_hashes(sets, a, b, modulus)

        return F.arrow_udf(
            compute_signatures, "array<int>" if modulus else "array<bigint>"
        )(shingles)

    def equal_positions(self, key_a: str, set_a: str, key_b: str, set_b: str) -> Column:
        """Compute the signatures of two non-empty sets and count the positions at which they match.

        Each key is an integer identifying its set, so each signature is computed once per batch of pairs.
        """
        a, b, modulus = self.a, self.b, self.modulus

        def count_matches(
            keys_a: pa.Array, sets_a: pa.Array, keys_b: pa.Array, sets_b: pa.Array
        ) -> pa.Array:
            keys = pa.concat_arrays([keys_a, keys_b])
            sets = pa.concat_arrays([sets_a, sets_b])
            return count_equal_min_hashes(keys, sets, a, b, modulus)

        return F.arrow_udf(count_matches, "int")(key_a, set_a, key_b, set_b)


def signature_invalid_reason(
    signature: Column | str, length: int | None = None
) -> Column:
    """Return why a signature is invalid (``missing``, ``empty``, ``null_value``, ``wrong_length``); null if valid."""
    reason = (
        F.when(F.isnull(signature), "missing")
        .when(F.size(signature) == 0, "empty")
        .when(F.exists(signature, F.isnull), "null_value")
    )
    return (
        reason
        if length is None
        else reason.when(F.size(signature) != length, "wrong_length")
    )
