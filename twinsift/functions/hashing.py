"""Hash expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FINGERPRINT_BYTES = 16


def wrap_int32(value: Column) -> Column:
    """Return the low 32 bits of an integer as a signed value. Unlike a plain cast, this never overflows."""
    return F.shiftright(F.shiftleft(value.cast("bigint"), 32), 32).cast("int")


def signed_crc32(text: Column) -> Column:
    """Return the CRC-32 of a string's UTF-8 bytes as a signed 32-bit integer."""
    return wrap_int32(F.crc32(text))


def fingerprint(*columns: str) -> Column:
    """Return the SHA-256 hash of the columns' values, truncated to 128 bits.

    The probability of any collision among 10^12 distinct values is about 10^-15.
    """
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    return F.unhex(F.substring(digest, 1, 2 * _FINGERPRINT_BYTES))
