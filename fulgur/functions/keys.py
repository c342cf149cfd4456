"""Record keys: a 64-bit station id as 8 big-endian bytes (two's complement)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_to_long(key: Column) -> Column:
    """Decode an 8-byte big-endian key; null for null keys or other lengths.

    ``conv`` with a negative target radix reads the 16 hex digits as a signed
    value, so both 64-bit limits round-trip.
    """
    return F.when(F.octet_length(key) == 8,
                  F.conv(F.hex(key), 16, -10).cast("bigint"))


def long_to_key(value: Column) -> Column:
    """Encode a long as 8 big-endian bytes; ``hex`` of a negative long is its
    two's complement, so padding to 16 digits gives the byte string."""
    return F.unhex(F.lpad(F.hex(value), 16, "0"))
