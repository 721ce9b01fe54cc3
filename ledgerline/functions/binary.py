"""Big-endian binary encodings of numbers, as Kafka's integer, long and double serializers write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_INT_SIGN = 2147483648


def encode_int32(x: Column) -> Column:
    """4-byte big-endian two's-complement integer (−2 → FFFFFFFE)."""
    return F.unhex(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(_TWO_32 - 1))), 8, "0"))


def encode_int64(x: Column) -> Column:
    """8-byte big-endian two's-complement long."""
    return F.unhex(F.lpad(F.hex(x.cast("long")), 16, "0"))


def double_bits(x: Column) -> Column:
    """IEEE-754 bit pattern of a double as a long (NaN canonicalised)."""
    return F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), x.cast("double")).cast("long")


def encode_float64(x: Column) -> Column:
    """8-byte big-endian IEEE-754 double (150.0 → 4062C00000000000); null stays null."""
    return F.when(x.isNotNull(), encode_int64(double_bits(x)))


def decode_int32(b: Column) -> Column:
    """Signed int from exactly 4 big-endian bytes; null for any other length."""
    u = F.conv(F.hex(b), 16, 10).cast("long")
    return F.when(F.octet_length(b) == 4, F.when(u >= _INT_SIGN, u - _TWO_32).otherwise(u).cast("int"))


def decode_int64(b: Column) -> Column:
    """Signed long from exactly 8 big-endian bytes; null for any other length."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("long"))


def decode_float64(b: Column) -> Column:
    """Double from exactly 8 big-endian IEEE-754 bytes (NaN kept); null for any other length."""
    bits = decode_int64(b)
    return F.when(
        bits.isNotNull(),
        F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits).cast("double"),
    )
