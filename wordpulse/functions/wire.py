"""Topic wire encodings for record keys and values, as column expressions.

Kafka's standard serializers write a long as 8 big-endian two's-complement
bytes and a double as its 8 big-endian IEEE-754 bytes. These expressions
produce and read those bytes inside Spark, so a sink needs no Python code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordpulse.functions.columns import as_column


def long_to_bytes(col: Column | str) -> Column:
    """A long as 8 bytes, big-endian two's complement; null stays null.

    hex() of a negative long already prints its 64-bit two's complement, so
    left-padding to 16 digits gives the full big-endian image.
    """
    c = as_column(col).cast("long")
    return F.unhex(F.lpad(F.hex(c), 16, "0"))


def double_to_bytes(col: Column | str) -> Column:
    """A double as 8 bytes, big-endian IEEE-754; NaN gives the canonical NaN."""
    bits = F.call_function(
        "reflect", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), as_column(col).cast("double")
    ).cast("long")
    return long_to_bytes(bits)


def bytes_to_long(col: Column | str) -> Column:
    """8 big-endian bytes read as a signed long; null for null or another length."""
    c = as_column(col)
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("long"))


def text_to_bytes(col: Column | str) -> Column:
    """Text as its UTF-8 bytes; null stays null."""
    return F.encode(as_column(col), "UTF-8")
