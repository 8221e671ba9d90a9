"""Column expressions for binary and string values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    is_valid_utf8,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import BinaryType, DataType, TimestampType


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD instead of failing the job."""
    return make_valid_utf8(_as_column(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """Check whether bytes are valid UTF-8. Null counts as valid."""
    return coalesce(is_valid_utf8(_as_column(value).cast("string")), lit(True))


def byte_length(value: Column | str) -> Column:
    """Return a value's length in bytes, or 0 for null."""
    return coalesce(octet_length(value), lit(0)).cast("bigint")


def is_empty(value: Column | str) -> Column:
    """Check whether a value is null or zero-length. Whitespace and the string 'null' are not empty."""
    return byte_length(value) == 0


def digest(value: Column | str) -> Column:
    """Hash a value for equality comparison, so only 32 bytes are shuffled regardless of its size.

    Uses SHA-256, which has no known collisions. Returns null for null input.
    """
    return unhex(sha2(value, 256))


def truncate_text(text: Column, width: int) -> Column:
    """Truncate text to ``width`` code points for display, ending with '...' if it was shortened."""
    return when(
        length(text) > width, concat(left(text, lit(width - 3)), lit("..."))
    ).otherwise(text)


def to_lossless_string(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string such that distinct values remain distinct in any session time zone."""
    if isinstance(data_type, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return value.cast("string")


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
