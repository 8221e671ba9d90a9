"""Build and parse the ``<epoch milliseconds>-<hash>`` row keys of stored messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, reflect, regexp_extract

# Matches a full key (timestamp, hyphen, signed hash) and captures the hash.
TIME_HASH_KEY_PATTERN = r"\A[0-9]+-(-?[0-9]+)\z"
# Key suffix for a message that represents a corrupt body, since the message text cannot indicate this.
CORRUPT_SUFFIX = "corrupt"
# Matches a key suffixed with the record's partition and offset, and captures the partition.
_POSITION_KEY_PATTERN = (
    rf"\A-?[0-9]+--?[0-9]+-(-?[0-9]+)--?[0-9]+(?:-{CORRUPT_SUFFIX})?\z"
)


def string_hash(text: Column) -> Column:
    """Compute Java's 32-bit ``String.hashCode`` (h = 31 * h + unit over UTF-16 code units). Null hashes to 0.

    Calling the JVM method directly avoids both a Python worker and an interpreted per-character fold.
    """
    return reflect(lit("java.util.Objects"), lit("hashCode"), text).cast("int")


def row_key(epoch_millis: Column, message_hash: Column, *suffixes: Column) -> Column:
    """Join the timestamp, hash and suffixes with hyphens, skipping nulls. A negative hash produces a double hyphen."""
    return concat_ws(
        "-", *(part.cast("string") for part in (epoch_millis, message_hash, *suffixes))
    )


def extract_partition_id(key: Column) -> Column:
    """Extract the partition from a timestamp-hash-partition-offset key, or return null for any other format."""
    return regexp_extract(key.cast("string"), _POSITION_KEY_PATTERN, 1).try_cast("int")


def has_corrupt_suffix(key: Column) -> Column:
    """Check whether a row key marks its message as representing a corrupt body."""
    return key.endswith(f"-{CORRUPT_SUFFIX}")
