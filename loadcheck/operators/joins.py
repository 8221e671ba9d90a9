"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadcheck.functions.names import column
from loadcheck.operators import bloom
from loadcheck.runtime import is_auto_broadcastable

BROADCAST_BYTES = 64 << 20

# Per-row overhead of a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48
_SAMPLE_FRACTION = 0.01
_MAX_SALTED_KEYS = 100


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan a table to estimate its size and return whether it is small enough to broadcast."""
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (lookup.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` using null-safe key equality; ``how`` is inner, left, semi or anti.

    A lookup that passes ``fits_broadcast`` is broadcast to avoid shuffling ``rows``. Otherwise, only rows that
    pass ``bloom_prefilter`` are shuffled, with hot keys salted; left and anti joins read the remaining rows
    separately. The lookup is read several times, so materialize it if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return _null_safe_join(rows, broadcast(lookup), keys, how)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, keys)
    joined = salted_join(candidates, lookup, keys, how)
    null_columns = (
        lit(None).cast(field.dataType)
        for field in joined.schema.fields[len(rows.columns) :]
    )
    return (
        joined.union(unmatched.select("*", *null_columns))
        if how in ("left", "anti")
        else joined
    )


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows with no match in ``lookup`` without shuffling them. Matching rows are always kept.

    Broadcasts a Bloom filter of at most ``BROADCAST_BYTES``, enough for about 50 million keys.
    Filtering is skipped if there are more keys or the key types differ between the two sides.
    """
    return _split_by_bloom_filter(rows, lookup, keys)[0]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join with the semantics of ``lookup_join``, salting hot keys to spread their rows across tasks.

    Only lookup rows with hot keys are replicated per salt. Hot keys are detected by sampling, which affects
    partitioning but never the result. Any unsalted key accounts for at most about 1% of the rows.
    If ``rows`` is expensive to compute, pass a table with the same key distribution as ``keyed_like`` to sample
    instead. Sampling is skipped if Spark auto-broadcasts the lookup, since no shuffle is needed.
    """
    if is_auto_broadcastable(lookup):
        return _null_safe_join(rows, lookup, keys, how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = rows.schema.toNullable()
    key_hash = xxhash64(*(column(key).cast(schema[key].dataType) for key in keys))
    hashed_keys = (rows if keyed_like is None else keyed_like).select(
        key_hash.alias("key")
    )
    sample_counts = hashed_keys.sample(_SAMPLE_FRACTION, seed=0).groupBy("key").count()
    hot_keys = (
        sample_counts.filter(col("count") > 1)
        .orderBy(desc("count"), "key")
        .take(_MAX_SALTED_KEYS)
    )
    is_hot = key_hash.isin([row.key for row in hot_keys])

    # Derive the salt from the input partition ID so that it is stable across task retries.
    left = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    right = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return _null_safe_join(left, right, [*keys, "_salt"], how).drop("_salt")


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match the lookup and those that definitely do not."""
    key_columns = list(map(column, keys))
    left_types, right_types = (
        [dtype for _, dtype in df.select(key_columns).dtypes] for df in (rows, lookup)
    )
    # Equal keys are only guaranteed to have equal hashes if their types match and have no collation.
    if left_types != right_types or any("collate" in dtype for dtype in left_types):
        return rows, rows.limit(0)
    key_count = lookup.agg(approx_count_distinct(xxhash64(*key_columns))).first()[0]
    max_blocks = BROADCAST_BYTES // (bloom.BLOCK_BYTES + _ROW_OVERHEAD_BYTES)
    if key_count >= max_blocks * bloom.MAX_KEYS_PER_BLOCK:
        return rows, rows.limit(0)
    bloom_filter = bloom.BloomFilter(
        key_columns, min(key_count // bloom.KEYS_PER_BLOCK + 1, max_blocks)
    )
    probed = bloom_filter.locate(rows).join(
        broadcast(bloom_filter.build(lookup)), bloom.BLOCK_COLUMN, "left"
    )
    candidates, unmatched = (
        probed.filter(condition)
        for condition in (bloom_filter.may_hold_key(), ~bloom_filter.may_hold_key())
    )
    return candidates.drop(bloom.BLOCK_COLUMN, *bloom.WORD_COLUMNS), unmatched.drop(
        bloom.BLOCK_COLUMN, *bloom.WORD_COLUMNS
    )


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    condition = reduce(
        and_, (column(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
