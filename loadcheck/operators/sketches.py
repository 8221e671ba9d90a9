"""Sketch-based estimates for tables where an exact result is not worth a shuffle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    percentile_approx,
    spark_partition_id,
    unhex,
    xxhash64,
)

from loadcheck.functions.buckets import utc_day
from loadcheck.functions.names import column
from loadcheck.operators import bloom
from loadcheck.operators.joins import salted_join
from loadcheck.operators.ordering import with_row_number
from loadcheck.runtime import materialize

# 2^14 registers give a standard error of 0.8% using at most 16 KiB per day.
_HLL_BITS = 14

# Number of intermediate groups used to merge the per-task frequent-items sketches.
_SKETCH_MERGERS = 256

# Broadcast threshold for the Bloom filter, in blocks (40 MiB).
_BLOOM_BLOCKS_TO_BROADCAST = 1 << 20


def daily_row_sketches(puts: DataFrame) -> DataFrame:
    """Aggregate puts by UTC ``day`` into a ``put_count`` and a HyperLogLog ``sketch`` of the row keys."""
    # Hash the key first, because the sketch would otherwise ignore empty keys.
    sketch = hll_sketch_agg(xxhash64("row_key"), _HLL_BITS)
    return puts.groupBy(utc_day(col("ts")).alias("day")).agg(
        count("*").alias("put_count"), sketch.alias("sketch")
    )


def rows_in_span(
    sketches_df: DataFrame, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Estimate distinct rows written from daily sketches, over an inclusive date range or all days."""
    if date_range:
        sketches_df = sketches_df.filter(col("day").between(*date_range))
    return sketches_df.agg(
        coalesce(F.sum("put_count"), lit(0)).alias("put_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_rows"),
    )


def rows_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct rows written per day, plus an overall estimate under the period 'all'."""
    daily_df = sketches_df.select(
        col("day").cast("string").alias("period"),
        "put_count",
        hll_sketch_estimate("sketch").alias("approx_rows"),
    )
    return daily_df.unionByName(
        rows_in_span(sketches_df).withColumn("period", lit("all"))
    )


def message_size_quantiles(records: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 message size in bytes per topic, with a relative rank error of 1/accuracy."""
    size_bytes = octet_length("msg_value").cast("bigint")
    quantiles = percentile_approx(size_bytes, [0.5, 0.9, 0.99], accuracy)
    return (
        records.filter(col("msg_value").isNotNull())
        .groupBy("topic")
        .agg(
            count("*").alias("message_count"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_bytes", "p90_bytes", "p99_bytes"])
            ),
            F.max(size_bytes).alias("max_bytes"),
        )
    )


def hot_row_keys(puts: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every row key with at least ``share`` of the puts, and none below half that threshold.

    Each task builds a fixed-size frequent-items sketch, which overestimates frequencies by less than
    a quarter of ``share``. The sketches are merged in two stages so that no single task reads them all.
    """
    max_items_tracked = max(int(20 / share), 100)
    top_k = int(2 / share)
    partial_df = (
        puts.select(
            F.hex("row_key").alias("key"),
            (spark_partition_id() % _SKETCH_MERGERS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            count("*").alias("puts"),
            expr(f"approx_top_k_accumulate(key, {max_items_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that an empty table, where Spark has no sketch to merge, yields no rows.
    merged_df = partial_df.groupBy(lit("all")).agg(
        F.sum("puts").alias("total_puts"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged_df.select(
            "total_puts", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(col("count") >= col("total_puts") * (0.75 * share))
        .select(
            unhex("item").alias("row_key"),
            col("count").alias("approx_puts"),
            "total_puts",
        )
    )


def row_key_splits(
    puts: DataFrame, ranges: int = 16, sample_size: int = 200_000
) -> DataFrame:
    """Return ``ranges - 1`` split keys that divide the table into ranges of roughly equal row count.

    About ``sample_size`` keys are sampled by hash before the shuffle, each with equal probability
    regardless of its put count. At the default size, a split point is accurate to about 0.1% of the
    rows (one standard error). Tables smaller than the sample size are split exactly.
    """
    key_hash = xxhash64("row_key")
    approx_key_count = puts.agg(approx_count_distinct(key_hash)).collect()[0][0]
    max_hash = min(2**64 * sample_size // max(approx_key_count, 1) - 2**63, 2**63 - 1)
    sample_df = with_row_number(
        puts.select("row_key").filter(key_hash <= max_hash).distinct(),
        "place",
        ["row_key"],
    )
    sample_count = sample_df.count()
    positions = lit([n * sample_count // ranges + 1 for n in range(1, ranges)])
    split_numbers = F.filter(
        lit(list(range(1, ranges))), lambda n: element_at(positions, n) == col("place")
    )
    return sample_df.select(
        explode(split_numbers).alias("split_no"), col("row_key").alias("split_key")
    )


def missing_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Find source keys missing from the target, using only a Bloom filter of the target keys.

    Every reported key is definitely missing and has an exact ``source_count``. The filter is a table of
    blocks, about three bytes per target row. A small filter is broadcast to avoid shuffling the source.
    With a large filter, only the source key column is shuffled, once, with hot keys salted.
    """
    num_blocks = target.count() // bloom.KEYS_PER_BLOCK + 1
    bloom_filter = bloom.BloomFilter(
        [column(key).cast(source.schema[key].dataType)], num_blocks
    )
    blocks_df = bloom_filter.build(target.filter(column(key).isNotNull()))

    probe_df = bloom_filter.locate(
        source.select(column(key)).filter(column(key).isNotNull())
    )
    if num_blocks <= _BLOOM_BLOCKS_TO_BROADCAST:
        joined_df = probe_df.join(broadcast(blocks_df), bloom.BLOCK_COLUMN, "left")
    else:
        joined_df = salted_join(
            probe_df, materialize(blocks_df), [bloom.BLOCK_COLUMN], "left"
        )
    return (
        joined_df.filter(~bloom_filter.may_hold_key())
        .groupBy(column(key))
        .agg(count("*").alias("source_count"))
    )
