"""Test that estimates stay within their error bounds, even on inputs too large for the sketches to be exact."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, when

from loadcheck.operators import reconcile, sketches
from loadcheck.plans import claims, reconciliation, topics, wide_tables
from tests.support import collect


def check_hot_keys(result_df, true_counts: Counter):
    total = true_counts.total()
    actual = collect(result_df)
    assert len({row["row_key"] for row in actual}) == len(actual)
    assert {key for key, count in true_counts.items() if count >= 0.002 * total} <= {
        row["row_key"] for row in actual
    }
    for row in actual:
        assert true_counts[row["row_key"]] >= 0.001 * total
        assert abs(row["approx_puts"] - true_counts[row["row_key"]]) <= 0.001 * total
        assert row["total_puts"] == total


def check_splits(result_df, keys):
    keys = sorted(set(keys))
    splits = sorted(tuple(row.values()) for row in collect(result_df))
    assert [split_no for split_no, _ in splits] == (list(range(1, 16)) if keys else [])
    for split_no, key in splits:
        assert keys[bisect_left(keys, key)] == key
        assert (
            abs(bisect_left(keys, key) - split_no * len(keys) / 16)
            <= 0.01 * len(keys) + 1
        )


def check_missing_keys(result_df, source_keys, target_keys):
    missing = {
        key: count for key, count in Counter(source_keys).items() if key is not None
    }
    for key in target_keys:
        missing.pop(key, None)
    actual = dict(result_df.collect())
    assert actual.items() <= missing.items()
    assert len(missing) - len(actual) <= 0.01 * len(missing) + 2


def test_hot_row_keys(spark, tables):
    true_counts = Counter(put["row_key"] for put in tables.rows("cell_puts"))
    check_hot_keys(wide_tables.approx_hot_row_keys(spark, tables.folder), true_counts)


def test_hot_row_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, -1)
        .when(row_id < 20_000, -2 - row_id % 16)
        .when(row_id < 40_000, -99 - row_id % 40)
        .otherwise(row_id)
    )
    puts_df = spark.range(0, 400_000, 1, 5).select(
        key.cast("string").cast("binary").alias("row_key")
    )
    check_hot_keys(
        sketches.hot_row_keys(puts_df),
        Counter(puts_df.toArrow()["row_key"].to_pylist()),
    )


def test_row_key_splits(spark, tables):
    keys = [put["row_key"] for put in tables.rows("claim_store")]
    check_splits(claims.approx_row_key_splits(spark, tables.folder), keys)


@pytest.mark.parametrize("rows", [1, 5, 400_000])
def test_row_key_splits_are_not_skewed_by_hot_key(spark, rows):
    key = when(col("id") % 3 == 0, 5).otherwise(col("id"))
    puts_df = spark.range(rows).select(
        key.cast("string").cast("binary").alias("row_key")
    )
    check_splits(
        sketches.row_key_splits(puts_df), puts_df.toArrow()["row_key"].to_pylist()
    )


def test_missing_keys(spark, tables):
    keys = (
        [row["people_id"] for row in tables.rows(name)]
        for name in ("people", "people_copy")
    )
    check_missing_keys(reconciliation.approx_missing_keys(spark, tables.folder), *keys)


@pytest.mark.parametrize("blocks_to_broadcast", [0, 1 << 20])
def test_missing_keys_with_bloom_filter_at_capacity(
    spark, monkeypatch, blocks_to_broadcast
):
    monkeypatch.setattr(sketches, "_BLOOM_BLOCKS_TO_BROADCAST", blocks_to_broadcast)
    source_df = spark.range(100_000).union(spark.range(10))
    target_df = spark.range(0, 100_000, 2).select(col("id").cast("int"))
    check_missing_keys(
        sketches.missing_keys(source_df, target_df, "id"),
        [*range(100_000), *range(10)],
        range(0, 100_000, 2),
    )


def test_message_size_quantiles(spark, tables):
    sizes = defaultdict(list)
    for record in tables.rows("topic_records"):
        if record["msg_value"] is not None:
            sizes[record["topic"]].append(len(record["msg_value"]))
    actual = {
        row["topic"]: row
        for row in collect(topics.approx_message_size_quantiles(spark, tables.folder))
    }
    assert actual.keys() == sizes.keys()
    for topic, row in actual.items():
        sorted_sizes = sorted(sizes[topic])
        tolerance = 0.005 * len(sizes[topic]) + 1
        assert (row["message_count"], row["max_bytes"]) == (
            len(sorted_sizes),
            sorted_sizes[-1],
        )
        for quantile, size in [
            (0.5, row["p50_bytes"]),
            (0.9, row["p90_bytes"]),
            (0.99, row["p99_bytes"]),
        ]:
            min_rank = bisect_left(sorted_sizes, size) + 1
            max_rank = bisect_right(sorted_sizes, size)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_sizes)
                <= max_rank + tolerance
            )


def test_rows_per_period(spark, tables):
    keys_by_period = defaultdict(list, all=[])
    for put in tables.rows("cell_puts"):
        for period in (
            "all",
            str(date(1970, 1, 1) + timedelta(days=put["ts"] // 86_400_000)),
        ):
            keys_by_period[period].append(put["row_key"])
    actual = {
        row["period"]: row
        for row in collect(wide_tables.approx_wide_row_counts(spark, tables.folder))
    }
    assert actual.keys() == keys_by_period.keys()
    for period, row in actual.items():
        assert row["put_count"] == len(keys_by_period[period])
        assert row["approx_rows"] == pytest.approx(
            len(set(keys_by_period[period])), rel=0.05, abs=2
        )


def test_daily_sketches_merge_over_date_range(spark):
    day = col("id") % 4
    row_index = floor(col("id") / 4)
    key = (row_index + day * 25_000).cast("string").cast("binary")
    puts_df = spark.range(200_000).select(
        key.alias("row_key"), (day * 86_400_000).alias("ts")
    )
    daily_sketches_df = sketches.daily_row_sketches(puts_df)
    result = sketches.rows_in_span(
        daily_sketches_df, (date(1970, 1, 2), date(1970, 1, 3))
    ).first()
    assert result.put_count == 100_000
    assert result.approx_rows == pytest.approx(75_000, rel=0.05)


def test_sampled_check(spark, tables):
    source, target = (
        Counter(tuple(row.values()) for row in tables.rows(name))
        for name in ("people", "people_copy")
    )
    keys = {row[0] for row in source + target} - {None}
    mismatched_keys = {row[0] for row in (source - target) + (target - source)} - {None}
    sample_size, mismatch_count, mismatch_rate = reconciliation.sampled_load_check(
        spark, tables.folder
    ).first()
    assert abs(sample_size - 0.1 * len(keys)) <= 4 * math.sqrt(0.09 * len(keys)) + 1
    if not sample_size:
        assert (mismatch_count, mismatch_rate) == (0, None)
        return
    true_rate = len(mismatched_keys) / len(keys)
    assert mismatch_rate == mismatch_count / sample_size
    assert (
        abs(mismatch_rate - true_rate)
        <= 4 * math.sqrt(true_rate * (1 - true_rate) / sample_size) + 2 / sample_size
    )


def test_sampling_is_not_biased_by_key_patterns(spark):
    source_df = spark.range(0, 500_000, 10).withColumn("note", lit("same"))
    target_df = source_df.withColumn("note", when(col("id") % 100 != 0, col("note")))
    assert reconcile.sampled_check(source_df, source_df, "id").first().faulty_share == 0
    sample_size, _, mismatch_rate = reconcile.sampled_check(
        source_df, target_df, "id"
    ).first()
    assert sample_size == pytest.approx(5000, abs=270)
    assert mismatch_rate == pytest.approx(0.1, abs=0.02)
