"""Test the optimizations that keep jobs fast on large tables, such as skew handling and predicate pushdown."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count_if,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from loadcheck.operators import joins, ordering, reconcile, sketches, tables
from loadcheck.plans import claims, loads, reconciliation, topics, wide_tables
from loadcheck.runtime import (
    materialize,
    materialize_step,
    session_settings,
    get_shared_dir,
    create_small_df,
)
from tests.support import assert_rows_equal, inject_task_failure, physical_plan


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows in six partitions, where 50% have key 0 and 10% have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 97)
    return spark.range(0, 6000, 1, 6).select(
        key.alias("key"), (row_id * 7919 % 6000).alias("position")
    )


def max_partition_fraction(df, partition_col) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(partition_col).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("slices", ["1", "7", "40"])
@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_row_number_matches_window_function_for_any_slice_count(
    spark, skewed, partition_by, slices
):
    expected_row_number = row_number().over(
        Window.partitionBy(*partition_by).orderBy("position")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": slices}):
        numbered_df = ordering.with_row_number(
            skewed, "number", ["position"], partition_by
        )
        assert_rows_equal(numbered_df, skewed.withColumn("number", expected_row_number))


def test_running_aggregates_span_slice_boundaries(skewed):
    value = when(col("position") % 500 == 0, col("position"))
    aggregates = {
        "total": (F.sum, value),
        "highest": (F.max, value),
        "lowest": (F.min, value),
    }
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sliced_df = ordering.slice_by_range(skewed, ["key", "position"])
    expected_df = skewed.withColumns(
        {
            name: agg_func(value).over(preceding_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    assert_rows_equal(
        ordering.with_preceding_aggregates(
            sliced_df, ["key"], ["position"], aggregates
        ),
        expected_df,
    )


def test_identical_rows_are_distributed_across_slices(spark, skewed):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert (
            max_partition_fraction(
                ordering.slice_by_range(skewed.select("key"), ["key"]),
                ordering.SLICE_COLUMN,
            )
            < 0.25
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    labels = [
        (0, "hot"),
        (0, "hot again"),
        (3, "cold"),
        (None, "no key"),
        (999, "unused"),
    ]
    lookup_df = create_small_df(spark, labels, "key long, label string")
    renamed_lookup_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(
        renamed_lookup_df, col("key").eqNullSafe(col("other")), how
    ).drop("other")
    assert_rows_equal(joins.salted_join(skewed, lookup_df, ["key"], how), expected_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = joins.salted_join(
            skewed, lookup_df, ["key"], how, keyed_like=skewed.select("key")
        )
        assert "_salt" in physical_plan(salted_df)
        assert_rows_equal(salted_df, expected_df)


def test_lookup_join_uses_salting_when_too_large_to_broadcast(
    spark, skewed, monkeypatch
):
    lookup_df = skewed.select("key").distinct()
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        assert "BroadcastHashJoin" in physical_plan(
            joins.lookup_join(skewed, lookup_df, ["key"])
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
        joined_df = joins.lookup_join(skewed, lookup_df, ["key"])
        assert "Broadcast" not in physical_plan(joined_df)
        assert joined_df.count() == 6000
        assert max_partition_fraction(joined_df, spark_partition_id()) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_bloom_prefiltered_lookup_join_matches_plain_join(
    spark, skewed, monkeypatch, how, key_type
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200)
    labels = [
        (0, "hot"),
        (0, "hot again"),
        (3, "cold"),
        (None, "no key"),
        (999, "unused"),
    ]
    lookup_df = create_small_df(spark, labels, f"key {key_type}, label string")
    renamed_lookup_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(
        renamed_lookup_df, col("key").eqNullSafe(col("other")), how
    ).drop("other")
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how)
    assert ("bit_or" in physical_plan(joined_df)) == (key_type == "long")
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows_equal(joined_df, expected_df)


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_strangers"), [(1 << 20, 50), (2200, 6000), (100, 49_000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, broadcast_bytes, most_strangers
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(50_000).withColumn("a.b", col("id").cast("string"))
    is_match = col("id") % 50 == 0
    filtered_df = joins.bloom_prefilter(df, df.filter(is_match), ["id", "a.b"])
    true_positives, false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert filtered_df.columns == df.columns
    assert true_positives == 1000 and false_positives <= most_strangers
    assert "SortMergeJoin" not in physical_plan(filtered_df)


def test_bloom_prefilter_drops_all_rows_for_empty_lookup_and_none_for_collated_keys(
    spark, skewed
):
    assert joins.bloom_prefilter(skewed, skewed.limit(0), ["key"]).isEmpty()
    upper_df, lower_df = (
        spark.range(1).select(collate(lit(text), "UTF8_LCASE").alias("key"))
        for text in "Aa"
    )
    assert joins.bloom_prefilter(upper_df, lower_df, ["key"]).count() == 1


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (loads.rows_above_mark, "GreaterThan(people_id,14)"),
        (loads.warehouse_count_above_mark, "GreaterThan(people_id,14)"),
        (claims.row_key_range_scan, "GreaterThanOrEqual(row_key"),
        (claims.topic_store_reconcile, "EqualTo(qualifier"),
        (
            lambda spark, data_dir: topics.read_topic_messages(
                spark, data_dir, ["a", "b"]
            ),
            "In(topic, [a,b])",
        ),
    ],
)
def test_filters_are_pushed_down(spark, sample_tables, query, pushed):
    assert pushed in "".join(
        re.findall(
            "PushedFilters: .*", physical_plan(query(spark, sample_tables.folder))
        )
    )


def test_string_watermark_filter_is_pushed_down(spark, sample_tables):
    people_df = spark.read.parquet(f"{sample_tables.folder}/people.parquet")
    assert "GreaterThan(joined,2020-01-01)" in physical_plan(
        tables.above_mark(people_df, "joined", "2020-01-01")
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reconciliation.load_key_diff, "struct<people_id:bigint>"),
        (wide_tables.approx_hot_row_keys, "struct<row_key:binary>"),
        (
            topics.topic_offset_audit,
            "struct<topic:string,partition_id:int,msg_offset:bigint,msg_ts:timestamp>",
        ),
    ],
)
def test_unused_columns_are_pruned(spark, sample_tables, query, columns):
    assert set(
        re.findall(
            "ReadSchema: (.*)", physical_plan(query(spark, sample_tables.folder))
        )
    ) == {columns}


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (topics.message_row_keys, 0),
        (wide_tables.decode_wide_cells, 0),
        (reconciliation.load_row_diff, 1),
        (reconciliation.load_column_mismatches, 1),
        (wide_tables.cell_changes_since_mark, 1),
        (wide_tables.rows_missing_required_cells, 1),
        (claims.stored_row_key_check, 1),
    ],
)
def test_number_of_shuffles(spark, sample_tables, query, shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                physical_plan(query(spark, sample_tables.folder)),
                re.M,
            )
        )
        == shuffles
    )


def test_each_message_is_parsed_once(spark, sample_tables):
    assert (
        physical_plan(claims.claims_without_person(spark, sample_tables.folder)).count(
            "parseJson"
        )
        == 1
    )


def test_drilldown_skips_per_key_counts_for_equal_tables(spark, monkeypatch):
    count_dfs = []
    original_count_both = reconcile.count_both
    monkeypatch.setattr(
        reconcile,
        "count_both",
        lambda *args: count_dfs.append(original_count_both(*args)) or count_dfs[-1],
    )
    keys_df = spark.range(50_000)
    assert reconcile.mismatch_drilldown(keys_df, keys_df, "id").isEmpty()
    assert [df.count() for df in count_dfs] == [50]
    assert (
        reconcile.mismatch_drilldown(
            keys_df, keys_df.filter("id != 12345"), "id"
        ).count()
        == 7
    )
    assert [df.count() for df in count_dfs[1:]] == [50, 1000]


def test_bloom_filter_too_large_to_broadcast_shuffles_source_once(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(sketches, "_BLOOM_BLOCKS_TO_BROADCAST", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        missing_df = sketches.missing_keys(skewed, skewed.filter("key != 5"), "key")
        # Two shuffles join the source to the Bloom filter; the third counts only the missing keys.
        shuffle_keys = re.findall(
            r"Arguments: hashpartitioning\((coalesce|key)", physical_plan(missing_df)
        )
        assert shuffle_keys == ["coalesce", "coalesce", "key"]
        assert_rows_equal(missing_df, skewed.filter("key = 5").groupBy("key").count())


def test_materialize_step_deletes_own_intermediates_only_on_success(spark):
    upstream_df = materialize(spark.range(10))
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())

    def duplicate_rows():
        inner_df = materialize_step(lambda: materialize(upstream_df))
        return materialize(inner_df.union(upstream_df))

    result_df = materialize_step(duplicate_rows)
    assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert (result_df.count(), upstream_df.count()) == (20, 10)

    intermediate_dfs = []
    with pytest.raises(Exception, match="stopped"):
        materialize_step(
            lambda: intermediate_dfs.append(materialize(upstream_df))
            or inject_task_failure(intermediate_dfs[0], col("id") == 3)
        )
    assert intermediate_dfs[0].count() == 10
