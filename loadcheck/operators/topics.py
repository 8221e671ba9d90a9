"""Message log audits over records with the schema ``schemas.TOPIC_RECORDS_SCHEMA``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    size,
    unix_micros,
    when,
)

from loadcheck.functions.buckets import floor_div
from loadcheck.functions.names import is_valid_topic
from loadcheck.functions.text import digest
from loadcheck.operators import payloads as bodies
from loadcheck.operators.messages import decode_messages, with_row_key
from loadcheck.operators.ordering import SLICE_COLUMN, with_preceding_aggregates
from loadcheck.operators.tally import union_all, pass_fail_status
from loadcheck.operators.versions import KEY_HASH_COLUMN, group_for_sort_aggregate

PARTITION_KEY = ("topic", "partition_id")

# Offsets are unique and assigned sequentially, so fixed-size ranges give balanced slices without sampling.
OFFSETS_PER_SLICE = 1 << 14


def ingest_counts(
    payloads_df: DataFrame, feeds_df: DataFrame, records: DataFrame
) -> DataFrame:
    """Reconcile, per topic, the record count fetched from its feeds with the record count in the log.

    Payloads from unknown feeds are counted under a null topic. Null topics and invalid topic names
    get the status 'error'.
    """
    classified_df = bodies.classify(payloads_df.select("feed_id", "body"))
    feed_counts_df = classified_df.groupBy("feed_id").agg(
        F.sum("record_count").alias("fetched")
    )
    fetched_df = feed_counts_df.join(feeds_df, "feed_id", "full").select(
        "topic", "fetched"
    )
    counts_df = (
        union_all([fetched_df, records.select("topic", lit(1).alias("logged"))])
        .groupBy("topic")
        .agg(
            coalesce(F.sum("fetched"), lit(0)).alias("source_count"),
            count("logged").alias("target_count"),
        )
    )
    count_status = pass_fail_status(col("source_count") == col("target_count"))
    return counts_df.withColumn(
        "status", when(is_valid_topic(col("topic")), count_status).otherwise("error")
    )


def offset_audit(records: DataFrame) -> DataFrame:
    """Count missing offsets and late records (older than a record at a lower offset) per partition."""
    offset = col("msg_offset")
    ts_micros = col("at")
    slice_id = floor_div(offset, OFFSETS_PER_SLICE)
    sliced_df = records.select(
        *PARTITION_KEY,
        offset,
        unix_micros("msg_ts").alias("at"),
        slice_id.alias(SLICE_COLUMN),
    )
    running_max_df = with_preceding_aggregates(
        sliced_df,
        PARTITION_KEY,
        ["msg_offset"],
        {"previous": (F.max, offset), "latest": (F.max, ts_micros)},
    )
    gap_size = greatest(offset - col("previous") - 1, lit(0))
    lateness_micros = greatest(col("latest") - ts_micros, lit(0))
    return running_max_df.groupBy(*PARTITION_KEY).agg(
        count("*").alias("record_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.sum(gap_size).alias("missing_offsets"),
        count_if(gap_size > 0).alias("gap_count"),
        count_if(lateness_micros > 0).alias("late_count"),
        floor_div(F.max(lateness_micros), 1000).alias("max_late_ms"),
    )


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Return message values published to the same topic more than once, compared as bytes."""
    return (
        group_for_sort_aggregate(
            records.filter(col("msg_value").isNotNull()), "topic", "msg_value"
        )
        .agg(
            count("*").alias("copies"),
            # The set is bounded by the topic's partition count; a distinct count would shuffle the values twice.
            size(collect_set("partition_id")).cast("bigint").alias("partition_count"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
        .filter(col("copies") > 1)
        .drop(KEY_HASH_COLUMN)
    )


def row_key_collisions(records: DataFrame) -> DataFrame:
    """Return row keys where a topic's records would overwrite each other if keyed only by time and hash."""
    return (
        with_row_key(decode_messages(records.filter(col("msg_value").isNotNull())))
        .groupBy("topic", "row_key")
        .agg(
            count("*").alias("record_count"),
            count_distinct(digest("message")).alias("distinct_messages"),
        )
        .filter(col("record_count") > 1)
        .withColumn("lost_rows", col("record_count") - 1)
    )
