"""Data quality checks for a wide-column table that stores one message per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    struct,
    unix_millis,
    when,
)

from loadcheck import schemas
from loadcheck.functions.buckets import floor_div, utc_day
from loadcheck.functions.row_keys import TIME_HASH_KEY_PATTERN, string_hash
from loadcheck.functions.text import decode_utf8, digest, is_empty
from loadcheck.operators.cells import is_cell
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.ordering import slice_by_range, with_preceding_aggregates
from loadcheck.operators.tally import (
    find_count_mismatches,
    is_from_side,
    union_sides,
    count_by_side,
    union_all,
)
from loadcheck.operators.versions import group_for_sort_aggregate
from loadcheck.runtime import materialize


def is_message_cell() -> Column:
    """Return whether a put targets its row's message cell."""
    return is_cell(schemas.MESSAGE_FAMILY, schemas.MESSAGE_QUALIFIER)


def stored_messages(puts: DataFrame) -> DataFrame:
    """Return one row per row key, with the latest ``message`` as bytes and its put timestamp as ``stored_ms``.

    Both are null for rows without a message cell.
    """
    latest_put = F.max(
        when(is_message_cell(), struct(*schemas.CELL_VERSION_COLUMNS, "cell_value"))
    )
    latest_df = group_for_sort_aggregate(puts, "row_key").agg(latest_put.alias("put"))
    return latest_df.select(
        "row_key",
        col("put.ts").alias("stored_ms"),
        col("put.cell_value").alias("message"),
    )


def deduplicate_messages(puts: DataFrame) -> DataFrame:
    """Deduplicate byte-identical messages, keeping the earliest stored row and counting its ``copies``.

    Rows with a null or empty message are never treated as duplicates.
    """
    empty_message_key = when(is_empty("message"), col("row_key"))
    earliest = F.min(struct("stored_ms", "row_key"))
    return (
        group_for_sort_aggregate(stored_messages(puts), "message", empty_message_key)
        .agg(earliest["row_key"].alias("row_key"), count("*").alias("copies"))
        .select("row_key", "message", "copies")
    )


def row_key_problems(puts: DataFrame) -> DataFrame:
    """Return rows with a malformed time-hash key, a missing message, or a key/message hash mismatch."""
    messages_df = stored_messages(puts).withColumn(
        "hash", string_hash(decode_utf8("message"))
    )
    hash_in_key = regexp_extract(decode_utf8("row_key"), TIME_HASH_KEY_PATTERN, 1)
    problem = (
        when(hash_in_key == "", "bad_key")
        .when(is_empty("message"), "no_message")
        .when(hash_in_key != col("hash").cast("string"), "wrong_hash")
    )
    return messages_df.select("row_key", problem.alias("problem")).dropna(
        subset="problem"
    )


def reconcile_with_log(records: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the decoded messages whose counts differ between the log and the store."""
    log_df = records.select(decode_utf8("msg_value").alias("message"))
    store_df = stored_messages(puts.filter(is_message_cell())).select(
        decode_utf8("message").alias("message")
    )
    counts_df = count_by_side(
        {"topic_count": log_df.dropna(), "stored_count": store_df.dropna()}, ["message"]
    )
    return find_count_mismatches(counts_df, "topic_count", "stored_count")


def unstored_records(records: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the earliest log record for each decoded message that is missing from the store."""
    position = struct("msg_ts", "topic", "partition_id", "msg_offset")
    log_df = records.select(
        decode_utf8("msg_value").alias("message"), position.alias("position")
    )
    store_df = stored_messages(puts.filter(is_message_cell())).select(
        decode_utf8("message").alias("message")
    )
    return (
        group_for_sort_aggregate(
            union_sides({"log": log_df, "store": store_df}).dropna(subset="message"),
            "message",
        )
        .agg(
            F.min("position").alias("position"),
            bool_or(is_from_side("store")).alias("is_stored"),
        )
        .filter(~col("is_stored"))
        .select("position.*", col("message").cast("binary").alias("msg_value"))
    )


def store_lag(records: DataFrame, puts: DataFrame) -> DataFrame:
    """Compute the log-to-store lag of distinct messages per UTC day, and count those never stored.

    The median is exact. It is derived from a cumulative count over the distinct lags, computed in
    range slices so that a heavily skewed day is still distributed across tasks.
    """
    log_df = records.select(
        digest(decode_utf8("msg_value")), unix_millis("msg_ts")
    ).toDF("message", "published")
    store_df = (
        puts.filter(is_message_cell())
        .select(digest(decode_utf8("cell_value")), "ts")
        .toDF("message", "stored")
    )
    lag_counts_df = (
        union_all([log_df, store_df])
        .dropna(subset="message")
        .groupBy("message")
        .agg(F.min("published").alias("published"), F.min("stored").alias("stored"))
        .dropna(subset="published")
        .groupBy(
            utc_day(col("published")).alias("publish_day"),
            (col("stored") - col("published")).alias("lag"),
        )
        .agg(count("*").alias("messages"))
    )
    sliced_df = slice_by_range(lag_counts_df, ["publish_day", "lag"])
    stored_count = when(col("lag").isNotNull(), col("messages"))
    daily_df = sliced_df.groupBy("publish_day").agg(
        F.sum("messages").alias("message_count"),
        coalesce(F.sum(stored_count), lit(0)).alias("stored_count"),
        F.max("lag").alias("max_lag_ms"),
    )
    cumulative_df = with_preceding_aggregates(
        sliced_df, ["publish_day"], ["lag"], {"shorter": (F.sum, stored_count)}
    )
    in_lower_half = coalesce("shorter", lit(0)) < floor_div(col("stored_count") + 1, 2)
    return (
        lookup_join(cumulative_df, materialize(daily_df), ["publish_day"])
        .groupBy("publish_day")
        .agg(
            F.max("message_count").alias("message_count"),
            F.max(col("message_count") - col("stored_count")).alias("unstored_count"),
            F.max(when(in_lower_half, col("lag"))).alias("median_lag_ms"),
            F.max("max_lag_ms").alias("max_lag_ms"),
        )
    )
