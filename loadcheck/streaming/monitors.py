"""Streaming monitors for the message log and the cell store.

Each ``track_*`` stream maintains a small monotonic aggregate, so results do not depend on arrival order or
batch boundaries. The function that follows it derives the current findings from the table's latest rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    getbit,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from loadcheck.functions import json_values
from loadcheck.functions.buckets import floor_div, micros, time_slot
from loadcheck.functions.text import byte_length, is_empty
from loadcheck.operators.claims import with_record
from loadcheck.operators.ordering import SLICE_COLUMN, with_preceding_aggregates
from loadcheck.operators.topics import PARTITION_KEY
from loadcheck.operators.versions import group_for_sort_aggregate
from loadcheck.schemas import CELL_KEY_COLUMNS, CELL_VERSION_COLUMNS
from loadcheck.streaming.runner import StreamRunner

_HOUR = timedelta(hours=1)
MIN_IDLE_GAP = timedelta(minutes=30)

_WORD_BITS = 64
_WORDS_PER_SLICE = 1 << 12


def track_topic_health(
    records: DataFrame, table: str, runner: StreamRunner
) -> StreamingQuery:
    """Count messages, bytes, empty values and malformed values per topic and UTC hour."""
    is_empty_value = is_empty("msg_value")
    hour_start = timestamp_micros(time_slot(col("msg_ts"), _HOUR) * micros(_HOUR))
    hourly_stats = (
        with_record(records, "msg_value")
        .groupBy("topic", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("message_count"),
            F.sum(byte_length("msg_value")).alias("total_bytes"),
            count_if(is_empty_value).alias("empty_count"),
            count_if(~is_empty_value & ~json_values.is_object(col("record"))).alias(
                "malformed_count"
            ),
        )
    )
    return runner.upsert(
        "health", hourly_stats, table, ["topic", "hour_start"], ["message_count"]
    )


def track_activity(
    records: DataFrame, table: str, runner: StreamRunner, slot: timedelta = MIN_IDLE_GAP
) -> StreamingQuery:
    """Track each topic's first and last timestamp per slot, which is enough to detect any gap longer than a slot."""
    slot_stats = records.groupBy(
        "topic", time_slot(col("msg_ts"), slot).alias("slot")
    ).agg(
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
        count("*").alias("message_count"),
    )
    return runner.upsert(
        "activity", slot_stats, table, ["topic", "slot"], ["message_count"]
    )


def silences(activity: DataFrame, longer_than: timedelta = MIN_IDLE_GAP) -> DataFrame:
    """Return idle gaps between a topic's records that exceed ``longer_than``, which must be at least one slot."""
    # Each window partition holds one topic's slots, so it grows with time rather than message volume.
    previous_ts = lag("last_ts").over(Window.partitionBy("topic").orderBy("slot"))
    gap_us = unix_micros("silent_until") - unix_micros("silent_from")
    return (
        activity.select(
            "topic",
            previous_ts.alias("silent_from"),
            col("first_ts").alias("silent_until"),
        )
        .filter(gap_us > micros(longer_than))
        .withColumn("silent_seconds", floor_div(gap_us, 1_000_000))
    )


def track_offsets(
    records: DataFrame, table: str, runner: StreamRunner
) -> StreamingQuery:
    """Track observed offsets in a bitmap of 64-bit words."""
    offset = col("msg_offset")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(offset, lit(_WORD_BITS)).cast("int")
    )
    words = records.groupBy(
        *PARTITION_KEY, floor_div(offset, _WORD_BITS).alias("word_no")
    ).agg(bit_or(bit_mask).alias("seen"))
    words_with_counts = words.withColumn("seen_count", bit_count("seen"))
    return runner.upsert(
        "offsets", words_with_counts, table, [*PARTITION_KEY, "word_no"], ["seen_count"]
    )


def offset_gaps(words: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each partition's minimum and maximum observed offsets."""
    seen = col("seen")

    def bits_to_offsets(bits: Column) -> Column:
        positions = F.filter(
            sequence(lit(0), lit(_WORD_BITS - 1)), lambda pos: getbit(bits, pos) == 1
        )
        return transform(positions, lambda pos: col("word_no") * _WORD_BITS + pos)

    # A contiguous range starts at a set bit whose lower neighbour is clear and ends at one whose upper neighbour is clear.
    boundaries = words.select(
        *PARTITION_KEY,
        floor_div(col("word_no"), _WORDS_PER_SLICE).alias(SLICE_COLUMN),
        bits_to_offsets(seen.bitwiseAND(bitwise_not(shiftleft(seen, 1)))).alias(
            "first_seen"
        ),
        bits_to_offsets(
            seen.bitwiseAND(bitwise_not(shiftrightunsigned(seen, 1)))
        ).alias("last_seen"),
    )
    seen_ranges = boundaries.select(
        *PARTITION_KEY, SLICE_COLUMN, inline(arrays_zip("first_seen", "last_seen"))
    )
    return (
        with_preceding_aggregates(
            seen_ranges,
            PARTITION_KEY,
            ["first_seen"],
            {"previous": (F.max, col("last_seen"))},
        )
        .withColumns(
            {
                "first_missing": col("previous") + 1,
                "last_missing": col("first_seen") - 1,
            }
        )
        .select(*PARTITION_KEY, "first_missing", "last_missing")
        .withColumn("missing_count", col("last_missing") - col("first_missing") + 1)
        .filter(col("missing_count") > 0)
    )


def track_empty_cells(
    puts: DataFrame, table: str, runner: StreamRunner
) -> StreamingQuery:
    """Record a finding when a cell's latest value is null or empty, and resolve it when a non-empty value follows.

    The state store holds the latest version of every cell, without its value. Only cells that have had
    an empty put are written to the table.
    """
    is_empty_value = is_empty("cell_value")
    latest = F.max(
        struct(
            *CELL_VERSION_COLUMNS,
            is_empty_value.alias("is_empty"),
            col("cell_value").isNull().alias("is_null"),
        )
    )
    cells = group_for_sort_aggregate(puts, *CELL_KEY_COLUMNS).agg(
        latest.alias("current"), bool_or(is_empty_value).alias("ever_empty")
    )
    return runner.upsert(
        "empty_cells",
        cells.filter("ever_empty").select(*CELL_KEY_COLUMNS, "current.*"),
        table,
        CELL_KEY_COLUMNS,
        CELL_VERSION_COLUMNS,
    )


def empty_cells(findings: DataFrame) -> DataFrame:
    """Return the findings for cells that are still null or empty."""
    return findings.filter("is_empty").drop("is_empty")
