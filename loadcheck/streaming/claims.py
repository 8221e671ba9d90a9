"""Streaming jobs that track insurance claims."""

from __future__ import annotations

from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from loadcheck.functions.buckets import micros, time_slot
from loadcheck.operators.claims import (
    TABLE_FIELDS,
    claims_in,
    fetched_claims,
    with_claim_fields,
)
from loadcheck.operators.joins import salted_join
from loadcheck.operators.tally import union_all
from loadcheck.sources.batched import VersionedTable
from loadcheck.streaming.runner import StreamRunner

DELIVERY_TIMEOUT = timedelta(minutes=10)

_POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
_ALERT_COLUMNS = ("payload_id", "claim_id", "fetched_at")
_ALERT_SCHEMA = (
    "payload_id long, claim_id long, fetched_at timestamp, slot long, delivered boolean"
)
_ARRIVAL_SCHEMA = "claim_id long, slot long, first_us long, last_us long"
# Maximum number of values in a slot filter's IN list.
_MAX_SLOT_RANGES = 2000


def upsert_claims(
    records: DataFrame, table: str, quarantine_table: str, runner: StreamRunner
) -> list[StreamingQuery]:
    """Upsert the latest version of each claim into ``table`` and append rejected messages to ``quarantine_table``.

    Versions are ordered by timestamp, then log position. The latest replaces all fields of earlier versions.
    """
    fields = [name for name in TABLE_FIELDS if name != "claim_id"]
    claims = (
        claims_in(
            records.select("msg_value", "msg_ts", *_POSITION_COLUMNS),
            "msg_value",
            TABLE_FIELDS,
        )
        .groupBy("claim_id")
        .agg(
            F.max(struct("msg_ts", *_POSITION_COLUMNS, *fields)).alias("latest"),
            F.count("*").alias("message_count"),
        )
        .select(
            "claim_id",
            *(f"latest.{name}" for name in (*fields, "msg_ts")),
            "message_count",
        )
    )
    parsed = with_claim_fields(
        records.select(*_POSITION_COLUMNS, "msg_ts", "msg_value"),
        "msg_value",
        fields=(),
    )
    rejected = parsed.dropna(subset="rejection").withColumnRenamed(
        "rejection", "reason"
    )
    return [
        runner.upsert("claims", claims, table, ["claim_id"], ["message_count"]),
        runner.append("rejected", rejected, quarantine_table),
    ]


def track_deliveries(
    payloads: DataFrame,
    records: DataFrame,
    table: str,
    runner: StreamRunner,
    timeout: timedelta = DELIVERY_TIMEOUT,
) -> StreamingQuery:
    """Raise an alert for each fetched claim with no matching message within ``timeout`` of the fetch.

    A stream-stream outer join would need a watermark and would pair every fetch of a high-volume
    claim with each of its messages. Instead, ``<table>_sightings`` stores each claim's first and last
    message timestamp per slot of length ``timeout``. An alert is raised as soon as a fetch has no
    match, and is marked ``delivered`` if a matching message arrives later.
    """
    spark = payloads.sparkSession
    alerts = VersionedTable.ensure_keyed(
        spark, table, _ALERT_SCHEMA, ["slot", *_ALERT_COLUMNS], ["delivered"]
    )
    arrivals = VersionedTable.ensure_keyed(
        spark,
        f"{table}_sightings",
        _ARRIVAL_SCHEMA,
        ["slot", "claim_id", "first_us"],
        ["last_us"],
    )

    def write_batch(events: DataFrame, batch_id: str) -> None:
        is_fetch = col("fetched_at").isNotNull()
        message_us = unix_micros("msg_ts")
        events.persist()
        try:
            batch_arrivals = (
                events.filter(~is_fetch)
                .groupBy("claim_id", "slot")
                .agg(
                    F.min(message_us).alias("first_us"),
                    F.max(message_us).alias("last_us"),
                )
            )
            arrivals.append(batch_arrivals.sortWithinPartitions("slot"), batch_id)

            arrival_filter, alert_filter = build_affected_slot_filters(events)
            fetches = events.filter(is_fetch).select(*_ALERT_COLUMNS, "slot").distinct()
            history = arrivals.read().filter(arrival_filter)
            changes = _with_delivery_status(fetches, history, timeout).filter(
                ~col("delivered")
            )
            pending_alerts = alerts.current().filter(alert_filter & ~col("delivered"))
            if not pending_alerts.isEmpty():
                changes = changes.unionByName(
                    _with_delivery_status(
                        pending_alerts, batch_arrivals, timeout
                    ).filter("delivered")
                )
            alerts.append(changes.sortWithinPartitions("slot"), batch_id)
        finally:
            events.unpersist()
        runner.tidy(batch_id, arrivals, alerts)

    fetch_events = fetched_claims(payloads.select("payload_id", "fetched_at", "body"))
    message_events = claims_in(records.select("msg_ts", "msg_value"), "msg_value")
    events = union_all([fetch_events, message_events]).withColumn(
        "slot", time_slot(coalesce("fetched_at", "msg_ts"), timeout)
    )
    return runner.for_each_batch("deliveries", events, write_batch)


def open_alerts(alerts: DataFrame) -> DataFrame:
    """Return fetched claims with no matching message, including those that are not yet overdue."""
    return alerts.filter(~col("delivered")).select(*_ALERT_COLUMNS)


def build_affected_slot_filters(events: DataFrame) -> tuple[Column, Column]:
    """Build slot filters for the arrivals a batch's fetches can match and the alerts its messages can resolve.

    Slots are listed individually, so a very late record adds only its two slots, not those in between. Files are
    sorted by slot to enable data skipping. A backfill with too many slots to list falls back to slot
    ranges, which scan more history but produce the same alerts.
    """
    is_fetch = col("fetched_at").isNotNull()
    return _build_adjacent_slot_filter(
        events.filter(is_fetch), step=1
    ), _build_adjacent_slot_filter(events.filter(~is_fetch), step=-1)


def _build_adjacent_slot_filter(events: DataFrame, step: int) -> Column:
    """Build a filter covering each ``slot`` and ``slot + step`` in at most ``_MAX_SLOT_RANGES`` equal-width ranges."""
    slots = events.select(explode(array("slot", col("slot") + step)).alias("slot"))
    for shift in count(0, 4):
        range_rows = (
            slots.select(shiftright("slot", shift))
            .distinct()
            .limit(_MAX_SLOT_RANGES + 1)
            .coalesce(1)
            .collect()
        )
        if len(range_rows) <= _MAX_SLOT_RANGES:
            return _build_slot_range_filter(sorted(row[0] for row in range_rows), shift)


def _build_slot_range_filter(range_ids: list[int], shift: int) -> Column:
    if not range_ids:
        return lit(False)
    in_list = ", ".join(map(str, range_ids))
    if not shift:
        return expr(f"slot IN ({in_list})")
    in_bounds = col("slot").between(
        range_ids[0] << shift, ((range_ids[-1] + 1) << shift) - 1
    )
    return in_bounds & expr(f"shiftright(slot, {shift}) IN ({in_list})")


def _with_delivery_status(
    fetches: DataFrame, arrivals: DataFrame, timeout: timedelta
) -> DataFrame:
    """Flag whether each fetch has a message in its delivery window, which spans its own slot and the next.

    A fetch is delivered if its slot's last message is at or after the fetch, or the next slot's first message
    meets the deadline. Both are aggregated into one row per claim and slot to avoid join fan-out. The join is
    salted to handle skew, since one claim may appear in every fetch of a busy slot.
    """
    same_slot = arrivals.select("claim_id", "slot", "last_us")
    next_slot = arrivals.select("claim_id", (col("slot") - 1).alias("slot"), "first_us")
    bounds = (
        union_all([same_slot, next_slot])
        .groupBy("claim_id", "slot")
        .agg(F.max("last_us").alias("last_us"), F.min("first_us").alias("next_us"))
    )
    fetched_us = unix_micros("fetched_at")
    delivered = (col("last_us") >= fetched_us) | (
        col("next_us") <= fetched_us + micros(timeout)
    )
    joined = salted_join(fetches, bounds, ["claim_id", "slot"], "left")
    return joined.select(
        *_ALERT_COLUMNS, "slot", coalesce(delivered, lit(False)).alias("delivered")
    )
