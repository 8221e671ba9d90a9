"""Utilities for message log offsets, tracked per topic and partition."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, pmod

EARLIEST = "earliest"

# {topic: {partition: offset}}
Offsets = Mapping[str, Mapping[int, int]]
# Either "earliest" or inclusive starting offsets for a subset of partitions.
Position = str | Offsets


def group_offsets_by_topic(entries: Iterable[Sequence]) -> Offsets:
    """Group ``(topic, partition, offset)`` entries by topic, keeping the last entry for each partition."""
    offsets = defaultdict(dict)
    for topic, partition, offset in entries:
        offsets[topic][partition] = offset
    return dict(offsets)


def parse_offsets(text: str) -> Offsets:
    """Parse offsets in the Kafka connector's JSON format, e.g. ``{"claims": {"0": 500}}``."""
    return {
        topic: {int(partition): offset for partition, offset in by_partition.items()}
        for topic, by_partition in json.loads(text).items()
    }


def flatten_offsets(
    offsets: Offsets, topics: Sequence[str] | None = None
) -> list[tuple[str, int, int]]:
    """Return sorted ``(topic, partition, offset)`` tuples for the given topics (all by default).

    This format preserves integer partition IDs through a JSON round trip.
    """
    selected_offsets = (
        offsets
        if topics is None
        else {topic: offsets.get(topic, {}) for topic in topics}
    )
    return sorted(
        (topic, partition, offset)
        for topic, by_partition in selected_offsets.items()
        for partition, offset in by_partition.items()
    )


def get_offset(
    offsets: Offsets, topic: str, partition: int, default: int | None = None
) -> int | None:
    """Return the offset for a topic partition, or ``default`` if it has none."""
    return offsets.get(topic, {}).get(partition, default)


def resolve_starting_offsets(starting: Position) -> Offsets:
    """Return the explicit starting offsets, or an empty mapping for "earliest"."""
    if isinstance(starting, str) and starting != EARLIEST:
        raise ValueError(
            f"starting must be {EARLIEST!r} or offsets by topic and partition, not {starting!r}"
        )
    return {} if starting == EARLIEST else starting


def partition_offset_expr(offsets: Offsets) -> Column:
    """Build an expression that looks up the offset for each record's partition in a literal, or null if absent.

    Spark map lookups are linear scans, so partitions are hash-bucketed into an array of small maps.
    """
    buckets = [{} for _ in range(max([1, *map(len, offsets.values())]))]
    for topic, partition, offset in flatten_offsets(offsets):
        buckets[partition % len(buckets)].setdefault(partition, {})[topic] = offset
    lookup_table = from_json(
        lit(json.dumps(buckets)), "array<map<string, map<string, bigint>>>"
    )
    partition = col("partition_id")
    return lookup_table[pmod(partition, lit(len(buckets)))][partition.cast("string")][
        col("topic")
    ]


def select_records(
    records: DataFrame,
    topics: Sequence[str] | None = None,
    starting: Position = EARLIEST,
    ending: Offsets | None = None,
) -> DataFrame:
    """Filter by topic and offset range as in ``MessageLog.read``, allowing predicate pushdown where possible."""
    offset = col("msg_offset")
    start_offsets = resolve_starting_offsets(starting)
    if topics is not None:
        records = records.filter(col("topic").isin(list(topics)))
    if start_offsets:
        records = records.filter(
            coalesce(offset >= partition_offset_expr(start_offsets), lit(True))
        )
    if ending is None:
        return records
    end_offsets = flatten_offsets(ending, topics)
    records = records.filter(
        (offset < partition_offset_expr(ending))
        & (offset < max([0, *(end for *_, end in end_offsets)]))
    )
    lower_bounds = [
        get_offset(start_offsets, topic, partition)
        for topic, partition, _ in end_offsets
    ]
    return (
        records
        if None in lower_bounds
        else records.filter(offset >= min(lower_bounds, default=0))
    )
