"""Incrementally load a message log into a warehouse table, with each scheduled run resuming where the last ended.

A run saves its offset ranges to the table's ledger before loading them as one batch. As a result, records arriving
mid-run are deferred to the next run, a restart loads the same ranges or nothing, and no run reads older records.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from loadcheck.functions.text import byte_length
from loadcheck.jobs.checks import CheckResult, require_pass
from loadcheck.operators.tally import count_by_side
from loadcheck.operators.topics import PARTITION_KEY
from loadcheck.runtime import create_small_df
from loadcheck.sources.batched import BATCH_ID, BatchedTable
from loadcheck.sources.ledger import Ledger, Run
from loadcheck.sources.message_log import RECORDS_SCHEMA, MessageLog
from loadcheck.sources.offsets import (
    Offsets,
    group_offsets_by_topic,
    flatten_offsets,
    get_offset,
)

_JOB_NAME = "topic-loads"
_RANGES_SCHEMA = "run_no int, run_id string, topic string, partition_id int, start_offset bigint, end_offset bigint"


class OffsetRange(NamedTuple):
    """The offsets of one partition from ``start`` (inclusive) to ``end`` (exclusive)."""

    topic: str
    partition_id: int
    start: int
    end: int


def load_topics(
    message_log: MessageLog,
    topics: Sequence[str] | None,
    table: str,
    run_id: str,
    cut_off: datetime | None = None,
    ending: Offsets | None = None,
) -> list[OffsetRange]:
    """Append records not yet loaded from ``topics`` (all topics if ``None``), and return the run's offset ranges.

    ``cut_off`` and ``ending`` cap the ranges, as in ``plan_ranges``. An interrupted run is
    completed first, using its saved ranges.
    """
    target = BatchedTable.ensure(message_log.spark, table, RECORDS_SCHEMA)
    ledger = Ledger.of_table(message_log.spark, table, _JOB_NAME)
    for last_run in ledger.runs()[-1:]:
        _load_run_ranges(last_run, message_log, target)
    run = ledger.begin(
        run_id,
        partial(plan_ranges, message_log, topics, cut_off=cut_off, ending=ending),
    )
    _load_run_ranges(run, message_log, target)
    return get_offset_ranges(run)


def plan_ranges(
    message_log: MessageLog,
    topics: Sequence[str] | None,
    last: Run | None,
    cut_off: datetime | None = None,
    ending: Offsets | None = None,
) -> dict:
    """Plan the run after ``last``, returning its ``ranges`` and the resulting offsets ``reached`` across all runs.

    Each partition starts at its previous end offset, or at its first record if new. It ends at the earliest of the log
    end offset, its offset in ``ending``, and its first record at or after ``cut_off``, even if older records follow.
    """
    reached_offsets = last.plan["reached"] if last else []
    offset = col("msg_offset")
    start_offsets = group_offsets_by_topic(reached_offsets)
    latest_offsets = flatten_offsets(message_log.end_offsets(topics))
    # Record positions only need to be scanned for a cut-off or a new partition.
    scan_end_offsets, bounds = (
        group_offsets_by_topic(
            entry
            for entry in latest_offsets
            if cut_off or get_offset(start_offsets, *entry[:2]) is None
        ),
        [],
    )
    if scan_end_offsets:
        excluded_offset = when(col("msg_ts") >= lit(cut_off), offset)
        unread_by_partition = message_log.read(
            topics, start_offsets, scan_end_offsets
        ).groupBy(*PARTITION_KEY)
        bounds = unread_by_partition.agg(
            F.min(offset), coalesce(F.min(excluded_offset), F.max(offset) + 1)
        ).collect()
    first_offsets, stop_offsets = (
        group_offsets_by_topic((*row[:2], row[i]) for row in bounds) for i in (2, 3)
    )

    ranges = []
    for *partition, end in latest_offsets:
        start = get_offset(
            start_offsets, *partition, get_offset(first_offsets, *partition, end)
        )
        end = min(
            get_offset(stop_offsets, *partition, end),
            get_offset(ending or {}, *partition, end),
        )
        ranges.append(OffsetRange(*partition, start, max(start, end)))
    return {
        "ranges": ranges,
        "reached": flatten_offsets(
            group_offsets_by_topic(
                [*reached_offsets, *((*r[:2], r.end) for r in ranges)]
            )
        ),
    }


def get_offset_ranges(run: Run) -> list[OffsetRange]:
    """Return the offset ranges that ``plan_ranges`` computed for a run."""
    return [OffsetRange(*fields) for fields in run.plan["ranges"]]


def read_ranges(message_log: MessageLog, ranges: Sequence[OffsetRange]) -> DataFrame:
    """Read only the records in the given offset ranges."""
    non_empty_ranges = [r for r in ranges if r.start < r.end]
    start_offsets = group_offsets_by_topic(
        (topic, partition, start) for topic, partition, start, _ in non_empty_ranges
    )
    end_offsets = group_offsets_by_topic(
        (topic, partition, end) for topic, partition, _, end in non_empty_ranges
    )
    return message_log.read(list(end_offsets), start_offsets, end_offsets).drop(
        BATCH_ID
    )


def build_load_report(spark: SparkSession, table: str) -> DataFrame:
    """Return every run's offset ranges, each with the ``loaded_count`` and ``loaded_bytes`` found in the table.

    ``table_count`` is the partition's cumulative row count after that run committed.
    """
    runs = Ledger.of_table(spark, table, _JOB_NAME).runs()
    ranges_df = create_small_df(
        spark,
        ((run.number, run.run_id, *r) for run in runs for r in get_offset_ranges(run)),
        _RANGES_SCHEMA,
    )
    table_df = BatchedTable.open(spark, table).read(with_batch_id=True)
    stats_df = table_df.groupBy(col(BATCH_ID).alias("run_id"), *PARTITION_KEY).agg(
        count("*").alias("loaded_count"),
        F.sum(byte_length("msg_value")).alias("loaded_bytes"),
    )
    running_total = F.sum("loaded_count").over(
        Window.partitionBy(*PARTITION_KEY).orderBy("run_no")
    )
    report_df = ranges_df.join(stats_df, ["run_id", *PARTITION_KEY], "left").fillna(
        0, ["loaded_count", "loaded_bytes"]
    )
    return report_df.select(
        *ranges_df.columns,
        "loaded_count",
        "loaded_bytes",
        running_total.alias("table_count"),
    )


def _load_run_ranges(run: Run, message_log: MessageLog, table: BatchedTable) -> None:
    """Load a run's offset ranges. The batch is committed only if its per-partition record counts match the log."""
    if run.is_finished:
        return
    if not table.has_batch(run.run_id):
        records = read_ranges(message_log, get_offset_ranges(run))
        staging_dir = table.stage(records, run.run_id)
        counts_df = count_by_side(
            {
                "logged": records,
                "written": table.spark.read.schema(RECORDS_SCHEMA).parquet(staging_dir),
            },
            PARTITION_KEY,
        )
        mismatches = counts_df.filter(col("logged") != col("written")).collect()
        require_pass(
            *(
                CheckResult(f"{row.topic}/{row.partition_id}", row.logged, row.written)
                for row in mismatches
            )
        )
        table.attach(run.run_id, staging_dir)
    run.finish()
