"""Commands for scheduled jobs that publish payloads and load topics, records and exports."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from loadcheck.cli import options
from loadcheck.cli.options import (
    RUN_ID,
    TABLE,
    Command,
    save_and_show_result,
    open_log,
    open_table,
    option,
    required,
)
from loadcheck.jobs import checks, evolving, exports, publishing, topic_loads
from loadcheck.jobs.ingest import get_lineage_columns
from loadcheck.runtime import create_small_df
from loadcheck.sources.offsets import parse_offsets


def publish_run(spark: SparkSession, args: Namespace) -> None:
    """Publish payload records to their feeds' topics and verify the record count per topic."""
    save_and_show_result(
        create_small_df(
            spark,
            publishing.publish_run(*_build_publish_args(spark, args)),
            publishing.REPORT_SCHEMA,
        ),
        args,
    )


def republish_lost(spark: SparkSession, args: Namespace) -> None:
    """Republish only the fetched records that were never delivered to their topic."""
    republished_df = publishing.republish_lost(*_build_publish_args(spark, args))
    save_and_show_result(
        republished_df.select(
            *get_lineage_columns(), "topic", "partition_id", "msg_offset"
        ),
        args,
    )


def load_topics(spark: SparkSession, args: Namespace) -> None:
    """Append records published since the last run to a warehouse table."""
    message_log = open_log(spark, args)
    for offset_range in topic_loads.load_topics(
        message_log,
        args.topics,
        args.table,
        args.run_id,
        args.cut_off,
        args.end_offsets,
    ):
        print(
            f"{offset_range.topic}/{offset_range.partition_id}: {offset_range.start} to {offset_range.end}"
        )


def append_records(spark: SparkSession, args: Namespace) -> None:
    """Append payload records to a typed table with schema evolution."""
    evolving.append_records(open_table(spark, args.payloads), args.table, args.run_id)
    if args.describe:
        save_and_show_result(evolving.describe_fields(spark, args.table), args)


def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with records from JSON arrays of any size, and fail if any is truncated or malformed."""
    locations_df = create_small_df(spark, zip(args.locations), "location string")
    rejected_df = save_and_show_result(
        exports.load_exports(locations_df, args.table), args
    ).filter(col("status") != exports.LOADED)
    if not rejected_df.isEmpty():
        raise checks.CheckFailed(
            ", ".join(
                f"{row.location} is {row.status}" for row in rejected_df.collect()
            )
        )


def _build_publish_args(spark: SparkSession, args: Namespace) -> tuple:
    payloads_df = open_table(spark, args.payloads)
    feeds_df = open_table(spark, args.feeds)
    return payloads_df, feeds_df, open_log(spark, args), args.quarantine, args.run_id


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_PAYLOADS = required("--payloads", "a table or Parquet path with the fetched bodies")
_PUBLISH_OPTIONS = [
    _PAYLOADS,
    required("--feeds", "a table or Parquet path with the topic of each feed_id"),
    required("--quarantine", "the table for payloads that have no valid topic"),
    RUN_ID,
    options.message_log,
    options.output,
]

COMMANDS = [
    Command(publish_run, _PUBLISH_OPTIONS),
    Command(republish_lost, _PUBLISH_OPTIONS),
    Command(
        load_topics,
        [
            TABLE,
            options.TOPICS,
            option(
                "--cut-off",
                "end each partition at its first record from this UTC time on",
                type=_parse_timestamp,
            ),
            option(
                "--end-offsets",
                'end at these offsets, as in {"claims": {"0": 500}}',
                type=parse_offsets,
            ),
            RUN_ID,
            options.message_log,
        ],
    ),
    Command(
        append_records,
        [
            _PAYLOADS,
            TABLE,
            RUN_ID,
            option("--describe", "then list all fields", action="store_true"),
            options.output,
        ],
    ),
    Command(
        load_exports,
        [
            required(
                "--locations",
                "the full paths of files, or of folders of pieces",
                nargs="+",
            ),
            TABLE,
            options.output,
        ],
    ),
]
