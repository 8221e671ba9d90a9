"""Commands for running streaming jobs and reading their current results."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from loadcheck import schemas
from loadcheck.cli import options
from loadcheck.cli.options import (
    Command,
    save_and_show_result,
    open_log,
    open_table,
    option,
    required,
)
from loadcheck.jobs.topic_stores import TopicStores
from loadcheck.sources.batched import VersionedTable
from loadcheck.sources.dataset import stream_files
from loadcheck.streaming import claims, ingest, monitors
from loadcheck.streaming.runner import StreamRunner, finish

_LOG_MONITORS = {
    "health": monitors.track_topic_health,
    "silences": monitors.track_activity,
    "offset-gaps": monitors.track_offsets,
}

# Transforms that derive each stream's results from the current rows of its sink table.
_RESULT_TRANSFORMS = {
    "claims": lambda df: df,
    "health": lambda df: df,
    "silences": monitors.silences,
    "offset-gaps": monitors.offset_gaps,
    "empty-cells": monitors.empty_cells,
    "deliveries": claims.open_alerts,
}


def stream_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish records from incoming payloads to their feeds' topics."""
    feeds_df = open_table(spark, args.feeds)
    message_log = open_log(spark, args)
    finish(
        ingest.publish_payloads(
            _payloads(spark, args),
            feeds_df,
            message_log,
            args.quarantine,
            _create_runner(args),
        )
    )


def stream_store(spark: SparkSession, args: Namespace) -> None:
    """Write incoming records to their topics' cell tables."""
    finish(
        ingest.store_records(
            _records(spark, args),
            TopicStores.in_database(spark, args.database),
            _create_runner(args),
        )
    )


def stream_distinct(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate messages within each topic and append them to a table."""
    finish(
        ingest.deduplicate_messages(
            _records(spark, args), args.table, _create_runner(args)
        )
    )


def stream_claims(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest version of each claim into a table."""
    finish(
        *claims.upsert_claims(
            _records(spark, args), args.table, args.quarantine, _create_runner(args)
        )
    )


def stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Maintain alerts for fetched claims that were not published within ten minutes."""
    finish(
        claims.track_deliveries(
            _payloads(spark, args),
            _records(spark, args),
            args.table,
            _create_runner(args),
        )
    )


def stream_monitor(spark: SparkSession, args: Namespace) -> None:
    """Monitor the message log for hourly health metrics, inactivity periods or offset gaps."""
    finish(
        _LOG_MONITORS[args.of](_records(spark, args), args.table, _create_runner(args))
    )


def stream_empty_cells(spark: SparkSession, args: Namespace) -> None:
    """Monitor a stream of puts, raising and clearing alerts for empty cells."""
    finish(
        monitors.track_empty_cells(
            stream_files(spark, args.puts, schemas.PUTS_SCHEMA),
            args.table,
            _create_runner(args),
        )
    )


def findings(spark: SparkSession, args: Namespace) -> None:
    """Read the current results from a stream's sink table."""
    save_and_show_result(
        _RESULT_TRANSFORMS[args.of](VersionedTable.open(spark, args.table).current()),
        args,
    )


def _payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_files(spark, args.payloads, schemas.PAYLOADS_SCHEMA)


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return options.open_kafka(spark, args).read_stream(args.topics)
    return stream_files(spark, args.records, schemas.TOPIC_RECORDS_SCHEMA)


def _create_runner(args: Namespace) -> StreamRunner:
    return StreamRunner(args.checkpoint, args.interval, args.state_partitions)


def _add_record_source_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--records", metavar="FOLDER", help="where Parquet files of log records arrive"
    )
    options.kafka(parser, group)
    parser.add_argument(
        "--topics", nargs="+", help="the Kafka topics to read; by default all"
    )


_RUNNER_OPTIONS = [
    required(
        "--checkpoint", "the shared folder in which the stream keeps its position"
    ),
    option(
        "--interval",
        "such as '1 minute'; without it the stream works off what is there and ends",
    ),
    option(
        "--state-partitions",
        "fixed by the first start; by default the session's shuffle partitions",
        type=int,
    ),
]
_PAYLOADS = required(
    "--payloads", "the folder in which Parquet files of fetched bodies arrive"
)
_PUTS = required("--puts", "the folder in which Parquet files of puts arrive")
_FEEDS = required("--feeds", "the table of feeds and their topics")
_TABLE = required("--table", "the table that the stream keeps")
_QUARANTINE = required("--quarantine", "the table for rejected input")
_MONITOR = required("--of", "what to follow", choices=list(_LOG_MONITORS))
_STREAM = required(
    "--of", "which stream keeps the table", choices=list(_RESULT_TRANSFORMS)
)

COMMANDS = [
    Command(
        stream_publish,
        [_PAYLOADS, _FEEDS, _QUARANTINE, options.message_log, *_RUNNER_OPTIONS],
    ),
    Command(
        stream_store,
        [
            _add_record_source_options,
            required("--database", "the database of the cell tables"),
            *_RUNNER_OPTIONS,
        ],
    ),
    Command(stream_distinct, [_add_record_source_options, _TABLE, *_RUNNER_OPTIONS]),
    Command(
        stream_claims,
        [_add_record_source_options, _TABLE, _QUARANTINE, *_RUNNER_OPTIONS],
    ),
    Command(
        stream_deliveries,
        [_PAYLOADS, _add_record_source_options, _TABLE, *_RUNNER_OPTIONS],
    ),
    Command(
        stream_monitor, [_MONITOR, _add_record_source_options, _TABLE, *_RUNNER_OPTIONS]
    ),
    Command(stream_empty_cells, [_PUTS, _TABLE, *_RUNNER_OPTIONS]),
    Command(findings, [_STREAM, _TABLE, options.output]),
]
