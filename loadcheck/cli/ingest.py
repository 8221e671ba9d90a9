"""Commands for publishing to a message log and writing its records to cell tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from loadcheck.cli import options
from loadcheck.cli.options import (
    RUN_ID,
    SOURCE,
    Command,
    save_and_show_result,
    open_log,
    open_source,
    open_table,
    option,
    required,
)
from loadcheck.jobs import checks, topic_stores
from loadcheck.jobs import ingest as jobs
from loadcheck.runtime import create_small_df
from loadcheck.sources.endpoints import WEB_SCHEMES


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Fetch JSON from endpoints, publish the records to a topic, and write the topic to a cell table.

    Successful fetches are always ingested. The run then fails if any fetch failed or the counts do
    not reconcile.
    """
    urls_df = (
        open_table(spark, args.url_table)
        if args.url_table
        else create_small_df(spark, zip(args.urls), "url string")
    )
    message_log = open_log(spark, args)
    report = jobs.ingest(
        urls_df,
        message_log,
        args.topic,
        args.table,
        args.run_id,
        args.timeout,
        args.schemes,
        args.infer_types,
    )
    print(report)
    report.require_pass()


def screen_payloads(spark: SparkSession, args: Namespace) -> None:
    """Classify payloads and quarantine those that are malformed or would be only partially parsed."""
    save_and_show_result(
        jobs.classify_and_quarantine_payloads(
            open_table(spark, args.payloads), args.quarantine
        ),
        args,
    )


def publish_table(spark: SparkSession, args: Namespace) -> None:
    """Publish each row of a table to a topic as a JSON message."""
    source_df = open_source(spark, args, args.source)
    checks.require_pass(
        jobs.publish_rows(source_df, open_log(spark, args), args.topic, args.run_id)
    )


def store_topics(spark: SparkSession, args: Namespace) -> None:
    """Read topics from the earliest offset and write missing records to each topic's cell table."""
    records_df = open_log(spark, args).read(args.topics)
    stores = topic_stores.TopicStores.in_database(spark, args.database)
    if args.audit:
        save_and_show_result(topic_stores.store_and_audit(records_df, stores), args)
    else:
        checks.require_pass(*topic_stores.store_topics(records_df, stores))


def _add_endpoint_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--urls", nargs="+", help="the endpoints")
    group.add_argument(
        "--url-table",
        help="a table or Parquet path with the endpoints in its column url",
    )


_TOPIC = required("--topic", "the topic to publish to")

COMMANDS = [
    Command(
        ingest,
        [
            _add_endpoint_options,
            _TOPIC,
            required("--table", "the cell table, created if it is missing"),
            RUN_ID,
            options.message_log,
            option(
                "--timeout",
                "seconds to wait for an endpoint (default: %(default)s)",
                type=float,
                default=30.0,
            ),
            option(
                "--schemes",
                "the URL schemes to allow (default: http https)",
                nargs="+",
                default=WEB_SCHEMES,
            ),
            option(
                "--infer-types",
                "give each field one type per body, as Spark's reader does",
                action="store_true",
            ),
        ],
    ),
    Command(
        screen_payloads,
        [
            required("--payloads", "a table or Parquet path with the column body"),
            required("--quarantine", "the table to overwrite with the bad bodies"),
            options.output,
        ],
    ),
    Command(
        publish_table, [SOURCE, _TOPIC, RUN_ID, options.message_log, options.database]
    ),
    Command(
        store_topics,
        [
            required("--database", "the database of the cell tables"),
            options.TOPICS,
            option("--audit", "audit the tables afterwards", action="store_true"),
            options.message_log,
            options.output,
        ],
    ),
]
