"""Shared CLI options and helpers for the sources and sinks they configure."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadcheck.runtime import get_shared_dir
from loadcheck.sources import storage, warehouse
from loadcheck.sources.jdbc import Database
from loadcheck.sources.message_log import KafkaLog, MessageLog, TableLog

log = logging.getLogger(__name__)

Option = Callable[[argparse.ArgumentParser], object]
Run = Callable[[SparkSession, argparse.Namespace], None]


def key_and_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_KWARGS = {
    "action": "append",
    "type": key_and_value,
    "default": [],
    "metavar": "KEY=VALUE",
}


@dataclass(frozen=True)
class Command:
    """A subcommand's ``(spark, args)`` handler and options. The name and help text come from the handler."""

    run: Run
    options: Sequence[Option]
    catalog: str = "hive"

    def add_to(self, subparsers) -> None:
        """Register this command as a subparser."""
        name = self.run.__name__.replace("_", "-")
        parser = subparsers.add_parser(
            name, help=self.run.__doc__.splitlines()[0], description=self.run.__doc__
        )
        for add_option in self.options:
            add_option(parser)
        session_group = parser.add_argument_group("session")
        catalog_help = "where tables are registered (default: %(default)s)"
        session_group.add_argument(
            "--catalog",
            choices=["hive", "in-memory"],
            default=self.catalog,
            help=catalog_help,
        )
        session_group.add_argument(
            "--conf", help="a Spark setting", **_KEY_VALUE_KWARGS
        )
        parser.set_defaults(run=self.run, name=name)


def option(flag: str, description: str, **kwargs) -> Option:
    """Define an optional CLI argument."""
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def required(flag: str, description: str, **kwargs) -> Option:
    """Define a required CLI argument."""
    return option(flag, description, required=True, **kwargs)


def database(parser: argparse.ArgumentParser) -> None:
    """Add the connection, credential and read options for a JDBC source."""
    group = parser.add_argument_group(
        "relational source", "With --jdbc-url, a source is a table of that database."
    )
    group.add_argument("--jdbc-url")
    group.add_argument(
        "--jdbc-class", help="the JDBC class to load, if the URL does not reveal it"
    )
    group.add_argument("--user")
    group.add_argument(
        "--password-env",
        metavar="NAME",
        help="the environment variable that holds the password",
    )
    group.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="read in parallel, by ranges of this column",
    )
    group.add_argument(
        "--connections",
        type=int,
        default=8,
        help="the number of ranges (default: %(default)s)",
    )
    group.add_argument(
        "--count-in-database",
        action="store_true",
        help="let the database count; name SCHEMA.TABLE",
    )


def message_log(parser: argparse.ArgumentParser) -> None:
    """Add options to select the message log backend: Kafka or a log table."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--log-table", help="a catalog table that serves as the message log"
    )
    kafka(parser, group)


def kafka(parser: argparse.ArgumentParser, exclusive_group) -> None:
    """Add ``--kafka`` to a mutually exclusive group and the Kafka connector options to the parser."""
    exclusive_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
    )
    parser.add_argument(
        "--kafka-option",
        help="an option for Spark's Kafka connector",
        **_KEY_VALUE_KWARGS,
    )
    parser.add_argument(
        "--kafka-ledger",
        metavar="FOLDER",
        help="where the start offsets of each publish are kept",
    )


def output(parser: argparse.ArgumentParser) -> None:
    """Add options for the output destination and the number of rows to print."""
    parser.add_argument(
        "--output",
        help="a table to overwrite or a new folder; by default a new scratch folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )


SOURCE = required(
    "--source",
    "a catalog table, a Parquet path or, with --jdbc-url, a table of the database",
)
TABLE = required("--table", "the warehouse table, as DATABASE.TABLE")
KEY = required("--key", "the key column")
RUN_ID = required("--run-id", "names the run; giving the same id again resumes it")
TOPICS = option("--topics", "by default all topics", nargs="+")
LOCATION = option("--location", "the folder under which the table's files are written")
PARTITION_BY = option(
    "--partition-by",
    "COLUMN, or COLUMN=SQL to derive it; by default the table's own",
    nargs="*",
)


def partitioning(args: argparse.Namespace) -> warehouse.Partitioning | None:
    """Parse ``--partition-by`` into a partition spec, or return None if it was omitted."""
    if args.partition_by is None:
        return None
    return {
        column: sql_expr or None
        for column, _, sql_expr in (spec.partition("=") for spec in args.partition_by)
    }


def open_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, or a Parquet path if ``name`` contains a slash."""
    return (
        spark.read.parquet(name) if "/" in name else warehouse.read_table(spark, name)
    )


def open_source(spark: SparkSession, args: argparse.Namespace, name: str) -> DataFrame:
    """Read a source over JDBC if ``--jdbc-url`` is set, otherwise fall back to ``open_table``."""
    if not args.jdbc_url:
        return open_table(spark, name)
    if args.password_env and args.password_env not in os.environ:
        raise ValueError(f"the environment variable {args.password_env} is not set")
    source_db = Database(
        args.jdbc_url,
        args.user,
        args.password_env and os.environ[args.password_env],
        args.jdbc_class,
    )
    if args.count_in_database:
        return source_db.read_for_counting(spark, name)
    if not args.split_by:
        log.warning(
            "%s is read through one connection by one task; give --split-by to divide a large table",
            name,
        )
    partition_ranges = args.split_by and source_db.find_ranges(
        spark, name, args.split_by, args.connections
    )
    return source_db.read_table(spark, name, partition_ranges)


def open_log(spark: SparkSession, args: argparse.Namespace) -> MessageLog:
    """Open the Kafka or table-backed message log selected by the CLI arguments."""
    return open_kafka(spark, args) if args.kafka else TableLog(spark, args.log_table)


def open_kafka(spark: SparkSession, args: argparse.Namespace) -> KafkaLog:
    """Create a ``KafkaLog`` from the CLI arguments."""
    return KafkaLog(
        spark, args.kafka, dict(args.kafka_option), ledger_folder=args.kafka_ledger
    )


def save_and_show_result(df: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Save the full result, print a preview with its row count and location, and return the saved data."""
    spark = df.sparkSession
    destination = args.output or storage.new_dir_path(get_shared_dir(spark), args.name)
    if "/" in destination:
        df.write.parquet(destination)
    else:
        warehouse.overwrite_table(df, destination)
    saved_df = open_table(spark, destination)
    saved_df.show(args.show, truncate=80)
    print(f"{saved_df.count()} rows are in {destination}")
    return saved_df
