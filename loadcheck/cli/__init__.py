"""Command-line interface. Run ``loadcheck COMMAND --help`` for details on each job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadcheck.cli import ingest, loads, queries, schedules, store, streams, upkeep
from loadcheck.functions.json_values import allow_duplicate_keys
from loadcheck.jobs.checks import CheckFailed


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="loadcheck", description="Load data with Spark and check that it arrived."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (loads, upkeep, ingest, schedules, store, streams, queries):
        for command in module.COMMANDS:
            command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if a required check failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadcheck").setLevel(logging.INFO)
    session = spark or _create_spark_session(args)
    try:
        allow_duplicate_keys(session)
        args.run(session, args)
    except CheckFailed as exc:
        print(f"FAILED {exc}", file=sys.stderr)
        return 1
    finally:
        if spark is None:
            session.stop()
    return 0


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName(f"loadcheck {args.name}")
    if args.catalog == "hive":
        builder = builder.enableHiveSupport()
    return builder.config(map=dict(args.conf)).getOrCreate()
