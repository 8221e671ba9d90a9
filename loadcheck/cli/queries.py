"""Command for running a predefined query on a directory of tables."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from loadcheck.cli import options
from loadcheck.cli.options import Command, save_and_show_result, option, required
from loadcheck.plans import (
    claims,
    ingest,
    loads,
    payloads,
    reconciliation,
    schedules,
    streams,
    topics,
    upkeep,
    wide_tables,
)

QUERIES = {
    name: function
    for module in (
        loads,
        reconciliation,
        upkeep,
        payloads,
        ingest,
        schedules,
        topics,
        claims,
        wide_tables,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query from loadcheck.plans on a directory of Parquet tables."""
    save_and_show_result(QUERIES[args.query](spark, args.data_dir), args)


_NAME = option("query", "one of: %(choices)s", choices=list(QUERIES), metavar="NAME")

# Default to the in-memory catalog: queries create only scratch tables, which do not need a metastore.
COMMANDS = [
    Command(
        query,
        [_NAME, required("--data-dir", "the folder of the tables"), options.output],
        "in-memory",
    )
]
