"""Commands for syncing loaded tables with their sources and managing table versions."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcheck.cli import options
from loadcheck.cli.options import (
    KEY,
    RUN_ID,
    SOURCE,
    TABLE,
    Command,
    save_and_show_result,
    open_log,
    open_source,
    option,
    required,
)
from loadcheck.jobs import cell_loads, checks, deletes, history, partitions, retention
from loadcheck.jobs.extracts import EXTRACT_NO


def versions(spark: SparkSession, args: Namespace) -> None:
    """List the versions of a warehouse table, or read a specific version with --read."""
    if args.read is None:
        save_and_show_result(retention.list_versions(spark, args.table), args)
    else:
        save_and_show_result(retention.read_version(spark, args.table, args.read), args)


def version_changes(spark: SparkSession, args: Namespace) -> None:
    """List the rows added and removed between two versions of a table."""
    save_and_show_result(
        retention.diff_versions(spark, args.table, *args.between), args
    )


def restore_version(spark: SparkSession, args: Namespace) -> None:
    """Restore an earlier table version without copying data, and verify the row count."""
    checks.require_pass(retention.restore_version(spark, args.table, args.to))


def expire_versions(spark: SparkSession, args: Namespace) -> None:
    """Expire all but the latest versions of a table and print the unreferenced directories.

    A process deletes only data it wrote, so these directories must be removed with external storage tools.
    """
    result = retention.expire_versions(
        spark, args.table, args.keep, timedelta(hours=args.abandoned_after)
    )
    for directory in result.left:
        print(directory)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Sync a partitioned table with its source, rewriting only the partitions that differ."""
    source_df = open_source(spark, args, args.source)
    save_and_show_result(
        partitions.refresh_partitions(
            source_df, args.table, options.partitioning(args), args.location
        ),
        args,
    )


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Merge extracts into an SCD Type 2 table that tracks each key's versions and their validity intervals."""
    extracts_df = _read_extracts(spark, args)
    partition_by = options.partitioning(args) or ()
    history.load_history(
        extracts_df,
        args.table,
        args.rejects,
        args.key,
        args.changed_at,
        args.run_id,
        partition_by,
    )


def load_claims(spark: SparkSession, args: Namespace) -> None:
    """Load new claims from the log, join claimants as of the message time, and correct earlier claims.

    The source contains the person records delivered since the last run.
    """
    message_log = open_log(spark, args)
    people_df = _read_extracts(spark, args)
    history.load_claims_as_of(
        message_log, args.topics, people_df, args.table, args.rejects, args.run_id
    )


def load_cells(spark: SparkSession, args: Namespace) -> None:
    """Load a relational source into a wide-column table and verify its row count."""
    mapping = cell_loads.CellMapping(
        args.key, dict(args.cells), args.key_prefix, args.changed_at
    )
    checks.require_pass(
        cell_loads.load_cells(
            open_source(spark, args, args.source), args.table, mapping, args.rejects
        )
    )


def propagate_deletes(spark: SparkSession, args: Namespace) -> None:
    """Propagate source deletes to the warehouse table, the wide-column copy and the claim store.

    If directories written by earlier processes may still contain deleted rows, the run fails and lists them.
    """
    source_df = open_source(spark, args, args.source)
    targets = deletes.DeletionTargets(
        args.table, args.wide, args.claims, args.key_prefix
    )
    result = deletes.propagate_deletes(
        source_df, args.key, targets, args.report_table, args.run_id, args.max_share
    )
    result.report.show()
    if result.lingering:
        raise checks.CheckFailed(
            "\n".join(["these folders remain to be deleted:", *result.lingering])
        )


def _read_extracts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read source extracts, defaulting the extract number to 0 if the column is missing."""
    source_df = open_source(spark, args, args.source)
    return (
        source_df
        if EXTRACT_NO in source_df.columns
        else source_df.withColumn(EXTRACT_NO, lit(0))
    )


_SOURCE_TARGET_OPTIONS = [SOURCE, TABLE, options.database]
_REJECTS = required("--rejects", "the table for the rows that cannot be loaded")
_CHANGED_AT_HELP = "the timestamp column that tells when a row last changed"
_KEY_PREFIX = option(
    "--key-prefix",
    "what precedes the id in a row key (default: %(default)s)",
    default="r",
)

COMMANDS = [
    Command(
        versions,
        [TABLE, option("--read", "the number of a version", type=int), options.output],
    ),
    Command(
        version_changes,
        [
            TABLE,
            required("--between", "two version numbers", nargs=2, type=int),
            options.output,
        ],
    ),
    Command(
        restore_version, [TABLE, required("--to", "the number of a version", type=int)]
    ),
    Command(
        expire_versions,
        [
            TABLE,
            required("--keep", "how many versions stay readable", type=int),
            option(
                "--abandoned-after",
                "idle hours that end a load (default: %(default)s)",
                type=float,
                default=24,
            ),
        ],
    ),
    Command(
        refresh,
        [
            *_SOURCE_TARGET_OPTIONS,
            options.PARTITION_BY,
            options.LOCATION,
            options.output,
        ],
    ),
    Command(
        load_history,
        [
            *_SOURCE_TARGET_OPTIONS,
            KEY,
            required("--changed-at", _CHANGED_AT_HELP),
            _REJECTS,
            RUN_ID,
            options.PARTITION_BY,
        ],
    ),
    Command(
        load_claims,
        [
            *_SOURCE_TARGET_OPTIONS,
            options.TOPICS,
            _REJECTS,
            RUN_ID,
            options.message_log,
        ],
    ),
    Command(
        load_cells,
        [
            *_SOURCE_TARGET_OPTIONS,
            KEY,
            required(
                "--cells",
                "COLUMN=FAMILY:QUALIFIER for each column",
                nargs="+",
                type=options.key_and_value,
            ),
            option("--changed-at", _CHANGED_AT_HELP),
            _KEY_PREFIX,
            _REJECTS,
        ],
    ),
    Command(
        propagate_deletes,
        [
            *_SOURCE_TARGET_OPTIONS,
            KEY,
            required("--wide", "the wide-column copy"),
            required("--claims", "the claim store"),
            required("--report-table", "the table to append the report to"),
            option(
                "--max-share",
                "the most that may go, as a share (default: %(default)s)",
                type=float,
                default=0.1,
            ),
            _KEY_PREFIX,
            RUN_ID,
        ],
    ),
]
