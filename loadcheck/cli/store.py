"""Commands for counting, auditing and maintaining wide-column tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from loadcheck.cli import options
from loadcheck.cli.options import (
    Command,
    save_and_show_result,
    open_table,
    option,
    required,
)
from loadcheck.jobs import store
from loadcheck.jobs.checks import require_pass
from loadcheck.operators.audit import summarize
from loadcheck.sources.batched import BATCH_ID, VersionedTable
from loadcheck.sources.cell_table import CellTable


def count_rows(spark: SparkSession, args: Namespace) -> None:
    """Count the non-empty rows of wide-column tables."""
    for table in args.tables:
        print(
            f"{table}: {store.count_rows(_read_table(spark, table)).collect()[0].row_count} rows"
        )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report a wide-column table's row count, duplicate keys and empty cells."""
    findings_df = save_and_show_result(
        store.audit(_read_table(spark, args.table)), args
    )
    row_count, duplicate_key_count, empty_cell_count = summarize(findings_df).collect()[
        0
    ]
    print(
        f"{args.table}: {row_count} rows, {duplicate_key_count} repeated keys, {empty_cell_count} empty cells"
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a cell table or streaming sink table, keeping only the current rows."""
    table = VersionedTable.open(spark, args.table)
    if "cell_value" in table.read().columns:
        save_and_show_result(store.compact(table), args)
    else:
        table.compact()


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated cell table, dropping records that were re-ingested under new row keys."""
    save_and_show_result(
        store.deduplicate(_read_table(spark, args.table), args.into), args
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a cell table with missing messages from the log, regardless of its row key scheme."""
    records_df = options.open_log(spark, args).read(args.topics)
    save_and_show_result(
        store.backfill(records_df, CellTable.open(spark, args.table)), args
    )


def export_claims(spark: SparkSession, args: Namespace) -> None:
    """Export stored claims to a typed warehouse table and quarantine the remaining rows."""
    require_pass(
        store.export_claims(_read_table(spark, args.table), args.into, args.quarantine)
    )


def export_people(spark: SparkSession, args: Namespace) -> None:
    """Export scanned person records to a typed warehouse table with one row per key."""
    require_pass(store.export_rows(_read_table(spark, args.table), args.into))


def _read_table(spark: SparkSession, table: str) -> DataFrame:
    return open_table(spark, table).drop(BATCH_ID)


_WIDE_TABLE = required(
    "--table", "a catalog table or Parquet path of puts or of scanned rows"
)
_TOPICS = option("--topics", "by default all topics", nargs="+")
_INTO = required("--into", "the table to replace")

COMMANDS = [
    Command(
        count_rows,
        [
            required(
                "--tables",
                "catalog tables or Parquet paths of puts or scanned rows",
                nargs="+",
            )
        ],
    ),
    Command(audit, [_WIDE_TABLE, options.output]),
    Command(compact, [required("--table", "the table to compact"), options.output]),
    Command(deduplicate, [_WIDE_TABLE, _INTO, options.output]),
    Command(
        backfill,
        [
            required("--table", "the cell table"),
            _TOPICS,
            options.message_log,
            options.output,
        ],
    ),
    Command(
        export_claims,
        [
            _WIDE_TABLE,
            _INTO,
            required("--quarantine", "the table for rows that hold no claim"),
        ],
    ),
    Command(export_people, [_WIDE_TABLE, _INTO]),
]
