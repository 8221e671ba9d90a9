"""Commands for loading warehouse tables and reconciling them with their sources."""

from __future__ import annotations

import json
from argparse import Namespace
from functools import partial
from pathlib import Path, PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from loadcheck.cli import options
from loadcheck.cli.options import (
    KEY,
    SOURCE,
    TABLE,
    Command,
    save_and_show_result,
    open_source,
    open_table,
    option,
    required,
)
from loadcheck.jobs import checks, extracts, loads, models
from loadcheck.jobs.store import non_empty_rows
from loadcheck.operators import reconcile, sketches
from loadcheck.operators.rules import Rule
from loadcheck.sources import warehouse
from loadcheck.sources.batched import BATCH_ID, BatchedTable

# Comparison strategies, from cheapest to most thorough: (source_df, target_df, args) -> result.
_COMPARISONS = {
    "range-counts": lambda source_df, target_df, args: reconcile.counts_by_key_range(
        source_df, target_df, args.key, args.width
    ),
    "drilldown": lambda source_df, target_df, args: reconcile.mismatch_drilldown(
        source_df, target_df, args.key
    ),
    "missing-keys": lambda source_df, target_df, args: sketches.missing_keys(
        source_df, target_df, args.key
    ),
    "keys": lambda source_df, target_df, args: reconcile.key_diff(
        source_df, target_df, [args.key]
    ),
    "reload-ranges": lambda source_df, target_df, args: reconcile.reload_ranges(
        source_df, target_df, args.key
    ),
    "checksums": lambda source_df, target_df, args: reconcile.checksums_by_key_range(
        source_df, target_df, args.key, args.width
    ),
    "sample": lambda source_df, target_df, args: reconcile.sampled_check(
        source_df, target_df, args.key
    ),
    "profile": lambda source_df, target_df, args: reconcile.profile_comparison(
        source_df, target_df
    ),
    "columns": lambda source_df, target_df, args: reconcile.column_mismatches(
        source_df, target_df, args.key
    ),
    "rows": lambda source_df, target_df, args: reconcile.row_diff(source_df, target_df),
}


def check_full_load(spark: SparkSession, args: Namespace) -> None:
    """Compare the row counts of a source and its warehouse table.

    Reports each side's count, or the error if it could not be read. A check that does not pass
    fails the run only with --strict.
    """
    _report_check_results(
        spark,
        [checks.full_load_check(*_get_source_and_target_loaders(spark, args)).run()],
        args.strict,
    )


def check_incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Compare row counts above a high-water mark and fail if they do not match."""
    _report_check_results(
        spark,
        [
            checks.incremental_load_check(
                *_get_source_and_target_loaders(spark, args),
                args.key,
                args.mark,
                show=True,
            ).run()
        ],
    )


def check_suite(spark: SparkSession, args: Namespace) -> None:
    """Run a suite of row count checks, write a combined report, and fail unless all pass.

    The suite is a JSON array of objects with "name", "source" and "target". Set "key" and "mark" to
    count only rows above a high-water mark, or "wide": true to count only non-empty target rows.
    """

    def build_check(
        name: str,
        source: str,
        target: str,
        key: str | None = None,
        mark=None,
        wide: bool = False,
    ):
        read_source = partial(open_source, spark, args, source)
        read_target = partial(open_table, spark, target)
        if key:
            return checks.incremental_load_check(
                read_source, read_target, key, mark, name
            )
        return checks.CountCheck(
            name,
            read_source,
            (lambda: non_empty_rows(read_target())) if wide else read_target,
        )

    suite = [
        build_check(**check_config)
        for check_config in json.loads(args.checks.read_text())
    ]
    _report_check_results(spark, checks.run_checks(spark, suite, args.report_table))


def compare(spark: SparkSession, args: Namespace) -> None:
    """Report the differences between a warehouse table and its source."""
    source_df, target_df = (
        loader() for loader in _get_source_and_target_loaders(spark, args)
    )
    save_and_show_result(_COMPARISONS[args.by](source_df, target_df, args), args)


def full_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a warehouse table with all source rows and verify the row count."""
    source_df = open_source(spark, args, args.source)
    _report_check_results(
        spark,
        [
            loads.full_load(
                source_df,
                args.table,
                args.location,
                partition_by=options.partitioning(args),
            )
        ],
    )


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories of superseded table versions, which can be deleted once they have no readers."""
    for directory in warehouse.list_superseded_dirs(spark, args.table):
        print(directory)


def load_tables(spark: SparkSession, args: Namespace) -> None:
    """Run a full load of each source into a table of the same name, continuing on failure."""
    table_names = [
        PurePosixPath(source).stem if "/" in source else source.rpartition(".")[2]
        for source in args.sources
    ]
    if len(set(table_names)) < len(table_names):
        raise ValueError(
            f"two sources would be loaded into the same table: {table_names}"
        )
    source_loaders = {
        name: partial(open_source, spark, args, source)
        for name, source in zip(table_names, args.sources)
    }
    _report_check_results(
        spark, loads.load_tables(spark, source_loaders, args.database, args.run_id)
    )


def incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Append source rows above the warehouse table's maximum key and verify their count."""
    _report_check_results(
        spark,
        [
            loads.incremental_load(
                open_source(spark, args, args.source), args.table, args.key
            )
        ],
    )


def load_extracts(spark: SparkSession, args: Namespace) -> None:
    """Load pending extracts in order, appending only rows above the table's current maximum key."""
    extracts_df = open_source(spark, args, args.source)
    table = BatchedTable.ensure(
        spark, args.table, extracts_df.drop(extracts.EXTRACT_NO).schema
    )
    if args.initial:
        table.append(open_table(spark, args.initial), "initial")
    save_and_show_result(
        extracts.load_extracts(extracts_df, table, args.journal, args.key).orderBy(
            extracts.EXTRACT_NO
        ),
        args,
    )


def merge_extracts(spark: SparkSession, args: Namespace) -> None:
    """Upsert extracts into a warehouse table, keeping the latest row per key."""
    extracts.merge_extracts(
        open_source(spark, args, args.source),
        args.table,
        args.rejects,
        args.key,
        args.newer_by,
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Reload the keys whose warehouse rows differ from the source."""
    save_and_show_result(
        loads.repair(open_source(spark, args, args.source), args.table, args.key), args
    )


def control_totals(spark: SparkSession, args: Namespace) -> None:
    """Reconcile monthly row counts and amount totals, and fail on any mismatch."""
    source_df, target_df = (
        loader() for loader in _get_source_and_target_loaders(spark, args)
    )
    _require_all_pass(
        save_and_show_result(
            reconcile.control_totals(source_df, target_df, args.date, args.amount), args
        ),
        "period",
    )


def learn_rules(spark: SparkSession, args: Namespace) -> None:
    """Learn validation rules from a trusted source and save them."""
    rules = [Rule(*rule_spec.rsplit(":", 1)) for rule_spec in args.rules]
    models.learn_rules(open_source(spark, args, args.source), rules, args.model)


def check_rules(spark: SparkSession, args: Namespace) -> None:
    """Count rows that violate the saved validation rules, and fail if there are any."""
    _require_all_pass(
        save_and_show_result(
            models.check_rules(open_table(spark, args.table), args.model), args
        ),
        "rule_name",
    )


def _require_all_pass(report: DataFrame, name: str) -> None:
    failed_checks = sorted(
        row[name] for row in report.filter("status <> 'pass'").collect()
    )
    if failed_checks:
        raise checks.CheckFailed(", ".join(failed_checks))


def _get_source_and_target_loaders(
    spark: SparkSession, args: Namespace
) -> tuple[checks.Loader, checks.Loader]:
    return partial(open_source, spark, args, args.source), lambda: open_table(
        spark, args.table
    ).drop(BATCH_ID)


def _report_check_results(
    spark: SparkSession, results: list[checks.CheckResult], strict: bool = True
) -> None:
    checks.report(spark, results).show(len(results), truncate=False)
    if strict:
        checks.require_pass(*results)


_MODEL = required("--model", "the start of the names of the tables that hold the rules")
_RULES = required("--rules", "COLUMN:range, COLUMN:length or COLUMN:known", nargs="+")
_SOURCE_TARGET_OPTIONS = [SOURCE, TABLE, options.database]

COMMANDS = [
    Command(
        check_full_load,
        [
            *_SOURCE_TARGET_OPTIONS,
            option("--strict", "fail unless the check passes", action="store_true"),
        ],
    ),
    Command(
        check_incremental_load,
        [
            *_SOURCE_TARGET_OPTIONS,
            KEY,
            required("--mark", "only keys strictly above it count"),
        ],
    ),
    Command(
        check_suite,
        [
            required("--checks", "the JSON file that lists the checks", type=Path),
            required("--report-table", "the table to overwrite with the report"),
            options.database,
        ],
    ),
    Command(
        compare,
        [
            *_SOURCE_TARGET_OPTIONS,
            KEY,
            required("--by", "what to compare", choices=list(_COMPARISONS)),
            option(
                "--width",
                "keys per range (default: %(default)s)",
                type=int,
                default=100,
            ),
            options.output,
        ],
    ),
    Command(
        full_load, [*_SOURCE_TARGET_OPTIONS, options.LOCATION, options.PARTITION_BY]
    ),
    Command(superseded, [TABLE]),
    Command(
        load_tables,
        [
            required("--sources", "the tables to load", nargs="+"),
            required("--database", "the warehouse database"),
            options.RUN_ID,
            options.database,
        ],
    ),
    Command(incremental_load, [*_SOURCE_TARGET_OPTIONS, KEY]),
    Command(
        load_extracts,
        [
            *_SOURCE_TARGET_OPTIONS,
            KEY,
            required("--journal", "the table that keeps each load's mark and counts"),
            option("--initial", "rows that the table starts with"),
            options.output,
        ],
    ),
    Command(
        merge_extracts,
        [
            *_SOURCE_TARGET_OPTIONS,
            KEY,
            required(
                "--newer-by", "the columns that tell the newer of two rows", nargs="+"
            ),
            required("--rejects", "the table for rows without a key"),
        ],
    ),
    Command(repair, [*_SOURCE_TARGET_OPTIONS, KEY, options.output]),
    Command(
        control_totals,
        [
            *_SOURCE_TARGET_OPTIONS,
            required("--date", "the date column"),
            required("--amount", "the column to total"),
            options.output,
        ],
    ),
    Command(learn_rules, [SOURCE, _MODEL, _RULES, options.database]),
    Command(check_rules, [TABLE, _MODEL, options.output]),
]
