"""Scan, audit and maintenance queries for wide-column tables: ``cell_puts`` and the ``scanned_rows`` export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from loadcheck.jobs import models, store
from loadcheck.jobs.checks import require_pass
from loadcheck.operators import cells, sketches, wide_rows
from loadcheck.operators.tally import union_all
from loadcheck.schemas import CELL_KEY_COLUMNS, CELL_VERSION_COLUMNS
from loadcheck.sources import dataset
from loadcheck.sources.cell_table import (
    CellTable,
    ensure_cell_table,
    collect_column_families,
)
from loadcheck.sources.warehouse import read_table
from loadcheck.sources.workspace import Workspace

WIDE_TABLES = ("cell_puts", "claim_store", "scanned_rows")
# Qualifiers in column family cf that every policy must have.
REQUIRED_QUALIFIERS = ("holder", "kind", "premium", "status")
# Watermark of the last incremental copy: 22 March 2025, UTC.
COPY_CUTOFF_MS = 1_742_601_600_000


def wide_table_row_count(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WIDE_TABLES
) -> DataFrame:
    """Count the non-empty rows of each wide-column table."""
    counts = {
        table: store.count_rows(dataset.read(spark, data_dir, table))
        for table in tables
    }
    return union_all(
        count_df.select(lit(table).alias("table_name"), "row_count")
        for table, count_df in counts.items()
    )


def wide_table_audit(
    spark: SparkSession, data_dir: str, table: str = "scanned_rows"
) -> DataFrame:
    """Audit a scan export for row count, duplicate keys and empty cells."""
    return store.audit(dataset.read(spark, data_dir, table))


def cell_store_audit(
    spark: SparkSession, data_dir: str, table: str = "cell_puts"
) -> DataFrame:
    """Audit the current cells of a table of puts for row count, keys that collide when decoded, and empty cells."""
    return store.audit(dataset.read(spark, data_dir, table))


def scan_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the puts into one row per key with the latest version of each cell."""
    return cells.scan_rows(_read_puts(spark, data_dir))


def put_cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all puts into a new table in two batches and return the current cells.

    The puts are split by hash so that a cell's versions arrive in different batches and out of order.
    """
    puts = _read_puts(spark, data_dir)
    table = _create_cell_table(puts)
    in_first_batch = xxhash64(*CELL_VERSION_COLUMNS) < 0
    table.append(puts.filter(in_first_batch), "first")
    table.append(puts.filter(~in_first_batch), "second")
    return table.current()


def cell_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the puts to their current versions, and report what was dropped."""
    puts = _read_puts(spark, data_dir)
    table = _create_cell_table(puts)
    table.append(puts, "copy")
    return store.compact(table)


def cell_changes_since_mark(
    spark: SparkSession, data_dir: str, mark: int = COPY_CUTOFF_MS
) -> DataFrame:
    """Return the cells added or changed after the watermark ``mark``, for an incremental copy."""
    return cells.changes_since(_read_puts(spark, data_dir), mark)


def cell_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the table's columns and profile the completeness and validity of each."""
    return cells.column_profile(_read_puts(spark, data_dir))


def rows_missing_required_cells(
    spark: SparkSession,
    data_dir: str,
    family: str = "cf",
    qualifiers: Sequence[str] = REQUIRED_QUALIFIERS,
) -> DataFrame:
    """Find the rows in which a required cell is missing or empty."""
    return cells.missing_required_cells(_read_puts(spark, data_dir), family, qualifiers)


def largest_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest rows by the byte size of their current cell values."""
    return cells.largest_rows(_read_puts(spark, data_dir))


def approx_wide_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily row key sketches and use them to estimate the distinct rows written per day and overall."""
    daily_sketches = models.save_row_sketches(
        _read_puts(spark, data_dir), Workspace(spark).table("daily_rows")
    )
    return sketches.rows_per_period(daily_sketches)


def approx_hot_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot row keys, which receive a large share of all puts."""
    return sketches.hot_row_keys(_read_puts(spark, data_dir))


def non_empty_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scanned rows that have at least one cell."""
    return wide_rows.drop_empty_rows(_read_scanned_rows(spark, data_dir))


def decode_wide_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every scanned cell as UTF-8, flagging invalid bytes instead of failing on them."""
    decoded_df = wide_rows.decode_cells(
        wide_rows.explode_cells(_read_scanned_rows(spark, data_dir))
    )
    return decoded_df.select(
        "scan_seq", "cell_no", *CELL_KEY_COLUMNS, "cell_value", "valid_utf8"
    )


def empty_wide_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null or zero-length scanned cells by their raw row key, column family and qualifier."""
    empty_cells = wide_rows.find_empty_cells(
        wide_rows.explode_cells(_read_scanned_rows(spark, data_dir))
    )
    return empty_cells.select("scan_seq", "cell_no", *CELL_KEY_COLUMNS)


def wide_row_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the non-empty scanned rows in scan order."""
    return wide_rows.with_row_ordinal(
        non_empty_wide_rows(spark, data_dir).drop("cells")
    )


def duplicate_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate row key in the scan by whether its rows have identical or conflicting cells."""
    return wide_rows.row_conflicts(_read_scanned_rows(spark, data_dir))


def wide_rows_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scanned people to a typed table with one row per key, and return the table."""
    table = Workspace(spark).table("people")
    require_pass(store.export_rows(_read_scanned_rows(spark, data_dir), table))
    return read_table(spark, table)


def _read_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read(spark, data_dir, "cell_puts")


def _read_scanned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read(spark, data_dir, "scanned_rows")


def _create_cell_table(puts: DataFrame) -> CellTable:
    return ensure_cell_table(
        puts.sparkSession,
        Workspace(puts.sparkSession).table("policies"),
        collect_column_families(puts),
    )
