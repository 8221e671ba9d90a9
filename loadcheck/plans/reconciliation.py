"""Reconciliation of the warehouse table ``people_copy`` against its source ``people``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from loadcheck.jobs import models
from loadcheck.jobs.store import PEOPLE_CELLS
from loadcheck.operators import reconcile, sketches, wide_rows
from loadcheck.operators.duplicates import find_duplicate_keys
from loadcheck.operators.rules import Rule
from loadcheck.sources import dataset
from loadcheck.sources.workspace import Workspace

KEY = "people_id"
RANGE_WIDTH = 100

PEOPLE_RULES = (
    Rule("balance", "range"),
    Rule("joined", "range"),
    Rule("updated_at", "range"),
    Rule("full_name", "length"),
    Rule("email", "length"),
    Rule("city", "known"),
)


def load_counts_by_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per range of 100 keys, to show where a load dropped or duplicated rows."""
    return reconcile.counts_by_key_range(
        *_read_source_and_target(spark, data_dir), KEY, RANGE_WIDTH
    )


def load_checksums_by_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target checksums per range of 100 keys."""
    return reconcile.checksums_by_key_range(
        *_read_source_and_target(spark, data_dir), KEY, RANGE_WIDTH
    )


def load_mismatch_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down into a count mismatch, from ranges of a million keys to individual keys."""
    return reconcile.mismatch_drilldown(*_read_source_and_target(spark, data_dir), KEY)


def load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and balance totals by ``joined`` month and overall."""
    return reconcile.control_totals(
        *_read_source_and_target(spark, data_dir), "joined", "balance"
    )


def load_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose row counts differ between source and target."""
    return reconcile.key_diff(*_read_source_and_target(spark, data_dir), [KEY])


def load_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff full rows to catch mismatches that row count checks miss."""
    return reconcile.row_diff(*_read_source_and_target(spark, data_dir))


def load_column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level mismatches with their source and target values."""
    return reconcile.column_mismatches(*_read_source_and_target(spark, data_dir), KEY)


def load_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the null, empty and distinct counts of every column."""
    return reconcile.profile_comparison(*_read_source_and_target(spark, data_dir))


def load_reload_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the missing keys into ranges to reload."""
    return reconcile.reload_ranges(*_read_source_and_target(spark, data_dir), KEY)


def sampled_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of incorrectly loaded keys from the same 10% key sample of source and target."""
    return reconcile.sampled_check(*_read_source_and_target(spark, data_dir), KEY)


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for missing keys with a Bloom filter of the warehouse's keys."""
    return sketches.missing_keys(*_read_source_and_target(spark, data_dir), KEY)


def learned_load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn validation rules from the source, save them, and count the warehouse rows that violate them."""
    source_df, target_df = _read_source_and_target(spark, data_dir)
    rules_table = Workspace(spark).table("people_rules")
    models.learn_rules(source_df, PEOPLE_RULES, rules_table)
    return models.check_rules(target_df, rules_table)


def duplicate_key_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the warehouse table, listing every occurrence after the first."""
    order_by = ["updated_at", "balance"]
    target_df = dataset.read(spark, data_dir, "people_copy").select(KEY, *order_by)
    return find_duplicate_keys(target_df, [KEY], order_by).select(
        KEY, "occurrence", *order_by
    )


def source_wide_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source by key with its wide-column copy, whose row keys are the ID prefixed with 'r'."""
    source_df, scanned_df = (
        dataset.read(spark, data_dir, name) for name in ("people", "scanned_rows")
    )
    return wide_rows.compare_with_source(source_df, scanned_df, _wide_row_key())


def wide_copy_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cell mismatches between the source and its wide-column copy, which row count checks miss."""
    source_df, scanned_df = (
        dataset.read(spark, data_dir, name) for name in ("people", "scanned_rows")
    )
    expected_df = source_df.select(_wide_row_key().alias("row_key"), *PEOPLE_CELLS)
    return reconcile.column_mismatches(
        expected_df, wide_rows.pivot_cells(scanned_df, PEOPLE_CELLS), "row_key"
    )


def _wide_row_key() -> Column:
    return concat(lit("r"), col(KEY).cast("string")).cast("binary")


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return dataset.read(spark, data_dir, "people"), dataset.read(
        spark, data_dir, "people_copy"
    )
