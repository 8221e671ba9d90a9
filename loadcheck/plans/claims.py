"""Checks and exports for ``claim_store``, the wide-column table of ingested claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcheck import schemas
from loadcheck.jobs import store
from loadcheck.jobs.checks import require_pass
from loadcheck.operators import cells, claims, sketches, stored_messages
from loadcheck.sources import dataset
from loadcheck.sources.cell_table import ensure_cell_table, collect_column_families
from loadcheck.sources.warehouse import read_table
from loadcheck.sources.workspace import Workspace

# Row key prefixes: midnight UTC on 7 and 8 March 2025, in epoch milliseconds.
START_KEY = b"1741305600000"
STOP_KEY = b"1741392000000"


def claim_delivery_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each claim from the API payloads through the log to the store, to locate data loss."""
    return claims.delivery_trace(
        *_read(spark, data_dir, "api_payloads", "topic_records", "claim_store")
    )


def topic_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log and the store by content to find missing, corrupted and duplicated messages."""
    return stored_messages.reconcile_with_log(
        *_read(spark, data_dir, "topic_records", "claim_store")
    )


def ingest_store_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-to-store lag and the number of messages never stored, per day."""
    return stored_messages.store_lag(
        *_read(spark, data_dir, "topic_records", "claim_store")
    )


def claims_without_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who are referenced by claims but missing from the warehouse."""
    return claims.claims_without_person(
        *_read(spark, data_dir, "topic_records", "people", "people_copy")
    )


def claims_table_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored claims to a typed table, quarantine the other rows, and return the table."""
    workspace = Workspace(spark)
    table = workspace.table("claims")
    require_pass(
        store.export_claims(
            _read_claim_store(spark, data_dir), table, workspace.table("quarantine")
        )
    )
    return read_table(spark, table)


def stored_claim_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit null fields inside stored messages, which the empty-cell check cannot detect."""
    return claims.field_audit(_read_claim_store(spark, data_dir))


def stored_row_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every row key is well formed and that its hash still matches the stored message."""
    return stored_messages.row_key_problems(_read_claim_store(spark, data_dir))


def claim_store_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the store without the duplicates that reruns wrote under new keys, and return the resulting rows."""
    return store.deduplicate(
        _read_claim_store(spark, data_dir), Workspace(spark).table("claim_store")
    )


def claim_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing messages from the log into a copy of the store, and return the new puts."""
    puts = _read_claim_store(spark, data_dir)
    families = {schemas.MESSAGE_FAMILY, *collect_column_families(puts)}
    table = ensure_cell_table(
        spark, Workspace(spark).table("claim_store"), sorted(families)
    )
    table.append(puts, "copy")
    return store.backfill(dataset.read(spark, data_dir, "topic_records"), table)


def row_key_range_scan(
    spark: SparkSession, data_dir: str, start: bytes = START_KEY, stop: bytes = STOP_KEY
) -> DataFrame:
    """Scan a row key range. The default range covers one day of stored messages."""
    return cells.scan_range(_read_claim_store(spark, data_dir), start, stop).drop("seq")


def approx_row_key_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split keys that divide the store into 16 balanced ranges, for parallel scans and bulk loads."""
    return sketches.row_key_splits(_read_claim_store(spark, data_dir))


def _read_claim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read(spark, data_dir, "claim_store")


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [dataset.read(spark, data_dir, table) for table in tables]
