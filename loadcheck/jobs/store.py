"""Count, audit, clean and export wide-column tables.

A table is passed either as puts or as exported scan rows, which have a ``cells`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from loadcheck.functions.names import generate_unique_id
from loadcheck.functions.text import byte_length
from loadcheck.jobs.checks import CheckResult, compare_counts
from loadcheck.operators import cells, wide_rows
from loadcheck.operators.audit import audit_puts, audit_scan
from loadcheck.operators.claims import TABLE_FIELDS, with_claim_fields
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.messages import records_to_cells
from loadcheck.operators.stored_messages import (
    deduplicate_messages,
    stored_messages,
    unstored_records,
)
from loadcheck.operators.tables import row_count
from loadcheck.operators.tally import union_all
from loadcheck.runtime import materialize
from loadcheck.sources import warehouse
from loadcheck.sources.cell_table import (
    CellTable,
    ensure_cell_table,
    collect_column_families,
)


def _as_amount(text: Column) -> Column:
    return when(
        text.rlike(r"\A-?[0-9]{1,10}\.[0-9]{2}\z"), text.try_cast("decimal(12, 2)")
    )


def _as_date(text: Column) -> Column:
    return when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (text >= "1600"),
        text.try_cast("date"),
    )


def _as_text(text: Column) -> Column:
    return text


# Maps each column name to (source cell, parser). Malformed values are parsed as null.
PEOPLE_CELLS = {
    "full_name": ("info:name", _as_text),
    "email": ("info:email", _as_text),
    "city": ("info:city", _as_text),
    "balance": ("acct:balance", _as_amount),
    "joined": ("acct:joined", _as_date),
}


def non_empty_rows(df: DataFrame) -> DataFrame:
    """Return one row for each row that a table scan would produce."""
    return (
        wide_rows.drop_empty_rows(df)
        if "cells" in df.columns
        else cells.distinct_row_keys(df)
    )


def count_rows(df: DataFrame) -> DataFrame:
    """Count a table's non-empty rows, not its cells or versions."""
    return row_count(non_empty_rows(df))


def audit(df: DataFrame) -> DataFrame:
    """Report a table's row count, duplicate keys and empty cells."""
    return audit_scan(df) if "cells" in df.columns else audit_puts(df)


def compact(table: CellTable) -> DataFrame:
    """Keep only the current put for each cell, and report what was dropped and retained per column family.

    The pre-compaction version remains readable until it expires.
    """
    stats_before_df = materialize(
        cells.distinct_puts(table.read())
        .groupBy("col_family")
        .agg(
            F.sum("count").alias("put_count"),
            count("*").alias("distinct_count"),
            F.sum(col("count") * col("bytes")).alias("bytes_before"),
        )
    )
    warehouse.record_current_version(table.spark, table.name)
    table.compact()
    retained_aggs = [
        count("*").alias("kept_count"),
        F.sum(byte_length("cell_value")).alias("bytes_after"),
    ]
    return stats_before_df.join(
        table.read().groupBy("col_family").agg(*retained_aggs), "col_family", "left"
    ).select(
        "col_family",
        "put_count",
        (col("put_count") - col("distinct_count")).alias("repeated_count"),
        (col("distinct_count") - col("kept_count")).alias("superseded_count"),
        "kept_count",
        "bytes_before",
        "bytes_after",
    )


def deduplicate(puts: DataFrame, target_table: str) -> DataFrame:
    """Write all puts for the first occurrence of each message to a cell table, and return the deduplicated rows.

    The target table's existing contents are replaced, so it may be the table that ``puts`` reads from.
    """
    deduplicated_df = materialize(deduplicate_messages(puts))
    target = ensure_cell_table(
        puts.sparkSession, target_table, collect_column_families(puts)
    )
    previous_batch_ids = target.batch_ids()
    target.append(
        lookup_join(puts, deduplicated_df.select("row_key"), ["row_key"], "semi"),
        generate_unique_id("deduplicated"),
    )
    target.detach(previous_batch_ids)
    return deduplicated_df


def backfill(records: DataFrame, table: CellTable) -> DataFrame:
    """Append one copy of each logged message that is missing from a multi-topic table, and return the new puts.

    Row keys are suffixed with topic, partition and offset, so they cannot overwrite an existing row.
    """
    missing_df = unstored_records(records, table.read())
    batch_id = generate_unique_id("backfill")
    table.append(
        records_to_cells(
            missing_df, suffix=["topic", "partition_id", "msg_offset"]
        ).drop("topic"),
        batch_id,
    )
    return table.read_batch(batch_id)


def export_claims(puts: DataFrame, table: str, quarantine_table: str) -> CheckResult:
    """Overwrite ``table`` with the stored claims as typed rows, and ``quarantine_table`` with all other rows.

    The check compares the source row count with the combined row count of both output tables.
    """
    spark = puts.sparkSession
    is_rejected = col("rejection").isNotNull()
    parsed_df = with_claim_fields(stored_messages(puts), "message")
    claims_df = materialize(
        parsed_df.withColumn("message", when(is_rejected, col("message")))
    )
    warehouse.overwrite_table(
        claims_df.filter(~is_rejected).select("row_key", "stored_ms", *TABLE_FIELDS),
        table,
    )
    rejected_df = (
        claims_df.filter(is_rejected)
        .select("row_key", "message", "rejection")
        .toDF("row_key", "cell_value", "reason")
    )
    warehouse.overwrite_table(rejected_df, quarantine_table)
    written_df = union_all(
        warehouse.read_table(spark, name).select("row_key")
        for name in (table, quarantine_table)
    )
    return compare_counts(table, cells.distinct_row_keys(puts), written_df)


def export_rows(scan_df: DataFrame, table: str, columns=PEOPLE_CELLS) -> CheckResult:
    """Overwrite ``table`` with one typed row per scanned key, and check its row count against the non-empty keys."""
    warehouse.overwrite_table(wide_rows.pivot_cells(scan_df, columns), table)
    keys_df = cells.distinct_row_keys(wide_rows.drop_empty_rows(scan_df))
    return compare_counts(
        table, keys_df, warehouse.read_table(scan_df.sparkSession, table)
    )
