"""Propagate deletes from the source to every downstream table that holds the deleted people's data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, zeroifnull

from loadcheck import schemas
from loadcheck.functions.names import column
from loadcheck.jobs.checks import CheckFailed, collect_counts
from loadcheck.jobs.retention import expire_versions, list_stale_folders
from loadcheck.operators.cells import is_cell
from loadcheck.operators.claims import claim_field, with_record
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.reconcile import checksums
from loadcheck.operators.tables import row_count
from loadcheck.operators.tally import count_by_side, union_all
from loadcheck.runtime import (
    materialize,
    releasing_scratch,
    side_by_side,
    repartition_small_input,
)
from loadcheck.sources import warehouse
from loadcheck.sources.batched import BatchedTable
from loadcheck.sources.ledger import Ledger

_COUNT_COLUMNS = ("warehouse_rows", "wide_rows", "claim_rows", "claim_puts")


@dataclass(frozen=True)
class DeletionTargets:
    """The downstream tables that hold personal data.

    ``warehouse`` has the source's key column. In ``wide``, ``row_key`` is ``row_key_prefix`` followed by the ID.
    ``claims`` stores puts, and a row belongs to every ``people_id`` found in any version of its message.
    """

    warehouse: str
    wide: str
    claims: str
    row_key_prefix: str = "r"


@dataclass(frozen=True)
class DeletionResult:
    """Deletion counts per ID, plus directories that this process may not delete but that could still hold the data."""

    report: DataFrame
    lingering: list[str]


def propagate_deletes(
    source: DataFrame,
    key: str,
    copies: DeletionTargets,
    report_table: str,
    run_id: str,
    max_share: float = 1.0,
) -> DeletionResult:
    """Delete IDs that are in the warehouse but not in the source from all target tables, including old versions.

    The keys to delete, the report and a checksum of the remaining rows are persisted before any table changes.
    A restart therefore finishes the outstanding tables with the same report, and no other writer may modify them
    in the meantime. Only partitions with deleted rows are rewritten. A table's earlier versions are expired once
    its checksum matches; a mismatch raises ``CheckFailed``. The report contains only IDs and counts and is
    appended to ``report_table``. Because a truncated source looks like a mass deletion, a run that would delete
    more than ``max_share`` of the warehouse rows raises ``CheckFailed`` without changing anything.
    """
    spark = source.sparkSession
    ledger = Ledger.of_table(spark, copies.warehouse, "deletes")
    # The warehouse is processed last, so a new run also picks up deletes left over from an interrupted one.
    run = ledger.begin(
        run_id,
        lambda _last_run: _plan_deletes(ledger, source, key, copies, max_share),
        in_turn=False,
    )
    reports = BatchedTable.ensure(
        spark, report_table, spark.read.parquet(run.plan["report"]).schema
    )
    if not run.is_finished:
        for step in run.plan["steps"]:
            _remove(
                spark,
                step["table"],
                spark.read.parquet(step["keys"]),
                step["remaining"],
                run_id,
            )
        reports.attach(run_id, run.plan["report"])
        run.finish()
    stale_folders = [
        folder
        for step in run.plan["steps"]
        for folder in list_stale_folders(spark, step["table"])
    ]
    return DeletionResult(reports.read_batch(run_id), stale_folders)


@releasing_scratch()
def _plan_deletes(
    ledger: Ledger,
    source: DataFrame,
    key: str,
    copies: DeletionTargets,
    max_share: float,
) -> dict:
    spark = source.sparkSession
    warehouse_df, wide_df, claim_puts_df = (
        warehouse.read_table(spark, name)
        for name in (copies.warehouse, copies.wide, copies.claims)
    )
    counts_df = count_by_side(
        {"source_rows": source, "warehouse_rows": warehouse_df}, [key]
    )
    deleted_df = materialize(
        counts_df.filter(column(key).isNotNull() & (col("source_rows") == 0)).drop(
            "source_rows"
        )
    )
    if max_share < 1:
        delete_count, total_count = collect_counts(
            deleted_df.agg(zeroifnull(F.sum("warehouse_rows"))), row_count(warehouse_df)
        )
        if delete_count > max_share * total_count:
            raise CheckFailed(
                f"{delete_count} of the {total_count} rows of {copies.warehouse} would go; is the source complete?"
            )

    wide_key = concat(lit(copies.row_key_prefix), column(key).cast("string")).cast(
        "binary"
    )
    wide_keys_df = deleted_df.select(wide_key.alias("row_key"), column(key))
    messages_df = repartition_small_input(
        claim_puts_df.filter(is_cell(schemas.MESSAGE_FAMILY, schemas.MESSAGE_QUALIFIER))
    )
    claim_owners_df = with_record(messages_df, "cell_value").select(
        "row_key", claim_field("people_id").alias(key)
    )
    claim_keys_df = materialize(
        lookup_join(claim_owners_df, deleted_df, [key], "semi").distinct()
    )

    delete_count_dfs = [
        deleted_df,
        _count_rows_per_id(wide_df, wide_keys_df).withColumnRenamed(
            "count", "wide_rows"
        ),
        _count_rows_per_id(claim_puts_df, claim_keys_df)
        .withColumnRenamed("count", "claim_puts")
        .withColumn("claim_rows", lit(1)),
    ]
    report_df = (
        union_all(delete_count_dfs)
        .groupBy(column(key))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )

    def plan_step(table: str, keys: DataFrame) -> dict:
        remaining_df = lookup_join(
            warehouse.read_table(spark, table), keys, keys.columns, "anti"
        )
        return {
            "table": table,
            "keys": ledger.keep(keys),
            "remaining": _checksum(remaining_df),
        }

    delete_keys_by_table = {
        copies.claims: claim_keys_df.select("row_key"),
        copies.wide: wide_keys_df.select("row_key"),
        copies.warehouse: deleted_df.select(column(key)),
    }
    return {
        "report": ledger.keep(report_df),
        "steps": side_by_side(
            spark, lambda item: plan_step(*item), delete_keys_by_table.items()
        ),
    }


def _count_rows_per_id(rows: DataFrame, key_to_id_df: DataFrame) -> DataFrame:
    """Return the row ``count`` for each row key in ``key_to_id_df``, paired with each ID that the key maps to."""
    matched_df = lookup_join(
        rows.select("row_key"), key_to_id_df.select("row_key"), ["row_key"], "semi"
    )
    return (
        matched_df.groupBy("row_key")
        .count()
        .join(key_to_id_df, "row_key")
        .drop("row_key")
    )


def _remove(
    spark: SparkSession, table: str, keys: DataFrame, remaining: list, run_id: str
) -> None:
    """Delete the rows matching ``keys``, verify by checksum that exactly those are gone, and expire old versions."""
    df = warehouse.read_table(spark, table)
    to_delete_df = lookup_join(df, keys, keys.columns, "semi")
    if not to_delete_df.isEmpty():
        warehouse.replace_partitions(
            table,
            to_delete_df,
            lambda filter_partitions: lookup_join(
                filter_partitions(df), keys, keys.columns, "anti"
            ),
            run_id,
        )
    if _checksum(warehouse.read_table(spark, table)) != remaining:
        raise CheckFailed(
            f"{table} does not hold exactly the rows of the people who remain"
        )
    expire_versions(spark, table, keep=1)


def _checksum(rows: DataFrame) -> list:
    return list(checksums(rows).first())
