"""Maintenance queries that sync copies of ``people`` with the source: refresh, history, bulk load, deletes, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    substring_index,
    zeroifnull,
)

from loadcheck.functions.json_values import allow_duplicate_keys
from loadcheck.jobs import retention
from loadcheck.jobs.cell_loads import CellMapping, load_cells
from loadcheck.jobs.checks import require_pass
from loadcheck.jobs.deletes import DeletionTargets, propagate_deletes
from loadcheck.jobs.extracts import EXTRACT_NO
from loadcheck.jobs.history import POSITION_COLUMNS, load_claims_as_of, load_history
from loadcheck.jobs.partitions import (
    KEY_RANGE,
    build_key_range_partitioning,
    refresh_partitions,
)
from loadcheck.jobs.store import PEOPLE_CELLS
from loadcheck.operators.tally import union_all
from loadcheck.plans.loads import KEY
from loadcheck.runtime import materialize, releasing_scratch, create_small_df
from loadcheck.sources import dataset
from loadcheck.sources.cell_table import (
    CellTable,
    ensure_cell_table,
    collect_column_families,
)
from loadcheck.sources.message_log import TableLog
from loadcheck.sources.warehouse import overwrite_table, read_table
from loadcheck.sources.workspace import Workspace

JOIN_MONTH_PARTITIONING = {
    "period": "coalesce(date_format(joined, 'yyyy-MM'), 'unknown')"
}
PEOPLE_CELL_MAPPING = CellMapping(
    KEY, {name: cell for name, (cell, _) in PEOPLE_CELLS.items()}, "r", "updated_at"
)

_READ_BACK_SCHEMA = "version int, readable_count bigint, balance_total decimal(38, 2)"


def expire_table_versions(
    spark: SparkSession, data_dir: str, keep: int = 3
) -> DataFrame:
    """Write one table version per extract, expire all but the latest ``keep``, and read back the retained versions."""
    table = Workspace(spark).table("people")
    versions = create_small_df(spark, [], retention.VERSIONS_SCHEMA)
    if _load_extracts_as_versions(
        dataset.read(spark, data_dir, "people_extracts"), table
    ):
        retention.expire_versions(spark, table, keep)
        versions = retention.list_versions(spark, table)

    version_stats = [create_small_df(spark, [], _READ_BACK_SCHEMA)]
    for retained in versions.filter(col("state") != "expired").collect():
        balance_total = zeroifnull(F.sum(col("balance").cast("decimal(38, 2)")))
        stats_df = retention.read_version(spark, table, retained.version).agg(
            lit(retained.version), count("*"), balance_total
        )
        version_stats.append(stats_df.toDF(*version_stats[0].columns))
    return versions.join(union_all(version_stats), "version", "left").select(
        substring_index("run_id", "_", -1).cast("int").alias(EXTRACT_NO),
        "state",
        col("written_rows").alias("loaded_count"),
        "readable_count",
        "balance_total",
    )


def partitioned_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse table partitioned by month and report the action taken on each partition."""
    table = Workspace(spark).table("people")
    refresh_partitions(
        dataset.read(spark, data_dir, "people_copy"), table, JOIN_MONTH_PARTITIONING
    )
    return refresh_partitions(dataset.read(spark, data_dir, "people"), table)


def table_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a partitioned warehouse table and return the rows added and removed in the new version."""
    table = _create_refreshed_table(spark, data_dir, "people_copy", "people")
    return retention.diff_versions(
        spark, table, 1, _get_current_version(spark, table)
    ).select("row.*", "change", "copies")


def restore_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a refresh from a faulty copy by restoring the previous version, and return the table."""
    table = _create_refreshed_table(spark, data_dir, "people", "people_copy")
    require_pass(retention.restore_version(spark, table, 1))
    return read_table(spark, table)


def load_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history of ``people`` from the warehouse copy and two batches of extracts."""
    workspace = Workspace(spark)
    table = workspace.table("people_history")
    batches = _get_extract_batches(spark, data_dir)
    partitioning = build_key_range_partitioning(batches[0], KEY)
    for batch_no, batch_df in enumerate(batches):
        load_history(
            batch_df,
            table,
            workspace.table("rejects"),
            KEY,
            "updated_at",
            f"load-{batch_no}",
            partitioning,
        )
    return read_table(spark, table).drop(KEY_RANGE)


def load_claims_with_person_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load claims joined to their claimant as of the message time, then correct them from late-arriving extracts."""
    allow_duplicate_keys(spark)
    workspace = Workspace(spark)
    log = TableLog(spark, workspace.table("message_log")).mount(
        dataset.table_path(data_dir, "topic_records")
    )
    table, (snapshot_df, early_df, late_df) = workspace.table(
        "claims"
    ), _get_extract_batches(spark, data_dir)
    for batch_no, people in enumerate([snapshot_df.unionByName(early_df), late_df]):
        load_claims_as_of(
            log,
            None,
            people.drop("joined"),
            table,
            workspace.table("quarantine"),
            f"load-{batch_no}",
        )
    person_columns = ["full_name", "email", "city", "balance", "updated_at"]
    return read_table(spark, table).select(
        *POSITION_COLUMNS, "claim_id", KEY, *person_columns, "outcome"
    )


def bulk_load_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the source into a wide-column table, validate the row count, and return the current cells."""
    workspace = Workspace(spark)
    table = workspace.table("people")
    source_df = dataset.read(spark, data_dir, "people")
    require_pass(
        load_cells(source_df, table, PEOPLE_CELL_MAPPING, workspace.table("rejects"))
    )
    return CellTable.open(spark, table).current().drop("seq")


def propagate_source_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete people missing from the source from three target tables and report the deletion counts."""
    workspace = Workspace(spark)
    targets = DeletionTargets(
        *map(workspace.table, ("people", "wide_people", "claims"))
    )
    overwrite_table(dataset.read(spark, data_dir, "people_copy"), targets.warehouse)
    overwrite_table(dataset.read(spark, data_dir, "scanned_rows"), targets.wide)
    puts = dataset.read(spark, data_dir, "claim_store")
    ensure_cell_table(spark, targets.claims, collect_column_families(puts)).append(
        puts, "initial"
    )
    source_df = dataset.read(spark, data_dir, "people")
    return propagate_deletes(
        source_df, KEY, targets, workspace.table("deletions"), "first"
    ).report


@releasing_scratch()
def _load_extracts_as_versions(extracts: DataFrame, table: str) -> int:
    """Write one version per extract and return the count. Partitioning once lets each load scan only its extract."""
    extracts = materialize(extracts, [EXTRACT_NO])
    extract_numbers = sorted(
        row[0] for row in extracts.select(EXTRACT_NO).distinct().collect()
    )
    for extract_no in extract_numbers:
        overwrite_table(
            extracts.filter(col(EXTRACT_NO) == extract_no).drop(EXTRACT_NO),
            table,
            run_id=f"extract_{extract_no}",
        )
    return len(extract_numbers)


def _create_refreshed_table(spark: SparkSession, data_dir: str, *sources: str) -> str:
    """Create a table partitioned by month, refresh it from each source in order, and return its name."""
    table = Workspace(spark).table("people")
    for source in sources:
        refresh_partitions(
            dataset.read(spark, data_dir, source), table, JOIN_MONTH_PARTITIONING
        )
    return table


def _get_current_version(spark: SparkSession, table: str) -> int:
    return (
        retention.list_versions(spark, table)
        .filter(col("state") == "current")
        .first()
        .version
    )


def _get_extract_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the warehouse copy as extract 0, followed by the extracts split in two at the median extract number."""
    snapshot_df = dataset.read(spark, data_dir, "people_copy").withColumn(
        EXTRACT_NO, lit(0)
    )
    extracts = dataset.read(spark, data_dir, "people_extracts")
    is_early = col(EXTRACT_NO) <= (
        extracts.agg(percentile_approx(EXTRACT_NO, 0.5)).first()[0] or 0
    )
    return [snapshot_df, extracts.filter(is_early), extracts.filter(~is_early)]
