"""Loads from the source table ``people`` into its warehouse copy, and their row count checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcheck.jobs import checks, extracts, loads
from loadcheck.jobs.partitions import KEY_RANGE, build_key_range_partitioning
from loadcheck.jobs.store import non_empty_rows
from loadcheck.operators import tables
from loadcheck.sources import dataset
from loadcheck.sources.batched import BatchedTable
from loadcheck.sources.warehouse import overwrite_table, read_table
from loadcheck.sources.workspace import Workspace

KEY = "people_id"
# High watermark: the maximum key of the load preceding the one being checked.
WATERMARK = 14

SALES_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)


def check_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of the source and its warehouse table."""
    check = checks.full_load_check(
        _make_loader(spark, data_dir, "people"),
        partial(warehouse_table_read, spark, data_dir),
    )
    return checks.report(spark, checks.run_checks(spark, [check]))


def check_incremental_load(
    spark: SparkSession, data_dir: str, mark: int = WATERMARK
) -> DataFrame:
    """Preview the source rows above the watermark, and compare their count with the warehouse table's."""
    source = _make_loader(spark, data_dir, "people")
    target = partial(warehouse_table_read, spark, data_dir)
    check = checks.incremental_load_check(source, target, KEY, mark, show=True)
    return checks.report(spark, checks.run_checks(spark, [check]))


def load_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the row count checks for all targets in one report; the last shows how a missing table is reported."""
    workspace = Workspace(spark)
    loader_for = partial(_make_loader, spark, data_dir)
    suite = [
        checks.full_load_check(loader_for("people"), loader_for("people_copy")),
        checks.incremental_load_check(
            loader_for("people"), loader_for("people_copy"), KEY, WATERMARK
        ),
        checks.CountCheck(
            "wide_copy",
            loader_for("people"),
            lambda: non_empty_rows(loader_for("scanned_rows")()),
        ),
        checks.CountCheck(
            "topic_store",
            loader_for("topic_records"),
            lambda: non_empty_rows(loader_for("claim_store")()),
        ),
        checks.CountCheck(
            "missing_target",
            loader_for("people"),
            partial(read_table, spark, workspace.table("not_loaded")),
        ),
    ]
    checks.run_checks(spark, suite, workspace.table("report"))
    return read_table(spark, workspace.table("report"))


def warehouse_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse table from the catalog by its qualified name."""
    with Workspace(spark) as workspace:
        return read_table(spark, _mount_warehouse_table(workspace, data_dir))


def warehouse_count_above_mark(
    spark: SparkSession, data_dir: str, mark: int = WATERMARK
) -> DataFrame:
    """Count the warehouse table's rows above the watermark."""
    with Workspace(spark) as workspace:
        return checks.count_table_rows(
            spark, _mount_warehouse_table(workspace, data_dir), col(KEY) > mark
        )


def source_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows of the source."""
    return tables.row_count(dataset.read(spark, data_dir, "people"))


def rows_above_mark(
    spark: SparkSession, data_dir: str, mark: int = WATERMARK
) -> DataFrame:
    """Return the source rows that an incremental load from the watermark would select."""
    return tables.above_mark(dataset.read(spark, data_dir, "people"), KEY, mark)


def preview_new_rows(
    spark: SparkSession, data_dir: str, mark: int = WATERMARK
) -> DataFrame:
    """Return the first 20 source rows above the watermark, in deterministic order with long strings truncated."""
    preview_columns = [KEY, "full_name", "email", "city"]
    return tables.preview(
        rows_above_mark(spark, data_dir, mark).select(preview_columns),
        order_by=preview_columns,
    )


def suffix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source with ``_new`` appended to every column name."""
    return tables.suffix_columns(dataset.read(spark, data_dir, "people"))


def full_load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the warehouse table with the full source, verify the row count and return the table."""
    table = _mount_warehouse_table(Workspace(spark), data_dir)
    checks.require_pass(loads.full_load(dataset.read(spark, data_dir, "people"), table))
    return read_table(spark, table)


def multi_table_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the sales tables into a warehouse database and report row counts per table."""
    sources = {name: _make_loader(spark, data_dir, name) for name in SALES_TABLES}
    results = loads.load_tables(
        spark, sources, Workspace(spark).database, run_id="first"
    )
    return (
        checks.report(spark, results)
        .withColumnRenamed("check_name", "table_name")
        .drop("error")
    )


def incremental_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source rows above the warehouse table's maximum key and return the table."""
    table = Workspace(spark).table("people")
    overwrite_table(dataset.read(spark, data_dir, "people_copy"), table)
    checks.require_pass(
        loads.incremental_load(dataset.read(spark, data_dir, "people"), table, KEY)
    )
    return read_table(spark, table)


def incremental_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily extracts with an advancing watermark, and report loaded and skipped late rows per load."""
    workspace = Workspace(spark)
    initial_df = dataset.read(spark, data_dir, "people_copy")
    table = BatchedTable.ensure(spark, workspace.table("people"), initial_df.schema)
    table.append(initial_df, "initial")
    extracts_df = dataset.read(spark, data_dir, "people_extracts")
    return extracts.load_extracts(extracts_df, table, workspace.table("loads"), KEY)


def merge_extracts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts into the warehouse table, partitioned by key range, and return the latest row per key."""
    workspace = Workspace(spark)
    table = _mount_warehouse_table(workspace, data_dir)
    changes_df = dataset.read(spark, data_dir, "people_extracts")
    partitioning = build_key_range_partitioning(read_table(spark, table), KEY)
    extracts.merge_extracts(
        changes_df,
        table,
        workspace.table("people_rejects"),
        KEY,
        ["updated_at"],
        partitioning,
    )
    return read_table(spark, table).drop(KEY_RANGE)


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the keys whose warehouse rows differ from the source, and report the action taken for each."""
    table = _mount_warehouse_table(Workspace(spark), data_dir)
    return loads.repair(
        dataset.read(spark, data_dir, "people"),
        table,
        KEY,
        build_key_range_partitioning(read_table(spark, table), KEY),
    )


def _make_loader(spark: SparkSession, data_dir: str, table: str) -> checks.Loader:
    return partial(dataset.read, spark, data_dir, table)


def _mount_warehouse_table(workspace: Workspace, data_dir: str) -> str:
    return workspace.mount("people", dataset.table_path(data_dir, "people_copy"))
