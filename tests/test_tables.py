"""Test that warehouse, batched and cell tables stay intact after interrupted writes and never delete files."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from loadcheck import runtime, schemas
from loadcheck.jobs import store
from loadcheck.operators.cells import scan_rows
from loadcheck.operators.stored_messages import reconcile_with_log
from loadcheck.operators.tables import suffix_columns
from loadcheck.runtime import create_small_df
from loadcheck.sources import dataset, warehouse
from loadcheck.sources.batched import BatchedTable
from loadcheck.sources.cell_table import (
    CellTable,
    ensure_cell_table,
    collect_column_families,
)
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    to_multiset,
    inject_task_failure,
    stop,
)

PUTS = [
    (b"r1", b"cf", b"a", b"old", 100, 1),
    (b"r1", b"cf", b"a", b"new", 200, 2),
    (b"r1", b"cf", b"a", b"late", 150, 9),
    (b"r1", b"cf", b"b", b"keep", 100, 3),
    (b"r2", b"cf", b"a", b"first", 100, 4),
    (b"r2", b"cf", b"a", b"second", 100, 5),
    (b"r3", b"cf", b"a", b"x", 100, 6),
    (b"r3", b"cf", b"a", None, 200, 7),
]
CURRENT_CELLS = [PUTS[1], PUTS[3], PUTS[5], PUTS[7]]


def list_parquet_files(directory) -> set[Path]:
    return {
        path
        for path in Path(directory).rglob("*.parquet")
        if "_temporary" not in path.parts
    }


def test_suffix_columns_avoids_name_collisions(spark):
    df = create_small_df(spark, [(1, 2)], "a int, a_new int")
    assert suffix_columns(df).first().asDict() == {"a_new": 1, "a_new_new": 2}


def test_overwrite_can_read_from_target_table(spark, workspace):
    table = workspace.table("numbers")
    warehouse.overwrite_table(spark.range(5), table)
    warehouse.overwrite_table(spark.table(table).filter("id < 2"), table)
    assert_rows_equal(spark.table(table), [(0,), (1,)])


def test_failed_overwrite_preserves_existing_rows(spark, workspace):
    table = workspace.table("numbers")
    warehouse.overwrite_table(spark.range(2), table)
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite_table(
            inject_task_failure(spark.range(100), col("id") == 99), table
        )
    assert_rows_equal(spark.table(table), [(0,), (1,)])


def test_overwrite_preserves_files_at_explicit_location(spark, workspace, tmp_path):
    location = tmp_path / "it's $100%"
    spark.range(3).write.parquet(str(location))
    files_before = list_parquet_files(location)
    for df in (
        spark.range(1),
        spark.range(2),
        spark.range(1).select(lit("x").alias("odd `name`.here")),
    ):
        warehouse.overwrite_table(df, workspace.table("numbers"), str(location))
        assert spark.table(workspace.table("numbers")).columns == df.columns
        assert_rows_equal(spark.table(workspace.table("numbers")), df)
    assert files_before < list_parquet_files(location)


def test_later_versions_reuse_initial_location(spark, workspace, tmp_path):
    warehouse.overwrite_table(
        spark.range(1), workspace.table("numbers"), str(tmp_path), run_id="2025-03-01"
    )
    assert (
        warehouse.get_last_overwrite_run_id(spark, workspace.table("numbers"))
        == "2025-03-01"
    )
    warehouse.overwrite_table(spark.range(2), workspace.table("numbers"))
    assert all(
        str(tmp_path) in file
        for file in spark.table(workspace.table("numbers")).inputFiles()
    )


def test_relative_location_resolves_consistently_for_writer_and_catalog(
    spark, workspace, tmp_path
):
    warehouse.overwrite_table(
        spark.range(3), workspace.table("2025"), os.path.relpath(tmp_path)
    )
    assert spark.table(warehouse.quote_identifier(workspace.table("2025"))).count() == 3


def test_overwrite_rejects_location_with_glob_pattern(spark, workspace, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        warehouse.overwrite_table(
            spark.range(1), workspace.table("numbers"), str(tmp_path / "{a,b}")
        )


def test_table_properties_round_trip(spark, workspace):
    table = workspace.table("numbers")
    value = 'it\'s \\ "${spark.app.name}" é'
    warehouse.overwrite_table(spark.range(1), table)
    warehouse.set_property(spark, table, "note", value)
    assert warehouse.describe_table(spark, table).properties == {"note": value}


def test_overwrite_backs_up_managed_table_with_different_layout(spark, workspace):
    table = workspace.table("numbers")
    spark.range(3).write.format("orc").saveAsTable(table)
    warehouse.overwrite_table(spark.range(1), table)
    (backup_name,) = [
        entry.name
        for entry in spark.catalog.listTables(workspace.database)
        if "replaced" in entry.name
    ]
    assert (
        spark.table(table).count(),
        spark.table(workspace.table(backup_name)).count(),
    ) == (1, 3)


@pytest.mark.parametrize("name", ["", " people", "db.people; DROP TABLE x", "a.b.c.d"])
def test_overwrite_rejects_invalid_table_names(spark, name):
    with pytest.raises(ValueError, match="invalid table name"):
        warehouse.overwrite_table(spark.range(1), name)


def test_batch_append_is_atomic_and_idempotent(spark, workspace):
    table = BatchedTable.ensure(spark, workspace.table("numbers"), "id long")
    with pytest.raises(Exception, match="stopped"):
        table.append(inject_task_failure(spark.range(100), col("id") == 99), "first")
    assert (table.batch_ids(), table.read().count()) == (set(), 0)
    assert table.append(spark.range(100), "first")
    assert not BatchedTable.ensure(spark, table.name, "id long").append(
        spark.range(7), "first"
    )
    assert table.read().count() == 100


def test_batched_table_rejects_unpartitioned_table(spark, workspace):
    warehouse.overwrite_table(spark.range(1), workspace.table("plain"))
    with pytest.raises(ValueError, match="not partitioned"):
        BatchedTable.ensure(spark, workspace.table("plain"), "id long")


def test_batched_table_rejects_managed_table(spark, workspace):
    spark.range(1).withColumn("batch_id", lit("a")).write.partitionBy(
        "batch_id"
    ).saveAsTable(workspace.table("own"))
    with pytest.raises(ValueError, match="managed"):
        BatchedTable.open(spark, workspace.table("own"))


def test_latest_put_wins_regardless_of_load_order(spark, workspace):
    table = ensure_cell_table(spark, workspace.table("cells"))
    for batch_id, puts in [
        ("b", PUTS[1::2]),
        ("a", PUTS[::2]),
        ("b", PUTS),
        ("again", PUTS[:3]),
    ]:
        table.append(create_small_df(spark, puts, schemas.PUTS_SCHEMA), batch_id)
    assert_rows_equal(table.current(), CURRENT_CELLS)


def test_existing_cell_table_preserves_column_families_and_rejects_unknown_ones(
    spark, workspace
):
    ensure_cell_table(spark, workspace.table("cells"), [b"info", b"\xff,"])
    table = ensure_cell_table(spark, workspace.table("cells"), [b"cf"])
    assert table.families == [b"info", b"\xff,"]
    with pytest.raises(Exception, match="has no column family cf"):
        table.append(create_small_df(spark, PUTS, schemas.PUTS_SCHEMA), "first")
    assert table.read().isEmpty()


@pytest.mark.parametrize("step", ["attach", "detach"])
def test_interrupted_compaction_leaves_table_intact(
    spark, workspace, monkeypatch, step
):
    table = ensure_cell_table(spark, workspace.table("cells"))
    table.append(create_small_df(spark, PUTS + PUTS[:2], schemas.PUTS_SCHEMA), "first")
    rows_before = to_multiset(scan_rows(table.read()))
    files_before = list_parquet_files(workspace.folder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CellTable, step, stop)
        table.compact()
    assert to_multiset(scan_rows(table.read())) == rows_before

    table.compact()
    assert_rows_equal(table.read(), CURRENT_CELLS)
    assert_rows_equal(store.compact(table), [(b"cf", 4, 0, 0, 4, 13, 13)])
    assert files_before < list_parquet_files(workspace.folder)


def test_deduplication_keeps_all_cells_of_first_occurrence_and_is_idempotent(
    spark, workspace
):
    original_puts = [
        (b"9-1", b"cf", b"column", b"same", 1, 1),
        (b"9-1", b"cf", b"checked", b"yes", 5, 2),
    ]
    empty_value_puts = [
        (b"3-0", b"cf", b"column", b"", 1, 3),
        (b"4-0", b"cf", b"column", b"", 1, 4),
    ]
    duplicate_puts = [
        (b"2-1", b"cf", b"column", b"same", 2, 5),
        (b"2-1", b"cf", b"checked", b"no", 5, 6),
    ]
    table = ensure_cell_table(spark, workspace.table("cells"))
    table.append(
        create_small_df(
            spark,
            original_puts + empty_value_puts + duplicate_puts,
            schemas.PUTS_SCHEMA,
        ),
        "first",
    )
    for expected_copies in (2, 1):
        deduplicated_df = store.deduplicate(table.read(), table.name)
        assert_rows_equal(
            deduplicated_df,
            [(b"9-1", b"same", expected_copies), (b"3-0", b"", 1), (b"4-0", b"", 1)],
        )
        assert_rows_equal(table.read(), original_puts + empty_value_puts)


def test_backfill_stores_all_missing_log_messages(spark, workspace, awkward_tables):
    records_df, puts_df = (
        dataset.read(spark, awkward_tables.folder, name)
        for name in ("topic_records", "claim_store")
    )
    table = ensure_cell_table(
        spark, workspace.table("cells"), collect_column_families(puts_df)
    )
    table.append(puts_df.filter("seq < 40"), "first")
    assert not store.backfill(records_df, table).isEmpty()
    assert (
        reconcile_with_log(records_df, table.read())
        .filter("kind = 'missing'")
        .isEmpty()
    )
    assert store.backfill(records_df, table).isEmpty()


def test_rows_without_a_claim_are_quarantined_with_a_reason(spark, workspace):
    values = [b'{"claim_id":1}', None, b"ping", b'{"claim_id":"2"}']
    puts = [
        (b"%d" % index, b"cf", b"column", value, 2, 0)
        for index, value in enumerate(values)
    ]
    puts += [
        (b"2", b"cf", b"column", values[0], 1, 0),
        (b"4", b"cf", b"checked", b"yes", 1, 0),
    ]
    puts_df = create_small_df(spark, puts, schemas.PUTS_SCHEMA)
    result = store.export_claims(
        puts_df, workspace.table("claims"), workspace.table("rejected")
    )
    assert (result.source_count, result.status) == (5, "pass")
    reasons = ["no_message", "not_a_json_object", "no_claim_id", "no_message"]
    assert_rows_equal(
        spark.table(workspace.table("rejected")),
        zip([b"1", b"2", b"3", b"4"], [*values[1:], None], reasons),
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)
