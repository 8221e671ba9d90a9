"""Test reading and expiring warehouse table versions, including concurrent loads and crash recovery."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from loadcheck import schemas
from loadcheck.jobs import store
from loadcheck.jobs.partitions import refresh_partitions
from loadcheck.jobs.retention import (
    ExpirationResult,
    expire_versions,
    list_versions,
    read_version,
)
from loadcheck.runtime import create_small_df
from loadcheck.sources import storage, warehouse
from loadcheck.sources.cell_table import ensure_cell_table
from loadcheck.sources.manifest import Manifest
from tests.support import assert_rows_equal, local_path, stopping_at, write_parquet_file


@pytest.fixture
def table(spark, workspace):
    """Create a table with four versions, where version n contains IDs 0 to n - 1."""
    for row_count in range(1, 5):
        warehouse.overwrite_table(
            spark.range(0, row_count, 1, 1),
            workspace.table("people"),
            run_id=f"load{row_count}",
        )
    return workspace.table("people")


def loads_on_disk(workspace) -> list[str]:
    return sorted(
        load_dir.name.partition("-")[0]
        for load_dir in local_path(workspace.path("people.data")).iterdir()
    )


def bytes_on_disk(workspace) -> int:
    return sum(
        file.stat().st_size
        for file in local_path(workspace.path("people.data")).rglob("*.parquet")
    )


def test_expiration_retains_latest_versions_and_is_idempotent(spark, workspace, table):
    assert loads_on_disk(workspace) == ["load1", "load2", "load3", "load4"]
    bytes_before = bytes_on_disk(workspace)
    result = expire_versions(spark, table, keep=2)
    assert (result.expired, result.left, loads_on_disk(workspace)) == (
        [1, 2],
        {},
        ["load3", "load4"],
    )
    assert result.bytes_reclaimed == bytes_before - bytes_on_disk(workspace) > 0
    states = ["expired", "expired", "retained", "current"]
    assert_rows_equal(
        list_versions(spark, table),
        [
            (version, f"load{version}", state, version)
            for version, state in enumerate(states, 1)
        ],
    )
    assert (read_version(spark, table, 3).count(), spark.table(table).count()) == (3, 4)
    assert (
        expire_versions(spark, table, keep=2)
        == expire_versions(spark, table, keep=9)
        == ExpirationResult([], {}, {})
    )
    with pytest.raises(ValueError, match="versions 3 to 4"):
        read_version(spark, table, 2)
    with pytest.raises(ValueError, match="current version"):
        expire_versions(spark, table, keep=0)


def test_interrupted_expiration_exposes_no_partial_versions_and_completes_on_retry(
    spark, workspace, table
):
    with stopping_at(storage, "release", after_calls=1):
        expire_versions(spark, table, keep=1)
    assert (spark.table(table).count(), len(loads_on_disk(workspace))) == (4, 3)
    assert list_versions(spark, table).filter("state = 'expired'").count() == 3
    assert len(expire_versions(spark, table, keep=1).removed) == 2
    assert loads_on_disk(workspace) == ["load4"]


@pytest.mark.parametrize(
    "patience", [timedelta(hours=1), timedelta(0)], ids=["running", "abandoned"]
)
def test_expiration_preserves_running_load_and_aborts_abandoned_load(
    spark, table, monkeypatch, patience
):
    original_is_given_up = Manifest.is_given_up

    def expire_during_load(manifest, folder):
        monkeypatch.undo()
        expire_versions(spark, table, keep=1, abandoned_after=patience)
        return original_is_given_up(manifest, folder)

    monkeypatch.setattr(Manifest, "is_given_up", expire_during_load)
    if patience:
        warehouse.overwrite_table(spark.range(9), table)
    else:
        with pytest.raises(RuntimeError, match="abandoned"):
            warehouse.overwrite_table(spark.range(9), table)
    assert spark.table(table).count() == (9 if patience else 4)


def test_expiration_removes_failed_load_and_retains_load_interrupted_after_commit(
    spark, workspace, table
):
    with stopping_at(warehouse, "_has_layout"):
        warehouse.overwrite_table(spark.range(8), table, run_id="failed")
    with stopping_at(Manifest, "record", after_calls=1):
        warehouse.overwrite_table(spark.range(9), table, run_id="unrecorded")
    expire_versions(spark, table, keep=2)
    assert (loads_on_disk(workspace), spark.table(table).count()) == (
        ["load4", "unrecorded"],
        9,
    )


def test_expiration_preserves_mounted_files_and_other_tables_in_same_location(
    spark, workspace, tmp_path
):
    mounted_dir = tmp_path / f"given-{'0' * 32}"
    shared_location = str(tmp_path)
    write_parquet_file(mounted_dir / "part.parquet", [(1,)], "id long")
    table = workspace.mount("people", str(mounted_dir))
    other_table = workspace.table("neighbour")
    for table_name in (other_table, other_table, table, table):
        warehouse.overwrite_table(spark.range(2), table_name, shared_location)
    result = expire_versions(spark, table, keep=1, abandoned_after=timedelta(0))
    assert (result.expired, len(result.removed), result.left, mounted_dir.exists()) == (
        [1, 2],
        1,
        {},
        True,
    )
    assert read_version(spark, other_table, 1).count() == 2


def test_expiration_skips_and_reports_directories_owned_by_another_process(
    spark, workspace, table, monkeypatch
):
    monkeypatch.setattr(storage, "_own_folders", {})
    result = expire_versions(spark, table, keep=3)
    assert (result.removed, [storage.base_name(path)[:5] for path in result.left]) == (
        {},
        ["load1"],
    )
    assert len(loads_on_disk(workspace)) == 4


def test_partition_is_kept_only_while_referenced_by_retained_version(spark, workspace):
    table = workspace.table("people")
    schema = "id long, city string"
    snapshots = [
        [(1, "a/b é"), (2, None)],
        [(1, "a/b é"), (3, None)],
        [(1, "a/b é"), (4, None)],
        [(5, "Oslo"), (4, None)],
    ]
    for rows in snapshots:
        refresh_partitions(create_small_df(spark, rows, schema), table, ["city"])
    assert len(expire_versions(spark, table, keep=2).removed) == 2
    assert_rows_equal(read_version(spark, table, 3), snapshots[2])
    assert len(expire_versions(spark, table, keep=1).removed) == 1
    assert_rows_equal(spark.table(table), snapshots[3])
    assert bytes_on_disk(workspace) == sum(
        local_path(file).stat().st_size for file in spark.table(table).inputFiles()
    )


def test_interrupted_schema_change_preserves_properties_and_versions(spark, table):
    warehouse.set_property(spark, table, "owner.team", "claims")
    evolved_df = spark.range(2).withColumn("city", lit("Oslo"))
    with stopping_at(warehouse, "_rename", after_calls=1):
        warehouse.overwrite_table(evolved_df, table)
    assert warehouse.require_table(spark, table).properties == {"owner.team": "claims"}
    assert_rows_equal(spark.table(table), evolved_df)
    assert read_version(spark, table, 4).columns == ["id"]


def test_batches_replaced_by_compaction_expire_with_their_version(spark, workspace):
    cell_table = ensure_cell_table(spark, workspace.table("people"))
    for seq in range(2):
        cell_table.append(
            create_small_df(
                spark, [(b"key", b"cf", b"name", b"value", 1, seq)], schemas.PUTS_SCHEMA
            ),
            f"batch{seq}",
        )
    store.compact(cell_table)
    cell_table.stage(cell_table.read(), "arriving")
    assert read_version(spark, cell_table.name, 1).count() == 2
    expire_versions(spark, cell_table.name, keep=1)
    assert (loads_on_disk(workspace), cell_table.read().count()) == (
        ["arriving", "compacted"],
        1,
    )
