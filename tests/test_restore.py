"""Test diffing and restoring warehouse table versions, including crash recovery and concurrent expiration."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from loadcheck.jobs.partitions import refresh_partitions
from loadcheck.jobs.retention import (
    expire_versions,
    list_versions,
    restore_version,
    diff_versions,
)
from loadcheck.runtime import create_small_df
from loadcheck.sources import warehouse
from loadcheck.sources.ledger import LEDGERS_PROPERTY
from loadcheck.sources.manifest import Manifest
from tests.support import assert_rows_equal, local_path, corrupt_files, stopping_at

PEOPLE_SCHEMA = "id long, city string"
GOOD_ROWS = [
    (1, "a/b é"),
    (2, None),
    (3, "Oslo"),
    (3, "Oslo"),
    (3, "Oslo"),
    (4, "Bern"),
]
BAD_ROWS = [(1, "a/b é"), (None, None), (3, "Oslo"), (5, "Rome")]


@pytest.fixture
def table(spark, workspace):
    """Create a table partitioned by upper(city), with a good version followed by a bad one."""
    for rows in (GOOD_ROWS, BAD_ROWS):
        refresh_partitions(
            create_small_df(spark, rows, PEOPLE_SCHEMA),
            workspace.table("people"),
            {"place": "upper(city)"},
        )
    return workspace.table("people")


def files_on_disk(workspace) -> set:
    return set(local_path(workspace.path("people.data")).rglob("*.parquet"))


def assert_people(spark, table, expected_rows) -> None:
    assert_rows_equal(
        spark.table(table),
        [(person_id, city, city and city.upper()) for person_id, city in expected_rows],
    )


def test_diff_counts_changes_without_reading_shared_partitions(spark, table):
    shared_partition_path = warehouse.get_partition_locations(spark, table, ["place"])[
        "A/B É",
    ]
    corrupt_files(spark.read.parquet(shared_partition_path))
    removed = [
        (2, None, "removed", 1),
        (3, "Oslo", "removed", 2),
        (4, "Bern", "removed", 1),
    ]
    added = [(None, None, "added", 1), (5, "Rome", "added", 1)]
    assert_rows_equal(
        diff_versions(spark, table, 1, 2).select(
            "row.id", "row.city", "change", "copies"
        ),
        removed + added,
    )
    assert diff_versions(spark, table, 2, 2).isEmpty()


def test_diff_treats_missing_column_as_null(spark, workspace):
    table = workspace.table("people")
    warehouse.overwrite_table(spark.range(2), table)
    warehouse.overwrite_table(
        create_small_df(spark, [(0, None), (1, "new")], "id long, change string"), table
    )
    changes_df = diff_versions(spark, table, 1, 2).select(
        "row.id", col("row.change").alias("value"), "change"
    )
    assert_rows_equal(changes_df, [(1, None, "removed"), (1, "new", "added")])


def test_restore_is_metadata_only_and_reversible(spark, workspace, table):
    files_before = files_on_disk(workspace)
    check = restore_version(spark, table, 1)
    assert (check.source_count, check.target_count) == (6, 6)
    assert_people(spark, table, GOOD_ROWS)
    restore_version(spark, table, 2)
    assert_people(spark, table, BAD_ROWS)
    assert files_on_disk(workspace) == files_before
    expected_versions = [
        (3, "restore_1", "retained", 0),
        (4, "restore_2", "current", 0),
    ]
    assert_rows_equal(
        list_versions(spark, table).filter("version > 2"), expected_versions
    )


def test_restore_reverts_schema_and_partitioning_and_preserves_properties(spark, table):
    warehouse.set_property(spark, table, "owner.team", "claims")
    warehouse.overwrite_table(spark.range(3), table, partition_by=[])
    with stopping_at(warehouse, "_rename", after_calls=1):
        restore_version(spark, table, 2)
    restore_version(spark, table, 2)
    assert_people(spark, table, BAD_ROWS)
    table_info = warehouse.require_table(spark, table)
    assert (table_info.partitioning, table_info.properties["owner.team"]) == (
        {"place": "upper(city)"},
        "claims",
    )
    restore_version(spark, table, 3)
    assert_rows_equal(spark.table(table), spark.range(3))


def test_expiration_preserves_in_progress_restore_then_removes_bad_load(
    spark, workspace, table, monkeypatch
):
    original_show_snapshot = warehouse.show_snapshot

    def expire_during_restore(*args):
        assert expire_versions(spark, table, keep=1).removed == {}
        original_show_snapshot(*args)

    monkeypatch.setattr(warehouse, "show_snapshot", expire_during_restore)
    restore_version(spark, table, 1)
    expire_versions(spark, table, keep=1)
    assert_people(spark, table, GOOD_ROWS)
    assert files_on_disk(workspace) == set(
        map(local_path, spark.table(table).inputFiles())
    )


def test_restore_rejects_concurrently_expired_version(spark, table, monkeypatch):
    original_announce_restore = Manifest.announce_restore

    def expire_before_restore(*args):
        expire_versions(spark, table, keep=1)
        original_announce_restore(*args)

    monkeypatch.setattr(Manifest, "announce_restore", expire_before_restore)
    with pytest.raises(ValueError, match="versions 2 to 2"):
        restore_version(spark, table, 1)
    assert_people(spark, table, BAD_ROWS)


def test_restore_rejects_table_with_job_ledgers(spark, workspace, table):
    warehouse.set_property(spark, table, LEDGERS_PROPERTY, workspace.path("ledgers"))
    with pytest.raises(ValueError, match=LEDGERS_PROPERTY):
        restore_version(spark, table, 1)
