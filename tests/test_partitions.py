"""Partitioned warehouse tables preserve their partitioning, and small changes rewrite only the affected partitions."""

from __future__ import annotations

import pytest

from loadcheck.jobs import extracts, loads
from loadcheck.jobs.partitions import build_key_range_partitioning, refresh_partitions
from loadcheck.runtime import create_small_df
from loadcheck.sources import warehouse
from tests.support import assert_rows_equal, stopping_at

PEOPLE_SCHEMA = "id long, city string, version int"
ROWS = [
    (1, "Oslo", 1),
    (2, "Oslo", 1),
    (3, "a/b %41=é'", 1),
    (4, None, 1),
    (5, "Rome", 1),
    (6, "Bern", 1),
]


@pytest.fixture
def table(spark, workspace):
    table_name = workspace.table("people")
    assert (
        loads.full_load(
            create_small_df(spark, ROWS, PEOPLE_SCHEMA),
            table_name,
            partition_by=["city"],
        ).status
        == "pass"
    )
    return table_name


def read_people(spark, table):
    return spark.table(table).select("id", "city", "version")


def files_by_city(spark, table) -> dict:
    file_paths_expr = "sort_array(collect_set(_metadata.file_path))"
    return dict(
        spark.sql(
            f"SELECT city, {file_paths_expr} FROM {table} GROUP BY city"
        ).collect()
    )


def changed_cities(before: dict, after: dict) -> set:
    return {city for city in before | after if before.get(city) != after.get(city)}


@pytest.mark.parametrize(
    "rows", [[(7, "a/b %41=é'", 2), (8, "Lima", 2), (9, None, 2)], [(7, "Oslo", 2)], []]
)
def test_overwrite_preserves_partitioning_and_properties(spark, table, rows):
    warehouse.set_property(spark, table, "owner.team", "claims")
    assert (
        loads.full_load(
            create_small_df(spark, rows, PEOPLE_SCHEMA), table, run_id="second"
        ).status
        == "pass"
    )
    table_info = warehouse.describe_table(spark, table)
    assert (table_info.partition_columns, table_info.properties) == (
        ["city"],
        {"owner.team": "claims"},
    )
    assert warehouse.get_last_overwrite_run_id(spark, table) == "second"
    assert_rows_equal(read_people(spark, table), rows)


def test_merge_rewrites_only_affected_partitions(spark, workspace, table):
    def merge_rows(*rows):
        extract_df = create_small_df(spark, rows, f"extract_no int, {PEOPLE_SCHEMA}")
        extracts.merge_extracts(
            extract_df, table, workspace.table("rejects"), "id", ["version"]
        )

    merge_rows()
    files_before = files_by_city(spark, table)
    merge_rows((1, 5, "Lima", 2), (1, 4, None, 2))
    assert changed_cities(files_before, files_by_city(spark, table)) == {
        "Rome",
        "Lima",
        None,
    }
    assert_rows_equal(
        read_people(spark, table), [*ROWS[:3], (4, None, 2), (5, "Lima", 2), ROWS[5]]
    )


def test_repair_rewrites_only_partitions_with_mismatched_rows(spark, table):
    files_before = files_by_city(spark, table)
    source_rows = [ROWS[0], (2, "Bern", 1), (3, ROWS[2][1], 9), *ROWS[3:]]
    assert (
        loads.repair(
            create_small_df(spark, source_rows, PEOPLE_SCHEMA), table, "id"
        ).count()
        == 2
    )
    assert changed_cities(files_before, files_by_city(spark, table)) == {
        "Oslo",
        "Bern",
        ROWS[2][1],
    }
    assert_rows_equal(read_people(spark, table), source_rows)


def test_version_is_superseded_when_no_partition_references_it(spark, table):
    initial_location = warehouse.describe_table(spark, table).location
    loads.repair(create_small_df(spark, ROWS[1:], PEOPLE_SCHEMA), table, "id")
    assert warehouse.list_superseded_dirs(spark, table) == []
    loads.full_load(create_small_df(spark, ROWS, PEOPLE_SCHEMA), table)
    superseded_dirs = warehouse.list_superseded_dirs(spark, table)
    assert len(superseded_dirs) == 2 and initial_location.rpartition("/")[2] in "".join(
        superseded_dirs
    )


def test_overwrite_rejects_bucketed_table(spark, workspace):
    table_name = workspace.table("bucketed")
    spark.range(3).write.bucketBy(2, "id").option(
        "path", workspace.path("bucketed")
    ).saveAsTable(table_name)
    with pytest.raises(ValueError, match="bucketed"):
        warehouse.overwrite_table(spark.range(1), table_name)
    assert spark.table(table_name).count() == 3


def test_refresh_modifies_only_changed_partitions(spark, table):
    warehouse.set_property(spark, table, "owner.team", "claims")
    files_before = files_by_city(spark, table)
    rows = [ROWS[0], ROWS[0], ROWS[2], (4, None, None), ROWS[5], (7, "Lima", 1)]
    source_df = create_small_df(spark, rows, PEOPLE_SCHEMA)
    changes = [
        ("Oslo", "replaced", 2, 2),
        (None, "replaced", 1, 1),
        ("Rome", "dropped", 1, 0),
        ("Lima", "added", 0, 1),
    ]
    assert_rows_equal(
        refresh_partitions(source_df, table),
        [*changes, (ROWS[2][1], "kept", 1, 1), ("Bern", "kept", 1, 1)],
    )
    assert changed_cities(files_before, files_by_city(spark, table)) == {
        city for city, *_ in changes
    }
    assert_rows_equal(read_people(spark, table), rows)
    assert warehouse.describe_table(spark, table).properties == {"owner.team": "claims"}
    assert_rows_equal(
        refresh_partitions(source_df, table).select("action").distinct(), [("kept",)]
    )
    with pytest.raises(ValueError, match="only a full load can change"):
        refresh_partitions(source_df, table, ["version"])


def test_interrupted_refresh_is_atomic_per_partition_and_resumable(spark, table):
    rows = [(1, "Oslo", 2), *ROWS[2:5], (7, "Lima", 2)]
    with stopping_at(warehouse, "side_by_side", after_calls=1):
        refresh_partitions(create_small_df(spark, rows, PEOPLE_SCHEMA), table)
    assert_rows_equal(read_people(spark, table), [*ROWS, rows[-1]])
    remaining_changes_df = refresh_partitions(
        create_small_df(spark, rows, PEOPLE_SCHEMA), table
    ).filter("action <> 'kept'")
    assert_rows_equal(
        remaining_changes_df, [("Oslo", "replaced", 2, 1), ("Bern", "dropped", 1, 0)]
    )
    assert_rows_equal(read_people(spark, table), rows)


def test_derived_partitioning_persists_across_loads(spark, workspace):
    def people(count: int, changed: int = -1):
        return create_small_df(
            spark,
            [(i, "Oslo", 1 + (i == changed)) for i in range(count)],
            PEOPLE_SCHEMA,
        )

    def get_input_files() -> set[str]:
        return set(spark.table(table).inputFiles())

    table = workspace.table("ranged")
    warehouse.overwrite_table(people(99), table)
    loads.repair(
        people(100),
        table,
        "id",
        build_key_range_partitioning(people(100), "id", count=4),
    )
    files_before = get_input_files()
    assert_rows_equal(
        loads.repair(people(100, changed=30), table, "id"), [(30, "replace", 1, 1)]
    )
    assert {path.split("/")[-2] for path in files_before ^ get_input_files()} == {
        "key_range=2"
    }
    assert loads.incremental_load(people(200), table, "id").target_count == 100
    assert loads.full_load(people(10), table).status == "pass"
    assert_rows_equal(spark.table(table).select("key_range").distinct(), [(1,)])


def test_append_to_dropped_partition_does_not_restore_deleted_rows(spark, workspace):
    table = workspace.table("cities")
    schema = "id long, city string"
    for rows in ([(1, "a/b é"), (2, None), (3, "Oslo"), (4, "Rome")], [(4, "Rome")]):
        refresh_partitions(create_small_df(spark, rows, schema), table, ["city"])
    source_df = create_small_df(
        spark, [(4, "Rome"), (5, "a/b é"), (6, None), (7, "Bern"), (8, "Rome")], schema
    )
    loads.incremental_load(source_df, table, "id")
    assert_rows_equal(spark.table(table), source_df)
