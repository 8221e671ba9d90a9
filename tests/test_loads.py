"""Tests for row count checks and loads, including error detection and crash recovery."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from loadcheck.jobs import checks, extracts, loads, models
from loadcheck.operators.rules import Rule
from loadcheck.plans.loads import check_full_load, warehouse_table_read
from loadcheck.runtime import create_small_df
from loadcheck.sources import dataset, warehouse
from loadcheck.sources.batched import BatchedTable
from loadcheck.sources.workspace import Workspace
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    timestamp_at,
    to_multiset,
    inject_task_failure,
    stop,
)

SOURCE_IDS = [*range(1, 21), None]


def ids(spark, values):
    return create_small_df(spark, zip(values), "people_id long")


@pytest.mark.parametrize(
    ("loaded", "full", "incremental"),
    [
        (SOURCE_IDS, (21, "pass"), (6, "pass")),
        ([*range(1, 15), None], (15, "fail"), (0, "fail")),
        ([key for key in SOURCE_IDS if key != 3], (20, "fail"), (6, "pass")),
        ([16 if key == 15 else key for key in SOURCE_IDS], (21, "pass"), (6, "pass")),
        ([*SOURCE_IDS, *range(15, 21)], (27, "fail"), (12, "fail")),
        ([], (0, "fail"), (0, "fail")),
    ],
    ids=[
        "exact",
        "new rows lost",
        "old row lost",
        "loss offset by a repeat",
        "loaded twice",
        "empty",
    ],
)
def test_count_checks(spark, loaded, full, incremental):
    readers = (lambda: ids(spark, SOURCE_IDS), lambda: ids(spark, loaded))
    suite = [
        checks.full_load_check(*readers),
        checks.incremental_load_check(*readers, "people_id", 14),
    ]
    results = [
        (result.source_count, result.target_count, result.status)
        for result in checks.run_checks(spark, suite)
    ]
    assert results == [(21, *full), (6, *incremental)]


def test_check_reports_read_failure_as_error(spark):
    result = checks.full_load_check(
        lambda: inject_task_failure(spark.range(9), col("id") == 8),
        lambda: spark.range(9),
    ).run()
    assert (result.source_count, result.target_count, result.status) == (
        None,
        None,
        "error",
    )
    with pytest.raises(checks.CheckFailed, match="stopped"):
        checks.require_pass(result)


def test_restart_loads_only_remaining_tables(spark, workspace):
    sources = {
        "first": lambda: spark.range(3),
        "second": stop,
        "third": lambda: spark.range(0),
    }
    results = loads.load_tables(spark, sources, workspace.database, "nightly-1")
    assert [result.status for result in results] == ["pass", "error", "pass"]
    files_before = spark.table(workspace.table("first")).inputFiles()

    sources["second"] = lambda: spark.range(2)
    results = loads.load_tables(spark, sources, workspace.database, "nightly-1")
    assert [(result.source_count, result.target_count) for result in results] == [
        (3, 3),
        (2, 2),
        (0, 0),
    ]
    assert spark.table(workspace.table("first")).inputFiles() == files_before
    loads.load_tables(spark, sources, workspace.database, "nightly-2")
    assert spark.table(workspace.table("first")).inputFiles() != files_before


@pytest.mark.parametrize("loaded", [[], [None], [3, 3, 14]])
def test_incremental_load_is_idempotent(spark, workspace, loaded):
    table = workspace.table("people")
    source_ids = [*SOURCE_IDS, 20]
    warehouse.overwrite_table(ids(spark, loaded), table)
    new_ids = [
        key
        for key in source_ids
        if key is not None and key > (14 if 14 in loaded else 0)
    ]
    for appended_count in (len(new_ids), 0):
        result = loads.incremental_load(ids(spark, source_ids), table, "people_id")
        assert (result.source_count, result.status) == (appended_count, "pass")
        assert_rows_equal(spark.table(table), zip(loaded + new_ids))


@pytest.mark.parametrize("job", [loads.incremental_load, loads.repair])
def test_rejects_source_with_mismatched_columns(spark, workspace, job):
    warehouse.overwrite_table(
        ids(spark, [1]).withColumn("name", lit("Ana")), workspace.table("people")
    )
    with pytest.raises(ValueError, match="full_name, name"):
        job(
            ids(spark, [2]).withColumn("full_name", lit("Bo")),
            workspace.table("people"),
            "people_id",
        )
    assert_rows_equal(spark.table(workspace.table("people")), [(1, "Ana")])


def test_incremental_load_recovers_from_partial_append(spark, workspace, monkeypatch):
    table = workspace.table("people")
    source_df = ids(spark, [1, 2, 3, 4, 4, 5])
    warehouse.overwrite_table(ids(spark, [1, 2]), table)
    location = Path(
        warehouse.describe_table(spark, table).location.removeprefix("file:")
    )

    def crash_after_partial_append(*_):
        ids(spark, [4, 5]).write.insertInto(table)
        # A killed job also leaves completed task output in _temporary that was never committed to the table.
        ids(spark, [3]).coalesce(1).write.parquet(workspace.path("task"))
        shutil.copytree(
            workspace.path("task"),
            location / "_temporary" / "0" / "task_202503010000_0001_m_000000",
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loads, "_append", crash_after_partial_append)
        loads.incremental_load(source_df, table, "people_id")
    assert loads.incremental_load(source_df, table, "people_id").status == "pass"
    assert_rows_equal(spark.table(table), source_df)


def test_timestamp_watermark_preserves_microsecond_precision(spark, workspace):
    rows = [(timestamp_at(microseconds=1), "a"), (timestamp_at(microseconds=2), "b")]
    warehouse.overwrite_table(
        create_small_df(spark, rows[:1], "changed timestamp, note string"),
        workspace.table("notes"),
    )
    source_df = create_small_df(spark, rows, "changed timestamp, note string").select(
        "note", "changed"
    )
    loads.incremental_load(source_df, workspace.table("notes"), "changed")
    assert_rows_equal(spark.table(workspace.table("notes")), rows)


def test_load_extracts_resumes_from_first_uncommitted_extract(
    spark, workspace, monkeypatch
):
    rows = [(1, 5), (1, 5), (1, None), (2, 4), (2, 5), (2, 7), (3, 6), (3, 1)]
    extracts_df = create_small_df(spark, rows, "extract_no int, people_id long")
    table = BatchedTable.ensure(spark, workspace.table("people"), "people_id long")
    table.append(ids(spark, [1, 2]), "initial")

    def attach_first_extract_only(batch_id, folder):
        if batch_id != "extract_1":
            raise SimulatedCrash
        BatchedTable.attach(table, batch_id, folder)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "attach", attach_first_extract_only)
        extracts.load_extracts(
            extracts_df, table, workspace.table("loads"), "people_id"
        )
    assert_rows_equal(table.read(), zip([1, 2, 5, 5]))
    for _ in range(2):
        report_df = extracts.load_extracts(
            extracts_df, table, workspace.table("loads"), "people_id"
        )
        assert_rows_equal(
            report_df, [(1, 2, 3, 2, 0, 4), (2, 5, 3, 1, 1, 5), (3, 7, 2, 0, 1, 5)]
        )
        assert_rows_equal(table.read(), zip([1, 2, 5, 5, 7]))


def test_merge_is_idempotent_and_order_independent(spark, workspace, awkward_tables):
    target_df, changes_df = (
        dataset.read(spark, awkward_tables.folder, name)
        for name in ("people_copy", "people_extracts")
    )

    def merge_batches(name, *batches):
        table = workspace.table(name)
        rejects_table = workspace.table(f"{name}_rejects")
        warehouse.overwrite_table(target_df, table)
        for batch_df in batches:
            extracts.merge_extracts(
                batch_df, table, rejects_table, "people_id", ["updated_at"]
            )
        return to_multiset(spark.table(table)), to_multiset(
            BatchedTable.open(spark, rejects_table).read()
        )

    merged_rows, rejected_rows = merge_batches("at_once", changes_df)
    assert merge_batches(
        "piecemeal", changes_df.filter("extract_no > 3"), changes_df
    ) == (merged_rows, rejected_rows)
    assert rejected_rows.total() == sum(
        df.filter("people_id IS NULL").count() for df in (target_df, changes_df)
    )


def test_repair_matches_source_and_is_idempotent(spark, workspace, awkward_tables):
    source_df = dataset.read(spark, awkward_tables.folder, "people")
    table = workspace.mount(
        "people", dataset.table_path(awkward_tables.folder, "people_copy")
    )
    assert not loads.repair(source_df, table, "people_id").isEmpty()
    assert_rows_equal(spark.table(table), source_df)
    files_before = spark.table(table).inputFiles()
    assert loads.repair(source_df, table, "people_id").isEmpty()
    assert spark.table(table).inputFiles() == files_before


def test_saved_rules_apply_to_later_loads(spark, workspace):
    schema = "age int, city string, note string"
    rules_table = workspace.table("rules")
    rules = [
        Rule("age", "range"),
        *(
            Rule(column, kind)
            for column in ("city", "note")
            for kind in ("known", "length")
        ),
    ]
    baseline_df = create_small_df(spark, [(20, "Rowe", None), (60, "é", None)], schema)
    models.learn_rules(baseline_df, rules, rules_table)
    assert {
        row.status for row in models.check_rules(baseline_df, rules_table).collect()
    } == {"pass"}
    incoming_df = create_small_df(
        spark, [(19, "rowe", "x"), (60, "", None), (None, "é", None)], schema
    )
    expected_counts = [("age_range", 2, 1), ("city_known", 3, 2), ("city_length", 3, 1)]
    expected_counts += [("note_known", 1, 1), ("note_length", 1, 1)]
    assert_rows_equal(
        models.check_rules(incoming_df, rules_table).drop("status"), expected_counts
    )


def test_workspace_cleanup_deletes_own_files_and_preserves_mounted_files(
    spark, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    with Workspace(spark) as workspace:
        workspace.mount("given", str(tmp_path / "given"))
        warehouse.overwrite_table(spark.range(3), workspace.table("own"))
        assert Path(workspace.folder).exists()
    assert (
        not spark.catalog.databaseExists(workspace.database)
        and not Path(workspace.folder).exists()
    )
    assert spark.read.parquet(str(tmp_path / "given")).count() == 5


def test_read_only_queries_do_not_leak_databases(spark, awkward_tables):
    databases_before = spark.sql("SHOW DATABASES").collect()
    assert check_full_load(spark, awkward_tables.folder).count() == 1
    assert warehouse_table_read(spark, awkward_tables.folder).count() == len(
        awkward_tables.rows("people_copy")
    )
    assert spark.sql("SHOW DATABASES").collect() == databases_before
