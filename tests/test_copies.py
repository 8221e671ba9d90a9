"""Test wide-column loads and delete propagation to all downstream copies. All personal data is synthetic."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loadcheck import schemas
from loadcheck.jobs import deletes
from loadcheck.jobs.cell_loads import CellMapping, load_cells
from loadcheck.jobs.checks import CheckFailed
from loadcheck.jobs.retention import read_version
from loadcheck.runtime import create_small_df
from loadcheck.sources import storage, warehouse
from loadcheck.sources.batched import BatchedTable
from loadcheck.sources.cell_table import CellTable, ensure_cell_table
from tests.support import assert_rows_equal, timestamp_at, local_path, stopping_at

PEOPLE_SCHEMA = "id long, name string, balance decimal(12, 2), changed timestamp"
MAPPING = CellMapping(
    "id", {"name": "info:name", "balance": "acct:a:b"}, "r", "changed"
)
START_EPOCH_MS = 1_740_787_200_000


def test_load_cells_deduplicates_rows_by_key_and_is_idempotent(spark, workspace):
    table = workspace.table("people")
    rejects_table = workspace.table("rejects")
    rows = [
        (1, "Zoe", Decimal("9"), None),
        (1, "Ana", Decimal("7"), timestamp_at(microseconds=1999)),
        (1, "ana", None, timestamp_at(microseconds=1999)),
        (-2, "", Decimal("-0.5"), None),
        (3, None, None, timestamp_at()),
        (None, "Nobody", None, timestamp_at()),
    ]

    def load(source_rows):
        return load_cells(
            create_small_df(spark, source_rows, PEOPLE_SCHEMA),
            table,
            MAPPING,
            rejects_table,
        )

    with stopping_at(BatchedTable, "attach"):
        load(rows)
    assert [
        (check.source_count, check.status) for check in (load(rows), load(rows))
    ] == [(2, "pass")] * 2
    cell_table = CellTable.open(spark, table)
    expected = [
        (b"r-2", b"info", b"name", b"", 0),
        (b"r-2", b"acct", b"a:b", b"-0.50", 0),
    ]
    assert_rows_equal(
        cell_table.read().drop("seq"),
        [*expected, (b"r1", b"info", b"name", b"ana", START_EPOCH_MS + 1)],
    )
    assert (cell_table.families, len(cell_table.batch_ids())) == ([b"acct", b"info"], 1)
    assert_rows_equal(
        spark.table(rejects_table).select("name", "reason"), [("Nobody", "no_key")]
    )

    assert load([(1, "Al", None, timestamp_at(milliseconds=1))]).status == "fail"
    assert_rows_equal(
        cell_table.current().drop("seq"),
        [*expected, (b"r1", b"info", b"name", b"Al", START_EPOCH_MS + 1)],
    )


def test_cell_mapping_serializes_values_to_bytes_regardless_of_time_zone(spark):
    df = create_small_df(
        spark,
        [(b"\xff", timestamp_at(hours=1), [1, 2])],
        "`a.key` binary, seen timestamp, tags array<int>",
    )
    cells_df = (
        CellMapping("a.key", {"seen": "cf:seen", "tags": "cf:"})
        .to_cells(df)
        .drop("col_family", "ts")
    )
    assert_rows_equal(
        cells_df, [(b"\xff", b"seen", b"2025-03-01 01:00:00"), (b"\xff", b"", b"[1,2]")]
    )
    with pytest.raises(ValueError, match="of its own"):
        CellMapping("id", {"a": "cf:x", "b": "cf:x"})


@pytest.fixture
def copies(spark, workspace):
    """Create downstream copies of a source that now contains only id 1. 'secret' marks values that must be purged."""
    targets = deletes.DeletionTargets(
        *map(workspace.table, ("people", "wide", "claims"))
    )
    people = [
        (1, "stays"),
        (None, "stays"),
        (2, "secret"),
        (2, "secret"),
        (3, "secret"),
        (4, "secret"),
    ]
    warehouse.overwrite_table(
        create_small_df(spark, people, "id long, name string"), targets.warehouse
    )
    wide_values = [
        (b"r1", b"stays"),
        (b"r2", b"secret"),
        (b"r2", b"secret"),
        (b"r02", b"stays"),
        (b"r3 ", b"stays"),
    ]
    rows = [
        (i, key, [(b"info", b"name", value)])
        for i, (key, value) in enumerate(wide_values)
    ]
    warehouse.overwrite_table(
        create_small_df(spark, rows, schemas.SCANNED_ROWS_SCHEMA), targets.wide
    )
    batches = [
        [
            (b"a", b"column", b'{"people_id":2,"n":"secret"}'),
            (b"b", b"column", b'{"people_id":"2"}'),
        ],
        [
            (b"a", b"column", b'{"people_id":3,"n":"secret"}'),
            (b"a", b"checked", b"secret"),
        ],
        [(b"c", b"checked", b'{"people_id":2}'), (b"d", b"column", b'{"people_id":1}')],
    ]
    for seq, batch in enumerate(batches):
        puts_df = create_small_df(
            spark,
            [(key, b"cf", qualifier, value, 1, seq) for key, qualifier, value in batch],
            schemas.PUTS_SCHEMA,
        )
        ensure_cell_table(spark, targets.claims).append(puts_df, f"batch{seq}")
    return targets


def run_delete_propagation(workspace, targets, run_id: str) -> deletes.DeletionResult:
    return deletes.propagate_deletes(
        workspace.spark.range(1, 2), "id", targets, workspace.table("report"), run_id
    )


def find_files_with_secrets(workspace) -> list:
    files = local_path(workspace.folder).rglob("part-*")
    return [
        file
        for file in files
        if "secret" in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_deleted_records_are_purged_from_all_files_after_crash_between_tables(
    spark, workspace, copies
):
    unaffected_files = {
        file for file in spark.table(copies.claims).inputFiles() if "batch2" in file
    }
    with stopping_at(deletes, "_remove", after_calls=1):
        run_delete_propagation(workspace, copies, "monday")
    result = run_delete_propagation(workspace, copies, "monday")
    assert_rows_equal(
        result.report, [(2, 2, 2, 1, 3), (3, 1, 0, 1, 3), (4, 1, 0, 0, 0)]
    )
    assert (result.lingering, find_files_with_secrets(workspace)) == ([], [])
    assert_rows_equal(spark.table(copies.warehouse), [(1, "stays"), (None, "stays")])
    assert_rows_equal(
        spark.table(copies.wide).select("row_key"), zip([b"r1", b"r02", b"r3 "])
    )
    assert_rows_equal(
        CellTable.open(spark, copies.claims).current().select("row_key"),
        zip([b"b", b"c", b"d"]),
    )
    assert unaffected_files < set(spark.table(copies.claims).inputFiles())
    assert run_delete_propagation(workspace, copies, "tuesday").report.isEmpty()
    with pytest.raises(CheckFailed, match="1 of the 2 rows"):
        deletes.propagate_deletes(
            spark.range(0),
            "id",
            copies,
            workspace.table("report"),
            "wednesday",
            max_share=0.1,
        )


def test_reports_all_unpurged_directories_from_earlier_processes(
    workspace, copies, monkeypatch
):
    monkeypatch.setattr(storage, "_own_folders", {})
    unpurged_dirs = run_delete_propagation(workspace, copies, "monday").lingering
    assert sorted(map(local_path, unpurged_dirs)) == sorted(
        {file.parent for file in find_files_with_secrets(workspace)}
    )


def test_rewrite_with_data_loss_fails_before_previous_version_is_deleted(
    spark, workspace, copies, monkeypatch
):
    original_overwrite = warehouse.overwrite_table
    monkeypatch.setattr(
        warehouse,
        "overwrite_table",
        lambda df, *args: original_overwrite(df.limit(1), *args),
    )
    with pytest.raises(CheckFailed, match="wide"):
        run_delete_propagation(workspace, copies, "monday")
    assert read_version(spark, copies.wide, 1).count() == 5
