"""Tests for reading and replacing rows by key across partition layouts."""

from __future__ import annotations

import pytest

from loadcheck.jobs.partitions import replace_keys, read_rows_by_keys
from loadcheck.runtime import create_small_df
from loadcheck.sources import warehouse
from tests.support import assert_rows_equal

SCHEMA = "id long, city string"
ROWS = [(1, "Oslo"), (1, "Rome"), (2, "Oslo"), (3, "Rome"), (5, "Oslo"), (None, "Bern")]


@pytest.mark.parametrize(
    ("layout", "ids_read"),
    [
        ({}, [1, 1, 2, 3, 5, None]),
        ({"id": None}, [1, 1, None]),
        ({"part": "`ID` % 4"}, [1, 1, 5, None]),
        ({"part": "hash(id)"}, [1, 1, None]),
        ({"city": None, "part": "id % 4"}, [1, 1, 5, None]),
        ({"part": "id + length(city)"}, [1, 1, 2, 3, 5, None]),
    ],
)
def test_keyed_read_prunes_partitions(spark, workspace, layout, ids_read):
    table = workspace.table("people")
    keys_df = create_small_df(spark, zip([1, None, 8]), "id int")
    warehouse.overwrite_table(
        create_small_df(spark, ROWS, SCHEMA), table, partition_by=layout
    )
    assert_rows_equal(
        warehouse.read_partitions_for_keys(keys_df, table).select("id"), zip(ids_read)
    )
    assert_rows_equal(
        read_rows_by_keys(keys_df, table).select("id", "city"),
        [(1, "Oslo"), (1, "Rome"), (None, "Bern")],
    )


def test_replace_keys_removes_old_rows_when_partitioning_is_partly_derived_from_key(
    spark, workspace
):
    table = workspace.table("people")
    partition_by = {"city": None, "part": "id % 4"}
    replace_keys(
        create_small_df(spark, ROWS, SCHEMA), table, ["id"], partition_by, "first"
    )
    replace_keys(
        create_small_df(spark, [(1, "Zug")], SCHEMA),
        table,
        ["id"],
        partition_by,
        "second",
    )
    assert_rows_equal(spark.table(table).select("id", "city"), [(1, "Zug"), *ROWS[2:]])
