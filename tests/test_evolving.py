"""Test schema evolution when appending records to a table. All records are synthetic."""

from __future__ import annotations

import pytest

from loadcheck.jobs import evolving
from loadcheck.plans import schedules
from loadcheck.runtime import create_small_df
from loadcheck.sources import warehouse
from loadcheck.sources.ledger import Run
from tests import brute_force
from tests.support import assert_rows_equal, timestamp_at, collect, stopping_at


@pytest.fixture
def table(workspace):
    return workspace.table("claims")


@pytest.fixture
def load(spark, table):
    def load(run_id: str, body: str, **limits) -> None:
        evolving.append_records(
            create_small_df(spark, [(body,)], "body string"), table, run_id, **limits
        )

    return load


def test_nested_type_widening_preserves_existing_values_without_rewrite(
    spark, table, load
):
    load(
        "first", '{"n":5,"late":null,"v":[{"u":1,"p":{"A b":true,"e":{}}},null],"o":{}}'
    )
    spark.sql(f"ALTER VIEW {table} SET TBLPROPERTIES ('owner.team' = 'claims')")
    original_files = set(spark.table(table).inputFiles())
    load(
        "second",
        '{"n":0.5,"late":[7],"v":[{"u":"one","p":3,"new":false}],"o":{"x":1},"N":1}',
    )
    first, second = collect(
        spark.table(table).orderBy("_load_no").select("n", "late", "v", "o")
    )
    expected_visits = [{"p": '{"e":{},"A b":true}', "u": "1", "new": None}, None]
    assert first == {"n": 5.0, "late": None, "v": expected_visits, "o": {"x": None}}
    assert second == {
        "n": 0.5,
        "late": [7],
        "v": [{"p": "3", "u": "one", "new": False}],
        "o": {"x": 1},
    }
    assert original_files < set(spark.table(table).inputFiles())
    assert warehouse.describe_table(spark, table).properties["owner.team"] == "claims"


def test_load_is_atomic_on_crash(spark, table, load):
    load("first", '{"n":5}')
    with stopping_at(evolving, "_read_under"):
        load("second", '{"n":6}')
    assert_rows_equal(spark.table(table), [(5, 1)])
    load("second", '{"n":6}')
    with stopping_at(Run, "finish"):
        load("third", '{"n":"seven"}')
    for _ in range(2):
        assert_rows_equal(spark.table(table), [("5", 1), ("6", 2), ("seven", 3)])
        load("third", '{"n":"seven"}')


def test_rejected_load_does_not_block_next_load(spark, table, load):
    with pytest.raises(ValueError, match="more than 1 field paths"):
        load("wide", '{"a":1,"b":2}', max_paths=1)
    with pytest.raises(ValueError, match="below level 50"):
        load("deep", '{"a":' * 51 + "1" + "}" * 51)
    load("sound", "[{},{}]")
    assert_rows_equal(spark.table(table), [(1,), (1,)])


def test_edge_case_records_across_multiple_loads_match_brute_force(
    spark, awkward_tables
):
    cutoffs = [timestamp_at(minutes=minute) for minute in (2, 3, 9)]
    result_df = schedules.load_evolving_schema(spark, awkward_tables.folder, cutoffs)
    assert_rows_equal(
        result_df, brute_force.load_evolving_schema(awkward_tables, cutoffs)
    )
