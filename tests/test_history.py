"""History loads and as-of claim joins, checked against hand-computed results. All test data is synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from loadcheck import schemas
from loadcheck.jobs import history
from loadcheck.operators import timelines
from loadcheck.runtime import create_small_df
from loadcheck.sources.ledger import Run, UnfinishedRunError
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    corrupt_files,
    stopping_at,
    write_parquet_file,
)

PEOPLE_SCHEMA = "extract_no int, people_id long, city string, updated_at timestamp"
EXTRACT_BATCHES = {
    "initial": [
        (0, 1, "Oslo", 1),
        (0, 1, "Oslo", 5),
        (0, 2, None, 1),
        (0, None, "Rome", 1),
        (0, 3, "Bern", None),
    ],
    "late": [(2, 1, "Rome", 3), (2, 1, "Bern", 3), (2, 2, "", 4)],
    "stale": [(1, 1, "Zug", 3), (1, 2, None, 2), (1, 2, None, 2)],
}


def make_people_df(spark, rows):
    return create_small_df(
        spark,
        [(*row[:3], row[3] and timestamp_at(days=row[3])) for row in rows],
        PEOPLE_SCHEMA,
    )


def max_partition_row_count(df) -> int:
    return (
        df.groupBy(spark_partition_id())
        .agg(count(F.hash("*")).alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


@pytest.mark.parametrize(
    "order", [("initial", "late", "stale"), ("stale", "late", "initial")]
)
def test_late_arriving_row_splits_version_regardless_of_load_order_or_crash(
    spark, workspace, order
):
    table = workspace.table("history")
    rejects_table = workspace.table("rejects")

    def load_batch(batch_name: str) -> None:
        people_df = make_people_df(spark, EXTRACT_BATCHES[batch_name])
        partition_by = {"parity": "people_id % 2"}
        history.load_history(
            people_df,
            table,
            rejects_table,
            "people_id",
            "updated_at",
            batch_name,
            partition_by,
        )

    load_batch(order[0])
    with stopping_at(history, "replace_keys"):
        load_batch(order[1])
    with pytest.raises(UnfinishedRunError):
        load_batch(order[2])
    for batch_name in order:
        load_batch(batch_name)
    intervals = [
        (1, "Oslo", 1, 3),
        (1, "Rome", 3, 5),
        (1, "Oslo", 5, None),
        (2, None, 1, 4),
        (2, "", 4, None),
    ]
    expected = [
        (people_id, city, timestamp_at(days=start), end and timestamp_at(days=end))
        for people_id, city, start, end in intervals
    ]
    assert_rows_equal(spark.table(table).drop("parity"), expected)
    assert_rows_equal(
        spark.table(rejects_table).select("city", "reason"),
        [("Rome", "no_key"), ("Bern", "no_change_time")],
    )


def test_load_history_prunes_partitions_of_unrelated_keys(spark, workspace):
    table = workspace.table("history")
    rejects_table = workspace.table("rejects")

    def load_batch(run_id: str, rows) -> None:
        partition_by = {"parity": "people_id % 2"}
        history.load_history(
            make_people_df(spark, rows),
            table,
            rejects_table,
            "people_id",
            "updated_at",
            run_id,
            partition_by,
        )

    load_batch("initial", EXTRACT_BATCHES["initial"])
    corrupt_files(spark.table(table).filter("parity = 0"))
    load_batch("late", [(1, 1, "Rome", 3), (1, 5, "Zug", 2)])
    loaded_df = spark.table(table).filter("parity = 1").select("people_id", "city")
    assert_rows_equal(loaded_df, [(1, "Oslo"), (1, "Rome"), (1, "Oslo"), (5, "Zug")])


def test_detects_gaps_overlaps_and_invalid_open_intervals(spark):
    histories = {
        "sound": [(1, 2), (2, 5), (5, None)],
        "single": [(1, None)],
        "gap": [(1, 2), (3, None)],
        "overlap": [(1, 3), (2, 3), (3, None)],
        "two open": [(1, None), (2, None)],
        "none open": [(1, 2)],
        "doubled": [(1, 2), (1, 2), (2, None)],
        "backwards": [(1, None), (2, 1)],
    }
    rows = [
        (name, *interval)
        for name, intervals in histories.items()
        for interval in intervals
    ]
    versions_df = create_small_df(
        spark, rows, "name string, valid_from int, valid_to int"
    )
    assert_rows_equal(
        timelines.find_invalid_histories(versions_df, "name"), zip(list(histories)[2:])
    )


def test_hot_key_states_and_events_are_distributed_across_tasks(spark):
    states_df = spark.range(0, 8000, 2).selectExpr(
        "7 AS key", "id AS since", "id div 4 AS value"
    )
    intervals_df = timelines.build_validity_intervals(states_df, "key", "since")
    assert_rows_equal(
        intervals_df,
        [
            (7, step, 4 * step, 4 * step + 4 if step < 1999 else None)
            for step in range(2000)
        ],
    )
    joined_df = timelines.as_of_join(
        spark.range(-1, 7999).withColumn("key", lit(7)), states_df, "key", "id", "since"
    )
    expected = [
        (-1, 7, None, None, "too_early"),
        *((ts, 7, ts - ts % 2, ts // 4, "matched") for ts in range(7999)),
    ]
    assert_rows_equal(joined_df, expected)
    assert (
        max_partition_row_count(intervals_df) < 1600
        and max_partition_row_count(joined_df) < 6400
    )


def test_claims_are_corrected_when_extract_changes_claimant(
    spark, workspace, table_log, tmp_path
):
    claims = [(1, 2), (1, 4), (1, 6), (2, 0), (3, 1), (3, 9), (None, 9)]
    values = [
        (json.dumps({"claim_id": claim_id, "people_id": people_id}).encode(), day)
        for claim_id, (people_id, day) in enumerate(claims)
    ]
    values += [(b"{}", 1), (None, 1), (b"[", 1)]
    records = [
        (None, value, "motor", 0, offset, timestamp_at(days=day), 0)
        for offset, (value, day) in enumerate(values)
    ]
    write_parquet_file(tmp_path / "log.parquet", records, schemas.TOPIC_RECORDS_SCHEMA)
    log, table, quarantine_table = table_log.mount(str(tmp_path / "log.parquet")), *map(
        workspace.table, ("claims", "bad")
    )

    def load_claims(run_id: str, people_rows) -> None:
        history.load_claims_as_of(
            log,
            ["motor"],
            make_people_df(spark, people_rows),
            table,
            quarantine_table,
            run_id,
        )

    def get_cities_or_outcomes() -> list:
        return [
            row.city or row.outcome
            for row in spark.table(table).orderBy("claim_id").collect()
        ]

    load_claims("first", EXTRACT_BATCHES["initial"])
    assert get_cities_or_outcomes() == [
        "Oslo",
        "Oslo",
        "Oslo",
        "too_early",
        "unknown",
        "unknown",
        "unknown",
    ]
    files_before = set(spark.table(table).inputFiles())
    new_rows = [*EXTRACT_BATCHES["late"], *EXTRACT_BATCHES["stale"], (1, 3, "Zug", 9)]
    log.publish(
        create_small_df(spark, [('{"claim_id":7,"people_id":3}',)], "value string"),
        "new",
        "motor",
    )
    with stopping_at(Run, "finish"):
        load_claims("second", new_rows)
    load_claims("second", new_rows)
    assert get_cities_or_outcomes() == [
        "Oslo",
        "Rome",
        "Oslo",
        "too_early",
        "too_early",
        "Zug",
        "unknown",
        "Zug",
    ]
    unchanged_partitions = {
        file.split("/")[-2]
        for file in files_before & set(spark.table(table).inputFiles())
    }
    assert unchanged_partitions == {
        "msg_day=2025-03-01",
        "msg_day=2025-03-03",
        "msg_day=2025-03-07",
    }
    assert_rows_equal(
        spark.table(quarantine_table).select("reason"),
        zip(["no_claim_id", "no_message", "not_a_json_object"]),
    )
