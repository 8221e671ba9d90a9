"""Tests for scheduled message log runs: offset range loads, publishing and republishing. All records are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from loadcheck import schemas
from loadcheck.jobs.checks import CheckFailed
from loadcheck.jobs.ingest import get_lineage_columns
from loadcheck.jobs.publishing import PublishRun, publish_run, republish_lost
from loadcheck.jobs.topic_loads import build_load_report, load_topics
from loadcheck.operators import ordering
from loadcheck.operators.lost_records import find_lost_records
from loadcheck.runtime import create_small_df
from loadcheck.sources.batched import BatchedTable
from loadcheck.sources.ledger import Ledger, Run, UnfinishedRunError
from loadcheck.sources.message_log import KafkaLog
from tests.connector import read_saved_records
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    timestamp_at,
    corrupt_files,
    stop,
    stopping_at,
    write_parquet_file,
)


def send(log, *messages: str, topic: str = "motor") -> None:
    log.publish(
        create_small_df(log.spark, zip(messages), "value string").coalesce(1),
        f"of-{abs(hash(messages))}",
        topic,
    )


def make_payloads_df(spark, *bodies: str, feeds=()):
    feeds = [*feeds, *[1] * len(bodies)]
    rows = [
        (index, feeds[index], timestamp_at(hours=-index), body)
        for index, body in enumerate(bodies)
    ]
    return create_small_df(spark, rows, schemas.PAYLOADS_SCHEMA)


def values(records_df) -> list[str]:
    return sorted(row.msg_value.decode() for row in records_df.collect())


def forbid_log_reads(log):
    """Guard against reads of the log's existing records and return a callback that confirms none were read."""
    if not isinstance(log, KafkaLog):
        corrupt_files(log.read())
        return lambda: True
    existing_values = {row["value"] for row in read_saved_records(log.options, "sent")}
    served_count = len(read_saved_records(log.options, "served"))
    return lambda: not existing_values & {
        row["value"] for row in read_saved_records(log.options, "served")[served_count:]
    }


def simulate_partial_publish(log, monkeypatch):
    """Patch publish to send only the first record of each payload and then crash."""
    original_publish = log.publish
    monkeypatch.setattr(
        log,
        "publish",
        lambda df, *args: stop(original_publish(df.filter("record_no = 1"), *args)),
    )


@pytest.fixture
def feeds(spark):
    return create_small_df(
        spark,
        [(1, "url", "motor"), (2, "url", "home"), (3, "url", " pet")],
        schemas.FEEDS_SCHEMA,
    )


def test_cutoff_ends_offset_range_at_first_record_past_cutoff(
    spark, workspace, table_log, tmp_path
):
    day_by_position = {(0, 5): 1, (0, 6): 9, (0, 9): 2, (1, 0): 9, (-7, 3): 1}
    records = [
        (
            None,
            b"ab" if day < 9 else None,
            "motor",
            *position,
            timestamp_at(days=day),
            0,
        )
        for position, day in day_by_position.items()
    ]
    write_parquet_file(tmp_path / "log.parquet", records, schemas.TOPIC_RECORDS_SCHEMA)
    log = table_log.mount(str(tmp_path / "log.parquet"))
    table = workspace.table("records")
    load_topics(log, None, table, "early", cut_off=timestamp_at(days=7))
    load_topics(log, ["motor"], table, "bounded", ending={"motor": {0: 8, -7: 0}})
    load_topics(log, None, table, "rest")
    first_run = [(1, 0, 5, 6, 1, 2, 1), (1, 1, 0, 0, 0, 0, 0), (1, -7, 3, 4, 1, 2, 1)]
    second_run = [(2, 0, 6, 8, 1, 0, 2), (2, 1, 0, 1, 1, 0, 1), (2, -7, 4, 4, 0, 0, 1)]
    third_run = [(3, 0, 8, 10, 1, 2, 3), (3, 1, 1, 1, 0, 0, 1), (3, -7, 4, 4, 0, 0, 1)]
    assert_rows_equal(
        build_load_report(spark, table).drop("run_id", "topic"),
        first_run + second_run + third_run,
    )
    assert_rows_equal(spark.table(table).drop("headers", "batch_id"), records)


def test_restarted_load_reuses_offset_ranges_and_skips_old_records(
    spark, workspace, log
):
    table = workspace.table("records")
    send(log, "old")
    load_topics(log, None, table, "monday")
    no_old_records_read = forbid_log_reads(log)
    send(log, "a", "a")
    with stopping_at(BatchedTable, "attach"):
        load_topics(log, None, table, "tuesday")
    send(log, "meanwhile")
    with stopping_at(Run, "finish"):
        load_topics(log, None, table, "tuesday")
    assert values(spark.table(table)) == ["a", "a", "old"]
    assert load_topics(log, None, table, "wednesday") == [("motor", 0, 3, 4)]
    assert load_topics(log, None, table, "tuesday") == [("motor", 0, 1, 3)]
    assert (
        values(spark.table(table)) == ["a", "a", "meanwhile", "old"]
        and no_old_records_read()
    )


def test_batch_with_missing_record_is_not_committed(
    spark, workspace, table_log, monkeypatch
):
    send(table_log, "a", "b")
    monkeypatch.setattr(
        BatchedTable, "conform", lambda _, df: df.filter("msg_offset = 0")
    )
    with pytest.raises(CheckFailed, match="motor/0"):
        load_topics(table_log, None, workspace.table("records"), "monday")
    assert spark.table(workspace.table("records")).isEmpty()


def test_restarted_publish_sends_remaining_messages_without_reading_old_records(
    spark, workspace, log, feeds, monkeypatch
):
    send(log, "old", "older")
    no_old_records_read = forbid_log_reads(log)
    nested_json = '{"a":' * 1500 + "1" + "}" * 1500
    payloads_df = make_payloads_df(
        spark,
        '{"b":1}',
        "{}",
        "{}",
        '[{"a":1,"b":null},{"a":1}]',
        "cut {",
        nested_json,
        feeds=[2, 3, 9],
    )
    publish_args = payloads_df, feeds, log, workspace.table("quarantine"), "monday"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        simulate_partial_publish(log, patch)
        publish_run(*publish_args)
    expected_report = [(1, "home", 1, 0, 1, 1), (1, "motor", 4, 2, 6, 4)]
    assert publish_run(*publish_args) == expected_report
    monkeypatch.setattr(log, "publish", stop)
    assert publish_run(*publish_args) == expected_report
    expected_values = [
        '{"_corrupt_record":"cut {"}',
        '{"a":1}',
        '{"a":1}',
        nested_json,
        '{"b":1}',
    ]
    assert (
        values(PublishRun(log, feeds, "monday").sent()) == expected_values
        and no_old_records_read()
    )
    rejected_df = spark.table(workspace.table("quarantine")).select(
        "payload_id", "reason"
    )
    assert_rows_equal(rejected_df, [(1, "invalid_topic"), (2, "unknown_feed")])


def test_publish_run_fails_when_log_duplicates_messages(
    spark, workspace, table_log, feeds, monkeypatch
):
    original_publish = table_log.publish
    monkeypatch.setattr(
        table_log,
        "publish",
        lambda df, batch_id: original_publish(df.union(df), batch_id),
    )
    with pytest.raises(CheckFailed, match="source 1, target 2"):
        publish_run(
            make_payloads_df(spark, "{}"),
            feeds,
            table_log,
            workspace.table("quarantine"),
            "monday",
        )


def test_republishes_only_lost_records_exactly_once(
    spark, workspace, table_log, feeds, monkeypatch
):
    send(
        table_log,
        ' {"b":[{"y":"é","x":1e2},null],"a":-0.50}',
        '{"n":1}',
        '{"n":9007199254740992}',
    )
    send(table_log, '{"t":[2,1]}', "{} {}")
    send(table_log, '{"elsewhere":1}', topic="home")
    delivered_record = (
        '{"a":-5E-1,"c":null,"b":[{"x":100.0,"z":null,"y":"\\u00e9"},null]}'
    )
    lost_records = [
        '{"n":true}',
        '{"n":"1"}',
        '{"n":9007199254740993}',
        '{"t":[1,2]}',
        "{}",
        '{"elsewhere":1}',
        '{"x":1e999}',
    ]
    payloads_df = make_payloads_df(
        spark,
        '{"n":1.0}',
        f'[{",".join(lost_records)},{delivered_record},{{"n":1}}]',
        '{"s":"\\ud800"}',
    )

    def republish(run_id: str):
        return republish_lost(
            payloads_df, feeds, table_log, workspace.table("quarantine"), run_id
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        simulate_partial_publish(table_log, patch)
        republish("first")
    with pytest.raises(UnfinishedRunError):
        republish("second")
    expected = [
        (0, 1, '{"n":1.0}'),
        *((1, record_no, text) for record_no, text in enumerate(lost_records, 1)),
        (2, 1, '{"s":"\\ud800"}'),
    ]
    assert_rows_equal(
        republish("first").select(
            *get_lineage_columns(), col("msg_value").cast("string")
        ),
        expected,
    )
    assert republish("second").isEmpty()
    assert table_log.read().count() == 6 + len(expected)


def test_ranking_of_heavily_duplicated_record_is_distributed_across_tasks(
    spark, monkeypatch
):
    sliced_dfs = []
    original_slice_by_range = ordering.slice_by_range
    monkeypatch.setattr(
        ordering,
        "slice_by_range",
        lambda *args: sliced_dfs.append(original_slice_by_range(*args))
        or sliced_dfs[-1],
    )
    duplicates_df = spark.range(4000).withColumns(
        {"topic": lit("motor"), "fetched_at": timestamp_seconds(-col("id"))}
    )
    payloads_df = duplicates_df.withColumns(
        {"payload_id": col("id"), "body": lit("{}")}
    )
    lost_df = find_lost_records(
        payloads_df,
        duplicates_df.filter("id >= 3").withColumn("msg_value", lit(b"{ }")),
    )
    assert_rows_equal(lost_df, [(payload_id, 1, "motor") for payload_id in range(3)])
    assert (
        sliced_dfs[0]
        .groupBy(ordering.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


def test_ledger_persists_for_any_table_name_and_resets_when_table_is_recreated(
    spark, workspace
):
    def get_ledger() -> Ledger:
        return Ledger.of_table(
            spark,
            BatchedTable.ensure(spark, workspace.table("token_urls"), "id long").name,
            "job",
        )

    get_ledger().begin("monday_1", lambda _last: {"ends": [1]})
    assert get_ledger().begin("monday_1", stop).plan == {"ends": [1]}
    spark.sql(f"DROP TABLE {workspace.table('token_urls')}")
    assert get_ledger().runs() == []
