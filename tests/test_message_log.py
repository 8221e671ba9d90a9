"""Tests for TableLog and KafkaLog. The Kafka connector is replaced by a file-backed data source."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when

from loadcheck.functions.headers import get_header, headers
from loadcheck.jobs.ingest import ingest_payloads
from loadcheck.jobs.topic_stores import TopicStores
from loadcheck.operators.topics import offset_audit
from loadcheck.runtime import create_small_df
from loadcheck.sources import warehouse
from loadcheck.sources.batched import BatchedTable
from tests.connector import read_saved_records
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    collect,
    corrupt_files,
    stop,
)


def values(spark, *messages):
    return create_small_df(spark, zip(messages), "value string").coalesce(1)


def test_publish_is_idempotent_and_read_filters_by_topic(spark, log):
    for _ in range(2):
        log.publish(
            values(spark, "é", "é", None).withColumn("headers", headers(origin=lit(7))),
            "first",
            "a.b",
        )
    log.publish(values(spark, "other"), "second", "a-b")
    records_df = log.read(["a.b"]).select(
        "msg_key", "msg_value", "batch_id", get_header("origin")
    )
    assert_rows_equal(
        records_df,
        [(None, value, "first", "7") for value in ("é".encode(), "é".encode(), None)],
    )
    assert log.read().count() == 4


def test_publish_rejects_invalid_topic(spark, log):
    with pytest.raises(Exception, match="invalid topic name"):
        log.publish(values(spark, "x").withColumn("topic", lit(" claims")), "first")
    assert log.read().isEmpty()


def test_kafka_skips_reads_for_new_batch_and_resumes_partial_batch_from_start_offset(
    spark, kafka
):
    kafka.publish(values(spark, "old"), "earlier", "claims")
    kafka.publish(values(spark, "a", "b"), "first", "claims")
    assert read_saved_records(kafka.options, "served") == []
    kafka.publish(values(spark, "a", "a", "b", "c"), "first", "claims")
    assert {row["offset"] for row in read_saved_records(kafka.options, "served")} == {
        1,
        2,
    }
    assert_rows_equal(
        kafka.read().select("msg_value"), zip([b"old", b"a", b"a", b"b", b"c"])
    )


def test_offsets_are_contiguous_across_batches(spark, table_log):
    messages_df = spark.range(0, 60, 1, 3).select(
        col("id").cast("string").alias("value")
    )
    table_log.publish(messages_df, "first", "even")
    table_log.publish(
        messages_df.withColumn(
            "topic", when(col("value") % 2 == 0, "even").otherwise("odd")
        ),
        "second",
    )
    table_log.publish(messages_df, "third", "odd")
    for partition in collect(offset_audit(table_log.read())):
        assert (
            partition["first_offset"],
            partition["last_offset"],
            partition["record_count"],
        ) == (0, 29, 30)
    assert table_log.read(["odd"], {"odd": {0: 25, 1: 99}}).count() == 5 + 0 + 30


def test_read_rejects_unsupported_starting_offsets(table_log):
    with pytest.raises(ValueError, match="starting"):
        table_log.read(starting="latest")


def test_read_with_ending_offsets_excludes_later_messages(spark, log):
    log.publish(values(spark, *"abcd"), "first", "claims")
    log.publish(values(spark, "x"), "second", "other")
    assert_rows_equal(
        log.read(None, {"claims": {0: 1}}, {"claims": {0: 3}}).select("msg_value"),
        zip([b"b", b"c"]),
    )
    assert_rows_equal(
        log.read(["claims"], ending={"claims": {0: 1}, "other": {0: 9}}).select(
            "msg_value"
        ),
        [(b"a",)],
    )
    assert log.read(ending={}).isEmpty()


def test_publish_and_read_from_offset_do_not_scan_earlier_batches(spark, table_log):
    table_log.publish(values(spark, "a", "b"), "first", "claims")
    corrupt_files(table_log.read())
    table_log.publish(values(spark, "c"), "second", "claims")
    assert_rows_equal(
        table_log.read(starting={"claims": {0: 2}}).select("msg_offset"), [(2,)]
    )


def test_offsets_stay_contiguous_after_uncommitted_batch_or_missing_end_offsets(
    spark, table_log, monkeypatch
):
    table_log.publish(values(spark, "a"), "first", "claims")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchedTable, "attach", stop)
        table_log.publish(values(spark, "lost", "lost"), "second", "claims")
    table_log.publish(values(spark, "b"), "third", "claims")
    warehouse.set_property(
        spark, table_log.table.name, "loadcheck.end_offsets_file", None
    )
    table_log.publish(values(spark, "c"), "fourth", "claims")
    assert_rows_equal(
        table_log.read().select("msg_value", "msg_offset"),
        [(b"a", 0), (b"b", 1), (b"c", 2)],
    )


def test_message_published_during_ingest_is_deferred_to_next_run(
    spark, workspace, log, monkeypatch
):
    payloads_df = create_small_df(spark, [('[{"a":1},{"a":2}]',)], "body string")
    table = workspace.table("claims")
    original_write = TopicStores._write

    def publish_then_write(*args):
        log.publish(values(spark, "{}"), "other", "claims")
        original_write(*args)

    with monkeypatch.context() as patch:
        patch.setattr(TopicStores, "_write", publish_then_write)
        assert ingest_payloads(
            payloads_df, log, "claims", table, "monday", show=False
        ).counts == (2, 0, 2, 2)
    monkeypatch.setattr(TopicStores, "store_new", stop)
    assert ingest_payloads(
        payloads_df, log, "claims", table, "tuesday", show=False
    ).counts == (2, 3, 5, 5)
