"""Reading and auditing the message log ``topic_records``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadcheck.jobs import models
from loadcheck.operators import sketches, topics
from loadcheck.operators.messages import decode_messages, with_row_key
from loadcheck.sources import dataset
from loadcheck.sources.offsets import EARLIEST, Position, select_records
from loadcheck.sources.workspace import Workspace

_POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")


def read_topic_messages(
    spark: SparkSession,
    data_dir: str,
    topic_names: Sequence[str] | None = None,
    starting: Position = EARLIEST,
) -> DataFrame:
    """Read the given topics (all by default) as a bounded batch with each value decoded as text."""
    records_df = select_records(_records(spark, data_dir), topic_names, starting)
    return decode_messages(records_df).select(*_POSITION_COLUMNS, "msg_ts", "message")


def message_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's row key from its timestamp and message hash."""
    return with_row_key(decode_messages(_records(spark, data_dir))).select(
        *_POSITION_COLUMNS, "message_hash", "row_key"
    )


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row key collisions that would silently overwrite records keyed only by timestamp and hash."""
    return topics.row_key_collisions(_records(spark, data_dir))


def ingest_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of records fetched from each topic's endpoints with the number in the log."""
    payloads_df, feeds_df = (
        dataset.read(spark, data_dir, name) for name in ("api_payloads", "feeds")
    )
    return topics.ingest_counts(payloads_df, feeds_df, _records(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for offset gaps and out-of-order timestamps."""
    return topics.offset_audit(_records(spark, data_dir))


def topic_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages published by retries and reruns."""
    return topics.duplicate_messages(_records(spark, data_dir))


def approx_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size quantiles per topic, for log and store capacity planning."""
    return sketches.message_size_quantiles(_records(spark, data_dir))


def ingest_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each topic's baseline daily volume and flag anomalies in the last seven days."""
    return models.flag_unusual_volumes(
        _records(spark, data_dir), Workspace(spark).table("usual_volumes")
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read(spark, data_dir, "topic_records")
