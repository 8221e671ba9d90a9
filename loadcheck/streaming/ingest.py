"""Streaming ingestion: publish payloads to topics and write topic records to cell tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from loadcheck.functions.headers import headers
from loadcheck.functions.text import digest
from loadcheck.jobs.topic_stores import TopicStores, count_records_by_topic
from loadcheck.operators import payloads as bodies
from loadcheck.sources.batched import BatchedTable
from loadcheck.sources.message_log import MessageLog
from loadcheck.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

# Number of salt values used to spread a message's duplicates across tasks in the first deduplication pass.
_NUM_SALTS = 64


def publish_payloads(
    payloads: DataFrame,
    feeds: DataFrame,
    message_log: MessageLog,
    quarantine_table: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Publish the records in each incoming payload to its feed's topic, with lineage headers.

    A payload whose feed is unknown or has an invalid topic name is written to ``quarantine_table`` instead.
    """
    quarantine_schema = StructType(
        [*payloads.schema, feeds.schema["topic"], StructField("reason", StringType())]
    )
    quarantine = BatchedTable.ensure(
        payloads.sparkSession, quarantine_table, quarantine_schema
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        routed = bodies.route(batch_df, feeds)
        accepted = routed.filter(col("reason").isNull()).select(
            "payload_id", "topic", "body"
        )
        lineage_headers = headers(
            **{name: col(name) for name in ("payload_id", "record_no", "corrupt")}
        )
        message_log.publish(
            bodies.record_messages(accepted).withColumn("headers", lineage_headers),
            batch_id,
        )
        quarantine.append(routed.dropna(subset="reason"), batch_id)

    return runner.for_each_batch("publish", payloads, write_batch)


def store_records(
    records: DataFrame, stores: TopicStores, runner: StreamRunner
) -> StreamingQuery:
    """Store each incoming record as one cell in its topic's table."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts = count_records_by_topic(batch_df)
        stores.store_batch(batch_df, counts, batch_id)
        log.info("batch %s stored %s", batch_id, counts)

    return runner.for_each_batch("store", records, write_batch)


def deduplicate_messages(
    records: DataFrame, table: str, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate non-null values per topic, with no time limit, and append each first occurrence to ``table``.

    The state store holds a SHA-256 digest instead of the full message. Spark's streaming
    deduplication sends all duplicates of a key to one task, so a salted pass runs first to reduce skew.
    """
    salted = records.filter(col("msg_value").isNotNull()).select(
        "topic",
        "msg_value",
        "partition_id",
        "msg_offset",
        digest("msg_value").alias("digest"),
        pmod(F.hash("partition_id", "msg_offset"), lit(_NUM_SALTS)).alias("salt"),
    )
    deduplicated = salted.dropDuplicates(["topic", "digest", "salt"]).dropDuplicates(
        ["topic", "digest"]
    )
    return runner.append("distinct", deduplicated.drop("digest", "salt"), table)
