"""Message logs backed by Kafka, or by a catalog table for deployments without a broker.

Both backends accept messages with a string ``value`` and optional ``headers``, publish them without keys, and
return records with the columns of ``schemas.TOPIC_RECORDS_SCHEMA`` plus ``headers`` and ``batch_id``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from loadcheck import schemas
from loadcheck.functions.headers import get_header, headers
from loadcheck.functions.names import (
    validate_batch_id,
    validate_topic_name,
    is_valid_topic,
    short_digest,
    generate_unique_id,
)
from loadcheck.operators.ordering import position_in_partition
from loadcheck.runtime import session_settings, get_shared_dir, create_small_df
from loadcheck.sources import storage, warehouse
from loadcheck.sources.batched import BATCH_ID, BatchedTable
from loadcheck.sources.ledger import Ledger
from loadcheck.sources.offsets import (
    EARLIEST,
    Offsets,
    Position,
    group_offsets_by_topic,
    flatten_offsets,
    resolve_starting_offsets,
    get_offset,
    partition_offset_expr,
    parse_offsets,
    select_records,
)

RECORDS_SCHEMA = f"{schemas.TOPIC_RECORDS_SCHEMA}, headers {schemas.HEADERS_TYPE}"

# Kafka's codes for a producer-assigned timestamp and for a partition's earliest offset.
_TIMESTAMP_TYPE_CREATE_TIME = 0
_EARLIEST_OFFSET = -2

_END_OFFSETS_FILE_KEY = "loadcheck.end_offsets_file"
_PARTITION_COLUMNS = ["topic", "partition_id"]


class MessageLog(Protocol):
    """The message log interface used by jobs."""

    spark: SparkSession

    def publish(
        self, messages_df: DataFrame, batch_id: str, topic: str | None = None
    ) -> bool:
        """Append a batch of messages to ``topic``, or route them by their ``topic`` column if it is omitted.

        Retrying a batch ID publishes only the missing messages, without reading records that predate the
        batch. Returns whether this call sent the entire batch in a single pass.
        """

    def end_offsets(self, topics: Sequence[str] | None = None) -> Offsets:
        """Return the next offset to be assigned in each partition, without reading any records."""

    def ledger(self, job: str) -> Ledger:
        """Open the ledger that tracks a job's runs on this log."""

    def read(
        self,
        topics: Sequence[str] | None = None,
        starting: Position = EARLIEST,
        ending: Offsets | None = None,
    ) -> DataFrame:
        """Read topics (all by default) from ``starting`` to their current end offsets as a bounded batch.

        If ``ending`` is set, only the partitions it lists are read, up to those offsets (exclusive). The
        result then contains the same records every time it is evaluated.
        """


class TableLog:
    """A message log backed by a catalog table. Publishing a batch is atomic and idempotent.

    Each batch saves the log's end offsets in a small metadata file that links to the previous one. This lets
    publishing avoid scanning existing records, and lets reads skip batches before their starting offsets.
    """

    def __init__(self, spark: SparkSession, name: str, max_partitions: int = 10_000):
        self.spark = spark
        self.table = BatchedTable.ensure(spark, name, RECORDS_SCHEMA)
        self.max_partitions = max_partitions

    def mount(self, location: str) -> TableLog:
        """Initialize an empty log from Parquet. A directory is attached in place; a single file is staged first."""
        if self.table.batch_ids():
            raise ValueError(f"{self.table.name} already holds records")
        if not storage.find(self.spark, location, "*"):
            location = self.table.stage(
                self.spark.read.schema(RECORDS_SCHEMA).parquet(location), "mounted"
            )
        self._land("mounted", location, None)
        return self

    def publish(
        self, messages_df: DataFrame, batch_id: str, topic: str | None = None
    ) -> bool:
        """Append messages, continuing from each partition's end offset.

        Each input partition, up to ``max_partitions``, maps to its own log partition. This spreads a
        high-volume topic across tasks and avoids a shuffle when publishing to a single topic.
        """
        if self.table.has_batch(batch_id):
            return False
        coalesced_df = _to_producer_records(messages_df, topic).coalesce(
            self.max_partitions
        )
        indexed_df = coalesced_df.withColumns(
            {
                "partition_id": spark_partition_id(),
                "position": position_in_partition(monotonically_increasing_id()),
            }
        )
        offset = col("position")
        last_entry = self._last_entry()
        if topic is None:
            offset = (
                row_number()
                .over(Window.partitionBy(*_PARTITION_COLUMNS).orderBy(offset))
                .cast("bigint")
                - 1
            )
        if last_entry:
            offset = offset + zeroifnull(
                partition_offset_expr(group_offsets_by_topic(last_entry["ends"]))
            )
        records_df = indexed_df.select(
            lit(None).cast("binary").alias("msg_key"),
            col("value").alias("msg_value"),
            *_PARTITION_COLUMNS,
            offset.alias("msg_offset"),
            current_timestamp().alias("msg_ts"),
            lit(_TIMESTAMP_TYPE_CREATE_TIME).alias("ts_type"),
            "headers",
        )
        # Parquet stores no statistics for Spark's default timestamp type, so reads could not skip old files.
        with session_settings(
            messages_df.sparkSession,
            {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"},
        ):
            staging_dir = self.table.stage(records_df, batch_id)
        self._land(batch_id, staging_dir, last_entry)
        return True

    def end_offsets(self, topics: Sequence[str] | None = None) -> Offsets:
        """Return the saved end offsets as of the latest committed batch."""
        last_entry = self._last_entry()
        return group_offsets_by_topic(
            flatten_offsets(
                group_offsets_by_topic(last_entry["ends"] if last_entry else []), topics
            )
        )

    def ledger(self, job: str) -> Ledger:
        """Open a job's ledger for the underlying table."""
        return Ledger.of_table(self.spark, self.table.name, job)

    def read(
        self,
        topics: Sequence[str] | None = None,
        starting: Position = EARLIEST,
        ending: Offsets | None = None,
    ) -> DataFrame:
        """Read records from committed batches."""
        records_df = self.table.read(with_batch_id=True)
        start_offsets = resolve_starting_offsets(starting)
        batch_ids = []
        for entry in self._entries() if start_offsets else []:
            end_offsets = flatten_offsets(group_offsets_by_topic(entry["ends"]), topics)
            selected_offsets = (
                end
                for end in end_offsets
                if ending is None or get_offset(ending, *end[:2]) is not None
            )
            if all(
                end <= get_offset(start_offsets, topic, partition, end - 1)
                for topic, partition, end in selected_offsets
            ):
                records_df = records_df.filter(col(BATCH_ID).isin(batch_ids))
                break
            batch_ids.append(entry["batch_id"])
        return select_records(records_df, topics, starting, ending)

    def _entries(self) -> Iterator[dict]:
        """Yield each committed batch's ``batch_id``, end offsets (``ends``) and metadata ``file``, newest first."""
        offsets_file = warehouse.require_table(
            self.spark, self.table.name
        ).properties.get(_END_OFFSETS_FILE_KEY)
        while offsets_file and (entry := storage.read_json(self.spark, offsets_file)):
            # End offsets are saved before the commit, so the latest entry may belong to an uncommitted batch.
            if self.table.has_batch(entry["batch_id"]):
                yield entry | {"file": offsets_file}
            offsets_file = entry["previous"]

    def _last_entry(self) -> dict | None:
        """Return the latest metadata entry, scanning for end offsets if the log has records but no entry."""
        last_entry = next(self._entries(), None)
        if last_entry is None and self.table.batch_ids():
            return {"ends": _collect_end_offsets(self.table.read()), "file": None}
        return last_entry

    def _land(self, batch_id: str, batch_dir: str, last_entry: dict | None) -> None:
        batch_offsets = _collect_end_offsets(
            self.spark.read.schema(RECORDS_SCHEMA).parquet(batch_dir)
        )
        end_offsets = flatten_offsets(
            group_offsets_by_topic(
                [*(last_entry["ends"] if last_entry else []), *batch_offsets]
            )
        )
        offsets_file = f"{self.table.location}/ends/{generate_unique_id(batch_id)}.json"
        storage.write_json(
            self.spark,
            offsets_file,
            {
                "batch_id": batch_id,
                "ends": end_offsets,
                "previous": last_entry and last_entry["file"],
            },
        )
        warehouse.set_property(
            self.spark, self.table.name, _END_OFFSETS_FILE_KEY, offsets_file
        )
        self.table.attach(batch_id, batch_dir)


class KafkaLog:
    """A message log backed by Kafka. Requires Spark's Kafka connector on the classpath.

    The connector is not transactional, so a retried Spark task may publish duplicate messages.
    The ingestion count checks detect these duplicates. ``options`` are passed to the connector.
    Each batch's starting offsets are stored in ``ledger_folder``, by default under the current database's directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
        connector: str = "kafka",
        ledger_folder: str | None = None,
    ):
        self.spark = spark
        self.connector = connector
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
        log_name = f"kafka_{short_digest(bootstrap_servers)}"
        self.ledger_folder = ledger_folder or warehouse.default_location(
            spark, log_name, "ledgers"
        )

    def publish(
        self, messages_df: DataFrame, batch_id: str, topic: str | None = None
    ) -> bool:
        """Save the topics' end offsets, then append the messages with the batch ID as a header.

        The first attempt reads no records. A retry scans from the saved offsets for that header and skips
        messages that were already sent.
        """
        batch_header = headers(**{BATCH_ID: lit(validate_batch_id(batch_id))})
        pending_df = _to_producer_records(messages_df, topic).withColumn(
            "headers", concat(coalesce("headers", array()), batch_header)
        )
        topics = None if topic is None else [topic]
        offsets_file = (
            f"{self.ledger_folder}/batches/{batch_id}-{short_digest(topic or '')}.json"
        )
        start_offsets = storage.read_json(self.spark, offsets_file)
        end_offsets = self.end_offsets(topics)
        if start_offsets is None:
            storage.write_json(self.spark, offsets_file, flatten_offsets(end_offsets))
        else:
            topics = topics or [
                row.topic for row in pending_df.select("topic").distinct().collect()
            ]
            sent_df = self.read(
                topics, group_offsets_by_topic(start_offsets), end_offsets
            ).filter(col(BATCH_ID) == batch_id)
            pending_df = pending_df.exceptAll(
                sent_df.select("topic", col("msg_value").alias("value"), "headers")
            )
        pending_df.write.format(self.connector).options(**self.options).mode(
            "append"
        ).save()
        return start_offsets is None

    def end_offsets(self, topics: Sequence[str] | None = None) -> Offsets:
        """Fetch the brokers' end offsets from the progress of a streaming query started at the latest offsets."""
        stream_df = self._records(
            self.spark.readStream,
            _build_subscription_options(topics) | {"startingOffsets": "latest"},
        )
        checkpoint_dir = storage.new_dir_path(get_shared_dir(self.spark), "end-offsets")
        query = stream_df.writeStream.trigger(availableNow=True).start(
            format="noop", checkpointLocation=checkpoint_dir
        )
        query.awaitTermination()
        storage.release(self.spark, checkpoint_dir)
        end_offsets = (
            query.lastProgress
            and json.loads(query.lastProgress.json)["sources"][0]["endOffset"]
        )
        return parse_offsets(json.dumps(end_offsets or {}))

    def ledger(self, job: str) -> Ledger:
        """Open a job's ledger in ``ledger_folder``."""
        return Ledger(self.spark, f"{self.ledger_folder}/{job}")

    def read(
        self,
        topics: Sequence[str] | None = None,
        starting: Position = EARLIEST,
        ending: Offsets | None = None,
    ) -> DataFrame:
        """Read the topics, fetching only the requested offset range. A nonexistent topic is treated as empty."""
        start_offsets = resolve_starting_offsets(starting)
        if ending is None and not start_offsets:
            return self._records(self.spark.read, _build_subscription_options(topics))
        # The connector requires explicit offsets to cover every partition being read.
        end_offsets = flatten_offsets(
            self.end_offsets(topics) if ending is None else ending, topics
        )
        ranges = [
            (
                topic,
                partition,
                get_offset(start_offsets, topic, partition, _EARLIEST_OFFSET),
                end,
            )
            for topic, partition, end in end_offsets
        ]
        if not (
            ranges := [
                offset_range
                for offset_range in ranges
                if offset_range[2] < offset_range[3]
            ]
        ):
            return create_small_df(
                self.spark, [], f"{RECORDS_SCHEMA}, {BATCH_ID} string"
            )
        range_starts, range_ends = (
            group_offsets_by_topic((*r[:2], r[i]) for r in ranges) for i in (2, 3)
        )
        assignment = {
            topic: list(partition_offsets)
            for topic, partition_offsets in range_starts.items()
        }
        read_options = {
            "assign": assignment,
            "startingOffsets": range_starts,
            "endingOffsets": range_ends,
        }
        return self._records(
            self.spark.read,
            {option: json.dumps(value) for option, value in read_options.items()},
        )

    def read_stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the topics as a stream from their earliest offsets."""
        return self._records(self.spark.readStream, _build_subscription_options(topics))

    def _records(self, reader, read_options: Mapping[str, str]) -> DataFrame:
        # Split large Kafka partitions across tasks; by default each is read by a single task.
        reader = (
            reader.format(self.connector)
            .option("maxRecordsPerPartition", 1_000_000)
            .options(**self.options)
        )
        raw_df = reader.options(**read_options, includeHeaders=True).load()
        return raw_df.select(
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            "topic",
            col("partition").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_ts"),
            col("timestampType").alias("ts_type"),
            "headers",
            get_header(BATCH_ID).alias(BATCH_ID),
        )


def _build_subscription_options(topics: Sequence[str] | None) -> dict[str, str]:
    pattern = (
        ".*"
        if topics is None
        else "|".join(re.escape(validate_topic_name(topic)) for topic in topics)
    )
    return {"subscribePattern": pattern, "startingOffsets": EARLIEST}


def _collect_end_offsets(records_df: DataFrame) -> list[tuple[str, int, int]]:
    return list(
        map(
            tuple,
            records_df.groupBy(*_PARTITION_COLUMNS)
            .agg(F.max("msg_offset") + 1)
            .collect(),
        )
    )


def _to_producer_records(messages_df: DataFrame, topic: str | None) -> DataFrame:
    """Give ``topic``, ``value`` and ``headers``. An invalid topic name fails the write."""
    topic_col = col("topic")
    error_message = concat(
        lit("invalid topic name: "), coalesce(topic_col, lit("null"))
    )
    validated_topic = when(is_valid_topic(topic_col), topic_col).otherwise(
        raise_error(error_message)
    )
    return messages_df.select(
        (validated_topic if topic is None else lit(validate_topic_name(topic))).alias(
            "topic"
        ),
        col("value").cast("binary"),
        (col("headers") if "headers" in messages_df.columns else lit(None))
        .cast(schemas.HEADERS_TYPE)
        .alias("headers"),
    )
