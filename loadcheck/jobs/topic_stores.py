"""Store message log records in one wide-column table per topic."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from loadcheck import schemas
from loadcheck.functions.names import table_for_topic, generate_unique_id
from loadcheck.jobs.checks import CheckFailed, CheckResult, require_pass
from loadcheck.operators.audit import audit_puts, summarize
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.messages import (
    records_to_cells,
    stored_positions,
    unstored_positions,
)
from loadcheck.operators.tally import union_all
from loadcheck.runtime import Result, materialize, side_by_side, create_small_df
from loadcheck.sources import storage
from loadcheck.sources.cell_table import CellTable, ensure_cell_table
from loadcheck.sources.offsets import select_records

_PARTITION_COLUMNS = ["topic", "partition_id"]


class TopicStores:
    """The cell tables for a set of topics. ``table_name_fn`` maps a topic to its table name."""

    def __init__(self, spark: SparkSession, table_name_fn: Callable[[str], str]):
        self.spark = spark
        self._table_for = table_name_fn
        self._tables: dict[str, CellTable] = {}

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> TopicStores:
        """Create stores whose tables are in ``database`` and named after their topics."""
        return cls(spark, lambda topic: f"{database}.{table_for_topic(topic)}")

    def table(self, topic: str) -> CellTable:
        """Open a topic's table, creating it with the message column family if it does not exist."""
        if topic not in self._tables:
            table = ensure_cell_table(self.spark, self._table_for(topic))
            if schemas.MESSAGE_FAMILY not in table.families:
                raise ValueError(
                    f"{table.name} has no column family {schemas.MESSAGE_FAMILY.decode()}"
                )
            self._tables[topic] = table
        return self._tables[topic]

    def puts(self, topics: Collection[str]) -> DataFrame:
        """Read the puts from the topics' tables, adding a ``topic`` column. Each stored record has exactly one put."""
        topic_dfs = self._for_each(
            topics, lambda topic, table: table.read().withColumn("topic", lit(topic))
        )
        return union_all(
            topic_dfs
            or [create_small_df(self.spark, [], f"{schemas.PUTS_SCHEMA}, topic string")]
        )

    def hold_any(self, topics: Collection[str]) -> bool:
        """Return whether any of the given topics has a stored batch."""
        return any(self._for_each(topics, lambda _, table: bool(table.batch_ids())))

    def store_batch(
        self, records: DataFrame, topics: Collection[str], batch_id: str
    ) -> None:
        """Store the topics' records as one batch, skipping tables that already contain the batch."""
        batch_exists = self._for_each(
            topics, lambda _, table: table.has_batch(batch_id)
        )
        self._write(
            records,
            [topic for topic, exists in zip(topics, batch_exists) if not exists],
            batch_id,
        )

    def catch_up(
        self,
        read_log: Callable[..., DataFrame],
        topics: Sequence[str],
        *extra_aggs: Column,
    ) -> list[Row]:
        """Store the log records that are missing from the tables. ``read_log`` behaves like ``MessageLog.read``.

        The first pass scans log positions to pin each partition's end offset and verify, by count and checksum, that
        the table holds exactly the records below its high-water mark. The second reads only the remaining records,
        so any that arrive mid-run are deferred to the next run. A table with gaps is compared record by
        record instead. Returns one row per partition, with its ``record_count`` and the ``extra_aggs``.
        """
        offset, topics = col("msg_offset"), list(topics)
        records = read_log(topics)
        is_stored = lit(False)
        stored_by_partition = {}
        if self.hold_any(topics):
            stored = stored_positions(self.puts(topics)).groupBy(*_PARTITION_COLUMNS)
            high_water_marks = stored.agg(
                (F.max(offset) + 1).alias("mark"),
                _count_and_checksum(lit(True), col("ts")),
            ).collect()
            stored_by_partition = {
                (row.topic, row.partition_id): row for row in high_water_marks
            }
            high_water_marks_df = create_small_df(
                self.spark,
                (row[:3] for row in high_water_marks),
                "topic string, partition_id int, mark long",
            )
            records = lookup_join(
                records, high_water_marks_df, _PARTITION_COLUMNS, "left"
            )
            is_stored = offset < col("mark")
        base_aggs = F.count("*").alias("record_count"), (F.max(offset) + 1).alias("end")
        summary = _count_and_checksum(is_stored, unix_millis("msg_ts"))
        partition_stats = (
            records.groupBy(*_PARTITION_COLUMNS)
            .agg(*base_aggs, summary, *extra_aggs)
            .collect()
        )

        start_offsets = defaultdict(dict)
        end_offsets = defaultdict(dict)
        has_gaps = False
        for row in partition_stats:
            stored = stored_by_partition.get((row.topic, row.partition_id))
            is_prefix = stored is not None and stored.summary == row.summary
            has_gaps |= stored is not None and not is_prefix
            if is_prefix:
                start_offsets[row.topic][row.partition_id] = stored.mark
            if not is_prefix or stored.mark < row.end:
                end_offsets[row.topic][row.partition_id] = row.end
        if has_gaps:
            self.store_new(
                read_log(topics, start_offsets, end_offsets), list(end_offsets)
            )
        elif end_offsets:
            self._write(
                read_log(topics, start_offsets, end_offsets),
                list(end_offsets),
                generate_unique_id("store"),
            )
        return partition_stats

    def store_new(self, records: DataFrame, topics: Collection[str]) -> None:
        """Store the topics' records that are not yet in their tables.

        New records are identified by position alone, so messages stored by earlier runs are not
        hashed or shuffled again.
        """
        topics = list(topics)
        if self.hold_any(topics):
            missing_df = materialize(
                unstored_positions(
                    records.filter(col("topic").isin(topics)), self.puts(topics)
                )
            )
            min_ts_by_topic = dict(
                missing_df.groupBy("topic").agg(F.min("ts")).collect()
            )
            recent_df = records.filter(
                col("msg_ts")
                >= timestamp_millis(lit(min(min_ts_by_topic.values(), default=0)))
            )
            records = recent_df.join(
                missing_df, ["topic", "partition_id", "msg_offset"], "semi"
            )
            topics = list(min_ts_by_topic)
        self._write(records, topics, generate_unique_id("store"))

    def compare(self, log_counts: Mapping[str, int]) -> list[CheckResult]:
        """Compare each topic's log record count with its table's row count."""
        stored_counts = dict(
            self.puts(log_counts)
            .groupBy("topic")
            .agg(count_distinct("row_key"))
            .collect()
        )
        return [
            CheckResult(topic, count, stored_counts.get(topic, 0))
            for topic, count in log_counts.items()
        ]

    def _write(self, records: DataFrame, topics: list[str], batch_id: str) -> None:
        """Write all topics in one pass over the records, then attach each output partition to its topic's table."""
        if not topics:
            return
        parent_dir = self.table(topics[0]).location.rpartition("/")[0]
        staging_dir = storage.new_dir_path(f"{parent_dir}/topic-batches", batch_id)
        cells_df = records_to_cells(records.filter(col("topic").isin(topics)))
        topic_index = array_position(lit(topics), col("topic"))
        cells_df.withColumn("part", topic_index).drop("topic").write.partitionBy(
            "part"
        ).parquet(staging_dir)
        partition_dirs = {
            topic: f"{staging_dir}/part={index}"
            for index, topic in enumerate(topics, start=1)
        }
        self._for_each(
            topics, lambda topic, table: table.attach(batch_id, partition_dirs[topic])
        )

    def _for_each(
        self, topics: Collection[str], action: Callable[[str, CellTable], Result]
    ) -> list[Result]:
        """Run ``action`` on the topics' tables concurrently, so that catalog latency does not accumulate."""
        return side_by_side(
            self.spark, lambda topic: action(topic, self.table(topic)), topics
        )


def count_records_by_topic(records: DataFrame) -> dict[str, int]:
    """Count the records in each topic."""
    return dict(sorted(records.groupBy("topic").count().collect()))


def store_topics(records: DataFrame, stores: TopicStores) -> list[CheckResult]:
    """Store every record once in its topic's table, and compare log counts with stored counts."""
    log_counts = _store_all(records, stores)
    return stores.compare(log_counts)


def store_and_audit(records: DataFrame, stores: TopicStores) -> DataFrame:
    """Store every record, then audit the tables and return the findings per topic.

    Raises ``CheckFailed`` if a table has duplicate keys or does not have exactly one row per record.
    """
    log_counts = _store_all(records, stores)
    findings_df = materialize(audit_puts(stores.puts(log_counts), per=["topic"]))
    summaries = summarize(findings_df, per=["topic"]).collect()
    row_counts = {summary.topic: summary.row_count for summary in summaries}
    require_pass(
        *(
            CheckResult(topic, count, row_counts.get(topic, 0))
            for topic, count in log_counts.items()
        )
    )
    topics_with_duplicates = [
        summary.topic for summary in summaries if summary.repeated_keys
    ]
    if topics_with_duplicates:
        raise CheckFailed(
            f"row keys repeat in the tables of {', '.join(topics_with_duplicates)}"
        )
    return findings_df


def _store_all(records: DataFrame, stores: TopicStores) -> dict[str, int]:
    log_counts = count_records_by_topic(records)
    if stores.hold_any(log_counts):
        stores.catch_up(partial(select_records, records), list(log_counts))
    else:
        stores.store_new(records, log_counts)
    return log_counts


def _count_and_checksum(condition: Column, timestamp_ms: Column) -> Column:
    """Aggregate a partition's positions that match ``condition`` into a count and a checksum."""
    checksum = bit_xor(when(condition, xxhash64("msg_offset", timestamp_ms)))
    return struct(
        count_if(condition).alias("records"), checksum.alias("checksum")
    ).alias("summary")
