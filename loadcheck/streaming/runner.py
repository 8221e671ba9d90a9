"""Run streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadcheck.runtime import session_settings
from loadcheck.sources.batched import BatchedTable, VersionedTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State is unbounded without a watermark, so store it on disk unless the session config overrides this.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so other threads must not restore it until the query has started.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Start a job's streaming queries with shared checkpoint and trigger settings.

    Without an ``interval``, such as ``"1 minute"``, a query processes all available data and stops.
    Restarting it with the same ``checkpoint`` directory resumes where it left off. ``state_partitions``
    cannot change after the first start and defaults to the session's number of shuffle partitions.
    Every ``compact_every`` batches, the recent batches of the query's versioned tables are compacted into one.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None
    compact_every: int = 64

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_fn(batch_df, batch_id)``; a replayed batch keeps the same ID.

        The batch ID includes the query ID, so tables can distinguish batches from different queries.
        """
        spark = stream.sparkSession

        def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
            write_fn(
                batch_df,
                f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}",
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        with _START_LOCK:
            settings = {
                key: value
                for key, value in _ROCKSDB_STATE_CONF.items()
                if spark.conf.get(key, None) is None
            }
            if self.state_partitions:
                settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
            with session_settings(spark, settings):
                return writer.option(
                    "checkpointLocation", f"{self.checkpoint}/{name}"
                ).start()

    def append(self, name: str, stream: DataFrame, table: str) -> StreamingQuery:
        """Start appending a stream to a table, creating the table if it does not exist."""
        return self._into(
            name,
            stream,
            BatchedTable.ensure(stream.sparkSession, table, stream.schema),
            "append",
        )

    def upsert(
        self,
        name: str,
        stream: DataFrame,
        table: str,
        key_columns: Sequence[str],
        version_columns: Sequence[str],
    ) -> StreamingQuery:
        """Start upserting a streaming aggregate into a table, writing only the keys that changed.

        The values of ``version_columns`` must increase with each update to a key.
        """
        target = VersionedTable.ensure_keyed(
            stream.sparkSession, table, stream.schema, key_columns, version_columns
        )
        return self._into(name, stream, target, "update")

    def tidy(self, batch_id: str, *tables: VersionedTable) -> None:
        """Compact the tables when due. A batch replayed afterwards is written twice, but is deduplicated by version."""
        if (int(batch_id.rpartition("-")[2]) + 1) % self.compact_every == 0:
            for table in tables:
                table.compact(recent_only=True)

    def _into(
        self, name: str, stream: DataFrame, table: BatchedTable, mode: str
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            if not table.append(batch_df, batch_id):
                # The batch was already written, but Spark only commits its state if it is evaluated.
                batch_df.write.format("noop").mode("append").save()
            if isinstance(table, VersionedTable):
                self.tidy(batch_id, table)

        return self.for_each_batch(name, stream, write_batch, mode)


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
