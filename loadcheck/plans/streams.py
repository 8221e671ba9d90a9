"""Queries that run the streaming jobs until all input is processed and return the final results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadcheck.jobs.ingest import get_lineage_columns
from loadcheck.operators.claims import claim_field, with_record
from loadcheck.operators.messages import decode_messages
from loadcheck.runtime import estimate_shuffle_partitions, repartition_small_input
from loadcheck.sources import dataset
from loadcheck.sources.batched import BatchedTable, VersionedTable
from loadcheck.sources.message_log import TableLog
from loadcheck.sources.workspace import Workspace
from loadcheck.streaming import claims, ingest, monitors
from loadcheck.streaming.runner import StreamRunner, finish


def stream_payloads_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish records from incoming payloads to their feeds' topics, and return the messages from the log."""
    workspace, payloads_df, runner = _prepare_stream(spark, data_dir, "api_payloads")
    payloads_df = repartition_small_input(
        payloads_df, sized_like=dataset.read(spark, data_dir, "api_payloads")
    )
    message_log = TableLog(spark, workspace.table("message_log"))
    feeds_df = dataset.read(spark, data_dir, "feeds")
    finish(
        ingest.publish_payloads(
            payloads_df, feeds_df, message_log, workspace.table("quarantine"), runner
        )
    )
    published_df = with_record(decode_messages(message_log.read()), "message")
    return published_df.select(
        *get_lineage_columns(), "topic", "message", claim_field("claim_id")
    )


def stream_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages within each topic, dropping republished copies."""
    workspace, records_df, runner = _prepare_stream(spark, data_dir, "topic_records")
    finish(
        ingest.deduplicate_messages(
            records_df, workspace.table("distinct_messages"), runner
        )
    )
    return BatchedTable.open(spark, workspace.table("distinct_messages")).read()


def stream_claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every claim into a table, and return that table."""
    workspace, records_df, runner = _prepare_stream(spark, data_dir, "topic_records")
    finish(
        *claims.upsert_claims(
            records_df, workspace.table("claims"), workspace.table("quarantine"), runner
        )
    )
    return VersionedTable.open(spark, workspace.table("claims")).current()


def stream_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fetches with messages, and report the claims that were not published within ten minutes."""
    workspace, records_df, runner = _prepare_stream(spark, data_dir, "topic_records")
    payloads_df = dataset.read_stream(spark, data_dir, "api_payloads")
    finish(
        claims.track_deliveries(
            payloads_df, records_df, workspace.table("alerts"), runner
        )
    )
    return claims.open_alerts(
        VersionedTable.open(spark, workspace.table("alerts")).current()
    )


def stream_hourly_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and unusable values per topic and hour."""
    return _run_tracking_stream(
        spark, data_dir, "topic_records", monitors.track_topic_health
    )


def stream_topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's periods of inactivity longer than 30 minutes."""
    return monitors.silences(
        _run_tracking_stream(spark, data_dir, "topic_records", monitors.track_activity)
    )


def stream_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets that are still missing from each partition."""
    return monitors.offset_gaps(
        _run_tracking_stream(spark, data_dir, "topic_records", monitors.track_offsets)
    )


def stream_empty_cell_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a stream of puts, and list the cells whose latest value is empty."""
    return monitors.empty_cells(
        _run_tracking_stream(spark, data_dir, "cell_puts", monitors.track_empty_cells)
    )


def _run_tracking_stream(
    spark: SparkSession,
    data_dir: str,
    source: str,
    track: Callable[[DataFrame, str, StreamRunner], StreamingQuery],
) -> DataFrame:
    workspace, stream_df, runner = _prepare_stream(spark, data_dir, source)
    finish(track(stream_df, workspace.table("tracked"), runner))
    return VersionedTable.open(spark, workspace.table("tracked")).current()


def _prepare_stream(
    spark: SparkSession, data_dir: str, source: str
) -> tuple[Workspace, DataFrame, StreamRunner]:
    """Return a workspace, the source table as a stream, and a runner with state partitions sized for that table."""
    workspace = Workspace(spark)
    state_partitions = estimate_shuffle_partitions(
        dataset.read(spark, data_dir, source)
    )
    runner = StreamRunner(
        workspace.path("checkpoints"), state_partitions=state_partitions
    )
    return workspace, dataset.read_stream(spark, data_dir, source), runner
