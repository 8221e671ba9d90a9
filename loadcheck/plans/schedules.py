"""Scheduled jobs, simulated as four weekly runs over the March 2025 data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcheck.jobs import evolving, publishing, topic_loads
from loadcheck.jobs.ingest import get_lineage_columns
from loadcheck.operators.claims import claim_field, with_record
from loadcheck.operators.messages import decode_messages
from loadcheck.operators.payloads import classify, fast_path_messages
from loadcheck.operators.tally import union_all
from loadcheck.runtime import create_small_df
from loadcheck.sources import dataset
from loadcheck.sources.message_log import TableLog
from loadcheck.sources.workspace import Workspace

# Exclusive upper time bound for each run; the last run has none.
CUT_OFFS = tuple(datetime(2025, 3, day, tzinfo=timezone.utc) for day in (8, 15, 22))

_STOPPED_RUN = 3


def load_topic_offset_ranges(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[datetime] = CUT_OFFS
) -> DataFrame:
    """Incrementally load the message log into a table, and report the offset range per run and partition."""
    workspace = Workspace(spark)
    message_log = _log(workspace, data_dir)
    table = workspace.table("records")
    for run_no, cut_off in enumerate([*cut_offs, None], start=1):
        topic_loads.load_topics(message_log, None, table, f"week-{run_no}", cut_off)
    return topic_loads.build_load_report(spark, table).drop("run_id")


def publish_runs_with_ledger(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[datetime] = CUT_OFFS
) -> DataFrame:
    """Publish each week's payloads to non-empty topics, and report each run's counts and offsets.

    The third run is interrupted after sending the first record of each payload, and is then restarted.
    """
    workspace = Workspace(spark)
    feeds_df = dataset.read(spark, data_dir, "feeds")
    report_rows = []
    message_log = _log(workspace, data_dir)
    quarantine_table = workspace.table("quarantine")
    for run_no, payloads_df in enumerate(
        _split_into_weeks(spark, data_dir, cut_offs), start=1
    ):
        if run_no == _STOPPED_RUN:
            run = publishing.PublishRun(message_log, feeds_df, f"week-{run_no}")
            run.send(
                fast_path_messages(
                    classify(run.accept(payloads_df, quarantine_table))
                ).filter(col("record_no") == 1)
            )
        report_rows += publishing.publish_run(
            payloads_df, feeds_df, message_log, quarantine_table, f"week-{run_no}"
        )
    return create_small_df(spark, report_rows, publishing.REPORT_SCHEMA)


def republish_lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the fetched records missing from their topic, and return those messages from the log."""
    workspace = Workspace(spark)
    payloads_df, feeds_df = (
        dataset.read(spark, data_dir, name) for name in ("api_payloads", "feeds")
    )
    republished_df = publishing.republish_lost(
        payloads_df,
        feeds_df,
        _log(workspace, data_dir),
        workspace.table("quarantine"),
        "first",
    )
    messages_df = with_record(decode_messages(republished_df), "message")
    return messages_df.select(
        *get_lineage_columns(), "topic", "message", claim_field("claim_id")
    )


def load_evolving_schema(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[datetime] = CUT_OFFS
) -> DataFrame:
    """Append each week's records to one table with schema evolution, and report its schema after each load."""
    table = Workspace(spark).table("claims")
    reports = []
    for run_no, payloads_df in enumerate(
        _split_into_weeks(spark, data_dir, cut_offs), start=1
    ):
        evolving.append_records(payloads_df, table, f"week-{run_no}")
        reports.append(evolving.describe_fields(spark, table))
    return union_all(reports)


def _log(workspace: Workspace, data_dir: str) -> TableLog:
    message_log = TableLog(workspace.spark, workspace.table("message_log"))
    return message_log.mount(dataset.table_path(data_dir, "topic_records"))


def _split_into_weeks(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[datetime]
) -> list[DataFrame]:
    remaining_df = dataset.read(spark, data_dir, "api_payloads")
    weekly_batches = []
    for cut_off in cut_offs:
        weekly_batches.append(remaining_df.filter(col("fetched_at") < cut_off))
        remaining_df = remaining_df.filter(col("fetched_at") >= cut_off)
    return [*weekly_batches, remaining_df]
