"""Ingestion of fetched payloads through a message log into wide-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcheck import schemas
from loadcheck.functions.row_keys import has_corrupt_suffix
from loadcheck.jobs import ingest
from loadcheck.jobs.checks import require_pass
from loadcheck.jobs.topic_stores import TopicStores, store_and_audit, store_topics
from loadcheck.operators.claims import claim_field, with_record
from loadcheck.operators.messages import cells_as_messages, decode_messages
from loadcheck.runtime import create_small_df
from loadcheck.sources import dataset
from loadcheck.sources.cell_table import CellTable
from loadcheck.sources.message_log import TableLog
from loadcheck.sources.workspace import Workspace

TOPIC = "claims"


def ingest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all fetched records, write the log's contents to the store, and return the stored rows."""
    workspace = Workspace(spark)
    payloads_df = dataset.read(spark, data_dir, "api_payloads")
    log = _create_message_log(workspace)
    table = workspace.table("claims")
    ingest.ingest_payloads(payloads_df, log, TOPIC, table, "first").require_pass()
    # Each message was written once under a unique key, so there are no versions to resolve.
    stored_df = with_record(
        cells_as_messages(CellTable.open(spark, table).read()), "message"
    )
    is_corrupt = has_corrupt_suffix(col("row_key")).alias("corrupt")
    return stored_df.select(
        *schemas.CELL_KEY_COLUMNS, "message", claim_field("claim_id"), is_corrupt
    )


def ingest_rerun_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the log and table grow by exactly the fetched record count, even across a restart.

    The second of two runs is interrupted right after publishing, then restarted.
    """
    workspace = Workspace(spark)
    payloads_df = dataset.read(spark, data_dir, "api_payloads")
    log = _create_message_log(workspace)
    table = workspace.table("claims")
    first_report = ingest.ingest_payloads(
        payloads_df, log, TOPIC, table, "first", show=False
    )
    ingest.publish_payloads(payloads_df, log, TOPIC, "second")
    second_report = ingest.ingest_payloads(
        payloads_df, log, TOPIC, table, "second", show=False
    )
    rows = [
        (run_no, *report.counts, report.status)
        for run_no, report in enumerate([first_report, second_report], start=1)
    ]
    counts_ddl = (
        "fetched_count long, prior_count long, topic_count long, stored_count long"
    )
    return create_small_df(spark, rows, f"run_no int, {counts_ddl}, status string")


def publish_inferred_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each record using the schema inferred from its payload, and return the messages from the log."""
    payloads_df = dataset.read(spark, data_dir, "api_payloads")
    log = _create_message_log(Workspace(spark))
    ingest.publish_payloads(payloads_df, log, TOPIC, "first", infer_types=True)
    require_pass(ingest.check_published(payloads_df, log, TOPIC, "first"))
    return decode_messages(log.read([TOPIC])).select(
        *ingest.get_lineage_columns(), "message"
    )


def publish_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every row of ``people`` as a JSON message, and return the messages from the log."""
    log = _create_message_log(Workspace(spark))
    require_pass(
        ingest.publish_rows(
            dataset.read(spark, data_dir, "people"), log, "people", "first"
        )
    )
    return decode_messages(log.read(["people"])).select("message")


def topic_to_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each log record to its topic's table under a deterministic key, and return the stored rows."""
    stores = TopicStores.in_database(spark, Workspace(spark).database)
    results = store_topics(dataset.read(spark, data_dir, "topic_records"), stores)
    require_pass(*results)
    stored_df = cells_as_messages(
        stores.puts([result.check_name for result in results])
    )
    return stored_df.select(
        "topic", *schemas.CELL_KEY_COLUMNS, "message", *schemas.CELL_VERSION_COLUMNS
    )


def store_then_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every topic, then audit the written tables for row counts and empty cells."""
    stores = TopicStores.in_database(spark, Workspace(spark).database)
    findings_df = store_and_audit(
        dataset.read(spark, data_dir, "topic_records"), stores
    )
    return findings_df.select("topic", "kind", "row_ordinal", "row_key")


def _create_message_log(workspace: Workspace) -> TableLog:
    return TableLog(workspace.spark, workspace.table("message_log"))
