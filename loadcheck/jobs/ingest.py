"""Ingest JSON from HTTP endpoints into a wide-column table through a message log.

A run is identified by its ``run_id``. Reusing the ID resumes that run without fetching, publishing
or storing anything twice. A new ID publishes the records again.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull

from loadcheck.functions.headers import get_header, headers
from loadcheck.functions.names import (
    validate_batch_id,
    validate_table_name,
    validate_topic_name,
    short_digest,
)
from loadcheck.jobs.checks import (
    CheckFailed,
    CheckResult,
    collect_counts,
    compare_counts,
)
from loadcheck.jobs.topic_stores import TopicStores
from loadcheck.operators import payloads as bodies
from loadcheck.operators.cells import distinct_row_keys
from loadcheck.operators.messages import to_messages
from loadcheck.operators.tables import row_count
from loadcheck.runtime import materialize
from loadcheck.sources import warehouse
from loadcheck.sources.batched import BATCH_ID
from loadcheck.sources.endpoints import WEB_SCHEMES, fetch_payloads
from loadcheck.sources.message_log import MessageLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts for an ingest run: records fetched, topic messages excluding and including the run, and rows stored."""

    fetched_count: int
    prior_count: int
    topic_count: int
    stored_count: int
    failed_fetches: int = 0

    @property
    def counts(self) -> tuple[int, int, int, int]:
        """The four counts that must reconcile."""
        return self.fetched_count, self.prior_count, self.topic_count, self.stored_count

    @property
    def status(self) -> str:
        """'pass' if the topic grew by the fetched count and the table has one row per message, otherwise 'fail'."""
        return (
            "pass"
            if self.prior_count + self.fetched_count
            == self.topic_count
            == self.stored_count
            else "fail"
        )

    def require_pass(self) -> None:
        """Log the report, and raise ``CheckFailed`` unless the counts reconcile and every fetch succeeded."""
        log.info("%s", self)
        if self.status != "pass" or self.failed_fetches:
            raise CheckFailed(str(self))

    def __str__(self) -> str:
        return (
            f"ingest: {self.status} (fetched {self.fetched_count}, topic had {self.prior_count} "
            f"and has {self.topic_count}, stored {self.stored_count}), {self.failed_fetches} failed fetches"
        )


def ingest(
    urls: DataFrame,
    message_log: MessageLog,
    topic: str,
    table: str,
    run_id: str,
    timeout: float = 30.0,
    schemes: Collection[str] = WEB_SCHEMES,
    infer_types: bool = False,
) -> IngestReport:
    """Fetch the ``url`` of every row and ingest the response bodies.

    The ``<table>_payloads`` table stores the bodies and the reason for each failed fetch.
    """
    spark = urls.sparkSession
    _validate_names(topic, table, run_id)
    payloads_table = f"{table}_payloads"
    if warehouse.get_last_overwrite_run_id(spark, payloads_table) != run_id:
        fetch_payloads(
            urls, payloads_table, timeout=timeout, schemes=schemes, run_id=run_id
        )
    payloads_df = warehouse.read_table(spark, payloads_table)
    report = ingest_payloads(
        payloads_df, message_log, topic, table, run_id, infer_types
    )
    return replace(report, failed_fetches=payloads_df.filter(~col("fetched")).count())


def ingest_payloads(
    payloads: DataFrame,
    message_log: MessageLog,
    topic: str,
    table: str,
    run_id: str,
    infer_types: bool = False,
    show: bool = True,
) -> IngestReport:
    """Publish the records in the fetched payloads, read the topic from the beginning and store the new messages.

    The topic is counted and stored up to the same offsets, so other producers can write to it concurrently.
    """
    _validate_names(topic, table, run_id)
    if show:
        bodies.preview_messages(payloads).show(truncate=120)
    fetched_count = publish_payloads(payloads, message_log, topic, run_id, infer_types)

    stores = TopicStores(payloads.sparkSession, lambda _: table)
    prior_count_expr = count_if(~_belongs_to_run(run_id)).alias("prior_count")
    partition_stats = stores.catch_up(message_log.read, [topic], prior_count_expr)
    prior_count, topic_count = (
        sum(stats[name] for stats in partition_stats)
        for name in ("prior_count", "record_count")
    )
    if fetched_count is None:
        (fetched_count,) = collect_counts(bodies.count_records(payloads))
    return IngestReport(
        fetched_count,
        prior_count,
        topic_count,
        *collect_counts(row_count(distinct_row_keys(stores.table(topic).read()))),
    )


def publish_payloads(
    payloads: DataFrame,
    message_log: MessageLog,
    topic: str,
    run_id: str,
    infer_types: bool = False,
) -> int | None:
    """Publish one keyless message per record. Return the record count if observed while publishing, otherwise None.

    ``infer_types`` infers one type per field for each body, as Spark's JSON reader would. Headers identify
    each message's record and, if the payloads have a ``payload_id``, its payload. Without ``infer_types``
    they also carry a ``corrupt`` flag, which cannot be derived from the message text. Bodies are read in a single
    JVM-only pass. If that pass finds oversized bodies, a second pass publishes them as a separate batch.
    """

    def publish_batch(messages_df: DataFrame, batch_id: str) -> bool:
        lineage_headers = headers(
            **{name: col(name) for name in sorted(messages_df.drop("value").columns)}
        )
        return message_log.publish(
            messages_df.withColumn("headers", lineage_headers), batch_id, topic
        )

    payloads = payloads.select(
        [name for name in payloads.columns if name in ("payload_id", "body")]
    )
    if infer_types:
        publish_batch(bodies.inferred_messages(payloads), run_id)
        return None
    classified_df = bodies.classify(payloads)
    observation = Observation()
    agg_exprs = zeroifnull(F.sum("record_count")).alias("records"), count_if(
        "oversized"
    ).alias("oversized")
    has_metrics = publish_batch(
        bodies.fast_path_messages(classified_df.observe(observation, *agg_exprs)),
        run_id,
    )
    if not has_metrics or observation.get["oversized"]:
        publish_batch(
            bodies.verbatim_messages(classified_df.filter("oversized")),
            _oversized_batch_id(run_id),
        )
    return observation.get["records"] if has_metrics else None


def check_published(
    payloads: DataFrame, message_log: MessageLog, topic: str, run_id: str
) -> CheckResult:
    """Compare the number of records in the payloads with the number of messages that a run published."""
    published_count = row_count(_read_published_messages(message_log, topic, run_id))
    return CheckResult(
        topic, *collect_counts(bodies.count_records(payloads), published_count)
    )


def get_lineage_columns() -> list[Column]:
    """Return columns that extract ``payload_id`` and ``record_no`` from the headers of a published record."""
    return [
        get_header("payload_id").cast("bigint").alias("payload_id"),
        get_header("record_no").cast("int").alias("record_no"),
    ]


def publish_rows(
    rows: DataFrame, message_log: MessageLog, topic: str, run_id: str
) -> CheckResult:
    """Publish each row of a table as one keyless JSON message, and compare the counts."""
    message_log.publish(to_messages(rows), run_id, topic)
    return compare_counts(
        topic, rows, _read_published_messages(message_log, topic, run_id)
    )


def classify_and_quarantine_payloads(payloads: DataFrame, quarantine: str) -> DataFrame:
    """Classify all payloads, and copy corrupt or partially parseable ones to ``quarantine``."""
    reject_reason = when(col("shape") == "corrupt", "corrupt").when(
        col("trailing_text"), "trailing_text"
    )
    validated_df = bodies.validate(payloads).withColumn("reason", reject_reason)
    # Null out valid bodies before materializing, so only invalid ones are written twice.
    results_df = materialize(
        validated_df.withColumn("body", when(col("reason").isNotNull(), col("body")))
    )
    warehouse.overwrite_table(
        results_df.dropna(subset="reason").select(*payloads.columns, "reason"),
        quarantine,
    )
    return results_df.drop("body", "reason")


def _read_published_messages(
    message_log: MessageLog, topic: str, run_id: str
) -> DataFrame:
    return message_log.read([topic]).filter(_belongs_to_run(run_id))


def _belongs_to_run(run_id: str) -> Column:
    return coalesce(col(BATCH_ID).isin(run_id, _oversized_batch_id(run_id)), lit(False))


def _oversized_batch_id(run_id: str) -> str:
    return f"oversized-{short_digest(run_id)}"


def _validate_names(topic: str, table: str, run_id: str) -> None:
    validate_topic_name(topic)
    validate_table_name(table)
    validate_batch_id(run_id)
