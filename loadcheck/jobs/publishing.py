"""Publish fetched records to their feeds' topics in named runs, and republish lost records.

A run checkpoints each partition's end offset in the log's ledger before sending and again when it finishes.
Validation and resumption read only those offset ranges, so their cost does not grow with existing topic data.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from loadcheck.functions.headers import get_header, headers
from loadcheck.functions.names import is_valid_topic, generate_unique_id
from loadcheck.jobs.checks import CheckResult, require_pass
from loadcheck.jobs.ingest import get_lineage_columns
from loadcheck.jobs.topic_stores import count_records_by_topic
from loadcheck.operators import payloads as bodies
from loadcheck.operators.lost_records import (
    RECORD_ID_COLUMNS,
    find_lost_records,
    extract_messages,
)
from loadcheck.runtime import releasing_scratch
from loadcheck.sources.batched import quarantine_rejects
from loadcheck.sources.message_log import MessageLog
from loadcheck.sources.offsets import Offsets, group_offsets_by_topic, flatten_offsets

REPORT_SCHEMA = "run_no int, topic string, fetched_count bigint, start_position bigint, end_position bigint, read_count bigint"


class TopicReport(NamedTuple):
    """A run's fetched and read-back counts for one topic. A position is the sum of the partitions' end offsets."""

    run_no: int
    topic: str
    fetched_count: int
    start_position: int
    end_position: int
    read_count: int


class PublishRun:
    """A single run of a publishing job. Instantiating it starts the run, or resumes it if the run ID already exists.

    Every message has run and record lineage headers, so other producers can share the same topics.
    """

    def __init__(
        self,
        message_log: MessageLog,
        feeds: DataFrame,
        run_id: str,
        job_name: str = "publish",
        in_turn: bool = False,
    ):
        def build_plan(_previous_run) -> dict:
            self._may_have_sent = False
            topics_df = (
                feeds.filter(is_valid_topic(col("topic"))).select("topic").distinct()
            )
            topics = sorted(row.topic for row in topics_df.collect())
            return {
                "topics": topics,
                "start": flatten_offsets(message_log.end_offsets(topics)),
            }

        self._log = message_log
        self._feeds = feeds
        self._tag = f"{job_name}-{run_id}"
        self._may_have_sent = True
        self._run = message_log.ledger(job_name).begin(run_id, build_plan, in_turn)
        self.topics: list[str] = self._run.plan["topics"]
        self.start = group_offsets_by_topic(self._run.plan["start"])

    @property
    def is_finished(self) -> bool:
        """Whether the run has finished."""
        return self._run.is_finished

    def accept(self, payloads: DataFrame, quarantine: str) -> DataFrame:
        """Add each payload's ``topic``. Payloads with an unknown feed or invalid topic go to ``quarantine`` instead."""
        return quarantine_rejects(
            bodies.route(payloads, self._feeds), quarantine, self._tag
        )

    def send(self, messages_df: DataFrame) -> None:
        """Publish the messages that this run has not sent yet, identified by their ``RECORD_ID_COLUMNS``."""
        if self._may_have_sent:
            sent_df = self._read(self._log.end_offsets(self.topics))
            messages_df = messages_df.join(
                sent_df.select(*get_lineage_columns()), RECORD_ID_COLUMNS, "anti"
            )
        self._may_have_sent = True
        lineage_headers = headers(
            run=lit(self._tag),
            **{name: col(name) for name in (*RECORD_ID_COLUMNS, "corrupt")},
        )
        self._log.publish(
            messages_df.withColumn("headers", lineage_headers),
            generate_unique_id("run"),
        )

    def finish(self, fetched: Mapping[str, int]) -> None:
        """Save the end offsets, the ``fetched`` counts and the number of this run's messages read back per topic."""
        end_offsets = self._log.end_offsets(self.topics)
        self._run.finish(
            end=flatten_offsets(end_offsets),
            fetched=fetched,
            read=count_records_by_topic(self._read(end_offsets)),
        )

    def sent(self) -> DataFrame:
        """Read a finished run's records from the log."""
        return self._read(group_offsets_by_topic(self._run.outcome["end"]))

    def checked_report(self) -> list[TopicReport]:
        """Return a report for each topic a finished run published to. Raises ``CheckFailed`` on a count mismatch."""
        outcome = self._run.outcome
        fetched_counts = outcome["fetched"]
        read_counts = outcome["read"]
        reports = []
        for topic in sorted(fetched_counts | read_counts):
            start, end = (
                sum(offsets.get(topic, {}).values())
                for offsets in (self.start, group_offsets_by_topic(outcome["end"]))
            )
            reports.append(
                TopicReport(
                    self._run.number,
                    topic,
                    fetched_counts.get(topic, 0),
                    start,
                    end,
                    read_counts.get(topic, 0),
                )
            )
        require_pass(
            *(
                CheckResult(report.topic, report.fetched_count, report.read_count)
                for report in reports
            )
        )
        return reports

    def _read(self, end_offsets: Offsets) -> DataFrame:
        return self._log.read(self.topics, self.start, end_offsets).filter(
            get_header("run") == self._tag
        )


def publish_run(
    payloads: DataFrame,
    feeds: DataFrame,
    message_log: MessageLog,
    quarantine: str,
    run_id: str,
) -> list[TopicReport]:
    """Publish each record in the payloads as one keyless message, and validate each topic's count.

    Retrying an interrupted run with the same payloads sends only the remaining messages. Rerunning a
    finished run sends nothing.
    """
    run = PublishRun(message_log, feeds, run_id)
    if not run.is_finished:
        classified_df = bodies.classify(
            run.accept(payloads, quarantine).select("payload_id", "topic", "body")
        )
        agg_exprs = F.sum("record_count").alias("records"), bool_or("oversized").alias(
            "oversized"
        )
        topic_totals = [
            row
            for row in classified_df.groupBy("topic").agg(*agg_exprs).collect()
            if row.records
        ]
        run.send(bodies.fast_path_messages(classified_df))
        if any(row.oversized for row in topic_totals):
            run.send(bodies.verbatim_messages(classified_df.filter("oversized")))
        run.finish({row.topic: row.records for row in topic_totals})
    return run.checked_report()


@releasing_scratch()
def republish_lost(
    payloads: DataFrame,
    feeds: DataFrame,
    message_log: MessageLog,
    quarantine: str,
    run_id: str,
) -> DataFrame:
    """Republish the records found by ``find_lost_records``, validate each topic's count, and return the new records.

    Lost records are detected against the log as of the run's start offsets, so a restart finds the same records
    and sends only the remaining ones. The next run can start only after this one finishes, and finds none lost.
    """
    run = PublishRun(message_log, feeds, run_id, "republish", in_turn=True)
    if not run.is_finished:
        accepted_df = run.accept(payloads, quarantine)
        lost_df = find_lost_records(
            accepted_df, message_log.read(run.topics, ending=run.start)
        )
        run.send(extract_messages(accepted_df, lost_df))
        run.finish(count_records_by_topic(lost_df))
    run.checked_report()
    return run.sent()
