"""Content-based detection of fetched records that never reached their topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, unhex

from loadcheck.functions import json_text
from loadcheck.functions.text import decode_utf8
from loadcheck.operators import payloads as bodies
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.ordering import with_row_number
from loadcheck.operators.tally import count_by_side
from loadcheck.runtime import materialize, repartition_small_input

RECORD_ID_COLUMNS = ["payload_id", "record_no"]

_CONTENT_KEY = ["topic", "content"]


def find_lost_records(payloads: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``RECORD_ID_COLUMNS`` and ``topic`` for each payload record missing from the log's ``records``.

    A message matches a record if it is a single, semantically equal JSON object, regardless of formatting. If a
    topic has N messages matching a set of duplicate records, the first N by fetch time and record ID count as
    delivered. Only digests are shuffled, and only partially delivered sets of duplicates are sorted.
    """
    fetched = materialize(
        bodies.record_contents(
            payloads.select("payload_id", "fetched_at", "topic", "body")
        )
    )
    digest = explode(
        json_text.per_body(json_text.message_contents, decode_utf8("msg_value"))
    ).alias("content")
    logged = repartition_small_input(records.select("topic", "msg_value")).select(
        "topic", digest
    )
    counts = count_by_side(
        {"fetched": fetched, "arrived": logged.withColumn("content", unhex("content"))},
        _CONTENT_KEY,
    )
    delivered_count = col("arrived")
    candidates = materialize(
        lookup_join(
            fetched,
            materialize(counts.filter(col("fetched") > delivered_count)),
            _CONTENT_KEY,
        )
    )
    ranked = with_row_number(
        candidates.filter(delivered_count > 0),
        "copy_no",
        ["fetched_at", *RECORD_ID_COLUMNS],
        _CONTENT_KEY,
    )
    lost_duplicates = ranked.filter(col("copy_no") > delivered_count).drop("copy_no")
    return materialize(
        candidates.filter(delivered_count == 0)
        .unionByName(lost_duplicates)
        .select(*RECORD_ID_COLUMNS, "topic")
    )


def extract_messages(payloads: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Return the messages for ``record_ids``, parsing only the bodies that contain them. Numbers are kept verbatim."""
    matched_payloads = lookup_join(
        payloads.select("payload_id", "body"),
        record_ids.select("payload_id"),
        ["payload_id"],
        "semi",
    )
    return bodies.verbatim_messages(bodies.classify(matched_payloads)).join(
        record_ids, RECORD_ID_COLUMNS
    )
