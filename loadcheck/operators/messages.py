"""Conversions from rows to messages and from log records to storage cells."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, unix_millis, when

from loadcheck import schemas
from loadcheck.functions.headers import get_header
from loadcheck.functions.row_keys import (
    CORRUPT_SUFFIX,
    extract_partition_id,
    row_key,
    string_hash,
)
from loadcheck.functions.text import decode_utf8


def to_messages(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Serialize each row to a JSON object in ``value``, omitting null fields and writing timestamps in UTC.

    ``options`` are passed to Spark's JSON writer.
    """
    defaults = {"timeZone": "UTC", "ignoreNullFields": "true"}
    return rows.select(
        to_json(struct("*"), defaults | dict(options or {})).alias("value")
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode each record's value as UTF-8 into ``message``, without parsing or trimming it."""
    return records.withColumn("message", decode_utf8("msg_value"))


def with_row_key(
    messages: DataFrame, epoch_millis: Column | None = None, suffix: Sequence[str] = ()
) -> DataFrame:
    """Add ``message_hash`` and a ``row_key`` built from a timestamp, that hash and any suffix columns.

    The timestamp defaults to the record's own, so reruns produce the same keys.
    Without a suffix, messages with the same timestamp and hash share a key.
    """
    epoch_millis = unix_millis("msg_ts") if epoch_millis is None else epoch_millis
    hashed = messages.withColumn("message_hash", string_hash(col("message")))
    return hashed.withColumn(
        "row_key", row_key(epoch_millis, col("message_hash"), *map(col, suffix))
    )


def records_to_cells(
    records: DataFrame,
    family: bytes = schemas.MESSAGE_FAMILY,
    qualifier: bytes = schemas.MESSAGE_QUALIFIER,
    suffix: Sequence[str] = ("partition_id", "msg_offset"),
) -> DataFrame:
    """Build one put per record, keeping its ``topic``.

    By default the row key ends with the partition and offset, so records in a topic cannot overwrite each other.
    Records flagged as corrupt in their headers also get ``CORRUPT_SUFFIX`` appended to the key.
    """
    if "headers" in records.columns:
        records = records.withColumn(
            "_mark", when(get_header("corrupt") == "true", CORRUPT_SUFFIX)
        )
        suffix = [*suffix, "_mark"]
    return with_row_key(decode_messages(records), suffix=suffix).select(
        "topic",
        col("row_key").cast("binary"),
        lit(family).alias("col_family"),
        lit(qualifier).alias("qualifier"),
        col("message").cast("binary").alias("cell_value"),
        unix_millis("msg_ts").alias("ts"),
        col("msg_offset").alias("seq"),
    )


def logged_positions(records: DataFrame) -> DataFrame:
    """Return the topic, partition, offset and timestamp that identify each record."""
    return records.select(
        "topic", "partition_id", "msg_offset", unix_millis("msg_ts").alias("ts")
    )


def stored_positions(puts: DataFrame) -> DataFrame:
    """Return the log positions of puts built by ``records_to_cells``, without reading cell values."""
    partition_id = extract_partition_id(col("row_key")).alias("partition_id")
    return puts.select("topic", partition_id, col("seq").alias("msg_offset"), "ts")


def unstored_positions(records: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the log positions of records that have no matching put from ``records_to_cells``."""
    logged = logged_positions(records)
    return logged.join(stored_positions(puts), logged.columns, "anti")


def cells_as_messages(cells: DataFrame) -> DataFrame:
    """Decode stored cells as UTF-8, with the cell value in ``message``."""
    decoded = cells.withColumns(
        {name: decode_utf8(name) for name in (*schemas.CELL_KEY_COLUMNS, "cell_value")}
    )
    return decoded.withColumnRenamed("cell_value", "message")
