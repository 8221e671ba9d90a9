"""Schemas of the tables that the library reads and writes."""

# One row per endpoint, with the destination topic for its records.
FEEDS_SCHEMA = "feed_id bigint, url string, topic string"

# One row per HTTP fetch; the body is null if the fetch failed.
PAYLOADS_SCHEMA = "payload_id bigint, feed_id bigint, fetched_at timestamp, body string"

# One row per record of a message log.
TOPIC_RECORDS_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_id int, msg_offset bigint, "
    "msg_ts timestamp, ts_type int"
)
HEADERS_TYPE = "array<struct<key: string, value: binary>>"

# One row per put (cell write) in a wide-column table. ts is in epoch milliseconds and seq is the tiebreaker.
PUTS_SCHEMA = "row_key binary, col_family binary, qualifier binary, cell_value binary, ts bigint, seq bigint"
CELL_KEY_COLUMNS = ("row_key", "col_family", "qualifier")
CELL_VERSION_COLUMNS = ("ts", "seq")

# One row per exported scan result; row keys may be duplicated.
SCANNED_ROWS_SCHEMA = (
    "scan_seq bigint, row_key binary, "
    "cells array<struct<col_family: binary, qualifier: binary, cell_value: binary>>"
)

# Column family and qualifier under which ingested messages are stored.
MESSAGE_FAMILY = b"cf"
MESSAGE_QUALIFIER = b"column"
