"""DuckDB reference SQL for the queries in ``topics`` that are exact and do not parse JSON."""

from loadcheck.plans.sql_parts import KEYED_RECORDS, decode_utf8

DECODED_MESSAGES_SQL = f"SELECT topic, partition_id, msg_offset, msg_ts, {decode_utf8('msg_value')} AS message FROM topic_records"

MESSAGE_ROW_KEYS_SQL = f"WITH {KEYED_RECORDS} SELECT topic, partition_id, msg_offset, message_hash, row_key FROM keyed"

ROW_KEY_COLLISIONS_SQL = f"""
WITH {KEYED_RECORDS}
SELECT topic, row_key, count(*) AS record_count, count(DISTINCT message) AS distinct_messages, count(*) - 1 AS lost_rows
FROM keyed WHERE msg_value IS NOT NULL GROUP BY topic, row_key HAVING count(*) > 1
"""

OFFSET_AUDIT_SQL = """
WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order AS step,
        max(epoch_us(msg_ts)) OVER in_order - epoch_us(msg_ts) AS late_us
    FROM topic_records
    WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
SELECT topic, partition_id, count(*) AS record_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets, count(*) FILTER (step > 1) AS gap_count,
    count(*) FILTER (late_us > 0) AS late_count, max(late_us) // 1000 AS max_late_ms
FROM steps GROUP BY topic, partition_id
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, msg_value, count(*) AS copies, count(DISTINCT partition_id) AS partition_count,
    min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM topic_records WHERE msg_value IS NOT NULL GROUP BY topic, msg_value HAVING count(*) > 1
"""

VOLUME_CHECKS_SQL = """
WITH dated AS (SELECT topic, make_timestamp(epoch_us(msg_ts))::DATE AS day FROM topic_records),
calendar AS (
    SELECT topic, unnest((SELECT list(DISTINCT day) FROM dated)) AS day FROM (SELECT DISTINCT topic FROM dated)
), volumes AS (
    SELECT c.topic, c.day, isodow(c.day) > 5 AS weekend, count(d.day) AS message_count,
        dense_rank() OVER (ORDER BY c.day DESC) <= 7 AS scored
    FROM calendar c LEFT JOIN dated d USING (topic, day) GROUP BY c.topic, c.day
), means AS (
    SELECT *, avg(message_count) FILTER (NOT scored) OVER (PARTITION BY topic, weekend) AS expected FROM volumes
), spreads AS (
    SELECT *, sqrt(avg((message_count - expected) ** 2) FILTER (NOT scored) OVER (PARTITION BY topic)) AS spread
    FROM means
)
SELECT topic, day AS scored_day, message_count, expected, spread,
    CASE WHEN expected IS NULL THEN 'unknown' WHEN expected - message_count > 3 * spread THEN 'low'
        WHEN message_count - expected > 3 * spread THEN 'high' ELSE 'normal' END AS verdict
FROM spreads WHERE scored
"""
