"""DuckDB reference SQL for the queries in ``schedules``."""

LOADED_OFFSET_RANGES = """
WITH runs (run_no, cut_off) AS (
    VALUES (1, TIMESTAMPTZ '2025-03-08 00:00:00+00'), (2, TIMESTAMPTZ '2025-03-15 00:00:00+00'),
        (3, TIMESTAMPTZ '2025-03-22 00:00:00+00'), (4, NULL)
),
ends AS (
    SELECT run_no, topic, partition_id, min(msg_offset) AS first_offset,
        coalesce(min(msg_offset) FILTER (msg_ts >= cut_off), max(msg_offset) + 1) AS end_offset
    FROM runs, topic_records GROUP BY run_no, topic, partition_id
),
ranges AS (
    SELECT run_no, topic, partition_id,
        lag(end_offset, 1, first_offset) OVER (PARTITION BY topic, partition_id ORDER BY run_no) AS start_offset,
        end_offset
    FROM ends
)
SELECT run_no, topic, partition_id, start_offset, end_offset,
    count(*) FILTER (msg_offset >= start_offset AND msg_offset < end_offset) AS loaded_count,
    coalesce(sum(octet_length(msg_value)) FILTER (msg_offset >= start_offset AND msg_offset < end_offset), 0)::BIGINT
        AS loaded_bytes,
    count(*) FILTER (msg_offset < end_offset) AS table_count
FROM ranges JOIN topic_records USING (topic, partition_id)
GROUP BY run_no, topic, partition_id, start_offset, end_offset
"""
