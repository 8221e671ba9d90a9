"""DuckDB reference SQL for the queries in ``streams`` that are exact and do not parse JSON."""

from loadcheck.plans.sql_parts import current_cells, is_empty

TOPIC_SILENCES = """
WITH neighbours AS (
    SELECT topic, lag(msg_ts) OVER (PARTITION BY topic ORDER BY msg_ts) AS silent_from, msg_ts AS silent_until
    FROM topic_records
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM neighbours WHERE epoch_us(silent_until) - epoch_us(silent_from) > 30 * 60 * 1000000
"""

OFFSET_GAPS_SQL = """
SELECT topic, partition_id,
    lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count
FROM topic_records QUALIFY missing_count > 0
"""

EMPTY_CELLS_SQL = f"""
SELECT * EXCLUDE (cell_value), cell_value IS NULL AS is_null
FROM {current_cells("cell_puts")} WHERE {is_empty("cell_value")}
"""
