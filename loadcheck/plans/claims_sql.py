"""DuckDB reference SQL for the ``claims`` queries that are exact and do not parse JSON."""

from loadcheck.plans.claims import START_KEY, STOP_KEY
from loadcheck.plans.sql_parts import (
    KEYED_RECORDS,
    current_cells,
    difference_kind,
    floor_div,
    is_empty,
    string_hash,
    decode_utf8,
)

_MESSAGE_CELL = "col_family = 'cf'::BLOB AND qualifier = 'column'::BLOB"

_STORE_ROWS = f"""
store_rows AS (
    SELECT row_key, ts, cell_value AS message
    FROM (SELECT DISTINCT row_key FROM claim_store)
    LEFT JOIN (SELECT * FROM {current_cells("claim_store")} WHERE {_MESSAGE_CELL}) USING (row_key)
)
"""

LOG_AND_STORE_DIFFERENCES = f"""
WITH {_STORE_ROWS}, texts AS (
    SELECT {decode_utf8("msg_value")} AS message, true AS logged FROM topic_records
    UNION ALL SELECT {decode_utf8("message")}, false FROM store_rows
), counts AS (
    SELECT message, count(*) FILTER (logged) AS topic_count, count(*) FILTER (NOT logged) AS stored_count
    FROM texts WHERE message IS NOT NULL GROUP BY message
)
SELECT *, {difference_kind("topic_count", "stored_count")} AS kind FROM counts WHERE topic_count <> stored_count
"""

STORE_LAG = f"""
WITH published AS (
    SELECT {decode_utf8("msg_value")} AS message, min({floor_div("epoch_us(msg_ts)", 1000)}) AS published_ms
    FROM topic_records WHERE msg_value IS NOT NULL GROUP BY 1
), stored AS (
    SELECT {decode_utf8("cell_value")} AS message, min(ts) AS stored_ms FROM claim_store WHERE {_MESSAGE_CELL} GROUP BY 1
), lags AS (
    SELECT epoch_ms(published_ms)::DATE AS publish_day, stored_ms - published_ms AS lag_ms
    FROM published LEFT JOIN stored USING (message)
)
SELECT publish_day, count(*) AS message_count, count(*) - count(lag_ms) AS unstored_count,
    list(lag_ms ORDER BY lag_ms NULLS LAST)[(count(lag_ms) + 1) // 2] AS median_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags GROUP BY publish_day
"""

ROW_KEY_PROBLEMS = f"""
WITH {_STORE_ROWS},
texts AS (SELECT *, {decode_utf8("row_key")} AS key_text, {decode_utf8("message")} AS message_text FROM store_rows)
SELECT row_key, CASE
    WHEN NOT regexp_full_match(key_text, '[0-9]+--?[0-9]+') THEN 'bad_key'
    WHEN {is_empty("message")} THEN 'no_message'
    WHEN substr(key_text, strpos(key_text, '-') + 1) <> {string_hash("message_text")}::VARCHAR THEN 'wrong_hash'
END AS problem
FROM texts WHERE problem IS NOT NULL
"""

DEDUPLICATED_MESSAGES = f"""
WITH {_STORE_ROWS}
SELECT row_key, message, 1::BIGINT AS copies FROM store_rows WHERE {is_empty("message")}
UNION ALL
SELECT row_key, message, count(*) OVER (PARTITION BY message) FROM store_rows WHERE NOT {is_empty("message")}
QUALIFY row_number() OVER (PARTITION BY message ORDER BY ts, row_key) = 1
"""

BACKFILLED_PUTS = f"""
WITH {_STORE_ROWS}, {KEYED_RECORDS}
SELECT encode(row_key || '-' || topic || '-' || partition_id || '-' || msg_offset) AS row_key,
    'cf'::BLOB AS col_family, 'column'::BLOB AS qualifier, encode(message) AS cell_value, ts, msg_offset AS seq
FROM keyed ANTI JOIN (SELECT {decode_utf8("message")} AS stored_text FROM store_rows) ON message = stored_text
WHERE message IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message ORDER BY msg_ts, topic, partition_id, msg_offset) = 1
"""

CELLS_IN_KEY_RANGE = f"""
SELECT * EXCLUDE (seq) FROM {current_cells("claim_store")}
WHERE row_key >= '{START_KEY.decode()}'::BLOB AND row_key < '{STOP_KEY.decode()}'::BLOB
"""
