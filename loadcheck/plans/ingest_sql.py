"""DuckDB reference SQL for the ``ingest`` queries that do not parse JSON."""

from loadcheck.plans.sql_parts import STORED_RECORDS

PUBLISHED_PEOPLE = """
SELECT '{' || concat_ws(',',
    '"people_id":' || people_id,
    '"full_name":' || to_json(full_name),
    '"email":' || to_json(email),
    '"city":' || to_json(city),
    '"balance":' || balance,
    '"joined":"' || joined || '"',
    '"updated_at":"' || strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%dT%H:%M:%S.%gZ') || '"'
) || '}' AS message
FROM people
"""

STORED_CELLS = f"""
WITH {STORED_RECORDS}
SELECT topic, row_key, 'cf' AS col_family, 'column' AS qualifier, message, ts, msg_offset AS seq FROM stored
"""

STORED_TOPIC_FINDINGS = f"""
WITH {STORED_RECORDS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY row_key) AS row_ordinal FROM stored)
SELECT topic, 'empty_cell' AS kind, row_ordinal, row_key FROM numbered WHERE coalesce(message, '') = ''
UNION ALL
SELECT topic, 'row_count', count(*), NULL FROM numbered GROUP BY topic
"""
