"""DuckDB reference SQL for the queries in ``loads``."""

from loadcheck.plans.loads import WATERMARK, SALES_TABLES
from loadcheck.plans.sql_parts import status

_NEW_IN_SOURCE = f"people WHERE people_id > {WATERMARK}"
_NEW_IN_COPY = f"people_copy WHERE people_id > {WATERMARK}"


def _count_check_sql(check_name: str, source: str, target: str) -> str:
    return f"""
    SELECT '{check_name}' AS check_name, *, {status("source_count = target_count")} AS status, NULL::VARCHAR AS error
    FROM (SELECT (SELECT count(*) FROM {source}) AS source_count, (SELECT count(*) FROM {target}) AS target_count)
    """


def _truncate_sql(column: str) -> str:
    return f"CASE WHEN length({column}) > 20 THEN left({column}, 17) || '...' ELSE {column} END AS {column}"


FULL_LOAD_CHECK = _count_check_sql("full_load", "people", "people_copy")

INCREMENTAL_LOAD_CHECK = _count_check_sql(
    "incremental_load", _NEW_IN_SOURCE, _NEW_IN_COPY
)

# The check suite, excluding the missing-table check because its error message is Spark-specific.
READABLE_CHECKS = " UNION ALL ".join(
    [
        FULL_LOAD_CHECK,
        INCREMENTAL_LOAD_CHECK,
        _count_check_sql("wide_copy", "people", "scanned_rows WHERE len(cells) > 0"),
        _count_check_sql(
            "topic_store", "topic_records", "(SELECT DISTINCT row_key FROM claim_store)"
        ),
    ]
)

SOURCE_ROWS = "SELECT * FROM people"

WAREHOUSE_ROWS = "SELECT * FROM people_copy"

SOURCE_ROW_COUNT = "SELECT count(*) AS row_count FROM people"

WAREHOUSE_COUNT_ABOVE_WATERMARK = f"SELECT count(*) AS row_count FROM {_NEW_IN_COPY}"

ROWS_ABOVE_WATERMARK = f"SELECT * FROM {_NEW_IN_SOURCE}"

NEW_ROWS_PREVIEW = f"""
SELECT people_id, {_truncate_sql("full_name")}, {_truncate_sql("email")}, {_truncate_sql("city")}
FROM (
    SELECT * FROM {_NEW_IN_SOURCE}
    ORDER BY people_id, full_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST
    LIMIT 20
)
"""

SUFFIXED_COLUMNS = r"""SELECT COLUMNS('(.*)') AS "\1_new" FROM people"""

SALES_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS source_count, count(*) AS target_count, 'pass' AS status FROM {name}"
    for name in SALES_TABLES
)

TABLE_AFTER_APPEND = """
SELECT * FROM people_copy
UNION ALL
SELECT * FROM people
WHERE people_id IS NOT NULL AND coalesce(people_id > (SELECT max(people_id) FROM people_copy), true)
"""

DAILY_LOAD_REPORT = """
WITH history AS (
    SELECT NULL::INTEGER AS extract_no, people_id FROM people_copy
    UNION ALL SELECT extract_no, people_id FROM people_extracts
), marks AS (
    SELECT extract_no, (SELECT max(people_id) FROM history h WHERE coalesce(h.extract_no < e.extract_no, true)) AS mark
    FROM (SELECT DISTINCT extract_no FROM people_extracts) e
), offered AS (
    SELECT extract_no, mark, people_id, people_id IS NOT NULL AND coalesce(people_id > mark, true) AS loaded
    FROM people_extracts JOIN marks USING (extract_no)
), judged AS (
    SELECT *, people_id <= mark
        AND NOT EXISTS (SELECT 1 FROM people_copy c WHERE c.people_id = o.people_id)
        AND NOT EXISTS (
            SELECT 1 FROM offered e WHERE e.loaded AND e.people_id = o.people_id AND e.extract_no < o.extract_no
        ) AS late
    FROM offered o
), loads AS (
    SELECT extract_no, mark, count(*) AS offered_count,
        count(*) FILTER (loaded) AS loaded_count, count(*) FILTER (late) AS late_count
    FROM judged GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM people_copy) + sum(loaded_count) OVER (ORDER BY extract_no))::BIGINT AS table_count
FROM loads
"""

TABLE_AFTER_MERGE = """
SELECT * FROM (SELECT *, 0 AS extract_no FROM people_copy UNION ALL BY NAME SELECT * FROM people_extracts)
WHERE people_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY people_id
    ORDER BY updated_at DESC NULLS LAST, extract_no DESC, full_name DESC NULLS LAST, email DESC NULLS LAST,
        city DESC NULLS LAST, balance DESC NULLS LAST, joined DESC NULLS LAST
)
"""

REPAIRED_KEYS = """
WITH faulty AS (
    SELECT people_id FROM (SELECT * FROM people EXCEPT ALL SELECT * FROM people_copy)
    UNION SELECT people_id FROM (SELECT * FROM people_copy EXCEPT ALL SELECT * FROM people)
), counted AS (
    SELECT people_id,
        (SELECT count(*) FROM people_copy c WHERE c.people_id IS NOT DISTINCT FROM f.people_id) AS rows_removed,
        (SELECT count(*) FROM people p WHERE p.people_id IS NOT DISTINCT FROM f.people_id) AS rows_added
    FROM faulty f
)
SELECT people_id,
    CASE WHEN rows_removed = 0 THEN 'insert' WHEN rows_added = 0 THEN 'delete' ELSE 'replace' END AS action,
    rows_removed, rows_added
FROM counted
"""
