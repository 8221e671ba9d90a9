"""DuckDB reference SQL defining the expected results of the exact (non-approximate) ``wide_tables`` queries."""

from loadcheck.plans.sql_parts import current_cells, is_empty, decode_utf8
from loadcheck.plans.wide_tables import COPY_CUTOFF_MS, REQUIRED_QUALIFIERS

_CURRENT_CELLS = current_cells("cell_puts")
_CELL_BYTES = "coalesce(octet_length(cell_value), 0)"

_SCANNED_CELLS = """
(SELECT scan_seq, generate_subscripts(cells, 1)::INTEGER AS cell_no, row_key, unnest(cells, recursive := true)
 FROM scanned_rows)
"""

# Requires the CTEs "numbered" (row_key, row_ordinal) and "numbered_cells" (the same, plus the cell columns).
_FINDINGS_SQL = f"""
SELECT 'duplicate_key' AS kind, row_ordinal, key_text AS row_key,
    NULL::VARCHAR AS col_family, NULL::VARCHAR AS qualifier
FROM (SELECT row_ordinal, {decode_utf8("row_key")} AS key_text FROM numbered)
QUALIFY row_number() OVER (PARTITION BY key_text ORDER BY row_ordinal) > 1
UNION ALL
SELECT 'empty_cell', row_ordinal, {decode_utf8("row_key")}, {decode_utf8("col_family")}, {decode_utf8("qualifier")}
FROM numbered_cells WHERE {is_empty("cell_value")}
UNION ALL
SELECT 'row_count', count(*), NULL, NULL, NULL FROM numbered
"""


def _last_value_sql(column_name: str) -> str:
    family, qualifier = column_name.split(":")
    predicate = f"c.col_family = '{family}'::BLOB AND c.qualifier = '{qualifier}'::BLOB"
    return f"list_filter(cells, lambda c: {predicate})[-1].cell_value"


ROW_COUNTS_SQL = """
SELECT 'cell_puts' AS table_name, count(DISTINCT row_key) AS row_count FROM cell_puts
UNION ALL SELECT 'claim_store', count(DISTINCT row_key) FROM claim_store
UNION ALL SELECT 'scanned_rows', count(*) FROM scanned_rows WHERE len(cells) > 0
"""

NON_EMPTY_ROWS_SQL = "SELECT * FROM scanned_rows WHERE len(cells) > 0"

ROW_ORDINALS_SQL = f"""
SELECT scan_seq, row_key, row_number() OVER (ORDER BY row_key, scan_seq) AS row_ordinal FROM ({NON_EMPTY_ROWS_SQL})
"""

SCAN_FINDINGS_SQL = f"""
WITH numbered AS ({ROW_ORDINALS_SQL}),
numbered_cells AS (SELECT * FROM {_SCANNED_CELLS} JOIN numbered USING (scan_seq, row_key))
{_FINDINGS_SQL}
"""

STORE_FINDINGS_SQL = f"""
WITH numbered AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS row_ordinal FROM cell_puts GROUP BY row_key),
numbered_cells AS (SELECT * FROM {_CURRENT_CELLS} JOIN numbered USING (row_key))
{_FINDINGS_SQL}
"""

CURRENT_CELLS_SQL = f"SELECT * FROM {_CURRENT_CELLS}"

SCANNED_ROWS_SQL = f"""
SELECT row_key, count(*) AS cell_count,
    list(struct_pack(col_family, qualifier, cell_value) ORDER BY col_family, qualifier) AS cells
FROM {_CURRENT_CELLS} GROUP BY row_key
"""

COMPACTION_REPORT_SQL = f"""
WITH
puts AS (SELECT col_family, count(*) AS put_count, sum({_CELL_BYTES})::BIGINT AS bytes_before FROM cell_puts GROUP BY 1),
versions AS (SELECT col_family, count(*) AS version_count FROM (SELECT DISTINCT * FROM cell_puts) GROUP BY 1),
kept AS (SELECT col_family, count(*) AS kept_count, sum({_CELL_BYTES})::BIGINT AS bytes_after FROM {_CURRENT_CELLS} GROUP BY 1)
SELECT col_family, put_count, put_count - version_count AS repeated_count,
    version_count - kept_count AS superseded_count, kept_count, bytes_before, bytes_after
FROM puts JOIN versions USING (col_family) JOIN kept USING (col_family)
"""

CHANGED_CELLS_SQL = f"""
SELECT row_key, col_family, qualifier, CASE WHEN earlier.ts IS NULL THEN 'added' ELSE 'changed' END AS kind,
    earlier.cell_value AS old_value, latest.cell_value AS new_value, latest.ts
FROM {_CURRENT_CELLS} latest
LEFT JOIN {current_cells(f"cell_puts WHERE ts <= {COPY_CUTOFF_MS}")} earlier USING (row_key, col_family, qualifier)
WHERE earlier.ts IS NULL OR earlier.cell_value IS DISTINCT FROM latest.cell_value
"""

COLUMN_PROFILE_SQL = f"""
SELECT col_family, qualifier, count(*) AS row_count,
    (SELECT count(DISTINCT row_key) FROM cell_puts) - count(*) AS absent_count,
    count(*) FILTER ({is_empty("cell_value")}) AS empty_count,
    count(cell_value) - count(as_text) AS invalid_count,
    count(DISTINCT cell_value) AS distinct_values, max({_CELL_BYTES}) AS max_bytes
FROM (SELECT *, try(decode(cell_value)) AS as_text FROM {_CURRENT_CELLS}) GROUP BY col_family, qualifier
"""

ROWS_MISSING_REQUIRED_CELLS_SQL = f"""
WITH row_states AS (
    SELECT row_key,
        coalesce(list(qualifier) FILTER (col_family = 'cf'::BLOB), []) AS present,
        coalesce(list(qualifier) FILTER (col_family = 'cf'::BLOB AND {is_empty("cell_value")}), []) AS empties
    FROM {_CURRENT_CELLS} GROUP BY row_key
)
SELECT row_key,
    list_filter({sorted(REQUIRED_QUALIFIERS)}, lambda name: NOT list_contains(present, encode(name))) AS absent,
    list_filter({sorted(REQUIRED_QUALIFIERS)}, lambda name: list_contains(empties, encode(name))) AS emptied
FROM row_states WHERE len(absent) + len(emptied) > 0
"""

LARGEST_ROWS_SQL = f"""
WITH
sizes AS (SELECT row_key, count(*) AS cell_count, sum({_CELL_BYTES})::BIGINT AS current_bytes FROM {_CURRENT_CELLS} GROUP BY 1),
puts AS (SELECT row_key, count(*) AS put_count FROM (SELECT DISTINCT * FROM cell_puts) GROUP BY 1)
SELECT row_number() OVER (ORDER BY current_bytes DESC, row_key)::INTEGER AS place, *
FROM sizes JOIN puts USING (row_key) QUALIFY place <= 100
"""

DECODED_CELLS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT scan_seq, cell_no, [row_key, col_family, qualifier, cell_value] AS raw,
        [{decode_utf8("row_key")}, {decode_utf8("col_family")}, {decode_utf8("qualifier")}, {decode_utf8("cell_value")}] AS parts
    FROM {_SCANNED_CELLS}
)
SELECT scan_seq, cell_no, parts[1] AS row_key, parts[2] AS col_family, parts[3] AS qualifier, parts[4] AS cell_value,
    list_transform(parts, lambda part: encode(part)) IS NOT DISTINCT FROM raw AS valid_utf8
FROM texts
"""

EMPTY_SCANNED_CELLS_SQL = f"SELECT * EXCLUDE (cell_value) FROM {_SCANNED_CELLS} WHERE {is_empty('cell_value')}"

ROW_CONFLICTS_SQL = f"""
WITH contents AS (
    SELECT scan_seq, row_key AS raw_key, list(cell ORDER BY cell) AS content
    FROM (SELECT DISTINCT scan_seq, row_key, unnest(cells) AS cell FROM scanned_rows) GROUP BY scan_seq, row_key
), row_keys AS (
    SELECT key_text AS row_key, count(*) AS copies, min(scan_seq) AS first_scan_seq,
        count(DISTINCT raw_key) AS raw_keys, count(DISTINCT content) AS variants
    FROM (SELECT *, {decode_utf8("raw_key")} AS key_text FROM contents) GROUP BY key_text
)
SELECT *, CASE WHEN variants = 1 THEN 'identical' ELSE 'conflict' END AS kind FROM row_keys WHERE copies > 1
"""

TYPED_PEOPLE_SQL = rf"""
WITH picked AS (
    SELECT row_key, {_last_value_sql("info:name")} AS name_bytes, {_last_value_sql("info:email")} AS email_bytes,
        {_last_value_sql("info:city")} AS city_bytes, try(decode({_last_value_sql("acct:balance")})) AS balance_text,
        try(decode({_last_value_sql("acct:joined")})) AS joined_text,
        len(list_filter(cells, lambda c: (c.col_family::VARCHAR, c.qualifier::VARCHAR) NOT IN
            (('info', 'name'), ('info', 'email'), ('info', 'city'), ('acct', 'balance'), ('acct', 'joined'))
        )) AS other_cells
    FROM ({NON_EMPTY_ROWS_SQL}) QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY scan_seq DESC) = 1
)
SELECT row_key, {decode_utf8("name_bytes")} AS full_name, {decode_utf8("email_bytes")} AS email, {decode_utf8("city_bytes")} AS city,
    CASE WHEN regexp_full_match(balance_text, '-?[0-9]{{1,10}}\.[0-9]{{2}}')
        THEN balance_text::DECIMAL(12, 2) END AS balance,
    CASE WHEN regexp_full_match(joined_text, '(1[6-9]|[2-9][0-9])[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN try_cast(joined_text AS DATE) END AS joined,
    other_cells
FROM picked
"""
