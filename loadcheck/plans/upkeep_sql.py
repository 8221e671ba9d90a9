"""DuckDB reference SQL defining the expected results of the ``upkeep`` queries."""

from loadcheck.plans.sql_parts import floor_div

_VALUE_COLUMNS = "full_name, email, city, balance, joined"
_TIEBREAK_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in _VALUE_COLUMNS.split(", ")
)
_PERIOD = "coalesce(strftime(joined, '%Y-%m'), 'unknown') AS period"

VERSIONS_AFTER_EXPIRY_SQL = """
WITH versions AS (
    SELECT extract_no, row_number() OVER (ORDER BY extract_no DESC) AS age, count(*) AS loaded_count,
        coalesce(sum(balance), 0) AS total
    FROM people_extracts GROUP BY extract_no
)
SELECT extract_no, CASE WHEN age = 1 THEN 'current' WHEN age <= 3 THEN 'retained' ELSE 'expired' END AS state,
    loaded_count, CASE WHEN age <= 3 THEN loaded_count END AS readable_count,
    CASE WHEN age <= 3 THEN total::DECIMAL(38, 2) END AS balance_total
FROM versions
"""

PARTITION_ACTIONS_SQL = f"""
WITH sides AS (SELECT *, 1 AS old, 0 AS new FROM people_copy UNION ALL SELECT *, 0, 1 FROM people),
counted AS (
    SELECT {_PERIOD}, sum(old) AS old, sum(new) AS new
    FROM sides GROUP BY people_id, {_VALUE_COLUMNS}, updated_at
)
SELECT period,
    CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'dropped' WHEN bool_and(old = new) THEN 'kept'
        ELSE 'replaced' END AS action,
    sum(old)::BIGINT AS rows_before, sum(new)::BIGINT AS rows_after
FROM counted GROUP BY period
"""

VERSION_CHANGES_SQL = f"""
WITH sides AS (SELECT *, -1 AS gain FROM people_copy UNION ALL SELECT *, 1 FROM people)
SELECT people_id, {_VALUE_COLUMNS}, updated_at, {_PERIOD},
    CASE WHEN sum(gain) > 0 THEN 'added' ELSE 'removed' END AS change, abs(sum(gain))::BIGINT AS copies
FROM sides GROUP BY people_id, {_VALUE_COLUMNS}, updated_at HAVING sum(gain) <> 0
"""

RESTORED_PEOPLE_SQL = f"SELECT *, {_PERIOD} FROM people"

CHANGE_HISTORY_SQL = f"""
WITH delivered AS (SELECT 0 AS extract_no, * FROM people_copy UNION ALL SELECT * FROM people_extracts),
states AS (
    SELECT * FROM delivered WHERE people_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY people_id, updated_at ORDER BY extract_no DESC, {_TIEBREAK_ORDER}) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY lag(struct_pack({_VALUE_COLUMNS})) OVER (PARTITION BY people_id ORDER BY updated_at)
        IS DISTINCT FROM struct_pack({_VALUE_COLUMNS})
)
SELECT people_id, {_VALUE_COLUMNS}, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY people_id ORDER BY updated_at) AS valid_to
FROM changes
"""

PEOPLE_AS_CELLS_SQL = f"""
WITH chosen AS (
    SELECT * FROM people WHERE people_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY people_id ORDER BY updated_at DESC NULLS LAST, {_TIEBREAK_ORDER}) = 1
),
cells AS (
    SELECT people_id, updated_at, unnest(['info', 'info', 'info', 'acct', 'acct']) AS family,
        unnest(['name', 'email', 'city', 'balance', 'joined']) AS name,
        unnest([full_name, email, city, balance::VARCHAR, strftime(joined, '%Y-%m-%d')]) AS content
    FROM chosen
)
SELECT encode('r' || people_id) AS row_key, encode(family) AS col_family, encode(name) AS qualifier,
    encode(content) AS cell_value, coalesce({floor_div("epoch_us(updated_at)", 1000)}, 0) AS ts
FROM cells WHERE content IS NOT NULL
"""
