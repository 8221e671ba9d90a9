"""DuckDB reference SQL for the queries in ``reconciliation``."""

from collections.abc import Iterable

from loadcheck.jobs.store import PEOPLE_CELLS
from loadcheck.plans.reconciliation import PEOPLE_RULES, RANGE_WIDTH
from loadcheck.plans.sql_parts import difference_kind, floor_div, status
from loadcheck.plans.wide_tables_sql import TYPED_PEOPLE_SQL

_SIDES_CTE = "sides AS (SELECT *, true AS in_source FROM people UNION ALL SELECT *, false FROM people_copy)"
_COUNTS = "count(*) FILTER (in_source) AS source_count, count(*) FILTER (NOT in_source) AS target_count"
_COLUMNS = (
    "people_id",
    "full_name",
    "email",
    "city",
    "balance",
    "joined",
    "updated_at",
)
_SAME_PROFILE = "[source_nulls, source_empties, source_distinct] = [target_nulls, target_empties, target_distinct]"
_TEXT_COLUMNS = ("full_name", "email", "city")


def _as_text(table: str, name: str) -> str:
    return (
        f"epoch_us({table}.{name})::VARCHAR"
        if name == "updated_at"
        else f"{table}.{name}::VARCHAR"
    )


def _mismatches_sql(join_key: str, column_names: Iterable[str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT {join_key}, '{name}' AS column_name,
            {_as_text("s", name)} AS source_value, {_as_text("t", name)} AS target_value
        FROM s JOIN t USING ({join_key}) WHERE s.{name} IS DISTINCT FROM t.{name}
        """ for name in column_names)


def _profile_sql(name: str) -> str:
    empty_condition = f"{name} = ''" if name in _TEXT_COLUMNS else "false"
    return f"""
    SELECT '{name}' AS column_name,
        count(*) FILTER (in_source AND {name} IS NULL) AS source_nulls,
        count(*) FILTER (NOT in_source AND {name} IS NULL) AS target_nulls,
        count(*) FILTER (in_source AND {empty_condition}) AS source_empties,
        count(*) FILTER (NOT in_source AND {empty_condition}) AS target_empties,
        count(DISTINCT {name}) FILTER (in_source) AS source_distinct,
        count(DISTINCT {name}) FILTER (NOT in_source) AS target_distinct
    FROM sides
    """


def _rule_sql(name: str, kind: str) -> str:
    value_expr = f"length({name})" if kind == "length" else name
    valid_condition = f"{value_expr} BETWEEN (SELECT min({value_expr}) FROM people) AND (SELECT max({value_expr}) FROM people)"
    if kind == "known":
        valid_condition = f"{name} IN (SELECT {name} FROM people)"
    return f"""
    SELECT '{name}_{kind}' AS rule_name, count(*) AS checked_count,
        count(*) FILTER (kept IS NOT TRUE) AS violation_count
    FROM (SELECT {valid_condition} AS kept FROM people_copy WHERE {name} IS NOT NULL)
    """


COUNTS_BY_KEY_RANGE = f"""
WITH {_SIDES_CTE}
SELECT *, {status("source_count = target_count")} AS status
FROM (SELECT {floor_div("people_id", RANGE_WIDTH)} AS range_no, {_COUNTS} FROM sides GROUP BY 1)
"""

# Expected result of the checksum comparison, excluding the checksum columns.
CONTENTS_BY_KEY_RANGE = f"""
WITH {_SIDES_CTE}, row_counts AS (SELECT {", ".join(_COLUMNS)}, {_COUNTS} FROM sides GROUP BY ALL)
SELECT {floor_div("people_id", RANGE_WIDTH)} AS range_no,
    sum(r.source_count)::BIGINT AS source_count, sum(r.target_count)::BIGINT AS target_count,
    {status("bool_and(r.source_count = r.target_count)")} AS status
FROM row_counts r GROUP BY 1
"""

MISMATCH_DRILLDOWN = f"""
WITH RECURSIVE {_SIDES_CTE}, failing AS (
    SELECT width, {floor_div("people_id", "width")} AS range_no, {_COUNTS}
    FROM (SELECT *, unnest([1, 10, 100, 1000, 10000, 100000, 1000000]::BIGINT[]) AS width FROM sides)
    WHERE people_id IS NOT NULL
    GROUP BY 1, 2 HAVING source_count <> target_count
), examined AS (
    SELECT * FROM failing WHERE width = 1000000
    UNION ALL
    SELECT f.* FROM failing f JOIN examined e ON f.width * 10 = e.width AND {floor_div("f.range_no", 10)} = e.range_no
)
SELECT * FROM examined
"""

CONTROL_TOTALS = f"""
WITH {_SIDES_CTE}, totals AS (
    SELECT CASE WHEN grouping(month) = 1 THEN 'all' ELSE coalesce(month, 'unknown') END AS period, {_COUNTS},
        coalesce(sum(balance) FILTER (in_source), 0)::DECIMAL(38, 2) AS source_total,
        coalesce(sum(balance) FILTER (NOT in_source), 0)::DECIMAL(38, 2) AS target_total
    FROM (SELECT *, strftime(joined, '%Y-%m') AS month FROM sides)
    GROUP BY ROLLUP (month)
)
SELECT *, {status("source_count = target_count AND source_total = target_total")} AS status FROM totals
"""

KEY_DIFFERENCES = f"""
WITH {_SIDES_CTE}
SELECT *, {difference_kind("source_count", "target_count")} AS kind
FROM (SELECT people_id, {_COUNTS} FROM sides GROUP BY 1) WHERE source_count <> target_count
"""

ROW_DIFFERENCES = f"""
WITH {_SIDES_CTE}
SELECT {", ".join(_COLUMNS)}, {_COUNTS} FROM sides GROUP BY ALL HAVING source_count <> target_count
"""

COLUMN_MISMATCHES = f"""
WITH s AS (SELECT * FROM people QUALIFY count(*) OVER (PARTITION BY people_id) = 1),
t AS (SELECT * FROM people_copy QUALIFY count(*) OVER (PARTITION BY people_id) = 1)
{_mismatches_sql("people_id", _COLUMNS[1:])}
"""

PROFILE_COMPARISON = f"""
WITH {_SIDES_CTE}
SELECT *, {status(_SAME_PROFILE)} AS status
FROM ({" UNION ALL ".join(map(_profile_sql, _COLUMNS))})
"""

RELOAD_RANGES = """
WITH ids AS (
    SELECT people_id, count(*) AS copies, EXISTS (SELECT 1 FROM people_copy c WHERE c.people_id = p.people_id) AS loaded
    FROM people p WHERE people_id IS NOT NULL GROUP BY people_id
), runs AS (
    SELECT *, sum(loaded::INTEGER) OVER (ORDER BY people_id) AS run_no FROM ids
)
SELECT min(people_id) AS first_id, max(people_id) AS last_id, count(*) AS id_count, sum(copies)::BIGINT AS row_count,
    coalesce(min(people_id) > (SELECT max(people_id) FROM people_copy), true) AS above_mark
FROM runs WHERE NOT loaded GROUP BY run_no
"""

RULE_VIOLATIONS = f"""
SELECT *, {status("violation_count = 0")} AS status
FROM ({" UNION ALL ".join(_rule_sql(rule.column, rule.kind) for rule in PEOPLE_RULES)})
"""

DUPLICATE_KEY_OCCURRENCES = """
SELECT people_id,
    row_number() OVER (PARTITION BY people_id ORDER BY updated_at NULLS FIRST, balance NULLS FIRST) AS occurrence,
    updated_at, balance
FROM people_copy QUALIFY occurrence > 1
"""

WIDE_COPY_DIFFERENCES = f"""
WITH row_keys AS (
    SELECT encode('r' || people_id) AS row_key, true AS in_source FROM people WHERE people_id IS NOT NULL
    UNION ALL SELECT row_key, false FROM scanned_rows WHERE len(cells) > 0
), counts AS (
    SELECT row_key, count(*) FILTER (in_source) AS source_count, count(*) FILTER (NOT in_source) AS scanned_count
    FROM row_keys GROUP BY row_key
)
SELECT *, {difference_kind("source_count", "scanned_count")} AS kind FROM counts WHERE source_count <> scanned_count
"""

WIDE_COPY_MISMATCHES = f"""
WITH s AS (
    SELECT encode('r' || people_id) AS row_key, * FROM people QUALIFY count(*) OVER (PARTITION BY people_id) = 1
), t AS ({TYPED_PEOPLE_SQL})
{_mismatches_sql("row_key", PEOPLE_CELLS)}
"""
