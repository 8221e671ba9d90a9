"""Audit a wide-column table for its row count, duplicate keys and empty cells.

Findings have the columns in ``FINDING_COLUMNS``. A row is identified by its ordinal in scan order and
its key decoded as UTF-8. ``kind`` is 'duplicate_key' for a row whose decoded key matches an earlier
row's, 'empty_cell' for a null or zero-length value, and 'row_count' for the single summary row that
stores the total in ``row_ordinal``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from loadcheck.functions.text import decode_utf8, is_empty
from loadcheck.operators.joins import salted_join
from loadcheck.operators.ordering import with_row_number
from loadcheck.operators.tally import union_all
from loadcheck.operators.versions import get_latest_records
from loadcheck.operators.wide_rows import (
    drop_empty_rows,
    explode_cells,
    with_row_ordinal,
)
from loadcheck.runtime import materialize
from loadcheck.schemas import CELL_KEY_COLUMNS, CELL_VERSION_COLUMNS

FINDING_COLUMNS = ("kind", "row_ordinal", "row_key", "col_family", "qualifier")

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def audit_scan(df: DataFrame) -> DataFrame:
    """Audit exported scan rows. Non-empty cells are dropped first, so only keys and empty cells are sorted."""
    empty_only = drop_empty_rows(df).select(
        "scan_seq",
        "row_key",
        F.filter("cells", lambda cell: is_empty(cell["cell_value"])).alias("cells"),
    )
    numbered = with_row_ordinal(empty_only)
    return _union_findings(
        numbered, _find_duplicate_rows(numbered), explode_cells(numbered)
    )


def audit_puts(puts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Audit a table from its puts, as a scan would return it. Group by ``per`` to audit several tables at once.

    Cells are never collected into per-row arrays. Only the distinct keys are sorted, and the currently empty
    cells are joined to them with a salted join that spreads hot keys across tasks.
    """
    join_keys = [*per, "row_key"]
    distinct_keys = materialize(puts.select(*join_keys).distinct())
    numbered = with_row_number(distinct_keys, "row_ordinal", ["row_key"], per)
    if per:
        numbered = materialize(numbered)
    cell_states = puts.select(
        *per,
        *CELL_KEY_COLUMNS,
        *CELL_VERSION_COLUMNS,
        is_empty("cell_value").alias("empty"),
    )
    empty_cells = materialize(
        get_latest_records(cell_states, [*per, *CELL_KEY_COLUMNS], CELL_VERSION_COLUMNS)
        .filter("empty")
        .select(*per, *CELL_KEY_COLUMNS)
    )
    # Distinct keys can decode to the same string only if invalid bytes were replaced.
    candidates = numbered.filter(
        decode_utf8("row_key").contains(_REPLACEMENT_CHARACTER)
    )
    return _union_findings(
        distinct_keys,
        _find_duplicate_rows(candidates, per),
        salted_join(empty_cells, numbered, join_keys),
        per,
    )


def summarize(findings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate findings into ``row_count``, ``repeated_keys`` and ``empty_cells`` totals."""
    kind = col("kind")
    return findings.groupBy(*per).agg(
        F.max(when(kind == "row_count", col("row_ordinal"))).alias("row_count"),
        count_if(kind == "duplicate_key").alias("repeated_keys"),
        count_if(kind == "empty_cell").alias("empty_cells"),
    )


def _find_duplicate_rows(numbered: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return every row after the first occurrence of its decoded key.

    The join key is the unique ordinal, so heavily duplicated row keys cause no skew.
    """
    first_occurrences = numbered.groupBy(*per, decode_utf8("row_key")).agg(
        F.min("row_ordinal").alias("row_ordinal")
    )
    return numbered.join(first_occurrences, [*per, "row_ordinal"], "anti")


def _union_findings(
    df: DataFrame,
    duplicates: DataFrame,
    empty_cells: DataFrame,
    per: Sequence[str] = (),
) -> DataFrame:
    row_cols = [*per, "row_ordinal", decode_utf8("row_key").alias("row_key")]
    cell_cols = [decode_utf8(name).alias(name) for name in ("col_family", "qualifier")]
    findings_by_kind = {
        "duplicate_key": duplicates.select(*row_cols),
        "empty_cell": empty_cells.select(*row_cols, *cell_cols),
        "row_count": df.groupBy(*per).agg(count("*").alias("row_ordinal")),
    }
    return union_all(
        findings.withColumn("kind", lit(kind))
        for kind, findings in findings_by_kind.items()
    ).select(*per, *FINDING_COLUMNS)
