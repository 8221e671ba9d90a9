"""Load a relational table into a wide-column table, with one row per key and one cell per value."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    struct,
    timestamp_add,
    to_json,
    unix_micros,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, TimestampType

from loadcheck.functions.names import column, quoted, generate_unique_id
from loadcheck.functions.text import digest
from loadcheck.jobs.checks import CheckResult, compare_counts
from loadcheck.operators.cells import current_cells, distinct_row_keys
from loadcheck.operators.versions import get_latest_records
from loadcheck.runtime import materialize, releasing_scratch
from loadcheck.schemas import CELL_KEY_COLUMNS
from loadcheck.sources import warehouse
from loadcheck.sources.cell_table import ensure_cell_table


@dataclass(frozen=True)
class CellMapping:
    """Mapping from typed rows to wide-column cells.

    The row key is ``key_prefix`` followed by the ``key`` column as text. ``cells`` maps each column to load to its
    ``family:qualifier``. ``changed_at`` names the column that supplies the cell timestamp, which defaults to 0.
    """

    key: str
    cells: Mapping[str, str]
    key_prefix: str = ""
    changed_at: str | None = None

    def __post_init__(self):
        cell_names = list(self.cells.values())
        if (
            not cell_names
            or len(set(cell_names)) < len(cell_names)
            or any(name.find(":") < 1 for name in cell_names)
        ):
            raise ValueError(
                f"each column needs a FAMILY:QUALIFIER of its own, not {cell_names}"
            )

    @property
    def families(self) -> list[bytes]:
        """The column families used by this mapping."""
        return sorted({name.partition(":")[0].encode() for name in self.cells.values()})

    def to_cells(self, df: DataFrame) -> DataFrame:
        """Unpivot rows into one cell per non-null value, each with a ``ts``. Empty strings produce empty cells."""

        def build_cell(col_name: str, cell_name: str) -> Column:
            family, _, qualifier = (
                lit(part.encode()) for part in cell_name.partition(":")
            )
            value = _as_bytes(column(col_name), df.schema[col_name].dataType).alias(
                "cell_value"
            )
            return struct(
                family.alias("col_family"), qualifier.alias("qualifier"), value
            )

        row_key = concat(
            lit(self.key_prefix.encode()),
            _as_bytes(column(self.key), df.schema[self.key].dataType),
        )
        ts = (
            zeroifnull(unix_millis(column(self.changed_at)))
            if self.changed_at
            else lit(0).cast("bigint")
        )
        cells = inline(
            array(
                *(
                    build_cell(col_name, cell_name)
                    for col_name, cell_name in self.cells.items()
                )
            )
        )
        return df.select(row_key.alias("row_key"), cells, ts.alias("ts")).dropna(
            subset="cell_value"
        )


@releasing_scratch()
def load_cells(
    source: DataFrame, table: str, mapping: CellMapping, rejects: str
) -> CheckResult:
    """Upsert source rows into a cell table, creating it with the mapping's column families if needed.

    Rows with a null key overwrite the ``rejects`` table. The rest are deduplicated by key, keeping the whole row
    that sorts highest by ``changed_at`` and then by the mapped columns. Only cells that change the scan result
    are written, in one batch, so reruns and restarts are idempotent. As with any put, newer cells are retained
    and nulls delete nothing. The returned check compares the number of keys that have a cell with the table's
    row count.
    """
    key_col = column(mapping.key)
    order_cols = [mapping.changed_at] if mapping.changed_at else []
    target = ensure_cell_table(source.sparkSession, table, mapping.families)
    warehouse.overwrite_table(
        source.filter(key_col.isNull()).withColumn("reason", lit("no_key")), rejects
    )

    valid_df = source.filter(key_col.isNotNull()).select(
        *map(column, dict.fromkeys([mapping.key, *order_cols, *mapping.cells]))
    )
    latest_df = materialize(get_latest_records(valid_df, [mapping.key], order_cols))
    cells_df = mapping.to_cells(latest_df)
    puts_df = (
        materialize(_get_changed_cells(cells_df, target.read()))
        if target.batch_ids()
        else cells_df.withColumn("seq", lit(0))
    )
    if not puts_df.isEmpty():
        target.append(puts_df, generate_unique_id("load"))
    populated_df = latest_df.dropna(
        how="all", subset=[quoted(name) for name in mapping.cells]
    )
    return compare_counts(table, populated_df, distinct_row_keys(target.read()))


def _get_changed_cells(cells_df: DataFrame, existing_puts_df: DataFrame) -> DataFrame:
    """Return cells that are new, newer, or changed at the same timestamp, incrementing ``seq`` to break ties."""
    hashed_df = current_cells(
        existing_puts_df.withColumn("cell_value", digest("cell_value"))
    )
    current_df = hashed_df.select(
        *CELL_KEY_COLUMNS, struct("ts", "seq", "cell_value").alias("held")
    )
    ts = col("ts")
    value_changed = ~digest("cell_value").eqNullSafe(col("held.cell_value"))
    should_write = (
        col("held").isNull()
        | (ts > col("held.ts"))
        | (ts == col("held.ts")) & value_changed
    )
    next_seq = zeroifnull(col("held.seq") + 1)
    return (
        cells_df.join(current_df, list(CELL_KEY_COLUMNS), "left")
        .filter(should_write)
        .withColumn("seq", next_seq)
        .drop("held")
    )


def _as_bytes(value: Column, data_type: DataType) -> Column:
    """Encode a value as UTF-8, with timestamps in UTC and nested types as JSON. Binary values are unchanged."""
    if isinstance(data_type, BinaryType):
        return value
    if isinstance(data_type, TimestampType):
        value = timestamp_add(
            "MICROSECOND", unix_micros(value), lit("1970-01-01").cast("timestamp_ntz")
        )
    text = (
        value.cast("string")
        if isinstance(data_type, AtomicType)
        else to_json(value, {"timeZone": "UTC"})
    )
    return text.cast("binary")
