"""Helpers for writing test tables and comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcheck.plans.loads import SALES_TABLES
from loadcheck.sources.dataset import DECLARED_SCHEMAS, table_path

PEOPLE_SCHEMA = (
    "people_id bigint, full_name string, email string, city string, balance decimal(12,2), joined date, "
    "updated_at timestamp"
)
SCHEMAS = {
    "people": PEOPLE_SCHEMA,
    "people_copy": PEOPLE_SCHEMA,
    "people_extracts": f"extract_no int, {PEOPLE_SCHEMA}",
    **dict.fromkeys(SALES_TABLES, "id bigint, note string"),
    **DECLARED_SCHEMAS,
}

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def timestamp_at(**offset) -> datetime:
    """Return ``START`` (2025-03-01 UTC) plus the given ``timedelta`` offset."""
    return START + timedelta(**offset)


def write_parquet_file(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write rows to a single Parquet file."""
    spark_schema = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spark_schema.names, row)) for row in rows],
            to_arrow_schema(spark_schema),
        ),
        path,
    )


class Tables:
    """A directory of Parquet tables that can be read as Python rows or queried with DuckDB."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self._duckdb = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self._duckdb.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)

    @classmethod
    def write(
        cls, data_dir: Path, tables: Mapping[str, Sequence[Sequence]], files: int = 3
    ) -> Tables:
        """Write each table, distributing its rows round-robin across ``files`` Parquet files."""
        for name, rows in tables.items():
            for part in range(files):
                write_parquet_file(
                    Path(table_path(data_dir, name)) / f"part-{part}.parquet",
                    rows[part::files],
                    SCHEMAS[name],
                )
        return cls(data_dir)

    def rows(self, name: str) -> list[dict]:
        """Read a table without Spark."""
        return pq.read_table(table_path(self.folder, name)).to_pylist()

    def sql(self, query: str) -> pa.Table:
        """Run SQL in DuckDB."""
        return self._duckdb.sql(query).to_arrow_table()


def collect(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect a DataFrame or Arrow table as a list of dicts."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of hashable tuples."""
    return Counter(
        map(
            _to_hashable,
            collect(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows,
        )
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "(unexpected rows, missing rows)"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def stop(*_args, **_kwargs):
    """Raise ``SimulatedCrash`` in place of a patched job step."""
    raise SimulatedCrash("stopped")


@contextmanager
def stopping_at(owner, step: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``step`` on ``owner`` to crash after ``after_calls`` calls, and assert that the block crashes."""
    original_step = getattr(owner, step)
    allowed_calls = iter(range(after_calls))

    def call_or_crash(*args, **kwargs):
        return (stop if next(allowed_calls, None) is None else original_step)(
            *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, call_or_crash)
        yield


def local_path(location: str) -> Path:
    """Convert a file URI to a local path."""
    return Path(unquote(urlsplit(location).path))


def corrupt_files(rows: DataFrame) -> None:
    """Corrupt a DataFrame's input files so that any read of them fails."""
    for file in rows.inputFiles():
        local_path(file).write_text("not Parquet")


def inject_task_failure(rows: DataFrame, condition: Column) -> DataFrame:
    """Fail any task that processes a row matching ``condition``."""
    return rows.where(
        when(condition, raise_error("stopped").cast("boolean")).otherwise(True)
    )


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
