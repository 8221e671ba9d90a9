"""Row count reconciliation across multiple tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from loadcheck.functions.names import column

SIDE_COLUMN = "_side"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unions form a balanced tree, because adding one DataFrame at a time re-analyses all earlier ones.
    """
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def union_sides(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, tagging each row with its side name for use by ``is_from_side``."""
    return union_all(
        df.withColumn(SIDE_COLUMN, lit(name)) for name, df in sides.items()
    )


def is_from_side(name: str) -> Column:
    """Return whether a row of ``union_sides`` output came from the named side."""
    return col(SIDE_COLUMN) == name


def count_by_side(
    sides: Mapping[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per key, including null keys, with one count column named after each side.

    A single aggregation over the union replaces a full outer join. Partial aggregation before the
    shuffle avoids skew from hot keys, and duplicate keys cannot cause join fan-out.
    """
    union_df = union_sides(
        {name: df.select(*map(column, keys)) for name, df in sides.items()}
    )
    return union_df.groupBy(*map(column, keys)).agg(
        *(count_if(is_from_side(name)).alias(name) for name in sides)
    )


def find_count_mismatches(
    counts_df: DataFrame, expected_column: str, actual_column: str
) -> DataFrame:
    """Return keys whose expected and actual counts differ, with the mismatch type in ``kind``."""
    expected = col(expected_column)
    actual = col(actual_column)
    kind = (
        when(actual == 0, "missing")
        .when(expected == 0, "unexpected")
        .when(actual > expected, "too_many")
        .otherwise("too_few")
    )
    return counts_df.filter(expected != actual).withColumn("kind", kind)


def pass_fail_status(passed: Column) -> Column:
    """Map a boolean condition to the status 'pass' or 'fail'."""
    return when(passed, "pass").otherwise("fail")
