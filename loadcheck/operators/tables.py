"""General-purpose DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType, StructType

from loadcheck.functions.names import column
from loadcheck.functions.text import truncate_text


def suffix_columns(df: DataFrame, suffix: str = "_new") -> DataFrame:
    """Append a suffix to every column name. Renames by position so that ``a`` and ``a_new`` do not collide."""
    return df.toDF(*(name + suffix for name in df.columns))


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, raising ``ValueError`` on extra or missing columns."""
    unmatched_columns = {name.lower() for name in df.columns} ^ {
        name.lower() for name in schema.names
    }
    if unmatched_columns:
        raise ValueError(
            f"only one of the tables has the columns {', '.join(sorted(unmatched_columns))}"
        )
    return df.to(schema.toNullable())


def row_count(df: DataFrame) -> DataFrame:
    """Return the number of rows as ``row_count``, including duplicate and all-null rows."""
    return df.agg(count("*").alias("row_count"))


def above_mark(df: DataFrame, key: str, watermark) -> DataFrame:
    """Return rows whose key is strictly above ``watermark``, or all rows with a non-null key if it is None.

    The watermark is cast instead of the key to allow predicate pushdown to a database or file scan.
    """
    if watermark is None:
        return df.filter(column(key).isNotNull())
    lower_bound = lit(watermark)
    if isinstance(watermark, str):
        lower_bound = lower_bound.cast(df.select(column(key)).schema[0].dataType)
    return df.filter(column(key) > lower_bound)


def preview(
    df: DataFrame, order_by: Sequence[str] = (), limit: int = 20, width: int = 20
) -> DataFrame:
    """Return up to ``limit`` rows with long strings truncated. Pass ``order_by`` for a repeatable selection."""
    limited_df = (df.orderBy(*map(column, order_by)) if order_by else df).limit(limit)
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return limited_df.withColumns(
        {name: truncate_text(column(name), width) for name in string_columns}
    )
