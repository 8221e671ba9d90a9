"""Find duplicate keys in any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from loadcheck.functions.names import column
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.ordering import with_row_number
from loadcheck.runtime import materialize


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all but the first row for each key, numbered in ``occurrence``. A key with k rows yields k - 1.

    Null keys are treated as equal, and nulls sort first. Keys are counted up front, so only rows
    with duplicate keys are sorted.
    """
    key_counts = df.groupBy(*map(column, keys)).agg(count("*").alias("_rows"))
    duplicates = lookup_join(
        df, materialize(key_counts.filter(col("_rows") > 1).drop("_rows")), keys, "semi"
    )
    return with_row_number(
        duplicates, "occurrence", order_by, partition_by=keys
    ).filter(col("occurrence") > 1)
