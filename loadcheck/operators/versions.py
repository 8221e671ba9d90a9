"""Deduplication to the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from loadcheck.functions.names import column

KEY_HASH_COLUMN = "_key_hash"


def group_for_sort_aggregate(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group rows for a sort-based aggregation, such as the maximum of a struct.

    Spark's sort is only fast when keys differ in their first eight bytes, and row keys often share a
    prefix. A hash of the keys is therefore added as the leading grouping column, ``KEY_HASH_COLUMN``.
    """
    return df.groupBy(F.hash(*keys).alias(KEY_HASH_COLUMN), *keys)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest version for each key. Null versions rank lowest.

    Ties are broken by the remaining columns in order, so the result is independent of row order.
    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    sort_columns = [
        *version_columns,
        *(
            name
            for name in df.columns
            if name not in keys and name not in version_columns
        ),
    ]
    latest_df = group_for_sort_aggregate(df, *map(column, keys)).agg(
        F.max(struct(*map(column, sort_columns))).alias("_winner")
    )
    latest = col("_winner")
    return latest_df.select(
        [
            column(name) if name in keys else latest[name].alias(name)
            for name in df.columns
        ]
    )
