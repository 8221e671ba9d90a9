"""Read and profile a wide-column table from its puts.

A cell is identified by row key, family and qualifier, compared as bytes. Its current version is the latest put by
``ts``, then ``seq``. A null or empty value overwrites older versions like any other; it is not a delete.
Transformations that need only a value's size drop the value before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    get,
    isnull,
    lit,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadcheck.functions.text import byte_length, is_empty, is_utf8
from loadcheck.operators.versions import (
    KEY_HASH_COLUMN,
    group_for_sort_aggregate,
    get_latest_records,
)
from loadcheck.runtime import materialize
from loadcheck.schemas import CELL_KEY_COLUMNS, CELL_VERSION_COLUMNS

# A row that is not flagged as hot has at most about 1,000 puts, or 0.1% of all puts.
_HOT_ROW_PUTS = 1000
_MAX_HOT_ROWS = 1000
_SAMPLE_ONE_IN = 100

_CANDIDATES_PER_RANK = 10


def is_cell(family: bytes, qualifier: bytes) -> Column:
    """Return a predicate matching puts to the given column family and qualifier."""
    return (col("col_family") == lit(family)) & (col("qualifier") == lit(qualifier))


def current_cells(puts: DataFrame) -> DataFrame:
    """Return the latest put for each cell."""
    return get_latest_records(puts, CELL_KEY_COLUMNS, CELL_VERSION_COLUMNS)


def distinct_row_keys(puts: DataFrame) -> DataFrame:
    """Return the distinct row keys without reading any other column."""
    return puts.select("row_key").distinct()


def scan_rows(puts: DataFrame) -> DataFrame:
    """Return one row per key with its current ``cells``, ordered by family and qualifier.

    Each cell is deduplicated to its latest version first, so array length depends on a row's column count, not
    its write count. Checks that do not need the arrays operate directly on cells and never build them.

    Both steps share one shuffle by row key. Hot rows and frequently overwritten tables are shuffled by cell
    first, so that old versions are dropped map-side. Sampling affects only the execution strategy, never the
    result. ``puts`` is read several times, so materialize it if it is expensive to compute.
    """
    is_hot = _is_hot_row(puts)
    non_hot_puts = puts.filter(~is_hot)
    if _is_often_rewritten(non_hot_puts):
        return _collect_cells(puts)
    return _collect_cells(non_hot_puts.repartition("row_key")).union(
        _collect_cells(puts.filter(is_hot))
    )


def scan_range(puts: DataFrame, start: bytes, stop: bytes) -> DataFrame:
    """Return the current cells for row keys from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return current_cells(
        puts.filter((col("row_key") >= lit(start)) & (col("row_key") < lit(stop)))
    )


def changes_since(puts: DataFrame, watermark: int) -> DataFrame:
    """Return the cells added after the ``watermark`` timestamp, or whose current value differs from their value then."""
    put = struct(*CELL_VERSION_COLUMNS, "cell_value")
    old_put = when(col("ts") <= watermark, put)
    cells = group_for_sort_aggregate(puts, *CELL_KEY_COLUMNS).agg(
        F.max(put).alias("new"), F.max(old_put).alias("old")
    )
    is_added = col("old").isNull()
    return cells.filter(
        is_added | ~col("old.cell_value").eqNullSafe(col("new.cell_value"))
    ).select(
        *CELL_KEY_COLUMNS,
        when(is_added, "added").otherwise("changed").alias("kind"),
        col("old.cell_value").alias("old_value"),
        col("new.cell_value").alias("new_value"),
        "new.ts",
    )


def column_profile(puts: DataFrame) -> DataFrame:
    """Discover the table's columns and compute completeness and validity metrics for their current values."""
    value = col("cell_value")
    row_count = col("rows")
    total_rows = distinct_row_keys(puts).agg(count("*")).scalar()
    return (
        current_cells(puts)
        .groupBy("col_family", "qualifier", "cell_value")
        .agg(count("*").alias("rows"))
        .groupBy("col_family", "qualifier")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_empty(value), row_count).otherwise(0)).alias("empty_count"),
            F.sum(when(is_utf8(value), 0).otherwise(row_count)).alias("invalid_count"),
            count(value).alias("distinct_values"),
            F.max(byte_length(value)).alias("max_bytes"),
        )
        .select(
            "col_family",
            "qualifier",
            "row_count",
            (total_rows - col("row_count")).alias("absent_count"),
            "empty_count",
            "invalid_count",
            "distinct_values",
            "max_bytes",
        )
    )


def missing_required_cells(
    puts: DataFrame, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Return the rows where a required cell was never written (``absent``) or is currently empty (``emptied``)."""
    required = sorted(set(qualifiers))
    state = struct(*CELL_VERSION_COLUMNS, is_empty("cell_value").alias("empty"))
    # Per required column: null if it was never written, otherwise whether its current value is empty.
    states = array(
        *(
            F.max(when(is_cell(family.encode(), name.encode()), state))["empty"]
            for name in required
        )
    )
    row_states = group_for_sort_aggregate(puts, "row_key").agg(states.alias("states"))

    def filter_qualifiers(predicate) -> Column:
        return F.filter(lit(required), lambda _, i: predicate(get("states", i)))

    violations = row_states.select(
        "row_key",
        filter_qualifiers(isnull).alias("absent"),
        filter_qualifiers(lambda empty: empty).alias("emptied"),
    )
    return violations.filter(size("absent") + size("emptied") > 0)


def distinct_puts(puts: DataFrame) -> DataFrame:
    """Deduplicate puts, returning each one's value size in ``bytes`` and its number of occurrences in ``count``."""
    return puts.groupBy(
        *CELL_KEY_COLUMNS,
        *CELL_VERSION_COLUMNS,
        byte_length("cell_value").alias("bytes"),
    ).count()


def largest_rows(puts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` rows by current size in bytes, to find hot and oversized keys.

    Total bytes written is an upper bound on a row's current size, so the top candidates by that total are ranked
    first. If any other row could still qualify, current sizes are computed for all rows. Both paths are exact.
    ``puts`` is read several times, so materialize it if it is expensive to compute.
    """
    sizes = puts.select(
        *CELL_KEY_COLUMNS,
        *CELL_VERSION_COLUMNS,
        byte_length("cell_value").alias("bytes"),
    )
    max_candidates = limit * _CANDIDATES_PER_RANK
    candidates = materialize(_top_keys_by_bytes(sizes, max_candidates))
    ranked = materialize(_rank_rows(puts, candidates, limit))
    cutoff = candidates.agg(F.max(_sort_key("bytes"))).scalar()
    if (
        candidates.count() < max_candidates
        or ranked.filter(_sort_key("current_bytes") > cutoff).isEmpty()
    ):
        return ranked
    return _rank_rows(
        puts, materialize(_top_keys_by_bytes(current_cells(sizes), limit)), limit
    )


def _top_keys_by_bytes(sizes: DataFrame, limit: int) -> DataFrame:
    return (
        sizes.groupBy("row_key")
        .agg(F.sum("bytes").alias("bytes"))
        .orderBy(desc("bytes"), "row_key")
        .limit(limit)
    )


def _sort_key(size_col: str) -> Column:
    """Return a sort key that orders by size descending, then row key ascending."""
    return struct((-col(size_col)).alias("size"), "row_key")


def _rank_rows(puts: DataFrame, keys: DataFrame, limit: int) -> DataFrame:
    """Rank the given rows by current size. ``keys`` is broadcast, so it must not grow with the table."""
    broadcast_keys = broadcast(keys.select(col("row_key").alias("listed_key")))
    matched_puts = puts.join(
        broadcast_keys, col("row_key").eqNullSafe(col("listed_key")), "semi"
    )
    order_by = [desc("current_bytes"), "row_key"]
    row_stats = (
        group_for_sort_aggregate(distinct_puts(matched_puts), *CELL_KEY_COLUMNS)
        .agg(
            count("*").alias("puts"),
            F.max(struct(*CELL_VERSION_COLUMNS, "bytes")).alias("current"),
        )
        .groupBy("row_key")
        .agg(
            count("*").alias("cell_count"),
            F.sum("current.bytes").alias("current_bytes"),
            F.sum("puts").alias("put_count"),
        )
    )
    # The unpartitioned window runs after the limit, so its input is bounded.
    return (
        row_stats.orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def _collect_cells(puts: DataFrame) -> DataFrame:
    cells = sort_array(collect_list(struct("col_family", "qualifier", "cell_value")))
    wide_rows = group_for_sort_aggregate(current_cells(puts), "row_key").agg(
        count("*").alias("cell_count"), cells.alias("cells")
    )
    return wide_rows.drop(KEY_HASH_COLUMN)


def _is_hot_row(puts: DataFrame) -> Column:
    key_hash = xxhash64("row_key")
    sample_counts = (
        puts.select(key_hash.alias("key"))
        .sample(1 / _SAMPLE_ONE_IN, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = sample_counts.filter(
        col("count") * _SAMPLE_ONE_IN >= _HOT_ROW_PUTS
    ).orderBy(desc("count"), "key")
    return key_hash.isin([row.key for row in hot_keys.take(_MAX_HOT_ROWS)])


def _is_often_rewritten(puts: DataFrame) -> bool:
    """Estimate whether puts outnumber the rows in a two-stage shuffle: one per (cell, partition), then one per cell."""
    cells = puts.select(
        xxhash64(*CELL_KEY_COLUMNS).alias("cell"), spark_partition_id().alias("split")
    )
    shuffle_row_count = approx_count_distinct(
        xxhash64("cell", "split")
    ) + approx_count_distinct("cell")
    return (
        cells.filter(col("cell") % _SAMPLE_ONE_IN == 0)
        .agg(count("*") > shuffle_row_count)
        .first()[0]
    )
