"""Row numbers and running aggregates over groups that are too large for one task.

A standard window sends an entire group to one task. These operators range-partition the rows into slices,
process each slice independently, and carry only one aggregate per slice over to subsequent slices.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from loadcheck.functions.names import column
from loadcheck.runtime import materialize

SLICE_COLUMN = "_slice"

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_POSITION_BITS = 33


def slice_by_range(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order_by`` into evenly sized slices, numbered in ``SLICE_COLUMN``.

    Range boundaries are sampled and may differ between evaluations, so the result is materialized.
    """
    return materialize(
        _range_partition(rows, order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_preceding_aggregates(
    sliced: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
    backwards: bool = False,
) -> DataFrame:
    """Add aggregates over all preceding rows in the same group; they are null for the group's first row.

    ``aggregates`` maps each output column to ``(F.sum, F.max or F.min, value)``. Within a group, ``SLICE_COLUMN``
    must be non-decreasing in sort order. Aggregates of preceding slices are prepended to each slice as a
    temporary carry-over row. Set ``backwards`` to aggregate the following rows instead.
    """
    group_columns = [column(name) for name in partition_by]
    direction = desc if backwards else asc
    agg_inputs = sliced.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )

    def aggregate_preceding(window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(col(name)).over(preceding_window)
            for name, (agg_func, _) in aggregates.items()
        }

    slice_aggregates = [
        agg_func(col(name)).alias(name) for name, (agg_func, _) in aggregates.items()
    ]
    carryover_rows = (
        agg_inputs.groupBy(*group_columns, SLICE_COLUMN)
        .agg(*slice_aggregates)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*group_columns).orderBy(direction(SLICE_COLUMN))
            )
        )
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_carried", lit(True))
    )
    sort_order = [desc("_carried"), *(direction(column(name)) for name in order_by)]
    slice_window = Window.partitionBy(*group_columns, SLICE_COLUMN).orderBy(sort_order)
    return (
        agg_inputs.withColumn("_carried", lit(False))
        .unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding(slice_window))
        .filter(~col("_carried"))
        .drop("_carried", SLICE_COLUMN)
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the column ``name``, ordered by ``order_by`` within each group."""
    if partition_by:
        sliced = slice_by_range(rows, [*partition_by, *order_by])
        counted = with_preceding_aggregates(
            sliced, partition_by, order_by, {name: (F.sum, lit(1).cast("bigint"))}
        )
        return counted.withColumn(name, coalesce(name, lit(0)) + 1)

    # For a single group, use row positions within the sorted slices to avoid a window and its shuffle.
    ordered = _range_partition(rows, order_by).sortWithinPartitions(
        *map(column, order_by)
    )
    indexed = materialize(ordered.withColumn(name, monotonically_increasing_id()))
    slice_id = shiftright(name, _POSITION_BITS).cast("int")
    # Collects only one row per shuffle partition, regardless of data size.
    slice_sizes = dict(indexed.groupBy(slice_id).count().collect())
    slice_starts = list(
        accumulate(
            (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
            initial=1,
        )
    )
    first_row_number = from_json(lit(json.dumps(slice_starts)), "array<bigint>")[
        slice_id
    ]
    return indexed.withColumn(name, first_row_number + position_in_partition(col(name)))


def position_in_partition(increasing_id: Column) -> Column:
    """Extract a row's 0-based position within its partition from its ``monotonically_increasing_id``."""
    return increasing_id % (1 << _POSITION_BITS)


def _range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows, breaking ties by input partition ID so that equal rows can span partitions."""
    tagged = rows.withColumn("_split", spark_partition_id())
    return tagged.repartitionByRange(*map(column, order_by), "_split").drop("_split")
