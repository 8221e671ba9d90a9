"""Update partitioned warehouse tables by rewriting only the partitions that change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from loadcheck.functions.names import column, quoted
from loadcheck.jobs.checks import CheckResult, require_pass
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.reconcile import checksums
from loadcheck.operators.tables import align
from loadcheck.runtime import (
    estimate_size_bytes,
    materialize,
    side_by_side,
    create_small_df,
)
from loadcheck.sources import warehouse
from loadcheck.sources.warehouse import Partition, Partitioning

KEY_RANGE = "key_range"

_BYTES_PER_RANGE = 1 << 30
_MAX_RANGES = 1000
# Row count and checksum of a missing partition.
_EMPTY_PARTITION_CHECKSUM = (0, None)


def build_key_range_partitioning(
    df: DataFrame, key: str, count: int | None = None
) -> Partitioning:
    """Build a ``KEY_RANGE`` partitioning that splits a numeric key into equal-width ranges.

    The ranges span the key's 1st to 99th percentile, with an overflow range on either side.
    By default there is roughly one range per gigabyte, up to 1,000.
    """
    count = count or min(estimate_size_bytes(df) // _BYTES_PER_RANGE + 1, _MAX_RANGES)
    low, high = df.agg(percentile_approx(column(key), [0.01, 0.99])).first()[0] or (
        0,
        0,
    )
    return {KEY_RANGE: f"width_bucket({quoted(key)}, {low}, {high + 1}, {count})"}


def refresh_partitions(
    source_df: DataFrame,
    table: str,
    partitioning: Partitioning | None = None,
    location: str | None = None,
) -> DataFrame:
    """Sync a partitioned table with its source, and validate each partition's row count.

    Both sides are aggregated to a count and a 128-bit checksum per partition, so comparing them shuffles no data rows.
    Matching partitions keep their files. The others are swapped atomically one at a time, so after an interruption
    the next run only processes the remaining ones. A missing table is created with ``partitioning``; an existing
    table keeps its partitioning and properties. Returns one row per partition with its values as strings, the
    ``action`` (added, dropped, replaced or kept), ``rows_before`` and ``rows_after``.
    """
    spark = source_df.sparkSession
    table_info = warehouse.recover_and_describe_table(spark, table)
    partitioning = _resolve_partitioning(table, table_info, partitioning)
    incoming_df, partition_columns = warehouse.with_partition_columns(
        source_df, partitioning
    ), list(partitioning)
    if table_info is None:
        source_checksums, target_checksums = (
            _compute_partition_checksums(incoming_df, partition_columns),
            {},
        )
        warehouse.overwrite_table(
            _rebalance_partitions(incoming_df, partition_columns),
            table,
            location,
            "refresh",
            partitioning,
        )
    else:
        target_df = warehouse.read_table(spark, table)
        incoming_df = align(incoming_df, target_df.schema)
        source_checksums, target_checksums = side_by_side(
            spark,
            lambda df: _compute_partition_checksums(df, partition_columns),
            [incoming_df, target_df],
        )
        if changed_partitions := [
            p
            for p in source_checksums | target_checksums
            if source_checksums.get(p) != target_checksums.get(p)
        ]:
            affected_df = create_small_df(
                spark, changed_partitions, _build_string_schema(partition_columns)
            )
            warehouse.replace_partitions(
                table,
                affected_df,
                lambda partition_filter: _rebalance_partitions(
                    partition_filter(incoming_df), partition_columns
                ),
                "refresh",
                location=location,
            )

    counts_df = (
        warehouse.read_table(spark, table)
        .groupBy(*warehouse.partition_value_exprs(partition_columns))
        .count()
    )
    actual_counts = {
        tuple(row[:-1]): row[-1] for row in warehouse.collect_partitions(counts_df)
    }
    report = []
    for partition in source_checksums | target_checksums | actual_counts:
        old = target_checksums.get(partition, _EMPTY_PARTITION_CHECKSUM)
        new = source_checksums.get(partition, _EMPTY_PARTITION_CHECKSUM)
        if new[0] != actual_counts.get(partition, 0):
            require_pass(
                CheckResult(
                    f"{table} {partition}", new[0], actual_counts.get(partition, 0)
                )
            )
        action = (
            "kept"
            if old == new
            else (
                "added"
                if old == _EMPTY_PARTITION_CHECKSUM
                else "dropped" if new == _EMPTY_PARTITION_CHECKSUM else "replaced"
            )
        )
        report.append((*partition, action, old[0], actual_counts.get(partition, 0)))
    return create_small_df(
        spark,
        report,
        f"{_build_string_schema(partition_columns)}, action string, rows_before bigint, rows_after bigint",
    )


def read_rows_by_keys(keys_df: DataFrame, table: str) -> DataFrame:
    """Return the table rows that match ``keys_df``, using null-safe equality. ``keys_df`` should be materialized.

    Partitions are pruned when the partitioning is derived from the keys, as with ``build_key_range_partitioning``.
    """
    return lookup_join(
        warehouse.read_partitions_for_keys(keys_df, table),
        keys_df,
        keys_df.columns,
        "semi",
    )


def replace_keys(
    updates_df: DataFrame,
    table: str,
    key_columns: Sequence[str],
    partitioning: Partitioning,
    run_id: str,
) -> None:
    """Upsert ``updates_df``, which should be materialized, replacing all table rows that have the same keys.

    Only partitions that contain or receive these keys are rewritten; ``read_rows_by_keys`` locates them. A missing
    table is created with ``partitioning``. The call is idempotent and safe to retry after an interruption.
    """
    spark = updates_df.sparkSession
    table_info = warehouse.recover_and_describe_table(spark, table)
    partitioning = table_info.partitioning if table_info else partitioning
    updates_df, partition_columns = warehouse.with_partition_columns(
        updates_df, partitioning
    ), list(partitioning)
    if table_info is None:
        warehouse.overwrite_table(
            _rebalance_partitions(updates_df, partition_columns),
            table,
            run_id=run_id,
            partition_by=partitioning,
        )
        return
    if updates_df.isEmpty():
        return
    updated_keys_df = materialize(
        updates_df.select(*map(column, key_columns)).distinct()
    )

    def build_merged_rows(partition_filter: warehouse.PartitionFilter) -> DataFrame:
        unchanged_df = lookup_join(
            partition_filter(warehouse.read_table(spark, table)),
            updated_keys_df,
            key_columns,
            "anti",
        )
        return _rebalance_partitions(
            unchanged_df.unionByName(updates_df), partition_columns
        )

    affected_df = (
        read_rows_by_keys(updated_keys_df, table).unionByName(updates_df)
        if partition_columns
        else updates_df
    )
    warehouse.replace_partitions(table, affected_df, build_merged_rows, run_id)


def _resolve_partitioning(
    table: str, table_info: warehouse.TableInfo | None, requested: Partitioning | None
) -> Partitioning:
    if table_info is None:
        if not requested:
            raise ValueError(
                f"{table} does not exist, so its partitioning has to be given"
            )
        return requested
    if not table_info.has_switchable_partitions:
        raise ValueError(
            f"{table} is not an external, partitioned Parquet table; a full load can make it one"
        )
    existing = table_info.partitioning
    requested = (
        existing
        if requested is None
        else requested if isinstance(requested, dict) else dict.fromkeys(requested)
    )
    if list(requested) != list(existing) or any(
        sql and requested[name] not in (None, sql) for name, sql in existing.items()
    ):
        raise ValueError(
            f"{table} is partitioned by {existing}; only a full load can change that"
        )
    return {name: sql or requested[name] for name, sql in existing.items()}


def _compute_partition_checksums(
    df: DataFrame, partition_columns: Sequence[str]
) -> dict[Partition, tuple[int, str]]:
    normalized_df = df.withColumns(
        dict(zip(partition_columns, warehouse.partition_value_exprs(partition_columns)))
    )
    checksum_rows = warehouse.collect_partitions(
        checksums(normalized_df, *map(column, partition_columns))
    )
    return {tuple(row[:-2]): tuple(row[-2:]) for row in checksum_rows}


def _rebalance_partitions(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns to avoid small files. Spark splits oversized partitions."""
    return (
        df.hint("rebalance", *map(column, partition_columns))
        if partition_columns
        else df
    )


def _build_string_schema(column_names: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in column_names)
