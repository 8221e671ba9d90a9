"""Load source tables into the warehouse with full loads, watermark-based incremental loads or targeted repairs."""

from __future__ import annotations

import json
import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from loadcheck.functions.names import column
from loadcheck.jobs.checks import CheckFailed, CheckResult, Loader, compare_counts
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.reconcile import SOURCE, TARGET, compare_by_key, hold_same_rows
from loadcheck.operators.tables import above_mark, align
from loadcheck.operators.tally import SIDE_COLUMN, is_from_side, union_sides
from loadcheck.runtime import materialize, session_settings, side_by_side
from loadcheck.sources import warehouse

_PENDING_WATERMARK_PROPERTY = "loadcheck.unfinished_above"


def full_load(
    source: DataFrame,
    table: str,
    location: str | None = None,
    run_id: str = "load",
    partition_by: warehouse.Partitioning | None = None,
) -> CheckResult:
    """Overwrite a table with the source, read it back by name and compare the row counts.

    The source is counted during the write, so it is read only once and may change concurrently. The table
    keeps its partitioning unless ``partition_by`` overrides it.
    """
    version = warehouse.overwrite_table(source, table, location, run_id, partition_by)
    return CheckResult(
        table,
        version.written_rows,
        warehouse.read_table(source.sparkSession, table).count(),
    )


def load_tables(
    spark: SparkSession, sources: Mapping[str, Loader], database: str, run_id: str
) -> list[CheckResult]:
    """Run full loads of several sources in parallel, each into a table of the same name.

    A failure in one table is reported and does not stop the others. Reusing a ``run_id`` resumes
    that run: tables that it has already overwritten are only recounted.
    """

    def load_table(name: str) -> CheckResult:
        table = f"{database}.{name}"
        try:
            source_df = sources[name]()
            if warehouse.get_last_overwrite_run_id(spark, table) == run_id:
                return compare_counts(
                    name, source_df, warehouse.read_table(spark, table)
                )
            result = full_load(source_df, table, run_id=run_id)
        except Exception as error:
            return CheckResult.of_error(name, error)
        return CheckResult(name, result.source_count, result.target_count)

    return side_by_side(spark, load_table, sources)


def incremental_load(source: DataFrame, table: str, key: str) -> CheckResult:
    """Append the source rows above the watermark (the table's maximum key), and compare the row counts above it.

    An interrupted append can advance the maximum key past rows that were never written. The watermark is
    therefore saved in a table property until the append completes. A restart that finds a saved watermark
    appends only the rows above it that are missing from the table.
    """
    spark = source.sparkSession
    table_info = warehouse.require_table(spark, table)
    target_df = warehouse.read_table(spark, table)
    source = align(
        warehouse.with_partition_columns(source, table_info.partitioning),
        target_df.schema,
    )
    pending_watermark = table_info.properties.get(_PENDING_WATERMARK_PROPERTY)
    if pending_watermark is None:
        watermark = target_df.agg(F.max(column(key)).cast("string")).collect()[0][0]
        warehouse.set_property(
            spark, table, _PENDING_WATERMARK_PROPERTY, json.dumps(watermark)
        )
    else:
        watermark = json.loads(pending_watermark)

    new_rows_df = above_mark(source, key, watermark)
    if pending_watermark is None:
        observation = Observation()
        _append(new_rows_df.observe(observation, count("*").alias("rows")), table)
        source_count = observation.get["rows"]
    else:
        _append(new_rows_df.exceptAll(above_mark(target_df, key, watermark)), table)
        source_count = new_rows_df.count()
    warehouse.set_property(spark, table, _PENDING_WATERMARK_PROPERTY, None)
    return CheckResult(
        table,
        source_count,
        above_mark(warehouse.read_table(spark, table), key, watermark).count(),
    )


def repair(
    source: DataFrame,
    table: str,
    key: str,
    partition_by: warehouse.Partitioning | None = None,
) -> DataFrame:
    """Reload the keys whose rows differ from the source, then verify that the tables match.

    Returns one row per repaired key with ``action``, ``rows_removed`` and ``rows_added``. A table that
    already matches is not rewritten. In a partitioned table, only partitions with mismatched keys are rewritten.
    If the whole table must be rewritten, it is partitioned by ``partition_by`` so the next repair can avoid that.
    """
    spark = source.sparkSession
    table_info = warehouse.require_table(spark, table)
    target_df = warehouse.read_table(spark, table)
    source = align(
        warehouse.with_partition_columns(source, table_info.partitioning),
        target_df.schema,
    )
    mismatches_df = materialize(
        compare_by_key(source, target_df, [key]).filter("differs")
    )
    if not mismatches_df.isEmpty():
        mismatched_keys_df = mismatches_df.select(
            column(key), lit(True).alias("_reload")
        )
        combined_df = lookup_join(
            union_sides({"source": source, "target": target_df}),
            mismatched_keys_df,
            [key],
            "left",
        )
        is_mismatched = col("_reload").isNotNull()
        # Take source rows for mismatched keys and target rows for all other keys.
        repaired_df = combined_df.filter(is_from_side("source") == is_mismatched).drop(
            SIDE_COLUMN, "_reload"
        )
        affected_df = combined_df.filter(is_mismatched)
        warehouse.replace_partitions(
            table,
            affected_df,
            lambda partition_filter: partition_filter(repaired_df),
            "repair",
            partition_by,
        )
        if not hold_same_rows(
            source,
            warehouse.read_table(spark, table).select(*map(column, source.columns)),
        ):
            raise CheckFailed(f"{table} still differs from its source after the repair")
    action = (
        when(col(TARGET) == 0, "insert")
        .when(col(SOURCE) == 0, "delete")
        .otherwise("replace")
    )
    return mismatches_df.select(
        column(key),
        action.alias("action"),
        col(TARGET).alias("rows_removed"),
        col(SOURCE).alias("rows_added"),
    )


def _append(rows: DataFrame, table: str) -> None:
    """Append rows under a new attempt ID so Hadoop does not also commit files left by a killed append."""
    warehouse.recreate_dropped_partitions(rows, table)
    with session_settings(
        rows.sparkSession,
        {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))},
    ):
        rows.write.insertInto(warehouse.quote_identifier(table))
