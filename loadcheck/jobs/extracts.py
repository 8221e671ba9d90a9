"""Load numbered extracts of new and changed source rows.

Each extract has the columns of the warehouse table plus ``extract_no``.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from loadcheck.functions.names import column, generate_unique_id
from loadcheck.jobs.checks import CheckResult, require_pass
from loadcheck.jobs.partitions import read_rows_by_keys
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.tables import align
from loadcheck.operators.tally import union_all
from loadcheck.operators.versions import get_latest_records
from loadcheck.runtime import materialize, create_small_df
from loadcheck.sources import storage, warehouse
from loadcheck.sources.batched import BatchedTable, VersionedTable

EXTRACT_NO = "extract_no"

_BATCH_PREFIX = "extract_"
_JOURNAL_SCHEMA = (
    "extract_no int, mark {key_type}, offered_count long, loaded_count long, late_count long, table_count long, "
    "planned_at long"
)


def load_extracts(
    extracts_df: DataFrame, table: BatchedTable, journal_table: str, key: str
) -> DataFrame:
    """Load extracts in order, appending the rows above the watermark (the table's maximum key at each load).

    Each extract is committed as a separate batch after its row count is validated, so a restart
    resumes from the first uncommitted extract. Returns the entries of ``journal_table``, which records
    each load's watermark and counts. ``late_count`` is the number of rows that watermark-based loading
    misses: rows at or below the watermark whose key is not in the table.

    Each load advances the watermark to the maximum key seen so far. All watermarks can therefore be
    computed up front, and a backlog of any length is read and staged together instead of once per extract.
    """
    spark = extracts_df.sparkSession
    journal_schema = _JOURNAL_SCHEMA.format(
        key_type=extracts_df.schema[key].dataType.simpleString()
    )
    journal = VersionedTable.ensure_keyed(
        spark, journal_table, journal_schema, [EXTRACT_NO], ["planned_at"]
    )

    pending_df = extracts_df.filter(
        ~col(EXTRACT_NO).isin(_get_loaded_extract_numbers(table))
    )
    max_keys = dict(
        sorted(pending_df.groupBy(EXTRACT_NO).agg(F.max(column(key))).collect())
    )
    if max_keys:
        table_count, initial_watermark = (
            table.read().agg(count("*"), F.max(column(key))).collect()[0]
        )
        watermarks = dict(
            zip(
                max_keys,
                accumulate(
                    max_keys.values(), _advance_watermark, initial=initial_watermark
                ),
            )
        )
        staging_path = storage.new_dir_path(table.location, "extracts")
        counts_by_extract = _stage_extracts(
            pending_df, watermarks, table, key, staging_path
        )

        journal_entries = []
        for extract_no, watermark in watermarks.items():
            counts = counts_by_extract[extract_no]
            table_count += counts.staged
            journal_entries.append(
                (
                    extract_no,
                    watermark,
                    counts.offered,
                    counts.staged,
                    counts.late,
                    table_count,
                    time.time_ns(),
                )
            )
        journal.append(
            create_small_df(spark, journal_entries, journal_schema).coalesce(1),
            generate_unique_id("plan"),
        )
        for extract_no in watermarks:
            require_pass(
                CheckResult(
                    f"extract {extract_no}",
                    counts_by_extract[extract_no].new,
                    counts_by_extract[extract_no].staged,
                )
            )
            table.attach(
                f"{_BATCH_PREFIX}{extract_no}",
                f"{staging_path}/{EXTRACT_NO}={extract_no}",
            )
    return (
        journal.current()
        .filter(col(EXTRACT_NO).isin(_get_loaded_extract_numbers(table)))
        .drop("planned_at")
    )


def merge_extracts(
    extracts_df: DataFrame,
    table: str,
    rejects_table: str,
    key: str,
    version_columns: Sequence[str],
    partition_by: warehouse.Partitioning | None = None,
) -> None:
    """Upsert extracts into a table, keeping one whole row per key. Rows with a null key go to ``rejects_table``.

    The latest row is chosen by ``version_columns``, with ties broken by ``extract_no`` and then the other columns.
    Rows that predate the first merge count as extract 0. Merges are therefore idempotent and order-independent,
    and a stale, late-arriving row never overwrites a newer one. In a partitioned table, only partitions that
    contain or receive an extracted key, or contain a row that was never merged, are rewritten.
    If the whole table must be rewritten, it is partitioned by ``partition_by`` so the next merge can avoid that.
    """
    spark = extracts_df.sparkSession
    partitioning = warehouse.require_table(spark, table).partitioning
    if EXTRACT_NO not in warehouse.read_table(spark, table).columns:
        warehouse.add_column(spark, table, f"{EXTRACT_NO} int")
    target_df = warehouse.read_table(spark, table)
    extracts_df = warehouse.with_partition_columns(extracts_df, partitioning)
    combined_df = target_df.fillna(0, subset=[EXTRACT_NO]).unionByName(extracts_df)

    # Write the rejects first, because the merge removes existing null-key rows from the table.
    null_key_df = combined_df.filter(column(key).isNull()).drop(
        *filter(partitioning.get, partitioning)
    )
    rejects = BatchedTable.ensure(spark, rejects_table, null_key_df.schema)
    rejects.append(
        null_key_df.exceptAll(rejects.read()) if rejects.batch_ids() else null_key_df,
        generate_unique_id("merge"),
    )

    def build_merged_rows(partition_filter: warehouse.PartitionFilter) -> DataFrame:
        return get_latest_records(
            partition_filter(combined_df).filter(column(key).isNotNull()),
            [key],
            [*version_columns, EXTRACT_NO],
        )

    affected_df = combined_df
    if partitioning:
        unmerged_df = target_df.filter(col(EXTRACT_NO).isNull())
        keys_df = materialize(
            extracts_df.select(column(key))
            .union(unmerged_df.select(column(key)))
            .distinct()
        )
        affected_df = read_rows_by_keys(keys_df, table).unionByName(extracts_df)
    warehouse.replace_partitions(
        table, affected_df, build_merged_rows, "merge", partition_by
    )


def _get_loaded_extract_numbers(table: BatchedTable) -> list[int]:
    return [
        int(batch_id.removeprefix(_BATCH_PREFIX))
        for batch_id in table.batch_ids()
        if batch_id.startswith(_BATCH_PREFIX)
    ]


def _advance_watermark(mark, key):
    return max((value for value in (mark, key) if value is not None), default=None)


def _stage_extracts(
    pending_df: DataFrame,
    watermarks: dict,
    table: BatchedTable,
    key: str,
    staging_path: str,
) -> dict[int, Row]:
    """Write each extract's rows above its watermark to a subdirectory of ``staging_path``.

    Returns row counts per extract: ``offered`` (total), ``new``, ``staged`` (read back) and ``late``.
    """
    spark = pending_df.sparkSession
    existing_df = table.read()
    watermark_schema = (
        f"{EXTRACT_NO} int, _mark {pending_df.schema[key].dataType.simpleString()}"
    )
    # Spark has size statistics for this DataFrame and broadcasts it if it is small enough.
    watermarks_df = create_small_df(spark, watermarks.items(), watermark_schema)
    is_new = column(key).isNotNull() & coalesce(column(key) > col("_mark"), lit(True))
    watermarked_df = pending_df.join(watermarks_df, EXTRACT_NO)
    staging_schema = StructType([*existing_df.schema, pending_df.schema[EXTRACT_NO]])
    align(
        watermarked_df.filter(is_new).drop("_mark"), staging_schema
    ).write.partitionBy(EXTRACT_NO).parquet(staging_path)
    staged_df = (
        spark.read.schema(staging_schema)
        .parquet(staging_path)
        .join(watermarks_df, EXTRACT_NO)
        .filter(is_new)
    )

    # Later loads only add keys above the watermark, so a skipped key is late if it appears in no load at all.
    skipped_df = watermarked_df.filter(column(key) <= col("_mark"))
    late_candidates_df = materialize(
        skipped_df.groupBy(EXTRACT_NO, column(key)).agg(count("*").alias("late"))
    )
    loaded_keys_df = existing_df.select(column(key)).union(
        staged_df.select(column(key))
    )
    matched_keys_df = lookup_join(
        loaded_keys_df, late_candidates_df.select(column(key)), [key], "semi"
    ).distinct()
    count_dfs = [
        watermarked_df.select(
            EXTRACT_NO, lit(1).alias("offered"), is_new.cast("int").alias("new")
        ),
        staged_df.select(EXTRACT_NO, lit(1).alias("staged")),
        late_candidates_df.join(matched_keys_df, key, "anti").select(
            EXTRACT_NO, "late"
        ),
    ]
    agg_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("offered", "new", "staged", "late")
    ]
    return {
        row[EXTRACT_NO]: row
        for row in union_all(count_dfs).groupBy(EXTRACT_NO).agg(*agg_exprs).collect()
    }
