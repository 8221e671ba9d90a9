"""Append fetched records to a typed table with automatic schema evolution.

A catalog cannot change a table's types and files atomically, so the table is a view over one Parquet table per
schema version, named ``<table>_from_<load>``, with older versions cast to the latest types. A single ALTER VIEW
publishes a load's rows together with its schema, and type changes never rewrite rows or reparse bodies.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode

from loadcheck.functions.names import column, quoted
from loadcheck.jobs.checks import CheckResult, collect_counts, require_pass
from loadcheck.operators.evolution import (
    LOAD_NO,
    Field,
    merge_observations,
    widen_members,
)
from loadcheck.operators.inference import check_column_path, typed_paths, typed_records
from loadcheck.operators.payloads import count_records
from loadcheck.operators.tables import row_count
from loadcheck.runtime import create_small_df
from loadcheck.sources import warehouse
from loadcheck.sources.batched import BATCH_ID, BatchedTable
from loadcheck.sources.ledger import LEDGERS_PROPERTY, Ledger, Run, new_ledger_dir
from loadcheck.sources.warehouse import quote_identifier

FIELDS_SCHEMA = (
    "load_no int, path string, data_type string, change string, value_count bigint"
)

_JOB_NAME = "records"
_MAX_NESTING_DEPTH = 50


def append_records(
    payloads: DataFrame, table: str, run_id: str, max_paths: int = 10_000
) -> None:
    """Append one load's records as typed rows, creating the table or widening its schema as needed.

    The ``_load_no`` column identifies each row's load. Loads are atomic, and rerunning with the same ``run_id``
    is idempotent. A load is rejected before anything is written if it brings the total number of (path, type)
    pairs above ``max_paths`` or is nested more than 50 levels deep. Raises ``CheckFailed`` unless the table
    grew by the number of records.
    """
    spark = payloads.sparkSession
    run = _open_ledger(spark, table).begin(
        run_id, partial(_plan_schema_evolution, payloads, max_paths)
    )
    if run.is_finished:
        return
    schema_versions = {
        first_load: merge_observations(run.plan["sightings"][:count])
        for first_load, count in run.plan["schemas"]
    }
    latest_schema = schema_versions[max(schema_versions)]
    parsed_df = typed_records(payloads, latest_schema.spark_type(by_json_name=True))
    records_df = parsed_df.select(col("record").cast(latest_schema.spark_type()))
    BatchedTable.ensure(
        spark, f"{table}_from_{max(schema_versions)}", records_df.schema
    ).append(records_df, _batch_id(run))
    queries = (
        _read_under(f"{table}_from_{first_load}", schema, latest_schema, run)
        for first_load, schema in schema_versions.items()
    )
    spark.sql(f"ALTER VIEW {quote_identifier(table)} AS {' UNION ALL '.join(queries)}")

    source_count, table_count = collect_counts(
        count_records(payloads), row_count(warehouse.read_table(spark, table))
    )
    require_pass(
        CheckResult(table, source_count, table_count - run.plan["rows_before"])
    )
    run.finish(rows=table_count)


def describe_fields(spark: SparkSession, table: str) -> DataFrame:
    """Profile the table after a load, returning one ``FIELDS_SCHEMA`` row per field path.

    ``change`` is 'added', 'retyped' or 'kept', relative to the previous load. ``value_count`` counts non-null values.
    """
    runs = Ledger.of_table(spark, table, _JOB_NAME).runs()
    df = warehouse.read_table(spark, table)
    if not (runs and runs[-1].is_finished):
        raise ValueError(f"the last load of {table} has not ended")
    *previous_schemas, latest_schema = (
        merge_observations(run.plan["sightings"]) for run in runs[-2:]
    )
    previous_types = {
        field.path: field.data_type
        for schema in previous_schemas
        for field in schema.descendants()
    }
    column_types = {field.name: field.dataType for field in df.schema}
    value_counts = Counter()
    path_metrics = [
        metric
        for field in latest_schema.children
        for metric in field.measure(column(field.column), column_types[field.column])
    ]
    counts_col = array(*(count for *_, count in path_metrics)).cast("array<int>")
    for position, total in (
        df.select(posexplode(counts_col)).groupBy("pos").sum("col").collect()
    ):
        value_counts[path_metrics[position][:2]] += total

    def classify_change(path: str, data_type: str) -> str:
        return (
            "added"
            if path not in previous_types
            else "kept" if previous_types[path] == data_type else "retyped"
        )

    return create_small_df(
        spark,
        [
            (len(runs), *typed_path, classify_change(*typed_path), total)
            for typed_path, total in value_counts.items()
        ],
        FIELDS_SCHEMA,
    )


def _open_ledger(spark: SparkSession, table: str) -> Ledger:
    table_info = warehouse.describe_table(spark, table)
    if table_info is None:
        properties_ddl = warehouse.format_properties_ddl(
            {LEDGERS_PROPERTY: new_ledger_dir(spark, table)}
        )
        spark.sql(
            f"CREATE VIEW {quote_identifier(table)} {properties_ddl} AS SELECT 0 AS {LOAD_NO} WHERE false"
        )
    elif table_info.location or LEDGERS_PROPERTY not in table_info.properties:
        raise ValueError(f"{table} exists, but was not created by this job")
    return Ledger.of_table(spark, table, _JOB_NAME)


def _plan_schema_evolution(
    payloads: DataFrame, max_paths: int, last: Run | None
) -> dict:
    """Append new (path, type) observations to the history. Each schema version is (first load, observation count)."""
    observations, schema_versions = (
        (last.plan["sightings"], last.plan["schemas"]) if last else ([], [])
    )
    known_paths = {(tuple(path), value_type) for path, value_type in observations}
    incoming_paths = {
        (tuple(path), value_type)
        for path, value_type in typed_paths(payloads).take(max_paths + 1)
    }
    if len(known_paths | incoming_paths) > max_paths:
        raise ValueError(
            f"the records have more than {max_paths} field paths and types"
        )
    for path, _ in incoming_paths:
        check_column_path(path, _MAX_NESTING_DEPTH)
    # When names differ only in case, sort the lowercase one first so that it is not renamed.
    new_observations = sorted(
        incoming_paths - known_paths,
        key=lambda item: (
            [(segment or "").swapcase() for segment in item[0]],
            str(item),
        ),
    )
    if not last or merge_observations(
        observations + new_observations
    ) != merge_observations(observations):
        schema_versions = [
            *schema_versions,
            (last.number + 1 if last else 1, len(observations + new_observations)),
        ]
    return {
        "sightings": observations + new_observations,
        "schemas": schema_versions,
        "rows_before": last.outcome["rows"] if last else 0,
    }


def _batch_id(run: Run) -> str:
    return f"{run.number:010}"


def _read_under(
    source: str, written: Field, target_schema: Field, as_of_run: Run
) -> str:
    """Build SQL that reads one schema version as ``target_schema``, excluding batches written after ``as_of_run``."""
    column_exprs = (
        widen_members("record", written, target_schema)
        if target_schema.children
        else {}
    )
    select_list = "".join(
        f"{sql} AS {quoted(name)}, " for name, sql in column_exprs.items()
    )
    batch_filter = f"{BATCH_ID} <= '{_batch_id(as_of_run)}'"
    return f"SELECT {select_list}CAST({BATCH_ID} AS int) AS {LOAD_NO} FROM {quote_identifier(source)} WHERE {batch_filter}"
