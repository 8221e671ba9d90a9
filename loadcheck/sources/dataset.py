"""Readers for a directory of Parquet tables, each a file or directory named ``<table>.parquet``.

The built-in queries read their input through this module using the caller's session, so reading a table
that contains JSON also configures the session to parse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcheck import schemas
from loadcheck.functions.json_values import allow_duplicate_keys

# Tables with a fixed schema. The schema of any other table is inferred on read.
DECLARED_SCHEMAS = {
    "feeds": schemas.FEEDS_SCHEMA,
    "api_payloads": schemas.PAYLOADS_SCHEMA,
    "topic_records": schemas.TOPIC_RECORDS_SCHEMA,
    "claim_store": schemas.PUTS_SCHEMA,
    "cell_puts": schemas.PUTS_SCHEMA,
    "scanned_rows": schemas.SCANNED_ROWS_SCHEMA,
}
_JSON_TABLES = ("api_payloads", "topic_records", "claim_store")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    _configure_session_for_table(spark, table)
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[table])
        if table in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, table))


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with a declared schema as a stream."""
    _configure_session_for_table(spark, table)
    # The file stream source requires a directory or glob. Braces make the path a glob, so a single file also works.
    return stream_files(
        spark, table_path(data_dir, "{" + table + "}"), DECLARED_SCHEMAS[table]
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from a path, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The default maxFileAge would skip files more than a week older than the latest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def _configure_session_for_table(spark: SparkSession, table: str) -> None:
    if table in _JSON_TABLES:
        allow_duplicate_keys(spark)
