"""Catalog tables with atomic, idempotent batch appends.

Each batch is a partition. Its files are staged in a new directory and committed with a single
ADD PARTITION, so an interrupted write never exposes a partial batch and a replayed batch is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from loadcheck.functions.names import validate_batch_id, column, generate_unique_id
from loadcheck.operators.tables import align
from loadcheck.operators.versions import get_latest_records
from loadcheck.sources import storage, warehouse
from loadcheck.sources.warehouse import quote_location, quote_identifier, quote_literal

BATCH_ID = "batch_id"

_COMPACTED = "compacted"
_KEYS_PROPERTY = "loadcheck.keys"
_VERSION_PROPERTY = "loadcheck.version"


class BatchedTable:
    """An append-only table in which every batch is committed exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        properties: Mapping[str, str],
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.properties = properties

    @classmethod
    def open(cls, spark: SparkSession, name: str):
        """Open an existing table."""
        table_info = warehouse.require_table(spark, name)
        if table_info.partition_columns != [BATCH_ID]:
            raise ValueError(f"table {name} is not partitioned by {BATCH_ID}")
        if not table_info.is_external:
            raise ValueError(
                f"table {name} is managed, so taking a batch out of it would delete files"
            )
        return cls(spark, name, table_info.location, table_info.properties)

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        properties: Mapping[str, str] | None = None,
        location: str | None = None,
    ):
        """Create the table if it does not exist; otherwise open it unchanged."""
        if spark.catalog.tableExists(quote_identifier(name)):
            return cls.open(spark, name)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        columns_ddl = warehouse.format_columns_ddl(
            StructType([*schema, StructField(BATCH_ID, StringType())])
        )
        location = location or warehouse.default_location(spark, name)
        properties = dict(properties or {})
        spark.sql(
            f"CREATE TABLE {quote_identifier(name)} ({columns_ddl}) USING parquet PARTITIONED BY ({BATCH_ID}) "
            f"LOCATION {quote_location(spark, location)} {warehouse.format_properties_ddl(properties)}"
        )
        return cls(spark, name, location, properties)

    def batch_ids(self) -> set[str]:
        """Return the IDs of all committed batches."""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {quote_identifier(self.name)}"
        ).collect()
        return {row[0].removeprefix(f"{BATCH_ID}=") for row in partitions}

    def has_batch(self, batch_id: str) -> bool:
        """Return whether a batch is committed, without listing all partitions."""
        return bool(
            self.spark.sql(
                f"SHOW PARTITIONS {quote_identifier(self.name)} {_batch_partition_clause(batch_id)}"
            ).collect()
        )

    def append(self, df: DataFrame, batch_id: str) -> bool:
        """Append ``df`` as one batch. Return False without evaluating it if the batch is already committed."""
        if self.has_batch(batch_id):
            return False
        self.attach(batch_id, self.stage(df, batch_id))
        return True

    def stage(self, df: DataFrame, batch_id: str) -> str:
        """Write ``df`` to a new directory and return its path. It is not part of the table until attached."""
        path = storage.new_dir_path(self.location, batch_id)
        self.conform(df).write.parquet(path)
        return path

    def conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema, or fail before anything is written."""
        return align(df, self.read().schema)

    def attach(self, batch_id: str, path: str) -> None:
        """Register an existing directory as a batch partition, unless the batch is already committed."""
        partition_clause = f"{_batch_partition_clause(batch_id)} LOCATION {quote_location(self.spark, path)}"
        self.spark.sql(
            f"ALTER TABLE {quote_identifier(self.name)} ADD IF NOT EXISTS {partition_clause}"
        )

    def detach(self, batch_ids: Iterable[str]) -> None:
        """Drop the batches' partitions from the catalog without deleting their files."""
        partition_clauses = ", ".join(
            _batch_partition_clause(batch_id) for batch_id in batch_ids
        )
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {quote_identifier(self.name)} DROP IF EXISTS {partition_clauses}"
            )

    def read(self, with_batch_id: bool = False) -> DataFrame:
        """Read the rows of all batches."""
        df = self.spark.table(quote_identifier(self.name))
        return df if with_batch_id else df.drop(BATCH_ID)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows of one batch."""
        return (
            self.read(with_batch_id=True)
            .filter(col(BATCH_ID) == batch_id)
            .drop(BATCH_ID)
        )


class VersionedTable(BatchedTable):
    """A merge-on-read table: upserts are appended, and the highest version of each key is the current row.

    Write cost depends on the number of changed rows, not on the size of the table.
    """

    @classmethod
    def ensure_keyed(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        key_columns: Sequence[str],
        version_columns: Sequence[str],
        properties: Mapping[str, str] | None = None,
        location: str | None = None,
    ):
        """Create the table if it does not exist, storing its key and version columns as table properties."""
        properties = {
            _KEYS_PROPERTY: ",".join(key_columns),
            _VERSION_PROPERTY: ",".join(version_columns),
            **(properties or {}),
        }
        return cls.ensure(spark, name, schema, properties, location)

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row."""
        return self.properties[_KEYS_PROPERTY].split(",")

    @property
    def version(self) -> list[str]:
        """The columns that order the versions of a row."""
        return self.properties[_VERSION_PROPERTY].split(",")

    def current(self) -> DataFrame:
        """Return the latest record for each key."""
        return get_latest_records(self.read(), self.keys, self.version)

    def compact(self, recent_only: bool = False) -> None:
        """Compact all batches into one that holds the latest record per key, in files sorted by key.

        The new batch is committed before the old ones are dropped, and duplicates do not change which
        row is current, so the table is always complete and a stream can keep writing to it. Sorting
        lets key filters skip most Parquet pages. ``recent_only`` excludes previously compacted
        batches, so that the cost does not grow with the table.
        """
        old_batch_ids, df = self.batch_ids(), self.read(with_batch_id=True)
        if recent_only:
            old_batch_ids = {
                batch_id
                for batch_id in old_batch_ids
                if not batch_id.startswith(_COMPACTED)
            }
            df = df.filter(col(BATCH_ID).isin(list(old_batch_ids)))
        latest_df = get_latest_records(df.drop(BATCH_ID), self.keys, self.version)
        self.append(
            latest_df.sortWithinPartitions(*map(column, self.keys)),
            generate_unique_id(_COMPACTED),
        )
        self.detach(old_batch_ids)


def quarantine_rejects(df: DataFrame, table: str, batch_id: str) -> DataFrame:
    """Append rows with a non-null ``reason`` to a quarantine table, once per batch, and return the valid rows."""
    BatchedTable.ensure(df.sparkSession, table, df.schema).append(
        df.dropna(subset="reason"), batch_id
    )
    return df.filter(col("reason").isNull()).drop("reason")


def _batch_partition_clause(batch_id: str) -> str:
    return f"PARTITION ({BATCH_ID} = {quote_literal(validate_batch_id(batch_id))})"
