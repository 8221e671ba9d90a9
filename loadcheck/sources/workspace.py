"""An isolated database for the tables of a single run."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from loadcheck.runtime import get_shared_dir
from loadcheck.sources.warehouse import quote_location, quote_identifier, register_table


class Workspace:
    """A new, empty database stored in the cluster's shared directory.

    Exiting a ``with`` block drops the database and its directory. Mounted files are not deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.database = f"loadcheck_{uuid.uuid4().hex}"
        self.folder = f"{get_shared_dir(spark)}/{self.database}"
        spark.sql(
            f"CREATE DATABASE {quote_identifier(self.database)} LOCATION {quote_location(spark, self.folder)}"
        )

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.spark.sql(f"DROP DATABASE {quote_identifier(self.database)} CASCADE")

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace."""
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        """Return the path of a directory in this workspace."""
        return f"{self.folder}/{name}"

    def mount(self, name: str, location: str) -> str:
        """Register existing Parquet files as an external table and return its qualified name.

        No data is copied. Overwriting the table leaves the source files untouched; do not append to it.
        """
        register_table(self.spark, self.table(name), location)
        return self.table(name)
