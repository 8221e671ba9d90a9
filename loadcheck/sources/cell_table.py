"""Wide-column tables (row key, family, qualifier, value), stored as catalog tables of puts."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote, unquote_to_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from loadcheck import schemas
from loadcheck.sources.batched import VersionedTable

_FAMILIES_PROPERTY = "loadcheck.families"


class CellTable(VersionedTable):
    """A wide-column table. Column families are fixed at creation; qualifiers are dynamic.

    ``append`` writes puts, ``read`` returns all puts and ``current`` returns the latest version of each cell.
    """

    @property
    def families(self) -> list[bytes]:
        """The column families that the table accepts."""
        return [
            unquote_to_bytes(name)
            for name in self.properties[_FAMILIES_PROPERTY].split(",")
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema. An unknown column family fails the write, leaving the table unchanged."""
        family = col("col_family")
        error_message = concat(
            lit(f"{self.name} has no column family "),
            coalesce(family.cast("string"), lit("")),
        )
        validated_family = when(family.isin(self.families), family).otherwise(
            raise_error(error_message)
        )
        return super().conform(df).withColumn("col_family", validated_family)


def ensure_cell_table(
    spark: SparkSession,
    name: str,
    families: Iterable[bytes] = (schemas.MESSAGE_FAMILY,),
    location: str | None = None,
) -> CellTable:
    """Create a wide-column table with the given column families if it does not exist; otherwise open it unchanged."""
    properties = {
        _FAMILIES_PROPERTY: ",".join(
            quote(bytes(family), safe="") for family in families
        )
    }
    return CellTable.ensure_keyed(
        spark,
        name,
        schemas.PUTS_SCHEMA,
        schemas.CELL_KEY_COLUMNS,
        schemas.CELL_VERSION_COLUMNS,
        properties,
        location,
    )


def collect_column_families(puts: DataFrame) -> list[bytes]:
    """Return the distinct column families in ``puts``. Safe to collect, as a table's schema has only a few."""
    return sorted(
        bytes(row.col_family) for row in puts.select("col_family").distinct().collect()
    )
