"""Transformations for exported scans, whose rows have ``scan_seq``, ``row_key`` and a ``cells`` array."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    arrays_zip,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from loadcheck.functions.text import decode_utf8, digest, is_empty, is_utf8
from loadcheck.operators.ordering import with_row_number
from loadcheck.operators.tally import find_count_mismatches, count_by_side
from loadcheck.operators.versions import get_latest_records
from loadcheck.schemas import CELL_KEY_COLUMNS

_CELL_FIELDS = (*CELL_KEY_COLUMNS, "cell_value")


def drop_empty_rows(scan_df: DataFrame) -> DataFrame:
    """Drop rows with no cells. Rows whose cells all have empty values are kept."""
    return scan_df.filter(size("cells") > 0)


def explode_cells(scan_df: DataFrame) -> DataFrame:
    """Explode to one row per cell, keeping the other columns and adding the 1-based position ``cell_no``."""
    row_columns = scan_df.drop("cells").columns
    exploded_df = scan_df.select(
        *row_columns, posexplode("cells").alias("position", "cell")
    )
    return exploded_df.select(
        *row_columns, (col("position") + 1).alias("cell_no"), "cell.*"
    )


def decode_cells(cells_df: DataFrame) -> DataFrame:
    """Decode the key, family, qualifier and value as UTF-8; ``valid_utf8`` is true if all four are valid."""
    key_valid, family_valid, qualifier_valid, value_valid = map(is_utf8, _CELL_FIELDS)
    flagged_df = cells_df.withColumn(
        "valid_utf8", key_valid & family_valid & qualifier_valid & value_valid
    )
    return flagged_df.withColumns({field: decode_utf8(field) for field in _CELL_FIELDS})


def find_empty_cells(cells_df: DataFrame) -> DataFrame:
    """Return cells whose value is null or zero-length."""
    return cells_df.filter(is_empty("cell_value"))


def with_row_ordinal(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_ordinal`` in scan order: by key as unsigned bytes, then by ``scan_seq``."""
    return with_row_number(scan_df, "row_ordinal", ["row_key", "scan_seq"])


def row_conflicts(scan_df: DataFrame) -> DataFrame:
    """Find row keys that are duplicated after decoding, and classify their rows as identical or conflicting.

    Rows are compared by a SHA-256 digest of their set of cells to avoid shuffling cell data.
    """
    # JSON encodes bytes as base64 and omits null values, so different cell sets serialize differently.
    content_hash = digest(
        to_json(array_distinct(sort_array("cells")), {"ignoreNullFields": "true"})
    )
    variants_df = (
        drop_empty_rows(scan_df)
        .groupBy(col("row_key").alias("raw_key"), content_hash.alias("content"))
        .agg(count("*").alias("copies"), F.min("scan_seq").alias("first_scan_seq"))
    )
    key_stats_df = variants_df.groupBy(decode_utf8("raw_key").alias("row_key")).agg(
        F.sum("copies").alias("copies"),
        F.min("first_scan_seq").alias("first_scan_seq"),
        count_distinct("raw_key").alias("raw_keys"),
        count_distinct("content").alias("variants"),
    )
    kind = when(col("variants") == 1, "identical").otherwise("conflict")
    return key_stats_df.filter(col("copies") > 1).withColumn("kind", kind)


def compare_with_source(
    source_df: DataFrame, scan_df: DataFrame, expected_key: Column
) -> DataFrame:
    """Return row keys whose counts differ between a source table, keyed by ``expected_key``, and its scan."""
    expected_df = source_df.select(
        expected_key.cast("binary").alias("row_key")
    ).dropna()
    counts_df = count_by_side(
        {"source_count": expected_df, "scanned_count": drop_empty_rows(scan_df)},
        ["row_key"],
    )
    return find_count_mismatches(counts_df, "source_count", "scanned_count")


def pivot_cells(
    scan_df: DataFrame,
    column_specs: Mapping[str, tuple[str, Callable[[Column], Column]]],
) -> DataFrame:
    """Pivot the latest non-empty row per key into typed columns, counting unmapped cells in ``other_cells``.

    ``column_specs`` maps each output column name to ``("family:qualifier", parser for the decoded value)``.
    If a cell appears more than once in a row, the last occurrence is used.
    """

    def parse_cell_name(cell_name: str) -> Column:
        family, _, qualifier = cell_name.encode().partition(b":")
        return struct(
            lit(family).alias("col_family"), lit(qualifier).alias("qualifier")
        )

    def get_cell_text(cell_name: str) -> Column:
        return decode_utf8(
            get(
                "cells.cell_value",
                array_position("names", parse_cell_name(cell_name)).cast("int") - 1,
            )
        )

    # Array functions without lambdas support codegen. Reverse so that array_position finds the last occurrence.
    reversed_df = drop_empty_rows(scan_df).withColumn("cells", reverse("cells"))
    named_df = reversed_df.withColumn(
        "names", arrays_zip("cells.col_family", "cells.qualifier")
    )
    unmapped = reduce(
        array_remove,
        (parse_cell_name(cell_name) for cell_name, _ in column_specs.values()),
        col("names"),
    )
    text_columns = [
        get_cell_text(cell_name).alias(name)
        for name, (cell_name, _) in column_specs.items()
    ]
    pivoted_df = named_df.select(
        "row_key",
        "scan_seq",
        *text_columns,
        size(unmapped).cast("bigint").alias("other_cells"),
    )
    latest_df = get_latest_records(pivoted_df, ["row_key"], ["scan_seq"]).drop(
        "scan_seq"
    )
    return latest_df.withColumns(
        {name: parse(col(name)) for name, (_, parse) in column_specs.items()}
    )
