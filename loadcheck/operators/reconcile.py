"""Source-to-target reconciliation, from row counts per key range down to individual values.

Comparisons are exact and null-safe: case, whitespace and Unicode normalization form are all significant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    explode,
    inline,
    lit,
    md5,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from loadcheck.functions.buckets import floor_div
from loadcheck.functions.names import column
from loadcheck.functions.text import to_lossless_string
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.ordering import slice_by_range, with_preceding_aggregates
from loadcheck.operators.tables import align
from loadcheck.operators.tally import (
    find_count_mismatches,
    is_from_side,
    union_sides,
    count_by_side,
    union_all,
    pass_fail_status,
)
from loadcheck.operators.versions import group_for_sort_aggregate
from loadcheck.runtime import materialize, create_small_df

SOURCE, TARGET = "source_count", "target_count"

_LEVELS_PER_SCAN = 3


def count_both(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows of both tables per key, as ``source_count`` and ``target_count``."""
    return count_by_side({SOURCE: source, TARGET: target}, keys)


def key_diff(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are missing from the target, duplicated in it, or no longer present in the source."""
    return find_count_mismatches(count_both(source, target, keys), SOURCE, TARGET)


def row_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two tables."""
    return count_both(source, target, source.columns).filter(col(SOURCE) != col(TARGET))


def compare_by_key(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source and target row counts per key, with ``differs`` flagging any difference in its rows."""
    return (
        count_both(source, target, source.columns)
        .groupBy(*map(column, keys))
        .agg(
            F.sum(SOURCE).alias(SOURCE),
            F.sum(TARGET).alias(TARGET),
            bool_or(col(SOURCE) != col(TARGET)).alias("differs"),
        )
    )


def counts_by_key_range(
    source: DataFrame, target: DataFrame, key: str, width: int
) -> DataFrame:
    """Compare row counts per range of an integer key; null keys form a separate range."""
    range_no = floor_div(column(key), width).alias("range_no")
    counts = count_both(source.select(range_no), target.select(range_no), ["range_no"])
    return counts.withColumn("status", pass_fail_status(col(SOURCE) == col(TARGET)))


def checksums(rows: DataFrame, *group_columns: Column) -> DataFrame:
    """Compute ``row_count`` and ``checksum`` for a whole table or per group.

    Each row gets two 64-bit hashes, which include null flags to keep every value tied to its column. They
    are summed as decimals, so row order is irrelevant, duplicates do not cancel out and the sums do not overflow.
    """
    hash_inputs = [
        expr for name in rows.columns for expr in (column(name).isNull(), column(name))
    ]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28, 0)")).cast("string")
        for seed in (1, 2)
    ]
    return rows.groupBy(*group_columns).agg(
        count("*").alias("row_count"), md5(concat_ws(":", *hash_sums)).alias("checksum")
    )


def hold_same_rows(source: DataFrame, target: DataFrame) -> bool:
    """Return whether two tables contain the same rows, including duplicates, based on their checksums."""
    source_checksum, target_checksum = (
        checksums(source).union(checksums(align(target, source.schema))).collect()
    )
    return source_checksum == target_checksum


def checksums_by_key_range(
    source: DataFrame, target: DataFrame, key: str, width: int
) -> DataFrame:
    """Compare source and target checksums per key range, without shuffling the input rows."""
    sides = {
        "source": source,
        "target": align(target.select(*map(column, source.columns)), source.schema),
    }
    range_no = floor_div(column(key), width).alias("range_no")
    range_checksums = union_sides(
        {side: checksums(rows, range_no) for side, rows in sides.items()}
    )
    count_columns = [
        F.sum(when(is_from_side(side), col("row_count")).otherwise(0)).alias(
            f"{side}_count"
        )
        for side in sides
    ]
    checksum_columns = [
        F.max(when(is_from_side(side), col("checksum"))).alias(f"{side}_checksum")
        for side in sides
    ]
    is_match = (col(SOURCE) == col(TARGET)) & (
        col("source_checksum") == col("target_checksum")
    )
    return (
        range_checksums.groupBy("range_no")
        .agg(*count_columns, *checksum_columns)
        .withColumn("status", pass_fail_status(is_match))
    )


def mismatch_drilldown(
    source: DataFrame, target: DataFrame, key: str, levels: int = 7, fan_out: int = 10
) -> DataFrame:
    """Narrow a count mismatch from ranges of width ``fan_out ** (levels - 1)`` down to single keys.

    A range is reported if its counts differ and so do those of all its ancestor ranges. Each scan
    counts several levels at once, and only within ranges that are still mismatched, so identical tables
    shuffle only coarse range counts, never individual keys.
    """
    widths, mismatches, parent_ranges = (
        [fan_out**level for level in range(levels)],
        [],
        None,
    )
    for min_level in reversed(range(0, max(levels - 1, 1), _LEVELS_PER_SCAN)):
        scan_widths = widths[min_level:]
        widths = widths[:min_level]
        range_no = floor_div(column(key), scan_widths[0]).alias("range_no")
        sides = [rows.select(range_no).dropna() for rows in (source, target)]
        if parent_ranges is not None:
            parent_range_no = floor_div(col("range_no"), fan_out ** len(scan_widths))
            sides = [
                lookup_join(
                    rows.withColumn("around", parent_range_no),
                    parent_ranges,
                    ["around"],
                    "semi",
                )
                for rows in sides
            ]
        mismatches.append(
            materialize(
                _find_mismatched_ranges(count_both(*sides, ["range_no"]), scan_widths)
            )
        )
        parent_ranges = (
            mismatches[-1]
            .filter(col("width") == scan_widths[0])
            .select(col("range_no").alias("around"))
        )
        if not widths or parent_ranges.isEmpty():
            break
    return union_all(mismatches)


def _find_mismatched_ranges(counts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Roll up counts from the first width to all widths, keeping mismatched ranges whose ancestors all mismatch."""
    width = col("width")
    range_no = col("range_no")
    rollup_ranges = array(
        *(
            _range_struct(range_no, lit(level_width), level_width // widths[0])
            for level_width in widths
        )
    )
    mismatches = (
        counts.select(inline(rollup_ranges), SOURCE, TARGET)
        .groupBy("width", "range_no")
        .agg(F.sum(SOURCE).alias(SOURCE), F.sum(TARGET).alias(TARGET))
        .filter(col(SOURCE) != col(TARGET))
    )
    ancestors = transform(
        F.filter(lit(list(widths)), lambda level_width: level_width >= width),
        lambda level_width: _range_struct(
            range_no, level_width, floor_div(level_width, width)
        ),
    )
    with_ancestors = mismatches.select(
        "*", size(ancestors).alias("depth"), explode(ancestors).alias("outer")
    )
    return (
        with_ancestors.join(
            mismatches.select(struct("width", "range_no").alias("outer")),
            "outer",
            "semi",
        )
        .groupBy(*mismatches.columns, "depth")
        .agg(count("*").alias("failing_depth"))
        .filter(col("failing_depth") == col("depth"))
        .select(mismatches.columns)
    )


def reload_ranges(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Group source keys missing from the target into ranges that contain no loaded source key.

    ``above_mark`` flags ranges above the target's high watermark, which the next incremental load would pick up.
    """
    ids = [rows.select(column(key).alias("id")).dropna() for rows in (source, target)]
    source_keys = count_both(*ids, ["id"]).filter(col(SOURCE) > 0)
    is_loaded = col(TARGET) > 0
    last_loaded_agg = {"last_loaded": (F.max, when(is_loaded, col("id")))}
    watermark = ids[1].agg(F.max("id")).scalar()
    return (
        with_preceding_aggregates(
            slice_by_range(source_keys, ["id"]), [], ["id"], last_loaded_agg
        )
        .filter(~is_loaded)
        .groupBy("last_loaded")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("id_count"),
            F.sum(SOURCE).alias("row_count"),
        )
        .withColumn("above_mark", coalesce(col("first_id") > watermark, lit(True)))
        .drop("last_loaded")
    )


def column_mismatches(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """For keys that occur once on each side, list the columns that differ, with both values as strings."""
    combined = union_sides(
        {"source": source, "target": target.select(*map(column, source.columns))}
    )
    fields = [
        field
        for field in combined.schema
        if field.name in source.columns and field.name != key
    ]
    string_values = array(
        *(to_lossless_string(column(field.name), field.dataType) for field in fields)
    )
    mismatched_pairs = (
        group_for_sort_aggregate(combined.filter(column(key).isNotNull()), column(key))
        .agg(
            count("*").alias("_rows"),
            F.max(when(is_from_side("source"), string_values)).alias("source_value"),
            F.max(when(is_from_side("target"), string_values)).alias("target_value"),
        )
        .filter((col("_rows") == 2) & (col("source_value") != col("target_value")))
        .withColumn("column_name", lit([field.name for field in fields]))
    )
    unpivoted = mismatched_pairs.select(
        column(key), inline(arrays_zip("column_name", "source_value", "target_value"))
    )
    return unpivoted.filter(~col("source_value").eqNullSafe(col("target_value")))


def control_totals(
    source: DataFrame, target: DataFrame, date_column: str, amount_column: str
) -> DataFrame:
    """Reconcile row counts and exact totals per month, with 'unknown' for null dates and 'all' for the grand total."""
    month = coalesce(date_format(column(date_column), "yyyy-MM"), lit("unknown"))
    scale = getattr(source.schema[amount_column].dataType, "scale", 2)
    # Summing this type gives 38 digits of precision; the column's original type could overflow on a large table.
    amount = column(amount_column).cast(f"decimal(28, {scale})")
    sides = {"source": source, "target": target}
    combined = union_sides(
        {
            side: rows.select(month.alias("period"), amount.alias("amount"))
            for side, rows in sides.items()
        }
    )
    monthly = combined.groupBy("period").agg(
        *(count_if(is_from_side(side)).alias(f"{side}_count") for side in sides),
        *(
            F.sum(when(is_from_side(side), col("amount"))).alias(f"{side}_total")
            for side in sides
        ),
    )
    periods = monthly.withColumn("period", explode(array("period", lit("all"))))
    required_keys = create_small_df(source.sparkSession, [("all",)], "period string")
    totals = _zero_filled_sums(periods, required_keys)
    is_match = (col(SOURCE) == col(TARGET)) & (
        col("source_total") == col("target_total")
    )
    return totals.withColumn("status", pass_fail_status(is_match))


def profile_comparison(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare the null, empty-string and exact distinct counts of every column, in one scan."""
    combined = union_sides(
        {"source": source, "target": target.select(*map(column, source.columns))}
    )
    fields = [field for field in combined.schema if field.name in source.columns]
    string_values = {
        field.name: to_lossless_string(column(field.name), field.dataType)
        for field in fields
    }
    column_values = array(
        *(
            struct(lit(name).alias("column_name"), text.alias("value"))
            for name, text in string_values.items()
        )
    )
    sides = ("source", "target")
    value_counts = (
        combined.select(
            is_from_side("source").alias("in_source"), inline(column_values)
        )
        .groupBy("column_name", "value")
        .agg(
            count_if("in_source").alias("source"),
            count_if(~col("in_source")).alias("target"),
        )
    )
    value = col("value")
    is_string = col("column_name").isin(
        [field.name for field in fields if isinstance(field.dataType, StringType)]
    )
    metrics = {
        "nulls": lambda rows: when(value.isNull(), rows),
        "empties": lambda rows: when(is_string & (value == ""), rows),
        "distinct": lambda rows: (value.isNotNull() & (rows > 0)).cast("bigint"),
    }
    metric_columns = [
        metric(col(side)).alias(f"{side}_{name}")
        for name, metric in metrics.items()
        for side in sides
    ]
    required_keys = create_small_df(
        source.sparkSession, [(field.name,) for field in fields], "column_name string"
    )
    source_profile, target_profile = (
        array(*(f"{side}_{name}" for name in metrics)) for side in sides
    )
    profile = _zero_filled_sums(
        value_counts.select("column_name", *metric_columns), required_keys
    )
    return profile.withColumn(
        "status", pass_fail_status(source_profile == target_profile)
    )


def sampled_check(
    source: DataFrame,
    target: DataFrame,
    key: str,
    sample_modulus: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate the fraction of incorrectly loaded keys by sampling about one in ``sample_modulus`` keys.

    Sampling is based on a hash of the key, so both sides select the same keys on every run.
    """
    key_type = source.schema[key].dataType
    is_sampled = column(key).isNotNull() & (
        pmod(xxhash64(lit(seed), column(key).cast(key_type)), lit(sample_modulus)) == 0
    )
    return (
        compare_by_key(source.filter(is_sampled), target.filter(is_sampled), [key])
        .agg(count("*").alias("sampled_keys"), count_if("differs").alias("faulty_keys"))
        .withColumn("faulty_share", try_divide("faulty_keys", "sampled_keys"))
    )


def _range_struct(number: Column, width: Column, divisor: Column | int) -> Column:
    return struct(
        width.cast("bigint").alias("width"),
        floor_div(number, divisor).alias("range_no"),
    )


def _zero_filled_sums(rows: DataFrame, required_keys: DataFrame) -> DataFrame:
    """Sum the non-key columns per key; any ``required_keys`` without data get a row of zeros."""
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in rows.columns
        if name not in required_keys.columns
    ]
    return (
        rows.unionByName(required_keys, allowMissingColumns=True)
        .groupBy(required_keys.columns)
        .agg(*sums)
    )
