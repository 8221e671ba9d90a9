"""Infer a single schema from all fetched payloads and use it to parse their records."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    make_valid_utf8,
    size,
    struct,
    substr,
    to_variant_object,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from loadcheck.functions import json_text, large_json
from loadcheck.operators.payloads import records
from loadcheck.runtime import materialize, repartition_small_input


def infer_field_types(payloads: DataFrame) -> DataFrame:
    """Infer the ``data_type`` of every field ``path``, such as ``visits[].code``, across all records.

    Nulls are ignored. A mix of integers and other numbers widens to double. Any other conflict falls back
    to string, and its nested paths are omitted. All-null paths are also typed as string.
    """
    return _merge_types(_unshadowed_paths(payloads), "path")


def infer_schema(payloads: DataFrame, max_paths: int = 10_000) -> StructType:
    """Infer a Spark schema using the rules of ``infer_field_types``, with fields sorted by name.

    Objects that are always empty are omitted, since tables cannot store them. Raises ``ValueError`` if there are
    more than ``max_paths`` paths, e.g. when objects are keyed by id; ``infer_field_types`` has no such limit.
    """
    paths = _merge_types(_unshadowed_paths(payloads), "steps").take(max_paths + 1)
    if len(paths) > max_paths:
        raise ValueError(
            f"the records have more than {max_paths} field paths; declare a schema with maps instead"
        )
    children_by_parent = defaultdict(dict)
    for segments, data_type in paths:
        check_column_path(segments, large_json.MAX_NESTING_DEPTH - 2)
        children_by_parent[tuple(segments[:-1])][segments[-1]] = data_type

    def build_type(path: tuple, data_type: str) -> DataType | None:
        child_types = {
            segment: build_type((*path, segment), child)
            for segment, child in children_by_parent[path].items()
        }
        nonempty_types = {
            segment: child
            for segment, child in child_types.items()
            if child is not None
        }
        if data_type not in ("struct", "array"):
            return DataType.fromDDL(data_type)
        if not nonempty_types:
            return None
        if data_type == "array":
            return ArrayType(nonempty_types[json_text.ELEMENT])
        return StructType(
            [StructField(name, nonempty_types[name]) for name in sorted(nonempty_types)]
        )

    return build_type((), "struct") or StructType()


def check_column_path(segments: Sequence[str | None], max_depth: int) -> None:
    """Raise ``ValueError`` if a field exceeds the maximum nesting depth or name length for a column."""
    if len(segments[-1] or "") > large_json.MAX_KEY_LENGTH:
        raise ValueError(
            f"a name of over {large_json.MAX_KEY_LENGTH:,} characters cannot be read as a column"
        )
    if len(segments) > max_depth:
        raise ValueError(f"a value below level {max_depth} cannot be read as a column")


def typed_paths(payloads: DataFrame) -> DataFrame:
    """Return distinct pairs of path segments (``steps``) and observed ``type``. Null segments denote array elements."""
    bodies = repartition_small_input(payloads.select(make_valid_utf8("body")))
    return bodies.mapInArrow(
        json_text.distinct_typed_paths, "steps array<string>, type string"
    ).distinct()


def read_json_records(
    payloads: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Return one typed row per record, inferring the schema if none is given.

    A corrupt record has its body in ``_corrupt_record``, if the schema has that field, and nulls in all other
    columns. Names that differ only in case require ``spark.sql.caseSensitive``, as in any table.
    """
    return typed_records(
        payloads, infer_schema(payloads) if schema is None else schema
    ).select("record.*")


def typed_records(payloads: DataFrame, schema: StructType) -> DataFrame:
    """Parse records like ``read_json_records``, but into one ``record`` struct that allows arbitrary field names."""
    corrupt_record = to_variant_object(
        struct(col("corrupt_body").alias(json_text.CORRUPT_FIELD))
    )
    typed_record = coalesce(col("record"), corrupt_record).try_cast(schema)
    return records(payloads.select("body"), for_printing=True).select(
        typed_record.alias("record")
    )


def _unshadowed_paths(payloads: DataFrame) -> DataFrame:
    """Return the distinct (steps, type) pairs and their paths, excluding those nested under a mixed-type field."""
    segments = col("steps")
    observations = materialize(
        typed_paths(payloads).withColumn("path", _format_path(segments))
    )
    string_paths = (
        _merge_types(observations, "path")
        .filter(col("data_type") == "string")
        .select(col("path").alias("outer"))
    )
    ancestor_paths = transform(
        F.slice(segments, 1, size(segments) - 1),
        lambda _, i: _format_path(F.slice(segments, 1, i + 1)),
    )
    shadowed_paths = observations.select(
        "steps", explode(ancestor_paths).alias("outer")
    ).join(string_paths, "outer", "semi")
    return observations.join(shadowed_paths, "steps", "anti")


def _format_path(segments: Column) -> Column:
    parts = transform(
        segments, lambda segment: coalesce(concat(lit("."), segment), lit("[]"))
    )
    return substr(array_join(parts, ""), lit(2))


def _merge_types(observations: DataFrame, key: str) -> DataFrame:
    # There are only six type names, so the collected set stays small.
    types = array_sort(collect_set("type"))
    merged_type = when(size(types) == 1, get(types, 0)).when(
        types == lit(["bigint", "double"]), "double"
    )
    return observations.groupBy(key).agg(
        merged_type.otherwise("string").alias("data_type")
    )
