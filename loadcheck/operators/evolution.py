"""Schema evolution for JSON records across loads, including reading older rows with the evolved schema.

Types only widen: a mix of integers and other numbers becomes a double, and any other conflict becomes a string
of JSON text with no nested fields. An all-null field is typed as a string until its first non-null value.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_size, flatten, zeroifnull
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from loadcheck.functions.json_text import ELEMENT
from loadcheck.functions.names import quoted, short_digest
from loadcheck.sources.warehouse import quote_literal

LOAD_NO = "_load_no"

# A field's path segments and a type observed at that path. The type is None for an all-null field.
TypeObservation = tuple[Sequence[str | None], str | None]

_BY_COLUMN = attrgetter("column")
_BY_NAME = attrgetter("name")


@dataclass(frozen=True)
class Field:
    """A schema field with its JSON ``name``, table ``column`` name, formatted ``path`` and merged type."""

    name: str | None
    column: str | None
    path: str | None
    kind: str | None
    children: tuple[Field, ...] = ()

    @property
    def data_type(self) -> str:
        """The type name: 'struct', 'array', 'boolean', 'bigint', 'double' or 'string'."""
        return self.kind or "string"

    @property
    def members(self) -> tuple[Field, ...]:
        """The struct's fields, or an always-null placeholder if it has none, as Parquet cannot store empty structs."""
        return self.children or (Field("_empty", "_empty", None, None),)

    def spark_type(self, by_json_name: bool = False) -> DataType:
        """Return the Spark type, using JSON field names if ``by_json_name`` is set and column names otherwise."""
        if self.kind == "array":
            return ArrayType(self.children[0].spark_type(by_json_name))
        if self.kind == "struct":
            get_name = _BY_NAME if by_json_name else _BY_COLUMN
            return StructType(
                [
                    StructField(get_name(member), member.spark_type(by_json_name))
                    for member in self.members
                ]
            )
        return DataType.fromDDL(self.data_type)

    def descendants(self) -> Iterator[Field]:
        """Yield all nested fields, depth first."""
        for child in self.children:
            yield child
            yield from child.descendants()

    def measure(
        self, value: Column, stored_type: DataType, is_list: bool = False
    ) -> Iterator[tuple[str, str, Column]]:
        """Yield (path, stored type, per-row non-null count) for this field and each of its descendants.

        For fields nested in an array, ``value`` is an array of all the row's values at this path.
        """
        value = array_compact(value) if is_list else value
        non_null_count = (
            zeroifnull(array_size(value)) if is_list else value.isNotNull().cast("int")
        )
        yield self.path, stored_type.simpleString().partition("<")[0], non_null_count
        for child in self.children:
            if isinstance(stored_type, ArrayType):
                yield from child.measure(
                    flatten(value) if is_list else value, stored_type.elementType, True
                )
            else:
                yield from child.measure(
                    value[child.column], stored_type[child.column].dataType, is_list
                )


def merge_observations(observations: Sequence[TypeObservation]) -> Field:
    """Build the record schema, with fields in observation order. Paths that format identically share one type."""
    kinds_by_path = defaultdict(set)
    children_by_parent = defaultdict(dict)
    for segments, kind in observations:
        kinds_by_path[_format_path(segments)] |= {kind} - {None}
        children_by_parent[tuple(segments[:-1])][segments[-1]] = True

    def build_field(segments: tuple, column: str | None) -> Field:
        kind = (
            _merge_kinds(kinds_by_path[_format_path(segments)])
            if segments
            else "struct"
        )
        names = [name for name in children_by_parent[segments] if name is not ELEMENT]
        name_pairs = {
            "struct": zip(names, _sanitize_column_names(names)),
            "array": [(ELEMENT, None)],
        }.get(kind, [])
        children = tuple(
            build_field((*segments, name), child_column)
            for name, child_column in name_pairs
        )
        return Field(
            segments[-1] if segments else None,
            column,
            _format_path(segments),
            kind,
            children,
        )

    return build_field((), None)


def widen(value: str, old: Field | None, new: Field, by_json_name: bool = False) -> str:
    """Return a SQL expression that converts ``value`` from ``old`` to ``new``. A missing field becomes null."""
    if old is None or old.kind is None:
        return f"CAST(NULL AS {_to_ddl(new)})"
    if old == new and not by_json_name:
        return value
    if old.kind not in ("struct", "array"):
        return f"CAST({value} AS {new.data_type})"
    if old.kind != new.kind:
        return f"to_json({widen(value, old, old, by_json_name=True)}, map('ignoreNullFields', 'true'))"
    if old.kind == "array":
        return f"transform({value}, item -> {widen('item', old.children[0], new.children[0], by_json_name)})"
    struct_args = ", ".join(
        f"{quote_literal(name)}, {sql}"
        for name, sql in widen_members(value, old, new, by_json_name).items()
    )
    return f"IF({value} IS NULL, NULL, named_struct({struct_args}))"


def widen_members(
    value: str, old: Field, new: Field, by_json_name: bool = False
) -> dict[str, str]:
    """Return the ``widen`` expression for each field of a struct, keyed by name."""
    old_fields = {child.name: child for child in old.children}
    get_name = _BY_NAME if by_json_name else _BY_COLUMN
    exprs = {}
    for member in new.members:
        old_field = old_fields.get(member.name)
        exprs[get_name(member)] = widen(
            old_field and f"{value}.{quoted(old_field.column)}",
            old_field,
            member,
            by_json_name,
        )
    return exprs


def _merge_kinds(kinds: set[str]) -> str | None:
    if len(kinds) > 1:
        return "double" if kinds == {"bigint", "double"} else "string"
    return next(iter(kinds), None)


def _format_path(segments: Sequence[str | None]) -> str:
    return "".join(
        "[]" if segment is ELEMENT else f".{segment}" for segment in segments
    )[1:]


def _sanitize_column_names(names: Sequence[str]) -> Iterator[str]:
    """Yield catalog-safe column names, adding a hash suffix to invalid names and case-insensitive duplicates."""
    used_names = {LOAD_NO}
    for name in names:
        sanitized = re.sub("[^A-Za-z0-9_]", "_", name)[:100]
        column_name = (
            name
            if name and name == sanitized and name.lower() not in used_names
            else f"{sanitized}_{short_digest(name)}"
        )
        used_names.add(column_name.lower())
        yield column_name


def _to_ddl(field: Field) -> str:
    if field.kind == "array":
        return f"array<{_to_ddl(field.children[0])}>"
    if field.kind == "struct":
        return f"struct<{', '.join(f'{quoted(member.column)}: {_to_ddl(member)}' for member in field.members)}>"
    return field.data_type
