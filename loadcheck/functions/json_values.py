"""VARIANT expressions for parsing and reading strict JSON (RFC 8259).

VARIANT preserves each value's type, so ``5``, ``5.0`` and ``"5"`` remain distinct and one invalid field
does not make the rest of its record unreadable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    forall,
    get,
    is_variant_null,
    left,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from loadcheck.functions import large_json
from loadcheck.functions.large_json import STRING_PATTERN

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_NULL_FIELD_PATTERN = f"{STRING_PATTERN}:null"
# In minified JSON, matches null fields with one adjacent comma, or a whole string so its contents are skipped.
_NULL_FIELDS_OR_STRING_PATTERN = f",{_NULL_FIELD_PATTERN}|{_NULL_FIELD_PATTERN}(?:,{_NULL_FIELD_PATTERN})*+,?|({STRING_PATTERN})"
# Matches through the end of the next number with an all-zero fraction, ignoring string contents.
_ZERO_FRACTION_PATTERN = rf'\G((?:{STRING_PATTERN}|[^".]++|\.(?!0++[^0-9eE]))*+\.0++)'


def with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add or replace an expensive column, blocking predicate pushdown so later filters don't recompute it."""
    return df.withColumn(col_name, explode(array(value)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``func``, avoiding the row copy that an extra column would cause."""
    return transform(array(value), func)[0]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only offers this as a session setting."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def require_duplicate_keys_allowed(df: DataFrame) -> None:
    """Raise ``RuntimeError`` if the session treats objects with duplicate keys as malformed."""
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise RuntimeError(
            f"set {ALLOW_DUPLICATE_KEYS_CONF} to true in a session that parses JSON"
        )


def with_parsed_json(
    df: DataFrame, col_name: str, text: Column, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``text`` into column ``col_name``, which is null unless the text is one JSON value plus optional whitespace.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in an
    array whose second element is the text's own hash, a sentinel that the input cannot forge. Oversized
    input is parsed only if it is an object, and is pruned to the top-level ``fields`` if given.
    """
    text_col = col("_text")
    sentinel = xxhash64("_text")
    wrapped_json = concat(
        lit("["), text_col, lit(","), sentinel.cast("string"), lit("]")
    )
    require_duplicate_keys_allowed(df)
    wrapped_df = df.withColumn("_text", text).withColumn("_enclosed", wrapped_json)
    parsed_df = with_pushdown_barrier(
        wrapped_df, col_name, large_json.parse_variant_fast("_enclosed")
    )
    has_sentinel = try_variant_get(col_name, "$[1]", "bigint") == sentinel
    is_oversized = large_json.parse_outline(
        "_text"
    ).isNotNull() & large_json.is_single_object("_text")
    value = when(has_sentinel, try_variant_get(col_name, "$[0]", "variant"))
    value = value.when(is_oversized, get(large_json.records("_text", fields), 0))
    return with_pushdown_barrier(parsed_df, col_name, value).drop("_text", "_enclosed")


def field(value: Column, path: str) -> Column:
    """Return the field at a case-sensitive path such as ``policy.kind``, or null if it is absent."""
    return try_variant_get(value, f"$.{path}", "variant")


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return a value's JSON type: null, boolean, number, string, array or object."""
    type_prefix = left(_scalar_type_name(value), lit(3))
    type_by_prefix = {
        "VOI": "null",
        "BOO": "boolean",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix |= {"BIG": "number", "DEC": "number", "DOU": "number"}
    return create_map(*(lit(text) for pair in type_by_prefix.items() for text in pair))[
        type_prefix
    ]


def as_integer(value: Column) -> Column:
    """Cast a number to bigint if it has no fraction or exponent and fits in 64 bits; otherwise return null."""
    return when(_scalar_type_name(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Anything else, including a quoted number, becomes null."""
    return when(json_type(value) == "number", value.try_cast("double"))


def as_string(value: Column) -> Column:
    """Extract a JSON string. Anything else becomes null."""
    return when(_scalar_type_name(value) == "STRING", value.try_cast("string"))


def as_strings(value: Column) -> Column:
    """Extract an array that contains only strings and nulls. Anything else becomes null."""
    is_string_array = forall(
        value.try_cast("array<variant>"),
        lambda x: _scalar_type_name(x).isin("STRING", "VOID"),
    )
    return when(is_string_array, value.try_cast("array<string>"))


def preserve_zero_fractions(text: Column) -> Column:
    """Rewrite ``80.0`` as ``80.0e0`` so that VARIANT does not serialize it as the integer ``80``."""
    return regexp_replace(text, _ZERO_FRACTION_PATTERN, "$1e0")


def drop_null_fields(text: Column) -> Column:
    """Remove null fields from a JSON string at every depth. Non-JSON input is returned unchanged.

    The JSON is reserialized first, because a duplicate key set to null must also remove the earlier value.
    """
    minified = to_json(try_parse_json(preserve_zero_fractions(text)))
    return coalesce(
        when(
            text.contains("null"),
            regexp_replace(minified, _NULL_FIELDS_OR_STRING_PATTERN, "$1"),
        ),
        text,
    )


def _scalar_type_name(value: Column) -> Column:
    """Return a scalar's Spark type name, or OBJECT or ARRAY. Inferring a deeply nested schema would overflow the stack."""
    is_array = value.try_cast("array<struct<>>").isNotNull()
    return (
        when(is_object(value), "OBJECT")
        .when(is_array, "ARRAY")
        .otherwise(schema_of_variant(value))
    )
