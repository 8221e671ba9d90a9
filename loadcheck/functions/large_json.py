"""Validate JSON of any size and extract selected fields from records that exceed the limits of Spark's fast parser.

That parser returns null for syntax errors, but also for deep nesting and very long strings, keys or numbers, and
it needs many times the input size in memory. Valid JSON that it cannot or should not parse is *oversized*. The
expressions here scan such input as a token stream and keep only the requested fields. Use ``json_scanner`` to
extract complete oversized records.

Each public function takes the name of a string column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    octet_length,
    to_variant_object,
    transform,
    try_parse_json,
    when,
)

from loadcheck.functions.names import quoted

# Spark cannot read longer keys, and recursing over much deeper values can overflow its stack.
MAX_KEY_LENGTH = 50_000
MAX_NESTING_DEPTH = 500

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Input shorter than the first limit is never oversized; input longer than the second always is.
_MIN_OVERSIZED_LENGTH = 1000
_MAX_REGULAR_LENGTH = 16 << 20

_UNLIMITED = 2**31 - 1
_END_SENTINEL = "end of the enclosed text"
_UNREADABLE_ERROR_SQL = "raise_error('a sound JSON record cannot be read as one VARIANT; name the fields that are needed')"

_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_KEY_PATTERN = (
    rf'(?={STRING_PATTERN}\s*+:)"{_CHARACTER_PATTERN}{{{MAX_KEY_LENGTH + 1},}}+"'
)
_PREFIX_AND_LONG_KEY_PATTERN = (
    rf'\G((?:[^"]++|(?!{_LONG_KEY_PATTERN}){STRING_PATTERN})*+){_LONG_KEY_PATTERN}'
)
_BRACKET_OR_CONTENT_PATTERN = rf'[\[\]{{}}]|(?:[^\[\]{{}}"]++|{STRING_PATTERN})++'


def parse_variant_fast(col_name: str) -> Column:
    """Parse the first JSON value as a VARIANT, or return null if it is malformed or oversized."""
    return when(
        octet_length(quoted(col_name)) <= _MAX_REGULAR_LENGTH,
        try_parse_json(quoted(col_name)),
    )


def parse_outline_fast(col_name: str) -> Column:
    """Return one empty struct per record in the first JSON value, which may be an object or an array of objects.

    Null elements produce null entries. Returns null for any other value and for malformed or oversized input.
    """
    text_sql = quoted(col_name)
    return expr(
        f"if(octet_length({text_sql}) <= {_MAX_REGULAR_LENGTH}, {_parse_json_sql(text_sql, 'array<struct<>>')}, NULL)"
    )


def parse_outline(col_name: str) -> Column:
    """Like ``parse_outline_fast``, but for potentially oversized input. Returns null if it is too short to be oversized."""
    text_sql = quoted(col_name)
    return expr(
        f"if(octet_length({text_sql}) > {_MIN_OVERSIZED_LENGTH}, {_validate_syntax_sql(text_sql, 'array<struct<>>')}, NULL)"
    )


def is_single_object(col_name: str) -> Column:
    """Check whether the input is exactly one JSON object, ignoring surrounding whitespace."""
    return expr(_is_single_value_sql(quoted(col_name), levels=1))


def is_single_array(col_name: str) -> Column:
    """Check whether the input is exactly one JSON array of objects, ignoring surrounding whitespace."""
    return expr(_is_single_value_sql(quoted(col_name), levels=2))


def records(col_name: str, fields: Sequence[str] | None) -> Column:
    """Return the records in the first value of valid, oversized JSON as an array of VARIANTs.

    Without ``fields``, records are parsed in full and one that does not fit in a VARIANT fails the job. Otherwise
    they are pruned to those top-level fields and support any path that starts with one. Pruning also drops data
    that no such path can reach: keys over ``MAX_KEY_LENGTH`` characters and nesting beyond ``MAX_NESTING_DEPTH``.
    """
    text_sql = quoted(col_name)
    is_parseable = (
        f"{_parse_json_sql(text_sql, 'array<struct<>>', MAX_NESTING_DEPTH)} IS NOT NULL"
    )
    if fields is None:
        array_sql = _parse_json_sql(text_sql, "array<variant>", MAX_NESTING_DEPTH)
        object_sql = _parse_json_sql(
            text_sql, "value variant", MAX_NESTING_DEPTH, singleVariantColumn="value"
        )
        records_sql = rf"if({text_sql} RLIKE r'\A\s*+\[', {array_sql}, array(coalesce({object_sql}.value, {_UNREADABLE_ERROR_SQL})))"
        return expr(
            f"coalesce(if({is_parseable}, {records_sql}, NULL), {_UNREADABLE_ERROR_SQL})"
        )
    sanitized_sql = f"if({is_parseable}, {text_sql}, {_limit_depth_sql(_blank_long_keys_sql(text_sql))})"
    fields_ddl = ", ".join(f"{quoted(field)}: variant" for field in fields)
    return transform(
        expr(
            _parse_json_sql(
                sanitized_sql, f"array<struct<{fields_ddl}>>", MAX_NESTING_DEPTH
            )
        ),
        to_variant_object,
    )


def _parse_json_sql(
    text_sql: str, schema: str, levels: int | None = None, **extra_options: str
) -> str:
    """Build a strict ``from_json`` call. If ``levels`` is set, only that nesting depth and the key length are limited."""
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        **extra_options,
    }
    if levels:
        options |= {
            "maxStringLen": _UNLIMITED,
            "maxNumLen": _UNLIMITED,
            "maxNestingDepth": levels,
        }
    options_sql = ", ".join(f"'{key}', '{value}'" for key, value in options.items())
    return f"from_json({text_sql}, '{schema}', map({options_sql}))"


def _validate_syntax_sql(text_sql: str, schema: str) -> str:
    """Build SQL that validates JSON syntax, skipping fields outside the schema without recursion."""
    fallback_sql = _parse_json_sql(_blank_long_keys_sql(text_sql), schema, _UNLIMITED)
    return f"coalesce({_parse_json_sql(text_sql, schema, _UNLIMITED)}, if(octet_length({text_sql}) > {MAX_KEY_LENGTH}, {fallback_sql}, NULL))"


def _is_single_value_sql(text_sql: str, levels: int) -> str:
    """Build SQL that checks an appended hash sentinel directly follows the input, an object in ``levels - 1`` arrays."""
    prefix = "[" * (levels - 1) + f'{{"{_END_SENTINEL}":'
    suffix = "}" + "]" * levels
    wrapped_sql = f"concat('[', {text_sql}, ',{prefix}', cast(xxhash64({text_sql}) AS string), '{suffix}')"
    sentinel_sql = f"get({_validate_syntax_sql(wrapped_sql, 'array<' * levels + f'struct<`{_END_SENTINEL}`: long>' + '>' * levels)}, 1)"
    sentinel_sql = sentinel_sql if levels == 1 else f"get({sentinel_sql}, 0)"
    return f"{sentinel_sql}.`{_END_SENTINEL}` <=> xxhash64({text_sql})"


def _blank_long_keys_sql(text_sql: str) -> str:
    return f"""regexp_replace({text_sql}, r'{_PREFIX_AND_LONG_KEY_PATTERN}', '$1""')"""


def _limit_depth_sql(text_sql: str) -> str:
    """Build SQL that replaces objects and arrays deeper than ``MAX_NESTING_DEPTH`` with null. Assumes valid JSON.

    The first pass records where the bracket depth crosses the limit, and the second drops the tokens in between.
    """
    tokens_sql = f"regexp_extract_all({text_sql}, r'{_BRACKET_OR_CONTENT_PATTERN}', 0)"
    depth_sql = "seen.level + CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
    crosses_limit = (
        f"({depth_sql} > {MAX_NESTING_DEPTH}) != (seen.level > {MAX_NESTING_DEPTH})"
    )
    return f"""aggregate(
        {tokens_sql},
        struct(0 AS level, 0 AS place, cast(array() AS array<int>) AS cuts),
        (seen, token) -> struct(
            {depth_sql} AS level,
            seen.place + 1 AS place,
            if({crosses_limit}, array_append(seen.cuts, seen.place), seen.cuts) AS cuts
        ),
        seen -> array_join(transform({tokens_sql}, (token, place) -> CASE
            WHEN size(filter(seen.cuts, cut -> cut < place)) % 2 = 1 THEN ''
            WHEN array_contains(seen.cuts, place) THEN 'null'
            ELSE token
        END), '')
    )"""
