"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

_UTF8_CONTINUATION_PATTERN = "[89AB]."
# Matches hex-encoded input: the longest well-formed prefix of one UTF-8 sequence, or else a single byte.
_UTF8_SEQUENCE_PATTERN = (
    f"(?:C[2-9A-F]|D.)(?:{_UTF8_CONTINUATION_PATTERN})?"
    f"|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_PATTERN})(?:{_UTF8_CONTINUATION_PATTERN})?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_PATTERN})(?:{_UTF8_CONTINUATION_PATTERN}){{0,2}}"
    "|.."
)


def decode_utf8(blob: str) -> str:
    """Build SQL that decodes UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({blob}), '{_UTF8_SEQUENCE_PATTERN}')"
    characters = f"list_transform({sequences}, lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533)))"
    return f"coalesce(try(decode({blob})), array_to_string({characters}, ''))"


def string_hash(text: str) -> str:
    """Build SQL for Java's ``String.hashCode`` (signed 32-bit, over UTF-16 code units); null hashes to 0."""
    characters = f"regexp_extract_all(coalesce({text}, ''), '(?s).')"
    code_points = (
        f"list_transform({characters}, lambda letter: unicode(letter)::BIGINT)"
    )
    utf16_expr = "CASE WHEN point > 65535 THEN [55296 + (point - 65536) // 1024, 56320 + point % 1024] ELSE [point] END"
    code_units = f"flatten(list_transform({code_points}, lambda point: {utf16_expr}))"
    unsigned_hash = f"list_reduce({code_units}, lambda h, unit: (31 * h + unit) % 4294967296, 0::BIGINT)"
    return f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)::INTEGER"


def floor_div(dividend: str, divisor: int | str) -> str:
    """Build SQL for integer floor division."""
    return f"({dividend} // {divisor} - ({dividend} % {divisor} < 0)::BIGINT)"


def status(condition: str) -> str:
    """Build SQL that maps a condition to 'pass' or 'fail'."""
    return f"CASE WHEN {condition} THEN 'pass' ELSE 'fail' END"


def difference_kind(expected: str, actual: str) -> str:
    """Build SQL that classifies the mismatch between two unequal counts."""
    return f"""CASE WHEN {actual} = 0 THEN 'missing' WHEN {expected} = 0 THEN 'unexpected'
        WHEN {actual} > {expected} THEN 'too_many' ELSE 'too_few' END"""


def current_cells(puts_table: str) -> str:
    """Build a subquery that selects the latest put for each cell."""
    window_spec = (
        "PARTITION BY row_key, col_family, qualifier ORDER BY ts DESC, seq DESC"
    )
    return f"(SELECT * FROM {puts_table} QUALIFY row_number() OVER ({window_spec}) = 1)"


def is_empty(blob: str) -> str:
    """Build a predicate that matches null or zero-length values."""
    return f"(coalesce(octet_length({blob}), 0) = 0)"


# The "keyed" CTE: every log record with its decoded message, hash and row key.
KEYED_RECORDS = f"""
decoded AS (SELECT *, {decode_utf8("msg_value")} AS message, {floor_div("epoch_us(msg_ts)", 1000)} AS ts FROM topic_records),
hashed AS (SELECT *, {string_hash("message")} AS message_hash FROM decoded),
keyed AS (SELECT *, ts || '-' || message_hash AS row_key FROM hashed)
"""

# The "stored" CTE: the same records with the store's row keys, which append the partition and offset.
STORED_RECORDS = f"""{KEYED_RECORDS},
stored AS (SELECT * REPLACE (row_key || '-' || partition_id || '-' || msg_offset AS row_key) FROM keyed)
"""
