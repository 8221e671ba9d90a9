"""Streaming tokenizer that extracts records and fields from valid JSON bodies of any size.

The scanner neither recurses nor decodes values, so it has no depth or length limit and preserves numbers and
strings verbatim. Bodies are read directly from their Arrow buffers, with only one record buffered at a time.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loadcheck.functions.names import column

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(rb'"[^"\\]*(?:\\.[^"\\]*)*"|[][{}]|[^][{}",: \t\r\n]+')
# JSON type by a value's first byte. Any other byte starts a number.
_TYPE_BY_FIRST_BYTE = dict(
    zip(b'{["tfn', (b"object", b"array", b"string", b"boolean", b"boolean", b"null"))
)
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 100


def scan_bodies(
    payloads: DataFrame,
    extract_rows: Callable[[memoryview], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Replace each valid JSON ``body`` with the rows that ``extract_rows`` yields, emitted in small batches."""
    passthrough_schema = payloads.drop("body").schema
    extracted_schema = StructType.fromDDL(schema_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in extracted_schema]

    def build_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        source_indices, *values = map(list, zip(*rows))
        passthrough = [array.take(source_indices) for array in batch.columns[:-1]]
        return pa.record_batch(
            [*passthrough, *map(pa.array, values, arrow_types)],
            [*passthrough_schema.names, *extracted_schema.names],
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered_rows, buffered_bytes = [], 0
            for source_index, body in enumerate(batch.columns[-1]):
                for row in extract_rows(memoryview(body.as_buffer()).cast("B")):
                    buffered_rows.append((source_index, *row))
                    buffered_bytes += _ROW_OVERHEAD_BYTES + sum(
                        len(value) for value in row if isinstance(value, bytes)
                    )
                    if buffered_bytes > _BATCH_BYTES:
                        yield build_batch(batch, buffered_rows)
                        buffered_rows, buffered_bytes = [], 0
            if buffered_rows:
                yield build_batch(batch, buffered_rows)

    input_df = payloads.select(
        *map(column, passthrough_schema.names), make_valid_utf8("body").alias("body")
    )
    return input_df.mapInArrow(
        scan_batches, StructType([*passthrough_schema, *extracted_schema])
    )


def messages(body: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield each record's 1-based number and its minified JSON, with null fields removed."""
    tokens = (token[0] for token in _iter_record_tokens(body))
    for record_number, opening_token in enumerate(tokens, start=1):
        yield record_number, _minify_object(opening_token, tokens)


def field_types(body: memoryview) -> Iterator[tuple[bytes, bytes]]:
    """Yield the name and JSON type of each record's top-level fields."""
    depth, name, fields = 0, None, {}
    for token in _iter_record_tokens(body):
        first_byte = body[token.start()]
        if depth == 1 and first_byte == ord("}"):
            yield from fields.items()
            fields = {}
        elif depth == 1 and name is None:
            name = json.loads(token[0]).encode("utf-8", "replace")
        elif depth == 1:
            fields[name], name = _TYPE_BY_FIRST_BYTE.get(first_byte, b"number"), None
        depth += (first_byte in b"[{") - (first_byte in b"]}")


def _iter_record_tokens(body: memoryview) -> Iterator[re.Match]:
    """Yield the keys, scalars and brackets of the first JSON value, skipping a top-level array's brackets."""
    depth = 0
    for token in _TOKEN_PATTERN.finditer(body):
        first_byte = body[token.start()]
        depth -= first_byte in b"]}"
        if depth or first_byte in b"{}":
            yield token
        depth += first_byte in b"[{"
        if not depth:
            return


def _minify_object(opening_token: bytes, tokens: Iterator[bytes]) -> bytes:
    """Minify one object. Members superseded by a duplicate key are masked with NUL bytes, which JSON cannot contain."""
    # One stack entry per open container: each member's span in the buffer for an object, None for an array.
    buffer = bytearray(opening_token)
    stack = [{}]
    expects_key = True
    while stack:
        token, member_spans = next(tokens), stack[-1]
        if expects_key and member_spans:
            key, (start, _) = member_spans.popitem()
            if buffer.endswith(b":null,"):
                del buffer[start:]
            else:
                member_spans[key] = start, len(buffer)
        if token in (b"}", b"]"):
            while buffer[-1] in b",\0":
                buffer.pop()
            stack.pop()
            buffer += token + b","
        elif expects_key:
            start, end = member_spans.pop(key := json.loads(token), (0, 0))
            buffer[start:end], member_spans[key] = bytes(end - start), (
                len(buffer),
                None,
            )
            buffer += token + b":"
        elif token in (b"{", b"["):
            stack.append({} if token == b"{" else None)
            buffer += token
        else:
            buffer += token + b","
        expects_key = (
            bool(stack) and stack[-1] is not None and not buffer.endswith(b":")
        )
    return bytes(buffer[:-1].translate(None, b"\0"))
