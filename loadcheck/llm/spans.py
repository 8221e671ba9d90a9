"""Byte range removal, shared by the operators that find repeated passages.

Input ranges are rows of ``ROW_KEY``, ``start`` and ``end``, in any order. Overlapping or adjacent ranges are
merged, and a merged span is removed if it is at least ``min_bytes`` long.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from loadcheck.functions.names import column
from loadcheck.llm.arrays import (
    ByteStringArray,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from loadcheck.llm.frames import (
    ROW_KEY,
    append_columns,
    pack_documents,
    unused_column_name,
    unpack_documents,
)
from loadcheck.operators.joins import salted_join

_REPORT_SCHEMA = "n_bytes long, n_removed long, n_spans long, spans array<struct<start: int, end: int>>, remainder binary"


def report_removed_spans(
    docs: DataFrame, found: DataFrame, min_bytes: int = 1
) -> DataFrame:
    """Add ``n_bytes``, the removed ``spans``, their count ``n_spans`` and size ``n_removed``, and the ``remainder``."""
    return append_columns(
        _with_ranges(docs, found, "spans"),
        ["text", "spans"],
        partial(_remove_ranges, min_bytes),
        _REPORT_SCHEMA,
    )


def remove_spans(docs: DataFrame, found: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Remove the ranges in ``found`` from each text, expanding them to UTF-8 character boundaries.

    Documents left empty or whitespace-only are dropped. Documents with nothing removed are returned unchanged.
    """

    def rewrite_texts(column: pa.Array, found_ranges: pa.Array) -> list:
        _, removed_bytes, _, _, remainders = _remove_ranges(
            min_bytes, column, found_ranges, whole_characters=True
        )
        texts = [
            text.decode(errors="replace") if n_removed else None
            for text, n_removed in zip(ByteStringArray.of(remainders), removed_bytes)
        ]
        should_drop = [text is not None and not text.strip() for text in texts]
        return [pc.coalesce(pa.array(texts, column.type), column), should_drop]

    temp_col = unused_column_name(docs)
    rewritten = append_columns(
        _with_ranges(docs, found, temp_col),
        ["text", temp_col],
        rewrite_texts,
        f"text string, {temp_col} boolean",
    )
    return rewritten.filter(~col(temp_col)).select(*map(column, docs.columns))


def _with_ranges(docs: DataFrame, found: DataFrame, output_col: str) -> DataFrame:
    ranges_by_doc = found.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    # Salt the join: duplicate rows compress so well that AQE's size-based skew detection would miss them.
    return unpack_documents(
        salted_join(pack_documents(docs), ranges_by_doc, ROW_KEY, "left"),
        **{output_col: col("ranges")},
    )


def _remove_ranges(
    min_bytes: int, column: pa.Array, found: pa.Array, whole_characters: bool = False
) -> list:
    texts = ByteStringArray.of(column)
    flat_ranges = found.flatten()
    row_ids = np.repeat(
        np.arange(len(texts)), pc.fill_null(pc.list_value_length(found), 0).to_numpy()
    )
    # Pad each text by one position so that spans from adjacent texts are never merged.
    base_offsets = texts.offsets[:-1] + np.arange(len(texts))
    starts, ends = (flat_ranges.field(name).to_numpy() for name in ("start", "end"))
    if whole_characters:
        starts = _align_to_char_boundary(texts, row_ids, starts, -1)
        ends = _align_to_char_boundary(texts, row_ids, ends, 1)
    starts = np.sort(starts + base_offsets[row_ids])
    ends = np.sort(ends + base_offsets[row_ids])
    is_start = np.ones(len(starts), bool)
    is_end = np.ones(len(starts), bool)
    is_start[1:] = is_end[:-1] = starts[1:] > ends[:-1]
    should_remove = ends[is_end] - starts[is_start] >= min_bytes
    row_ids = row_ids[is_start][should_remove]
    starts = starts[is_start][should_remove] - base_offsets[row_ids]
    ends = ends[is_end][should_remove] - base_offsets[row_ids]

    span_counts = np.bincount(row_ids, minlength=len(texts))
    removed_bytes = segment_sums(ends - starts, lengths_to_offsets(span_counts))
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[ranges(starts + texts.offsets[row_ids], ends - starts)] = False
    remainders = ByteStringArray(
        texts.data[keep_mask], lengths_to_offsets(texts.lengths - removed_bytes)
    )
    flat_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    spans = pa.LargeListArray.from_arrays(lengths_to_offsets(span_counts), flat_spans)
    return [texts.lengths, removed_bytes, span_counts, spans, remainders.to_arrow()]


def _align_to_char_boundary(
    texts: ByteStringArray, row_ids: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Move byte positions in direction ``step`` to a UTF-8 character boundary, skipping up to three continuation bytes."""
    for _ in range(3):
        is_interior = (positions > 0) & (positions < texts.lengths[row_ids])
        is_continuation = (
            texts.data[(texts.offsets[row_ids] + positions) * is_interior] & 0xC0
            == 0x80
        )
        positions = positions + step * (is_interior & is_continuation)
    return positions
