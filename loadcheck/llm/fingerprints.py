"""Document fingerprints: the set of a text's content-defined chunks, compared by containment.

A fingerprint encodes each distinct chunk as 16 hex digits, in ascending order: 14 for the chunk's digest
and 2 for its length minus one. It depends only on the text, so it can be persisted and compared with
fingerprints from later corpora.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcheck.llm.arrays import (
    ByteStringArray,
    mark_segment_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from loadcheck.llm.chunking import MAX_CHUNK_BYTES, normalised_boundaries
from loadcheck.llm.frames import append_columns

_DIGITS = 16


def with_fingerprints(
    rows: DataFrame, texts: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a fingerprint column for each entry in ``texts``, which maps output names to text columns.

    By default, ``fingerprint`` is computed from ``text``. Null or empty text yields an empty fingerprint.
    """
    texts = texts or {"fingerprint": "text"}
    schema = ", ".join(f"{name} string" for name in texts)
    return append_columns(
        rows,
        list(texts.values()),
        lambda *columns: list(map(fingerprints, columns)),
        schema,
    )


def with_containment(
    rows: DataFrame, column_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a containment column for each entry in ``column_pairs``, which maps output names to fingerprint columns.

    Containment is the fraction of the first fingerprint's chunk bytes that also appear in the second.
    Null fingerprints are treated as empty. An empty fingerprint is contained only in another empty one.
    """

    def compare_pairs(*columns: pa.Array) -> list[np.ndarray]:
        return [
            compute_containment(left, right)
            for left, right in zip(columns[::2], columns[1::2])
        ]

    input_cols = [name for pair in column_pairs.values() for name in pair]
    return append_columns(
        rows,
        input_cols,
        compare_pairs,
        ", ".join(f"{name} double" for name in column_pairs),
    )


def fingerprints(column: pa.Array) -> list[str]:
    """Compute the fingerprint of each text."""
    texts = ByteStringArray.of(column)
    boundaries = normalised_boundaries(texts)
    digests = texts.digests(boundaries[:-1], boundaries[1:]).view(np.uint64)
    entries = digests // MAX_CHUNK_BYTES * MAX_CHUNK_BYTES + (
        np.diff(boundaries) - 1
    ).astype(np.uint64)
    offsets = np.searchsorted(boundaries, texts.offsets)
    for start, end in pairwise(offsets.tolist()):
        entries[start:end].sort()
    is_first = mark_segment_starts(entries, offsets_to_segment_ids(offsets))
    hex_digits = entries[is_first].astype(">u8").tobytes().hex()
    return [
        hex_digits[start:end]
        for start, end in pairwise(
            (lengths_to_offsets(is_first)[offsets] * _DIGITS).tolist()
        )
    ]


def compute_containment(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return, for each fingerprint pair, the bytes in shared chunks divided by the bytes in all ``left`` chunks."""
    (left_entries, left_offsets), (right_entries, right_offsets) = _entries(
        left
    ), _entries(right)
    entries = np.concatenate((left_entries, right_entries))
    row_ids = np.concatenate(
        (offsets_to_segment_ids(left_offsets), offsets_to_segment_ids(right_offsets))
    )
    order = np.lexsort((entries, row_ids))
    shared_indices = order[~mark_segment_starts(entries[order], row_ids[order])]
    lengths = (entries % MAX_CHUNK_BYTES).astype(np.int64) + 1
    shared_bytes = np.bincount(
        row_ids[shared_indices], lengths[shared_indices], minlength=len(left)
    )
    total_bytes = segment_sums(lengths[: len(left_entries)], left_offsets)
    return np.where(
        total_bytes > 0,
        shared_bytes / np.maximum(total_bytes, 1),
        np.diff(right_offsets) == 0,
    )


def _entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hex_digits = ByteStringArray.of(column)
    entries = np.frombuffer(bytes.fromhex(hex_digits.data.tobytes().decode()), ">u8")
    return entries.astype(np.uint64), hex_digits.offsets // _DIGITS
