"""Sparse document features for the quality classifier: hashed words, text statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log2, pmod, signum, xxhash64
from pyspark.sql.types import NumericType

from loadcheck.functions.names import column
from loadcheck.llm.arrays import (
    ByteStringArray,
    lengths_to_offsets,
    ranges,
    offsets_to_segment_ids,
    find_segment_offsets,
    split_words,
)

_WORD_BITS = 18
_STATISTIC_SLOTS = 1 << 10
_STATISTIC_BINS = 16
_METADATA_SLOTS = 1 << 12
_FIRST_METADATA_SLOT = (1 << _WORD_BITS) + _STATISTIC_SLOTS

# Bytes are counted by character class. Two extra classes cover other ASCII (symbols and controls) and non-ASCII.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,",
    "!?",
    "'\"():;-",
]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES) + (byte > 127),
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class SparseFeatures:
    """A CSR feature matrix: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``slots`` and ``values``."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseFeatures:
        lengths = np.diff(self.offsets)[rows]
        entries = ranges(self.offsets[rows], lengths)
        return SparseFeatures(
            lengths_to_offsets(lengths), self.slots[entries], self.values[entries]
        )


def slot_count(metadata: Sequence[str]) -> int:
    """Return the total number of feature slots when using these metadata columns."""
    return _FIRST_METADATA_SLOT + len(metadata) * _METADATA_SLOTS


def metadata_slots(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Hash each metadata column into its own slot range. Numbers are log-binned, and null is a separate category."""
    slots = []
    for i, name in enumerate(metadata):
        value = column(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * F.round(log2(F.abs(value.cast("double")) + 1))
        slots.append(
            pmod(xxhash64(value), lit(_METADATA_SLOTS)) + slot_count(metadata[:i])
        )
    return slots


def extract_features(column: pa.Array, *metadata: pa.Array) -> SparseFeatures:
    """Extract sparse features from texts and their ``metadata_slots``. Slots are unique within each row.

    A word's value is the square root of its relative term frequency. Each statistic produces a continuous
    feature and a bin indicator, which lets the model learn a nonlinear response to it.
    """
    texts = ByteStringArray.of(column)
    words, offsets = split_words(texts)
    hashes = words.hashes()
    word_rows = offsets_to_segment_ids(offsets)
    n_words = np.maximum(np.diff(offsets), 1)
    keys = np.sort(word_rows << _WORD_BITS | (hashes >> 64 - _WORD_BITS).view(np.int64))
    key_offsets = find_segment_offsets(keys)
    rows = keys[key_offsets[:-1]] >> _WORD_BITS
    slots = keys[key_offsets[:-1]] & (1 << _WORD_BITS) - 1
    term_freqs = np.diff(key_offsets) / n_words[rows]

    max_term_freq = np.zeros(len(texts))
    np.maximum.at(max_term_freq, rows, term_freqs)
    statistics = np.column_stack(
        [
            np.sqrt(_char_class_ratios(texts)),
            np.log2(n_words) / 16,
            np.log2(1 + np.diff(words.offsets[offsets]) / n_words) / 6,
            np.bincount(rows, minlength=len(texts)) / n_words,
            np.sqrt(max_term_freq),
            np.sqrt(_count_repeated_trigrams(hashes, word_rows, len(texts)) / n_words),
        ]
    ).clip(0, 1)
    value_slots = (1 << _WORD_BITS) + np.arange(statistics.shape[1]) * (
        _STATISTIC_BINS + 2
    )
    bin_slots = value_slots + 1 + (statistics * _STATISTIC_BINS).astype(np.int64)
    fixed_slots = np.column_stack(
        [
            np.tile(value_slots, (len(texts), 1)),
            bin_slots,
            *(x.to_numpy() for x in metadata),
        ]
    )
    fixed_values = np.ones(fixed_slots.shape) / 2
    fixed_values[:, : statistics.shape[1]] = statistics

    word_ends = np.searchsorted(rows, np.arange(len(texts)), "right")
    insert_positions = np.repeat(word_ends, fixed_slots.shape[1])
    return SparseFeatures(
        lengths_to_offsets(np.diff(word_ends, prepend=0) + fixed_slots.shape[1]),
        np.insert(slots, insert_positions, fixed_slots.ravel()),
        np.insert(np.sqrt(term_freqs), insert_positions, fixed_values.ravel()),
    )


def _char_class_ratios(texts: ByteStringArray) -> np.ndarray:
    num_classes = len(_CHAR_CLASSES) + 2
    counts = np.zeros((len(texts), num_classes), np.int64)
    for rows, _, chunks in texts.windows():
        slots = (
            offsets_to_segment_ids(chunks.offsets) * num_classes
            + _BYTE_TO_CHAR_CLASS[chunks.data]
        )
        counts[rows] += np.bincount(slots, minlength=len(chunks) * num_classes).reshape(
            -1, num_classes
        )
    return counts / np.maximum(texts.lengths, 1)[:, None]


def _count_repeated_trigrams(
    hashes: np.ndarray, rows: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the word trigrams in each text that repeat an earlier trigram in the same text."""
    trigram_hashes = (hashes[:-2] * 3 + hashes[1:-1]) * 5 + hashes[2:]
    keys = np.sort(
        (rows[2:] << 40 | (trigram_hashes >> 24).view(np.int64))[rows[:-2] == rows[2:]]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=num_texts)
