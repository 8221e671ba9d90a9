"""Array utilities for executor-side code: byte strings, word splitting, hashing and segment operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Vectorized operations need dozens of bytes of memory per input byte, so very long texts are processed in windows.
_WINDOW_BYTES = 1 << 20


@dataclass(frozen=True)
class ByteStringArray:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> ByteStringArray:
        """Create a view of an Arrow string or binary column, treating nulls as empty strings."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        return (raw[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> ByteStringArray:
        lengths = self.lengths[indices]
        return ByteStringArray(
            self.data[ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def windows(
        self, overlap: int = 0
    ) -> Iterator[tuple[slice, np.ndarray, ByteStringArray]]:
        """Split the buffer into windows of bounded size, each extending ``overlap`` bytes into the next.

        Yields the slice of strings a window spans, each one's byte count before the window, and their fragments in it.
        """
        for start in range(0, len(self.data), _WINDOW_BYTES):
            end = min(start + _WINDOW_BYTES + overlap, len(self.data))
            first, last = self.owners(np.array([start, end - 1])).tolist()
            offsets = self.offsets[first : last + 2] - start
            fragments = ByteStringArray(
                self.data[start:end], offsets.clip(0, end - start)
            )
            yield slice(first, last + 1), np.maximum(-offsets[:-1], 0), fragments

    def hashes(self) -> np.ndarray:
        """Compute vectorized hashes of short strings by summing a pseudo-random value per (position, byte) pair."""
        sums = np.zeros(len(self), np.uint64)
        for rows, prefix_lengths, fragments in self.windows():
            positions = ranges(prefix_lengths, fragments.lengths)
            sums[rows] += segment_sums(
                splitmix64(((positions + 1) << 8 | fragments.data).view(np.uint64)),
                fragments.offsets,
            )
        return sums

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit digest of each byte range."""
        raw = self.data.tobytes()
        digests = [
            xxh3_64_intdigest(raw[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.array(digests, np.uint64).view(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: ByteStringArray) -> tuple[ByteStringArray, np.ndarray]:
    """Split texts on whitespace, returning the ASCII-lowercased words and each text's offsets into the word array."""
    in_word = ~is_space(texts.data)
    prev_in_word = np.zeros(len(in_word) + 1, bool)
    prev_in_word[1:] = in_word
    prev_in_word[texts.offsets] = False
    word_bytes = _LOWERCASE_TABLE[texts.data[in_word]]
    is_word_start = in_word & ~prev_in_word[:-1]
    words = ByteStringArray(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def random_uint64(count: int, stream: int) -> np.ndarray:
    """Return pseudo-random unsigned 64-bit constants that are deterministic across processes and versions."""
    return splitmix64(
        (np.arange(1, count + 1, dtype=np.uint64) + (stream << 32)) * 0x9E3779B97F4A7C15
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0, and booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=dtype
    )
    return sums


def mark_segment_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from the previous element."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def find_segment_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the segments formed by consecutive equal keys."""
    return np.append(np.flatnonzero(mark_segment_starts(*keys)), len(keys[0]))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive index ranges, each with a total size under ``limit`` excluding its last item."""
    return list(
        pairwise(find_segment_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())
    )


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two shorter windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
