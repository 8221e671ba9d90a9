"""Content-defined chunking with a gear rolling hash.

A boundary depends only on nearby bytes, so an insertion only changes the chunks it touches. Both
chunkers return offsets into ``ByteStringArray.data``, including the start and end of every text.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from loadcheck.llm.arrays import (
    ByteStringArray,
    is_space,
    random_uint64,
    sliding_window_reduce,
)

MAX_CHUNK_BYTES = 256

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
_WINDOW_BYTES = 16
_GEAR_TABLE = (random_uint64(256, stream=3) >> 48).astype(np.uint16)
_TARGET_CHUNK_BYTES = 48
_STRICT_BITS, _LOOSE_BITS = 6, 4


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash ``hash = (hash << 1) + gear[byte]`` after each byte."""
    hashes = _GEAR_TABLE[data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


def find_local_max_boundaries(texts: ByteStringArray, radius: int) -> np.ndarray:
    """Return chunk boundaries where the hash is a local maximum within ``radius`` bytes.

    Boundaries fall between words where possible, and never inside a character. Each is independent of the
    previous one, so two copies of a passage are chunked identically after the first few dozen bytes.
    Chunks are longer than ``radius``, and about twice as long on average.
    """
    scores = (
        gear_hashes(texts.data)
        | is_space(texts.data).astype(np.uint32) << _WINDOW_BYTES
    )
    scores[:-1] *= texts.data[1:] & 0xC0 != 0x80
    window_max = sliding_window_reduce(scores, radius, np.maximum)
    interior = scores[radius:-radius]
    ends = (
        np.flatnonzero(
            (interior > window_max[: len(interior)])
            & (interior >= window_max[radius + 1 :])
        )
        + radius
        + 1
    )
    # Drop boundaries near the edge of a text, where they would depend on the adjacent text.
    text_indices = texts.owners(ends)
    is_valid = (ends - texts.offsets[text_indices] >= radius + _WINDOW_BYTES) & (
        texts.offsets[text_indices + 1] - ends >= radius
    )
    boundaries = np.sort(np.concatenate((ends[is_valid], texts.offsets)))
    return boundaries[np.diff(boundaries, prepend=-1) > 0]


def normalised_boundaries(texts: ByteStringArray) -> np.ndarray:
    """Return chunk boundaries where the hash has enough leading zero bits.

    More zero bits are required before the target chunk size and fewer after it, which keeps sizes close to
    the target. This is the normalised chunking of Xia et al., "FastCDC", 2016.
    """
    hashes = gear_hashes(texts.data)
    find_strict, find_loose = (
        (hashes >> _WINDOW_BYTES - bits == 0).tobytes().find
        for bits in (_STRICT_BITS, _LOOSE_BITS)
    )
    boundaries = [0]
    for start, end in pairwise(texts.offsets.tolist()):
        while start < end:
            target = start + _TARGET_CHUNK_BYTES - 1
            max_end = min(start + MAX_CHUNK_BYTES, end)
            boundary = (
                find_strict(1, start + _WINDOW_BYTES - 1, target) + 1
                or find_loose(1, target, max_end) + 1
                or max_end
            )
            start = boundary if boundary < end else end
            boundaries.append(start)
    return np.array(boundaries)
