"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications", 2014. Like
Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm", 2017, it tracks longest common
prefixes (LCPs) and skips resolved rows. It also applies pointer jumping to the row mapping, so each pass
can double the sorted prefix length instead of extending it by one symbol.

Each symbol is a byte value plus one. Every string ends in the terminator 0, which matches no other symbol,
including other terminators.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from loadcheck.llm.arrays import (
    ByteStringArray,
    mark_segment_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

_SYMBOL_BITS = 9


class _PrefixBuckets:
    """Rows bucketed by equal prefix. A bucket's id is its first position in sorted order."""

    def __init__(self, count: int, sort_kind: str):
        self.of_row = np.zeros(count, np.int64)
        self.unsettled = self._places = np.arange(count)
        self._sort_kind = sort_kind

    def split(self, keys: np.ndarray) -> np.ndarray:
        """Split buckets using one key per unresolved row, and return the sorted positions that do not start a bucket."""
        order = np.argsort(keys, kind=self._sort_kind)
        is_start = mark_segment_starts(keys[order])
        self.of_row[self.unsettled[order]] = np.maximum.accumulate(
            self._places * is_start
        )
        non_start_positions = self._places[~is_start]
        is_tied = ~(is_start & np.append(is_start[1:], True))
        is_unresolved = np.empty(len(order), bool)
        is_unresolved[order] = is_tied
        self.unsettled, self._places = (
            self.unsettled[is_unresolved],
            self._places[is_tied],
        )
        return non_start_positions

    def split_by(self, successor_rows: np.ndarray) -> np.ndarray:
        """Split buckets using the bucket ids of ``successor_rows``, one per unresolved row."""
        return self.split(
            self.of_row[self.unsettled] * len(self.of_row) + self.of_row[successor_rows]
        )


def compute_bwt(strings: ByteStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard. Suffix positions include the terminators."""
    symbols = np.insert(strings.data.astype(np.uint16) + 1, strings.offsets[1:], 0)
    offsets = lengths_to_offsets(strings.lengths + 1)
    string_ids = offsets_to_segment_ids(offsets)
    positions = np.arange(len(symbols))
    ends = offsets[1:][string_ids] - 1

    id_bits = len(strings).bit_length()
    depth = (63 - id_bits) // _SYMBOL_BITS
    keys = np.zeros(len(symbols), np.int64)
    for i in range(depth):
        keys = keys << _SYMBOL_BITS | symbols[np.minimum(positions + i, ends)]
    buckets = _PrefixBuckets(len(symbols), "quicksort")
    buckets.split(keys << id_bits | string_ids * (positions + depth > ends))
    while len(buckets.unsettled):
        buckets.split_by(buckets.unsettled + depth)
        depth *= 2

    suffix_array = np.empty_like(positions)
    suffix_array[buckets.of_row] = positions
    return symbols[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs, ordered by the first ``depth`` symbols of their suffixes.

    Returns the merged order, as indices into the concatenated BWTs, and each row's LCP length with the
    previous row, rounded down to a depth reached by one of the passes. Suffixes are not read or sorted
    again: each shard's rows are already ordered, so a pass only merges sorted runs.
    """
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    # Inverse LF mapping: a symbol's k-th occurrence in the first column is its k-th in the last, at the next suffix's row.
    next_rows = np.concatenate(
        [np.argsort(bwt, kind="stable") + start for bwt, start in zip(bwts, offsets)]
    )
    first_column = np.concatenate(bwts)[next_rows].astype(np.int64)
    rows = np.arange(offsets[-1])
    is_terminator = first_column == 0
    next_rows[is_terminator] = rows[is_terminator]

    buckets = _PrefixBuckets(len(rows), "stable")
    lcp = np.zeros(len(rows), np.int64)
    sorted_depth, jump = 1, next_rows
    lcp[buckets.split(first_column * len(rows) + rows * is_terminator)] = sorted_depth
    for bit in f"{depth:b}"[1:]:
        lcp[buckets.split_by(jump[buckets.unsettled])] = sorted_depth = 2 * sorted_depth
        jump = jump[jump]
        if bit == "1":
            lcp[buckets.split_by(next_rows[buckets.unsettled])] = sorted_depth = (
                sorted_depth + 1
            )
            jump = next_rows[jump]
    return np.argsort(buckets.of_row, kind="stable"), lcp


def mark_repeated_substring_starts(
    strings: ByteStringArray, length: int, copy_counts: np.ndarray, num_shards: int = 4
) -> np.ndarray:
    """Return a mask of the bytes that start a substring of ``length`` bytes occurring more than once.

    ``copy_counts`` holds the number of identical copies of each string, which weights its rows in their LCP interval.
    """
    bwts, positions, weights = [], [], []
    for shard in range(min(num_shards, len(strings))):
        # Adjacent strings tend to be similar, so round-robin sharding keeps each shard's sort depth low.
        string_ids = np.arange(shard, len(strings), num_shards)
        bwt, suffix_array = compute_bwt(strings.take(string_ids))
        offsets = lengths_to_offsets(strings.lengths[string_ids] + 1)
        local_ids = offsets_to_segment_ids(offsets)[suffix_array]
        bwts.append(bwt)
        positions.append(
            suffix_array + (strings.offsets[string_ids] - offsets[:-1])[local_ids]
        )
        weights.append(
            copy_counts[string_ids][local_ids]
            * (suffix_array + length < offsets[1:][local_ids])
        )
    order, lcp = merge(bwts, length)
    intervals = np.append(np.flatnonzero(lcp < length), len(order))
    occurrences = segment_sums(np.concatenate(weights)[order], intervals)
    is_repeated = np.zeros(len(strings.data), bool)
    is_repeated[
        np.concatenate(positions)[order[np.repeat(occurrences > 1, np.diff(intervals))]]
    ] = True
    return is_repeated
