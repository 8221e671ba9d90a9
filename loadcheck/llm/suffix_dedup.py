"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus is too large for one task, so sliding windows of ``length`` bytes are first partitioned
by *anchor*: the window's minimizer, or substring with the smallest hash. Identical windows have the same anchor,
so each task can merge independently. Adjacent windows usually share an anchor and are shuffled as one *segment*.

A segment whose anchor occurs only once has no repeats and is filtered out. Identical segments are deduplicated
and counted, so a passage shared by millions of documents is indexed once, with its rows weighted by that count in
the merged BWT's intervals. Every removed range comes from such an interval and is propagated to all copies.
A skewed anchor, with too many distinct segments for one task, is repartitioned using the whole window as the key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, first, lit, row_number, struct

from loadcheck.llm import bwt
from loadcheck.llm.arrays import (
    ByteStringArray,
    mark_segment_starts,
    split_by_size,
    random_uint64,
    ranges,
    offsets_to_segment_ids,
    find_segment_offsets,
    sliding_window_reduce,
)
from loadcheck.llm.frames import (
    ROW_KEY,
    iter_blocks,
    select_keyed_texts,
    map_batches,
    map_blocks,
    map_groups,
    stage,
    staged,
)
from loadcheck.llm.spans import remove_spans, report_removed_spans
from loadcheck.operators.joins import lookup_join, salted_join, bloom_prefilter
from loadcheck.runtime import repartition_small_input

_RANGE_FIELD_NAMES = [*ROW_KEY, "start", "end"]
_RANGE_SCHEMA = "id_key long, text_hash long, start int, end int"
_SEGMENT_SCHEMA = (
    f"{_RANGE_SCHEMA}, anchor long, digest long, copies long, periodic boolean"
)
# A piece is a deduplicated segment together with its bytes. Its anchor and digest serve as its ``ROW_KEY``.
_SEGMENT_KEY = ["anchor", "digest"]
_PIECE_SCHEMA = "id_key long, text_hash long, copies long, crowded boolean, text binary"

_BYTE_HASHES = random_uint64(256, stream=2)
_POSITION_MASK = (1 << 32) - 1
_MERGE_BYTES = 1 << 17


def find_repeated_passages(
    docs: DataFrame, length: int = 200, max_segments: int = 2000
) -> DataFrame:
    """Report the bytes covered by repeated substrings of ``length`` bytes, using ``spans.report_removed_spans``.

    Texts are compared as UTF-8 bytes. Every occurrence is removed, including the first and any that overlap within
    a text, and matches never cross document boundaries. Duplicate rows count as separate occurrences.
    ``max_segments`` limits the work per anchor and does not affect the result.
    """
    return report_removed_spans(docs, _find_repeated_ranges(docs, length, max_segments))


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, max_segments: int = 2000
) -> DataFrame:
    """Remove the passages that ``find_repeated_passages`` reports, using ``spans.remove_spans``."""
    return remove_spans(docs, _find_repeated_ranges(docs, length, max_segments))


def _find_repeated_ranges(docs: DataFrame, length: int, max_segments: int) -> DataFrame:
    if length < 2:
        raise ValueError("length must be at least 2")
    texts = repartition_small_input(select_keyed_texts(docs)).withColumn(
        "copies", lit(1)
    )
    return _search_repeats(
        texts, length, anchor_length=-(-length // 4), max_segments=max_segments
    )


@staged
def _search_repeats(
    texts: DataFrame, length: int, anchor_length: int, max_segments: int | None
) -> DataFrame:
    """Return the repeated byte ranges in ``texts``, where each row represents ``copies`` identical texts."""
    candidates = _find_recurring_segments(texts, length, anchor_length)
    pieces = _deduplicate_segments(texts, candidates, max_segments)
    repeats = stage(
        map_groups(
            pieces.filter(~col("crowded")),
            ["id_key"],
            partial(_merge, length),
            _RANGE_SCHEMA,
        )
    )
    if not (skewed_pieces := pieces.filter("crowded")).isEmpty():
        repeats = repeats.union(
            _merge_adjacent_windows(
                _search_repeats(
                    skewed_pieces, length, anchor_length=length, max_segments=None
                )
            )
        )
    matches = salted_join(
        candidates, repeats.toDF(*_SEGMENT_KEY, "first", "last"), _SEGMENT_KEY
    )
    start, end = (col("start") + col(name) for name in ("first", "last"))
    return matches.select(*ROW_KEY, start.alias("start"), end.alias("end"))


@staged
def _find_recurring_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    segments = stage(
        map_batches(
            texts, partial(_iter_segments, length, anchor_length), _SEGMENT_SCHEMA
        )
    )
    occurrences = F.sum(col("copies") + col("periodic").cast("long")).alias(
        "occurrences"
    )
    recurring_anchors = stage(
        segments.groupBy("anchor")
        .agg(occurrences)
        .filter(col("occurrences") > 1)
        .select("anchor")
    )
    return salted_join(segments, recurring_anchors, ["anchor"], "semi")


@staged
def _deduplicate_segments(
    texts: DataFrame, segments: DataFrame, max_segments: int | None
) -> DataFrame:
    """Return one piece per distinct segment. Duplicates are byte-identical, so any occurrence can be extracted."""
    first_aggs = [first(name).alias(name) for name in _RANGE_FIELD_NAMES]
    distinct_segments = stage(
        segments.groupBy(*_SEGMENT_KEY).agg(
            F.sum("copies").alias("copies"), *first_aggs
        )
    )
    annotated = distinct_segments
    is_skewed = lit(False)
    if max_segments is not None:
        skewed_anchors = stage(
            annotated.groupBy("anchor").count().filter(col("count") > max_segments)
        )
        annotated = lookup_join(annotated, skewed_anchors, ["anchor"], "left")
        is_skewed = col("count").isNotNull()
    segment_list = collect_list(
        struct("start", "end", *_SEGMENT_KEY, "copies", is_skewed.alias("crowded"))
    )
    segments_by_text = annotated.groupBy(*ROW_KEY).agg(segment_list.alias("wanted"))
    # The segment lists grow with the corpus, so the join must shuffle their texts. The same shuffle deduplicates rows.
    sources = (
        bloom_prefilter(texts.select(*ROW_KEY, "text"), distinct_segments, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .join(segments_by_text, ROW_KEY)
    )
    return map_blocks(sources, _extract_pieces, _PIECE_SCHEMA)


def _merge_adjacent_windows(windows: DataFrame) -> DataFrame:
    """Merge a piece's ranges that start at consecutive offsets, to limit fan-out when joining back to its copies."""
    run_id = col("start") - row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy("start")
    )
    runs = windows.withColumn("run", run_id).groupBy(*ROW_KEY, "run")
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _iter_segments(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the segments of all texts. Long texts are chunked with overlap so each window is in exactly one chunk."""
    for block in iter_blocks(batches, "text"):
        for rows, chunk_offsets, chunks in ByteStringArray.of(block["text"]).windows(
            overlap=length - 1
        ):
            yield _split_into_segments(
                length, anchor_length, block[rows], chunks, chunk_offsets
            )


def _split_into_segments(
    length: int,
    anchor_length: int,
    block: pa.RecordBatch,
    texts: ByteStringArray,
    chunk_offsets: np.ndarray,
) -> list:
    """Split texts into runs of windows that share an anchor. A segment is ``periodic`` if its anchor repeats within it."""
    hashes = sliding_window_reduce(
        _BYTE_HASHES[texts.data], anchor_length, _combine_hashes
    )
    hashes_with_positions = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    rolling_min = sliding_window_reduce(
        hashes_with_positions, length - anchor_length + 1, np.minimum
    )

    window_counts = np.maximum(texts.lengths - length + 1, 0)
    window_starts = ranges(texts.offsets[:-1], window_counts)
    minimizers = rolling_min[window_starts]
    # Windows in a run share one anchor position; a segment merges consecutive runs with the same anchor hash.
    is_run_start = mark_segment_starts(minimizers)
    is_run_start[(np.cumsum(window_counts) - window_counts)[window_counts > 0]] = True
    run_offsets = np.append(np.flatnonzero(is_run_start), len(window_starts))
    run_starts = window_starts[run_offsets[:-1]]
    anchors = hashes[minimizers[run_offsets[:-1]] & _POSITION_MASK]
    row_ids = texts.owners(run_starts)
    group_offsets = find_segment_offsets(anchors, row_ids)
    bounds = find_segment_offsets(
        anchors,
        row_ids,
        (run_starts - run_starts[group_offsets[offsets_to_segment_ids(group_offsets)]])
        // length,
    )

    starts = run_starts[bounds[:-1]]
    ends = window_starts[run_offsets[bounds[1:]] - 1] + length
    row_ids = row_ids[bounds[:-1]]
    base_offsets = texts.offsets[row_ids] - chunk_offsets[row_ids]
    return [
        *block.select(ROW_KEY).take(row_ids).columns,
        starts - base_offsets,
        ends - base_offsets,
        anchors[bounds[:-1]].view(np.int64),
        texts.digests(starts, ends),
        block["copies"].take(row_ids),
        np.diff(bounds) > 1,
    ]


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 29) * 0x9E3779B97F4A7C15 + right


def _extract_pieces(block: pa.RecordBatch) -> list:
    texts = list(ByteStringArray.of(block["text"]))
    segments = block["wanted"].flatten()
    row_ids = np.repeat(
        np.arange(len(block)), pc.list_value_length(block["wanted"]).to_numpy()
    )
    spans = zip(
        row_ids.tolist(),
        segments.field("start").to_pylist(),
        segments.field("end").to_pylist(),
    )
    pieces = [texts[row_id][start:end] for row_id, start, end in spans]
    return [*map(segments.field, (*_SEGMENT_KEY, "copies", "crowded")), pieces]


def _merge(length: int, pieces: pa.RecordBatch) -> Iterator[list]:
    """Merge the BWTs of the pieces in small batches of anchors, and yield the repeated ranges."""
    group_offsets = find_segment_offsets(pieces["id_key"].to_numpy())
    for start_group, end_group in split_by_size(
        np.diff(ByteStringArray.of(pieces["text"]).offsets[group_offsets]), _MERGE_BYTES
    ):
        batch = pieces.slice(
            group_offsets[start_group],
            group_offsets[end_group] - group_offsets[start_group],
        )
        texts = ByteStringArray.of(batch["text"])
        is_repeat_start = bwt.mark_repeated_substring_starts(
            texts, length, batch["copies"].to_numpy()
        )
        # No window starts at a piece's last byte, so a run of start positions never crosses a piece boundary.
        edges = np.flatnonzero(np.diff(is_repeat_start, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + length - 1
        row_ids = texts.owners(starts)
        yield [
            *batch.select(ROW_KEY).take(row_ids).columns,
            starts - texts.offsets[row_ids],
            ends - texts.offsets[row_ids],
        ]
