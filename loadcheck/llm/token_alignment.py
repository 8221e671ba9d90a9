"""Alignment of two tokenizers over a corpus, for label transfer or model distillation across vocabularies.

Within each group from ``token_groups``, every token of A is *linked* to every token of B. The document
frequency of a linked id pair measures how strongly the two tokens correspond.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from loadcheck.llm.arrays import (
    ByteStringArray,
    split_by_size,
    lengths_to_offsets,
    ranges,
    offsets_to_segment_ids,
    find_segment_offsets,
    segment_sums,
)
from loadcheck.llm.frames import (
    append_columns,
    iter_blocks,
    map_batches,
    stage,
    unpack_documents,
)
from loadcheck.llm.token_groups import (
    Aligner,
    TokenGroups,
    TokenizerPair,
    format_groups,
)
from loadcheck.runtime import repartition_small_input

TOKEN_COLUMNS = ["a_tokens", "b_tokens"]

# Larger text blocks have a higher proportion of repeated words.
_TEXT_BLOCK_BYTES = 1 << 21
_LINK_BATCH_SIZE = 1 << 20
# A pair is bit-packed into one integer, A's id above B's, leaving the top bits for the row index within a block.
_ID_BITS = 22
_PAIR_BITS = 2 * _ID_BITS


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Tokenize each text with a leading space and add the packed ``a_tokens`` and ``b_tokens``.

    Also adds ``groups_sha256``, the hash of the ``format_groups`` output, and the counts ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``. Special token strings are treated as plain text. A text gets no tokens and an
    empty digest if it is null or empty, or if either tokenization does not reproduce its bytes exactly.
    """
    if max(len(tokenizers.a_bytes), len(tokenizers.b_bytes)) > 1 << _ID_BITS:
        raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS:,} ids")
    aligner = Aligner(tokenizers)

    def align_block(texts: pa.Array) -> list:
        a, b = aligner.align(texts)
        counts = map(np.diff, (a.offsets, b.offsets, a.group_offsets))
        link_counts = segment_sums(
            np.diff(a.bounds) * np.diff(b.bounds), a.group_offsets
        )
        return [
            a.to_arrow(),
            b.to_arrow(),
            *counts,
            link_counts,
            _compute_group_digests(a, b),
        ]

    schema = "a_tokens binary, b_tokens binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    return append_columns(
        repartition_small_input(docs), ["text"], align_block, schema, _TEXT_BLOCK_BYTES
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return each linked (``a_id``, ``b_id``) pair with its document frequency in ``documents``.

    ``is_best`` flags the most frequent pair for each ``a_id``, including ties. Every row counts as a separate
    document, regardless of its id.
    """
    partial_counts = map_batches(
        aligned.select(TOKEN_COLUMNS), _count_documents, "pair long, documents long"
    )
    a_id = shiftright("pair", _ID_BITS)
    b_id = col("pair") % (1 << _ID_BITS)
    totals = partial_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    pairs = totals.select(
        a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "documents"
    )
    # Each window partition is bounded by the size of the other vocabulary.
    return pairs.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(
    aligned: DataFrame, pairs: DataFrame, max_broadcast_pairs: int = 1 << 20
) -> DataFrame:
    """Replace the tokens with ``n_best`` (links whose pair ``is_best``) and ``count_sum`` (pair counts summed over links).

    ``pairs`` is a materialised result of ``count_pairs`` for this or another corpus; unmatched links count as 0.
    Up to ``max_broadcast_pairs`` frequent pairs are broadcast and only the remaining links are shuffled, which
    keeps hot keys out of the join. The limit does not affect the result.
    """
    pair_key = shiftleft(col("a_id").cast("long"), _ID_BITS) + col("b_id")
    pair_counts = pairs.select(pair_key.alias("pair"), "documents", "is_best")
    is_rare = col("documents") <= _find_broadcast_count_threshold(
        pair_counts, max_broadcast_pairs
    )
    frequent_pairs = pair_counts.filter(~is_rare).toArrow().sort_by("pair")
    broadcast_pairs = aligned.sparkSession.sparkContext.broadcast(
        _PairTable(*(values.to_numpy() for values in frequent_pairs))
    )

    def score_block(a_tokens: pa.Array, b_tokens: pa.Array) -> list:
        return broadcast_pairs.value.score(
            TokenGroups.of(a_tokens), TokenGroups.of(b_tokens)
        )

    packed_docs = aligned.select(
        struct("*").dropFields(*TOKEN_COLUMNS).alias("doc"), *TOKEN_COLUMNS
    )
    schema = "n_best long, count_sum long, rest array<struct<pair: long, links: long>>"
    scored = append_columns(packed_docs, TOKEN_COLUMNS, score_block, schema).drop(
        *TOKEN_COLUMNS
    )
    scored = stage(scored.withColumn("row", monotonically_increasing_id()))
    rare_links = scored.select("row", inline("rest")).join(
        pair_counts.filter(is_rare), "pair"
    )
    rare_scores = rare_links.groupBy("row").agg(
        F.sum(when(col("is_best"), col("links"))).alias("rest_best"),
        F.sum(col("links") * col("documents")).alias("rest_sum"),
    )
    return unpack_documents(
        scored.join(rare_scores, "row", "left"),
        n_best=col("n_best") + zeroifnull("rest_best"),
        count_sum=col("count_sum") + zeroifnull("rest_sum"),
    )


@dataclass(frozen=True)
class _PairTable:
    """Lookup table of sorted pair keys and their document frequencies."""

    pairs: np.ndarray
    documents: np.ndarray
    is_best: np.ndarray

    def score(self, a: TokenGroups, b: TokenGroups) -> list:
        """Return each text's ``n_best`` and ``count_sum`` over the pairs in this table, plus its unmatched pairs."""
        offsets, pairs, link_counts = _count_linked_pairs(a, b)
        indices = np.searchsorted(self.pairs, pairs)
        is_matched = indices < len(self.pairs)
        is_matched[is_matched] = self.pairs[indices[is_matched]] == pairs[is_matched]
        matched_offsets = lengths_to_offsets(segment_sums(is_matched, offsets))
        sums = [
            segment_sums(
                link_counts[is_matched] * weights[indices[is_matched]], matched_offsets
            )
            for weights in (self.is_best, self.documents)
        ]
        unmatched = pa.StructArray.from_arrays(
            [pairs[~is_matched], link_counts[~is_matched]], ["pair", "links"]
        )
        return [
            *sums,
            pa.LargeListArray.from_arrays(offsets - matched_offsets, unmatched),
        ]


def _compute_group_digests(a: TokenGroups, b: TokenGroups) -> list[str]:
    """Hash each text's groups in small blocks, since formatting expands them to many times their packed size."""
    blocks = iter_blocks(
        [pa.record_batch([a.to_arrow(), b.to_arrow()], TOKEN_COLUMNS)], TOKEN_COLUMNS[0]
    )
    formatted = (
        text
        for block in blocks
        for text in ByteStringArray.of(
            format_groups(*map(TokenGroups.of, block.columns))
        )
    )
    return [hashlib.sha256(text).hexdigest() if text else "" for text in formatted]


def _count_linked_pairs(
    a: TokenGroups, b: TokenGroups
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-text offsets, each text's distinct pairs, and the link count of each pair.

    Ids are deduplicated and counted within each group before taking the cross product. A long run of one
    character can form a single group with millions of links but few distinct ids.
    """
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = _count_ids_per_group(
        a
    ), _count_ids_per_group(b)
    b_bounds = find_segment_offsets(b_groups)
    b_starts = b_bounds[a_groups]
    fan_out = np.diff(b_bounds)[a_groups]
    a_keys = (
        offsets_to_segment_ids(a.group_offsets)[a_groups] << _PAIR_BITS
        | a_ids << _ID_BITS
    )
    keys = link_counts = np.zeros(0, np.int64)
    for batch in (
        slice(*bounds) for bounds in split_by_size(fan_out, _LINK_BATCH_SIZE)
    ):
        b_indices = ranges(b_starts[batch], fan_out[batch])
        keys, link_counts = _sum_by_key(
            np.append(
                keys, np.repeat(a_keys[batch], fan_out[batch]) | b_ids[b_indices]
            ),
            np.append(
                link_counts,
                np.repeat(a_counts[batch], fan_out[batch]) * b_counts[b_indices],
            ),
        )
    return (
        np.searchsorted(keys, np.arange(len(a.offsets)) << _PAIR_BITS),
        keys & (1 << _PAIR_BITS) - 1,
        link_counts,
    )


def _count_ids_per_group(
    groups: TokenGroups,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(
        offsets_to_segment_ids(groups.bounds) << _ID_BITS | groups.ids,
        return_counts=True,
    )
    return keys >> _ID_BITS, keys & (1 << _ID_BITS) - 1, counts


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    group_offsets = find_segment_offsets(keys[order])
    return keys[order[group_offsets[:-1]]], segment_sums(values[order], group_offsets)


def _count_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pre-aggregate document counts per pair within a task, flushing when the buffer exceeds ``_LINK_BATCH_SIZE``."""
    pairs = counts = np.zeros(0, np.int64)
    for block in iter_blocks(batches, TOKEN_COLUMNS[0], _TEXT_BLOCK_BYTES):
        block_pairs = [
            _count_linked_pairs(*map(TokenGroups.of, sub_block.columns))[1]
            for sub_block in iter_blocks([block], TOKEN_COLUMNS[0])
        ]
        new_pairs, new_counts = np.unique(
            np.concatenate(block_pairs), return_counts=True
        )
        pairs, counts = _sum_by_key(
            np.append(pairs, new_pairs), np.append(counts, new_counts)
        )
        if len(pairs) > _LINK_BATCH_SIZE:
            yield pairs, counts
            pairs = counts = np.zeros(0, np.int64)
    yield pairs, counts


def _find_broadcast_count_threshold(pair_counts: DataFrame, pair_budget: int) -> int:
    """Return a document count that at most ``pair_budget`` pairs exceed, using a histogram of a few hundred bins."""
    histogram = pair_counts.groupBy(floor(8 * log2("documents"))).agg(
        F.max("documents").alias("top"), count("*")
    )
    for _, max_count, n_pairs in sorted(histogram.collect(), reverse=True):
        pair_budget -= n_pairs
        if pair_budget < 0:
            return max_count
    return 0
