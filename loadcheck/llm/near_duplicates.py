"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact Jaccard verification.

Candidate pairs are never materialised as rows. The shingle sets in each LSH bucket are assigned to *cells*,
bounded-size comparison groups in which pairs exist only as array indices. Each cell is processed twice:
first with signatures, to determine which texts are needed, and then with those texts. It emits only the
edges needed to connect its components.

A bucket too large for one cell is first compared against a few pivot members, which is enough to connect
a cluster of near duplicates. Members still outside the bucket's largest component are then compared against
the whole bucket, block by block, so no edge between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from loadcheck.llm.arrays import (
    ByteStringArray,
    split_by_size,
    lengths_to_offsets,
    ranges,
    offsets_to_segment_ids,
    find_segment_offsets,
    segment_sums,
)
from loadcheck.llm.components import find_roots, with_component_ids
from loadcheck.llm.frames import (
    ROW_KEY,
    iter_blocks,
    select_keyed_texts,
    map_blocks,
    map_groups,
    pack_documents,
    stage,
    staged,
    hash_uniform,
)
from loadcheck.llm.minhash import BAND_BYTES, MinHash, prune_candidate_pairs
from loadcheck.operators.joins import salted_join, bloom_prefilter
from loadcheck.runtime import repartition_small_input

# Within a cell, each left row is compared with every right row that has a greater rank.
_CELL_SCHEMA = "cell long, band int, node long, rank long, left boolean, right boolean"
_CELL_FIELD_NAMES = [field.split()[0] for field in _CELL_SCHEMA.split(", ")]
_SIGNATURE_CELL_SCHEMA = f"{_CELL_SCHEMA}, n_shingles long, signature binary"
_MAX_RANK = (1 << 63) - 1
_NUM_PIVOTS = 8
_PAIR_BATCH_SIZE = 1 << 18

# A bucket not flagged as hot has at most about 1,000 members, or 1% of the sets.
_HOT_BUCKET_ROWS = 1000
_HOT_BUCKETS_PER_BAND = 100
_SAMPLE_FRACTION = 0.01


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 512
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its component) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length forms
    a single shingle; a text with no words matches nothing. Rows that share an id are evaluated
    independently. A null id is the smallest only if its component has no other id. ``block_rows`` controls
    the work per task and does not affect the result.
    """
    return _assign_components(docs, minhash, block_rows).drop(*ROW_KEY, "root")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 512
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster, preserving all columns.

    Duplicate rows are always reduced to one. Texts with no words, and clusters in which every id is null,
    are not deduplicated any further.
    """
    min_id_rows = _assign_components(docs, minhash, block_rows).filter("kept")
    # If several texts in a cluster share an id, keep only one of them.
    has_id_and_words = isnotnull("doc_id") & (col("n_shingles") > 0)
    text_group = when(has_id_and_words, col("root")).otherwise(col("text_hash"))
    retained_keys = (
        min_id_rows.groupBy("id_key", text_group)
        .agg(F.min("text_hash").alias("text_hash"))
        .select(*ROW_KEY)
    )
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        xxhash64(col("doc").cast("string"))
    )
    unique_docs = (
        pack_documents(docs)
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
    )
    return unique_docs.join(retained_keys, ROW_KEY, "semi").select("doc.*")


def _assign_components(docs: DataFrame, minhash: MinHash, block_rows: int) -> DataFrame:
    schema = "id_key long, text_hash long, doc_id long, n_shingles long, digest binary, signature binary"
    sketches = stage(
        map_blocks(
            repartition_small_input(select_keyed_texts(docs, "doc_id")),
            partial(_compute_signatures, minhash),
            schema,
        )
    )
    # Collapse identical shingle sets into one node, so exact duplicates are removed before bucketing.
    sets = stage(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(struct(*ROW_KEY, "n_shingles", "signature")).alias("first"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "digest", "first_id", "first.*"
        )
    )
    roots = _find_set_roots(select_keyed_texts(docs), sets, minhash, block_rows)
    components = with_component_ids(sets.select("node", "digest", "first_id"), roots)
    component_id = coalesce("component_id", "doc_id")
    return salted_join(sketches, components, ["digest"], "left").select(
        *ROW_KEY,
        "root",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


@staged
def _find_set_roots(
    texts: DataFrame, sets: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return the component root of every shingle set that is connected to a smaller node id."""
    members = _get_bucket_members(sets, minhash)
    large_bucket_members = members.filter(col("size") > block_rows)
    signatures = sets.select("node", "n_shingles", "signature")

    def prune_cells(cells: DataFrame) -> DataFrame:
        return stage(
            map_groups(
                cells.join(signatures, "node"),
                ["cell"],
                partial(_filter_candidates, minhash),
                _SIGNATURE_CELL_SCHEMA,
            )
        )

    def verify_cells(cells: DataFrame) -> DataFrame:
        return map_groups(
            cells,
            ["cell"],
            partial(_verify_candidates, minhash),
            "node long, root long",
        )

    initial_cells = prune_cells(_build_initial_cells(members, block_rows))
    # Fetch the texts for both phases in one corpus scan. Initial cells get their texts directly. The
    # cross-component cells are not known yet, so their texts are stored in rows with a null cell.
    required_nodes = initial_cells.unionByName(
        large_bucket_members.select("node").distinct(), allowMissingColumns=True
    )
    keyed_nodes = stage(required_nodes.join(sets.select("node", *ROW_KEY), "node"))
    candidate_texts = bloom_prefilter(texts, keyed_nodes, ROW_KEY).dropDuplicates(
        ROW_KEY
    )
    nodes_with_text = stage(candidate_texts.join(keyed_nodes, ROW_KEY).drop(*ROW_KEY))

    roots = find_roots(verify_cells(nodes_with_text.filter(isnotnull("cell"))))
    if large_bucket_members.isEmpty():
        return roots
    deferred_texts = nodes_with_text.filter(isnull("cell")).select("node", "text")
    edges = stage(
        verify_cells(
            prune_cells(
                _build_cross_component_cells(large_bucket_members, roots, block_rows)
            ).join(deferred_texts, "node")
        )
    )
    return roots if edges.isEmpty() else find_roots(roots.union(edges))


def _get_bucket_members(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket``, ``band``, ``node`` and the bucket's ``size`` for buckets with more than one set.

    Most buckets are singletons, so a single shuffle both counts members and drops the singletons. To avoid
    skew, hot buckets are also partitioned by node, and are counted afterwards by partial aggregation.
    """
    hot_buckets = _find_hot_buckets(sets, minhash)
    is_hot = col("bucket").isin(hot_buckets)
    size = count("*").over(Window.partitionBy("bucket", when(is_hot, col("node"))))
    members = stage(
        _explode_bands(sets, minhash)
        .withColumn("size", size)
        .filter(is_hot | (col("size") > 1))
    )
    if not hot_buckets:
        return members
    hot_sizes = stage(members.filter(is_hot).groupBy("bucket").count())
    members_with_counts = members.join(broadcast(hot_sizes), "bucket", "left")
    return members_with_counts.withColumn("size", coalesce("count", "size")).drop(
        "count"
    )


def _find_hot_buckets(sets: DataFrame, minhash: MinHash) -> list[int]:
    """Estimate the largest buckets from a sample. This affects how members are counted, but not the counts."""
    sample_counts = (
        _explode_bands(sets.sample(_SAMPLE_FRACTION, seed=0), minhash)
        .groupBy("bucket")
        .count()
    )
    hot_buckets = sample_counts.filter(
        col("count") >= _HOT_BUCKET_ROWS * _SAMPLE_FRACTION
    ).orderBy(desc("count"), "bucket")
    return [
        row.bucket for row in hot_buckets.take(_HOT_BUCKETS_PER_BAND * minhash.bands)
    ]


def _explode_bands(sets: DataFrame, minhash: MinHash) -> DataFrame:
    bucket = xxhash64(
        "band", substring("signature", col("band") * BAND_BYTES + 1, lit(BAND_BYTES))
    )
    band = explode(sequence(lit(0), lit(minhash.bands - 1))).alias("band")
    return sets.select("node", "signature", band).select(
        bucket.alias("bucket"), "band", "node"
    )


def _build_initial_cells(members: DataFrame, block_rows: int) -> DataFrame:
    """Build cells that compare all pairs in a small bucket, and each block of a large bucket with its pivots."""
    is_small = col("size") <= block_rows
    num_blocks = ceil(col("size") / block_rows)
    is_pivot = ~is_small & (hash_uniform("node") * col("size") < _NUM_PIVOTS)
    block_members = members.withColumn(
        "block", explode(_target_blocks(num_blocks, every=is_pivot))
    )
    rank = when(is_pivot, -1 - col("node")).otherwise(col("node"))
    cell = xxhash64("bucket", "block")
    return block_members.select(
        cell, "band", "node", rank, is_small | is_pivot, lit(True)
    ).toDF(*_CELL_FIELD_NAMES)


def _build_cross_component_cells(
    large_bucket_members: DataFrame, roots: DataFrame, block_rows: int
) -> DataFrame:
    """Build cells that compare members outside a bucket's largest component with all members of other components."""
    members_with_roots = stage(
        large_bucket_members.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    largest = F.max(struct("count", "root")).alias("main")
    main_components = (
        members_with_roots.groupBy("bucket", "size", "root")
        .count()
        .groupBy("bucket", "size")
        .agg(largest)
    )
    bucket_stats = main_components.select(
        "bucket", "main", (col("size") - col("main.count")).alias("outsiders")
    )
    is_outside_main = col("root") != col("main.root")
    is_left = col("left")
    return (
        salted_join(
            members_with_roots,
            stage(bucket_stats.filter(col("outsiders") > 0)),
            ["bucket"],
        )
        .withColumn(
            "left",
            explode(when(is_outside_main, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn(
            "row",
            explode(
                _target_blocks(ceil(col("outsiders") / block_rows), every=~is_left)
            ),
        )
        .withColumn(
            "column",
            explode(_target_blocks(ceil(col("size") / block_rows), every=is_left)),
        )
        .withColumn("rank", when(is_outside_main, col("root")).otherwise(_MAX_RANK))
        .select(
            xxhash64("bucket", "row", "column"),
            "band",
            "node",
            "rank",
            is_left,
            ~is_left,
        )
        .toDF(*_CELL_FIELD_NAMES)
    )


def _target_blocks(num_blocks: Column, every: Column) -> Column:
    block_id = pmod(xxhash64("node", "band"), num_blocks)
    return when(every, sequence(lit(0).cast("long"), num_blocks - 1)).otherwise(
        array(block_id)
    )


def _compute_signatures(minhash: MinHash, block: pa.RecordBatch) -> list:
    shingles, offsets = minhash.shingle_sets(ByteStringArray.of(block["text"]))
    digests = [
        xxh3_128_digest(shingles[start:end].tobytes())
        for start, end in pairwise(offsets.tolist())
    ]
    signatures = [
        signature.tobytes() for signature in minhash.signatures(shingles, offsets)
    ]
    return [
        block["id_key"],
        block["text_hash"],
        block["doc_id"],
        np.diff(offsets),
        digests,
        signatures,
    ]


def _iter_candidate_pairs(
    minhash: MinHash, cells: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) row indices for the candidate pairs in these cells that pass pruning."""
    cell, band, rank, size = (
        cells[name].to_numpy() for name in ("cell", "band", "rank", "n_shingles")
    )
    left_rows, right_rows = (
        np.flatnonzero(cells[side].to_numpy(zero_copy_only=False))
        for side in ("left", "right")
    )
    signatures = ByteStringArray.of(cells["signature"]).data.reshape(len(cells), -1)
    band_keys = signatures.reshape(len(cells), -1, BAND_BYTES).transpose(1, 0, 2) @ (
        256 ** np.arange(BAND_BYTES)
    )
    right_starts = np.searchsorted(cell[right_rows], cell[left_rows], "left")
    pair_counts = (
        np.searchsorted(cell[right_rows], cell[left_rows], "right") - right_starts
    )
    schedule = minhash.looks()
    for start, end in split_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(left_rows[start:end], pair_counts[start:end])
        right = right_rows[ranges(right_starts[start:end], pair_counts[start:end])]
        passes_size_filter = minhash.reaches(
            np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        )
        mask = passes_size_filter & (rank[left] < rank[right])
        left, right = left[mask], right[mask]
        # Process each pair only in the first band where it collides.
        for earlier_band, keys in enumerate(band_keys[: band[left].max(initial=0)]):
            mask = (band[left] <= earlier_band) | (keys[left] != keys[right])
            left, right = left[mask], right[mask]
        candidates = prune_candidate_pairs(signatures, left, right, schedule)
        yield left[candidates], right[candidates]


def _filter_candidates(minhash: MinHash, cells: pa.RecordBatch) -> Iterator[list]:
    is_candidate = np.zeros(len(cells), bool)
    for left, right in _iter_candidate_pairs(minhash, cells):
        is_candidate[left] = is_candidate[right] = True
    yield cells.filter(is_candidate).select(
        [*_CELL_FIELD_NAMES, "n_shingles", "signature"]
    ).columns


def _verify_candidates(minhash: MinHash, cells: pa.RecordBatch) -> Iterator[list]:
    """Yield edges verified by exact Jaccard similarity, skipping pairs already connected within their cell."""
    sets = []
    for block in iter_blocks([cells], "text"):
        shingles, offsets = minhash.shingle_sets(ByteStringArray.of(block["text"]))
        sets += np.split(shingles, offsets[1:-1])
    nodes = cells["node"].to_numpy()
    sizes = cells["n_shingles"].to_numpy()
    labels = cells["rank"].to_numpy().copy()
    cell_offsets = find_segment_offsets(cells["cell"].to_numpy())
    row_to_cell = offsets_to_segment_ids(cell_offsets)
    edges = []
    for left, right in _iter_candidate_pairs(minhash, cells):
        for start, end in pairwise(find_segment_offsets(left).tolist()):
            row, candidates = left[start], right[start:end]
            candidates = candidates[labels[candidates] != labels[row]]
            if not len(candidates):
                continue
            candidate_shingles = np.concatenate([sets[other] for other in candidates])
            is_shared = (
                sets[row].take(
                    np.searchsorted(sets[row], candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection_sizes = segment_sums(
                is_shared, lengths_to_offsets(sizes[candidates])
            )
            matches = candidates[
                minhash.reaches(
                    intersection_sizes,
                    sizes[row] + sizes[candidates] - intersection_sizes,
                )
            ]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            edges += [(nodes[row], other) for other in nodes[matches[first_indices]]]
            cell_labels = labels[
                cell_offsets[row_to_cell[row]] : cell_offsets[row_to_cell[row] + 1]
            ]
            cell_labels[np.isin(cell_labels, matched_labels)] = labels[row]
    yield list(np.array(edges, np.int64).reshape(-1, 2).T)
