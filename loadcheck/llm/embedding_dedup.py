"""Cluster near-duplicate embeddings: probe inverted lists, filter by product quantisation (PQ), verify by exact cosine.

Each list's members are compared with the vectors that probe it in *tiles* of bounded size, in two passes. The
first uses PQ codes for members and int8 vectors for queries, which prunes nearly all pairs with no false
negatives. The second fetches full vectors for the remaining candidates only. A tile emits a neighbour count and
a representative for each matched vector instead of the pairs, so a large cluster of near-duplicates needs many
comparisons but produces few rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from loadcheck.llm.arrays import (
    ByteStringArray,
    lengths_to_offsets,
    ranges,
    find_segment_offsets,
)
from loadcheck.llm.components import find_roots, merge_components, with_component_ids
from loadcheck.llm.frames import sample_rows, map_batches, map_groups, stage, staged
from loadcheck.llm.quantiser import (
    SUBSPACE_WIDTH,
    Quantiser,
    from_bytes,
    quantise_to_int8,
)
from loadcheck.operators.joins import lookup_join, salted_join, bloom_prefilter
from loadcheck.operators.tally import union_all
from loadcheck.runtime import repartition_small_input

_ENCODED_SCHEMA = "node long, group long, lists array<long>, codes binary, error float, rounded binary"
# A tile entry assigns a vector to a tile. Members carry all the ``lists`` they probe; queries only their ``home`` list.
_TILE_ENTRY_SCHEMA = (
    "group long, list long, query_block long, member_block long, "
    "member boolean, node long, home long, lists array<long>"
)
_TILE_ENTRY_COLUMNS = [field.split()[0] for field in _TILE_ENTRY_SCHEMA.split(", ")]
_TILE_KEY_COLUMNS = _TILE_ENTRY_COLUMNS[:4]
_QUERY_BLOCK_FACTOR = 4
# This many int8 copies of a vector, including keys, take about twice the space of the original.
_PROBES_PER_WAVE = 6
_ROWS_PER_BATCH = 256
# Allows for single-precision rounding error in the distance lookup tables.
_TOLERANCE = 1e-4


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    training_rows: int = 16_384,
    block_rows: int = 1024,
    list_rows: int = 512,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their ``embedding``, in
    double precision, is at least ``min_cosine``. A row has no links if its label or vector is null, or its
    vector is empty, all zeros or contains a null or non-finite value. Vectors of different lengths are not
    compared. Duplicate rows are linked to each other. ``component_id`` is null only if every id in the
    component is null.

    The index is trained on at most ``training_rows`` vectors but contains all of them. The number of inverted
    lists scales with the table, so a list averages at most ``list_rows`` vectors per label. Enough lists are
    probed to reach the target ``recall`` for pairs exactly at the threshold; probing is the only source of
    false negatives. ``block_rows`` controls the work per task and does not affect the result.
    """
    if not 0 < min_cosine < 1 or not 0 < recall <= 1:
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )

    @staged
    def find_components() -> DataFrame:
        nodes = stage(_deduplicate_vectors(df))
        matches = _search_neighbours(
            nodes,
            _fit_quantiser(nodes, min_cosine, recall, training_rows, list_rows),
            min_cosine,
            block_rows,
        )
        neighbour_counts = matches.groupBy("node").agg(
            F.sum("partners").alias("partners")
        )
        components = with_component_ids(
            nodes.select("node", "digest", "copies", "first_id"), find_roots(matches)
        )
        return components.join(neighbour_counts, "node", "left").select(
            "digest", "copies", "partners", "component_id"
        )

    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("partners", lit(0))
    component_id = coalesce("component_id", "vec_id")
    return salted_join(
        df.select("vec_id", _vector_digest().alias("digest")),
        find_components(),
        ["digest"],
        "left",
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Collapse identical valid vectors into one ``node`` with a count, so exact duplicates are compared once."""
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    keys = {
        "node": monotonically_increasing_id(),
        "group": xxhash64("label", size(vector)),
        "digest": _vector_digest(),
    }
    return (
        df.filter(isnotnull("label") & is_valid)
        .groupBy("label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(keys)
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector. Spark's hash skips nulls, so a null flag and the size are included."""
    values = isnull("label"), "label", size("embedding"), "embedding"
    return struct(
        *(xxhash64(lit(seed), *values).alias(f"half_{seed}") for seed in (1, 2))
    )


def _fit_quantiser(
    nodes: DataFrame,
    min_cosine: float,
    recall: float,
    training_rows: int,
    list_rows: int,
) -> Quantiser | None:
    """Train an index sized for the largest group of comparable vectors, or return ``None`` if there are no vectors."""
    groups = nodes.groupBy("group").agg(
        count("*").alias("size"), F.max(size("embedding")).alias("width")
    )
    max_group_size, width = groups.agg(F.max("size"), F.max("width")).first()
    if not max_group_size:
        return None
    sample_table = sample_rows(
        nodes.select("embedding"), "embedding", training_rows
    ).toArrow()
    sample = _normalise_vectors(
        sample_table["embedding"].combine_chunks(),
        -(-width // SUBSPACE_WIDTH) * SUBSPACE_WIDTH,
    )
    return Quantiser.fit(
        sample,
        max(math.isqrt(max_group_size), -(-max_group_size // list_rows)),
        min_cosine,
        recall,
    )


@staged
def _search_neighbours(
    nodes: DataFrame, quantiser: Quantiser | None, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return rows of ``node``, a ``root`` in its component, and ``partners``, a partial neighbour count to sum per node."""
    if quantiser is None:
        return nodes.select(
            "node", col("node").alias("root"), col("copies").alias("partners")
        )
    vectors = repartition_small_input(nodes.select("node", "group", "embedding"))
    tiles = _assign_tiles(
        stage(map_batches(vectors, partial(_encode, quantiser), _ENCODED_SCHEMA)),
        block_rows,
    )

    # Process the lists in waves so that shuffle disk usage does not grow with the number of probes.
    num_waves = -(-quantiser.probes // _PROBES_PER_WAVE)
    wave_id = pmod(xxhash64("group", "list"), lit(num_waves))
    filter_fn = partial(_filter_candidates, quantiser, min_cosine)
    candidates = union_all(
        [
            stage(
                map_groups(
                    tiles.filter(wave_id == wave),
                    _TILE_KEY_COLUMNS,
                    filter_fn,
                    _TILE_ENTRY_SCHEMA,
                )
            )
            for wave in range(num_waves)
        ]
    )
    candidate_vectors = candidates.join(
        bloom_prefilter(
            nodes.select("node", "copies", "embedding"), candidates, ["node"]
        ),
        "node",
    )
    verify_fn = partial(_verify_candidates, quantiser.width, min_cosine)
    return map_groups(
        candidate_vectors,
        _TILE_KEY_COLUMNS,
        verify_fn,
        "node long, root long, partners long",
    )


def _assign_tiles(encoded_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign each vector to tiles, as a query in every list it probes and as a member of its home list."""
    home_list = col("lists")[0]
    probes = encoded_df.select(
        "*", home_list.alias("home"), explode("lists").alias("list")
    )
    is_home_list = col("list") == col("home")
    counts = probes.groupBy("group", "list").agg(
        count("*").alias("queries"), count_if(is_home_list).alias("members")
    )
    # Every member also probes its home list, so a list with only one query has no pairs to compare.
    active_lists = stage(counts.filter((col("members") > 0) & (col("queries") > 1)))
    is_member = col("member")

    def assign_blocks(count_column: str, block_size: int, replicate: Column) -> Column:
        num_blocks = ceil(col(count_column) / block_size)
        hashed_block = array(pmod(xxhash64("node"), num_blocks))
        return explode(
            when(replicate, sequence(lit(0).cast("long"), num_blocks - 1)).otherwise(
                hashed_block
            )
        )

    return (
        lookup_join(probes, active_lists, ["group", "list"])
        .withColumn(
            "member",
            explode(when(is_home_list, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn(
            "query_block",
            assign_blocks(
                "queries", block_rows * _QUERY_BLOCK_FACTOR, replicate=is_member
            ),
        )
        .withColumn(
            "member_block", assign_blocks("members", block_rows, replicate=~is_member)
        )
        .withColumns(
            {name: when(is_member, col(name)) for name in ("lists", "codes", "error")}
        )
        .select(
            *_TILE_ENTRY_COLUMNS,
            "codes",
            "error",
            when(~is_member, col("rounded")).alias("rounded"),
        )
    )


def _normalise_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Return the vectors as L2-normalised double-precision rows, zero-padded to ``width``."""
    vectors = np.zeros((len(column), width))
    lengths = pc.list_value_length(column).to_numpy()
    vectors.ravel()[
        ranges(np.arange(len(column)) * width, lengths)
    ] = column.flatten().to_numpy()
    # Scale by the largest component first to avoid overflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encode(quantiser: Quantiser, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    def get_row_offsets(matrix: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(np.full(len(matrix), matrix.shape[1]))

    def to_binary(matrix: np.ndarray) -> pa.Array:
        return ByteStringArray(
            matrix.ravel().view(np.uint8), get_row_offsets(matrix)
        ).to_arrow()

    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            vectors = _normalise_vectors(chunk["embedding"], quantiser.width)
            list_ids, codes, errors = quantiser.encode(vectors)
            probed_lists = pa.LargeListArray.from_arrays(
                get_row_offsets(list_ids), list_ids.ravel()
            )
            yield [
                chunk["node"],
                chunk["group"],
                probed_lists,
                to_binary(codes),
                errors,
                to_binary(quantise_to_int8(vectors)),
            ]


def _iter_tile_batches(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield the member row indices and batched query row indices of each tile that has both."""
    is_member = tiles["member"].to_numpy(zero_copy_only=False)
    for start, end in pairwise(
        find_segment_offsets(
            *(tiles[key].to_numpy() for key in _TILE_KEY_COLUMNS)
        ).tolist()
    ):
        members, queries = (
            start + np.flatnonzero(mask)
            for mask in (is_member[start:end], ~is_member[start:end])
        )
        if len(members) and len(queries):
            yield members, [
                queries[i : i + _ROWS_PER_BATCH]
                for i in range(0, len(queries), _ROWS_PER_BATCH)
            ]


def _filter_candidates(
    quantiser: Quantiser, min_cosine: float, tiles: pa.RecordBatch
) -> Iterator[list]:
    """Keep the tile entries that could match another vector, based on approximate PQ distances."""
    nodes, list_ids, errors = (
        tiles[name].to_numpy(zero_copy_only=False) for name in ("node", "list", "error")
    )
    codes, code_rows = _to_byte_matrix(tiles["codes"], len(quantiser.codebooks))
    quantised, quantised_rows = _to_byte_matrix(tiles["rounded"], quantiser.width)
    is_candidate = np.zeros(len(tiles), bool)
    for members, query_batches in _iter_tile_batches(tiles):
        for queries in query_batches:
            vectors, query_errors = from_bytes(
                quantised[quantised_rows[queries]].view(np.int8)
            )
            distances = quantiser.squared_distances(
                vectors, list_ids[members[0]], codes[code_rows[members]]
            )
            # Widen the threshold by both quantisation errors; by the triangle inequality, no true match is dropped.
            thresholds = (
                np.square(
                    math.sqrt(2 - 2 * min_cosine)
                    + errors[members, None]
                    + query_errors.max()
                )
                + _TOLERANCE
            )
            is_near = (distances <= thresholds) & (
                nodes[members, None] != nodes[queries]
            )
            is_candidate[members] |= is_near.any(axis=1)
            is_candidate[queries] = is_near.any(axis=0)
    yield tiles.select(_TILE_ENTRY_COLUMNS).filter(is_candidate).columns


def _to_byte_matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-null binary values as a byte matrix, and the matrix row index of each input row."""
    values = ByteStringArray.of(column)
    return values.data.reshape(-1, width), values.offsets[:-1] // width


def _verify_candidates(
    width: int, min_cosine: float, tiles: pa.RecordBatch
) -> Iterator[list]:
    """Match candidates by exact cosine similarity, yielding each matched node's smallest reachable node and neighbour count."""
    nodes, copy_counts, home_lists = (
        tiles[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors = _normalise_vectors(tiles["embedding"], width)
    roots = nodes.copy()
    neighbour_counts = np.zeros(len(tiles), np.int64)
    for members, query_batches in _iter_tile_batches(tiles):
        rows = np.concatenate([members, *query_batches])
        tile_nodes = np.unique(nodes[rows])
        labels = np.arange(len(tile_nodes))
        probed_lists = tiles["lists"].take(members).flatten().to_numpy()
        for queries in query_batches:
            # If two vectors probe each other's lists, count the pair only once, with the smaller node as the query.
            is_eligible = (nodes[queries] < nodes[members, None]) | ~_rows_contain(
                probed_lists.reshape(len(members), -1), home_lists[queries]
            )
            is_match = is_eligible & (
                vectors[members] @ vectors[queries].T >= min_cosine
            )
            neighbour_counts[members] += is_match @ copy_counts[queries]
            neighbour_counts[queries] = copy_counts[members] @ is_match
            endpoints = (
                np.searchsorted(tile_nodes, nodes[side])[idx]
                for side, idx in zip((members, queries), np.nonzero(is_match))
            )
            labels = merge_components(labels, *endpoints)
        roots[rows] = tile_nodes[labels[np.searchsorted(tile_nodes, nodes[rows])]]
    yield [values[neighbour_counts > 0] for values in (nodes, roots, neighbour_counts)]


def _rows_contain(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a boolean mask whose element ``[i, j]`` is true if row ``i`` of ``matrix`` contains ``values[j]``."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    positions = np.searchsorted(unique_values, matrix)
    is_found = unique_values.take(positions, mode="clip") == matrix
    contains = np.zeros((len(matrix), len(unique_values)), bool)
    contains[np.nonzero(is_found)[0], positions[is_found]] = True
    return contains[:, inverse]
