"""Test dual-tree assignment and codebook fitting against brute-force nearest-centroid search."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loadcheck.llm import dual_tree, queries
from loadcheck.llm.vector_codes import encode_vectors, fit_codebooks, with_label_error
from loadcheck.runtime import create_small_df
from tests.llm.corpus import sha256
from tests.support import assert_rows_equal, write_parquet_file

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids[None]).sum(axis=2)


def reference_lloyd_quantization(rows) -> list[tuple]:
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    subspaces = np.hsplit(
        np.array([[math.floor(1024 * x) for x in row[1]] for row in rows]), 4
    )
    codebooks = [points[:256].copy() for points in subspaces]
    for points, codebook in zip(subspaces, codebooks):
        for _ in range(4):
            nearest = distances(points, codebook).argmin(axis=1)
            for cluster_id in set(nearest):
                codebook[cluster_id] = points[nearest == cluster_id].sum(
                    axis=0
                ) // np.sum(nearest == cluster_id)
    final_distances = np.array(
        [distances(points, codebook) for points, codebook in zip(subspaces, codebooks)]
    )
    codes = final_distances.argmin(axis=2).T.tolist()
    errors = final_distances.min(axis=2).sum(axis=0).tolist()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    digest = sha256(
        ",".join(
            str(value)
            for codebook in codebooks
            for centroid in codebook
            for value in centroid
        )
    )
    encoded_rows = zip(rows, codes, errors)
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded_rows
    ]


def run_vector_compression(spark, data_dir, rows):
    write_parquet_file(data_dir / "embeddings.parquet", rows, EMBEDDINGS_SCHEMA)
    return queries.compressed_vectors(spark, str(data_dir))


@settings(deadline=None, max_examples=150)
@given(
    st.integers(1, 700),
    st.integers(1, 70),
    st.integers(1, 5),
    st.sampled_from([1, 3, 1000, 10**8]),
    st.integers(0),
)
def test_dual_tree_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    num_points, num_centroids, dim, spread, seed
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-spread, spread, (size, dim))
        for size in (num_points, num_centroids)
    )
    result = dual_tree.assign_nearest(points, centroids)
    nearest = distances(points, centroids).argmin(axis=1)
    assert result.nearest.tolist() == nearest.tolist()
    assert result.sums.tolist() == [
        points[nearest == cluster_id].sum(axis=0).tolist()
        for cluster_id in range(num_centroids)
    ]


def test_clustered_points_are_assigned_without_pointwise_distances():
    centroids = 1000 * np.array([(x, y) for x in range(8) for y in range(8)])
    points = np.repeat(centroids, 256, axis=0) + np.random.default_rng(0).integers(
        -9, 9, (64 * 256, 2)
    )
    result = dual_tree.assign_nearest(points, np.vstack([centroids, centroids]))
    assert (result.nearest.tolist(), result.distances) == (
        np.repeat(np.arange(64), 256).tolist(),
        0,
    )


@pytest.mark.parametrize("count", [5, 1500])
def test_query_matches_reference_lloyd(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    vectors = (rng.integers(-9, 9, (count, 8)) / 2048).tolist()
    rows = [
        (int(i) - 40, vector, [None, 1, 2][i % 3])
        for i, vector in zip(rng.permutation(count), vectors)
    ]
    invalid_vectors = [
        None,
        *(
            [invalid_value] + [0.0] * 7
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows += [(-99, vector, 1) for vector in invalid_vectors] + [
        (None, [3.5] * 8, 7),
        (-40, [-1.0] * 8, 1),
        *[rows[0]] * 3,
    ]
    assert_rows_equal(
        run_vector_compression(spark, tmp_path, rows),
        reference_lloyd_quantization(rows),
    )


def test_query_matches_reference_lloyd_on_sample_data(spark, sample_tables):
    rows = [tuple(row.values()) for row in sample_tables.rows("embeddings")]
    assert_rows_equal(
        queries.compressed_vectors(spark, sample_tables.folder),
        reference_lloyd_quantization(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_result_is_empty_without_valid_vectors(spark, tmp_path, rows):
    assert run_vector_compression(spark, tmp_path, rows).isEmpty()


def test_pads_short_vectors_and_replaces_conflicting_columns(spark):
    vectors_df = create_small_df(
        spark,
        [(1, [1.0, 2.0, -0.25], 1), (2, [], 1), (3, [1.0], None)],
        EMBEDDINGS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("own") for name in ("Code", "ERROR", "label_error", "doc", "total")}
    )
    codebooks = fit_codebooks(vectors_df, parts=2, entries=2, rounds=1, scale=2)
    assert codebooks.entries.tolist() == [[[2, 4], [1, 0]], [[-1, 0], [0, 0]]]
    assert codebooks.decode(b"\0\0").tolist() == [1, 2, -0.5, 0]
    encoded_df = with_label_error(encode_vectors(vectors_df, codebooks)).select(
        "code", "error", "label_error", "doc", "total"
    )
    assert_rows_equal(
        encoded_df,
        [
            (b"\0\0", 0, 1, "own", "own"),
            (b"\1\1", 1, 1, "own", "own"),
            (b"\1\1", 1, 1, "own", "own"),
        ],
    )


def test_fit_codebooks_raises_on_distance_overflow(spark):
    with pytest.raises(ValueError, match="do not fit 64 bits"):
        fit_codebooks(create_small_df(spark, [(1, [1e30] * 4, 1)], EMBEDDINGS_SCHEMA))
