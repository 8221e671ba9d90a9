"""Exact nearest-centroid assignment for integer points, using a dual-tree traversal of points and centroids.

This follows Curtin, "A dual-tree algorithm for fast k-means clustering with large k", 2017, with the
cached sums from Kanungo et al., "An efficient k-means clustering algorithm", 2002. Distance bounds are
vectorised over all node pairs at each depth. Distances use integer arithmetic, so rounding cannot affect ties.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loadcheck.llm.arrays import (
    ranges,
    offsets_to_segment_ids,
    find_segment_offsets,
    segment_sums,
)

_LEAF_SIZE = 64


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one tree depth: their offsets into the sorted points, bounding boxes and cached sums."""

    offsets: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class KDTree:
    """A balanced k-d tree. Node ``i`` has children ``2i`` and ``2i + 1``; ``order`` sorts the points."""

    order: np.ndarray
    levels: list[TreeLevel]

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        """Build a tree by halving all nodes along their widest dimension until none exceeds ``leaf_size`` points."""
        order, levels = np.arange(len(points)), []
        while True:
            offsets = len(points) * np.arange(2 ** len(levels) + 1) >> len(levels)
            sorted_points = points[order]
            low = np.minimum.reduceat(sorted_points, offsets[:-1])
            high = np.maximum.reduceat(sorted_points, offsets[:-1])
            levels.append(
                TreeLevel(offsets, low, high, segment_sums(sorted_points, offsets))
            )
            if levels[-1].sizes.max() <= leaf_size:
                return cls(order, levels)
            node_ids = offsets_to_segment_ids(offsets)
            split_coords = sorted_points[
                np.arange(len(points)), (high - low).argmax(axis=1)[node_ids]
            ]
            order = order[np.lexsort((split_coords, node_ids))]


@dataclass(frozen=True)
class Assignment:
    """Each point's ``nearest`` centroid, the ``sums`` of each centroid's points, and the number of ``distances`` computed."""

    nearest: np.ndarray
    sums: np.ndarray
    distances: int


def assign_nearest(points: np.ndarray, centroids: np.ndarray) -> Assignment:
    """Assign each point to its nearest centroid by squared Euclidean distance, breaking ties by lowest index."""
    # Deduplicate centroids: only the first copy can be selected, and the rest would stop nodes from being resolved.
    unique_indices = np.unique(centroids, axis=0, return_index=True)[1]
    point_tree = KDTree.of(points, _LEAF_SIZE)
    centroid_tree = KDTree.of(centroids[unique_indices], 1)
    centroid_order = unique_indices[centroid_tree.order]
    nearest = np.empty(len(points), np.int64)
    sums = np.zeros_like(centroids)

    query_nodes = ref_nodes = np.zeros(1, np.int64)
    query_level = point_tree.levels[0]
    ref_level = centroid_tree.levels[0]
    for depth in range(1, max(len(point_tree.levels), len(centroid_tree.levels))):
        if depth < len(point_tree.levels):
            query_level = point_tree.levels[depth]
            query_nodes, ref_nodes = _expand_node_pairs(
                query_nodes, ref_nodes, query_level
            )
        if depth < len(centroid_tree.levels):
            ref_level = centroid_tree.levels[depth]
            ref_nodes, query_nodes = _expand_node_pairs(
                ref_nodes, query_nodes, ref_level
            )
        query_nodes, ref_nodes = _prune_node_pairs(
            query_nodes, query_level, ref_nodes, ref_level
        )
        is_resolved = (
            np.bincount(query_nodes, ref_level.sizes[ref_nodes])[query_nodes] == 1
        )
        resolved = query_nodes[is_resolved]
        centroid_ids = centroid_order[ref_level.offsets[ref_nodes[is_resolved]]]
        point_ids = point_tree.order[
            ranges(query_level.offsets[resolved], query_level.sizes[resolved])
        ]
        nearest[point_ids] = np.repeat(centroid_ids, query_level.sizes[resolved])
        np.add.at(sums, centroid_ids, query_level.sums[resolved])
        query_nodes = query_nodes[~is_resolved]
        ref_nodes = ref_nodes[~is_resolved]

    candidates = centroid_order[ref_level.offsets[ref_nodes]]
    leaf_order = np.lexsort((candidates, query_nodes))
    query_nodes = query_nodes[leaf_order]
    candidates = candidates[leaf_order]
    norms = squared_norms(centroids)
    for start, end in pairwise(find_segment_offsets(query_nodes)):
        point_ids = point_tree.order[
            query_level.offsets[query_nodes[start]] : query_level.offsets[
                query_nodes[start] + 1
            ]
        ]
        leaf_candidates = candidates[start:end]
        nearest[point_ids] = leaf_candidates[
            (
                norms[leaf_candidates]
                - 2 * points[point_ids] @ centroids[leaf_candidates].T
            ).argmin(axis=1)
        ]
        np.add.at(sums, nearest[point_ids], points[point_ids])
    return Assignment(nearest, sums, int(query_level.sizes[query_nodes].sum()))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def _expand_node_pairs(
    nodes: np.ndarray, paired_nodes: np.ndarray, child_level: TreeLevel
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the first node of each pair with its non-empty children."""
    children = np.concatenate([2 * nodes, 2 * nodes + 1])
    paired_nodes = np.tile(paired_nodes, 2)
    is_nonempty = child_level.sizes[children] > 0
    return children[is_nonempty], paired_nodes[is_nonempty]


def _prune_node_pairs(
    query_nodes: np.ndarray,
    query_level: TreeLevel,
    ref_nodes: np.ndarray,
    ref_level: TreeLevel,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs whose minimum bounding-box distance exceeds the tightest upper bound for the same query node."""
    gap_above = ref_level.low[ref_nodes] - query_level.high[query_nodes]
    gap_below = query_level.low[query_nodes] - ref_level.high[ref_nodes]
    lower_bounds = squared_norms(np.maximum(np.maximum(gap_above, gap_below), 0))
    upper_bounds = np.full(len(query_level.low), np.iinfo(np.int64).max)
    np.minimum.at(
        upper_bounds, query_nodes, squared_norms(np.minimum(gap_above, gap_below))
    )
    is_candidate = lower_bounds <= upper_bounds[query_nodes]
    return query_nodes[is_candidate], ref_nodes[is_candidate]
