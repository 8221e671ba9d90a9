"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

Based on Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011: each vector is assigned
to the inverted list of its nearest centroid, and its residual is encoded as one byte per low-dimensional subspace.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4

_CODEWORDS = 256
_KMEANS_ITERATIONS = 6
_TRAINING_ROWS_PER_CENTROID = 16
_CALIBRATION_PAIRS = 4096
_MIN_CALIBRATION_ROWS = 16
_BATCH_ROWS = 512


@dataclass(frozen=True)
class InvertedLists:
    """Coarse quantiser with one inverted list per combination of the subvector ``centroids``.

    The sample size limits how many centroids can be trained, but their Cartesian product scales to any table size
    (Babenko and Lempitsky, "The Inverted Multi-Index", 2012). With one subvector this is an ordinary k-means index.
    """

    centroids: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> InvertedLists:
        """Train approximately ``n_lists`` lists, using as few subvectors as the sample size allows."""
        max_centroids = max(2, len(sample) // _TRAINING_ROWS_PER_CENTROID)
        n_parts = min(
            max(1, math.ceil(math.log(n_lists, max_centroids))), sample.shape[1]
        )
        centroids_per_part = math.ceil(n_lists ** (1 / n_parts))
        return cls(
            [
                np.unique(_kmeans(part, centroids_per_part), axis=0)
                for part in np.array_split(sample, n_parts, axis=1)
            ]
        )

    def __len__(self) -> int:
        return math.prod(map(len, self.centroids))

    def centres(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the full-dimensional centroid of each list in ``list_ids``."""
        centroid_ids = np.unravel_index(list_ids, list(map(len, self.centroids)))
        return np.hstack(
            [centroids[ids] for centroids, ids in zip(self.centroids, centroid_ids)]
        )

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each vector's ``k`` nearest lists, closest first, without an exhaustive search."""
        return np.concatenate(
            [self._nearest(batch, k) for batch in _split_batches(vectors)]
        )

    def _nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        distances = np.zeros((len(vectors), 1))
        list_ids = np.zeros((len(vectors), 1), np.int64)
        for part, centroids in zip(
            np.array_split(vectors, len(self.centroids), axis=1), self.centroids
        ):
            part_distances, centroid_ids = _smallest_k(
                _partial_squared_distances(part, centroids), k
            )
            # Pairing the i-th best candidate with this subvector's j-th best ranks i * j at best, so prune beyond k.
            left, right = np.nonzero(
                np.outer(
                    np.arange(distances.shape[1]) + 1,
                    np.arange(centroid_ids.shape[1]) + 1,
                )
                <= k
            )
            distances, top_k = _smallest_k(
                distances[:, left] + part_distances[:, right], k
            )
            list_ids = np.take_along_axis(list_ids, left[top_k], axis=1) * len(
                centroids
            )
            list_ids += np.take_along_axis(centroid_ids, right[top_k], axis=1)
        return list_ids


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ model: the coarse ``lists``, one codebook per subspace, and the number of ``probes`` per search."""

    lists: InvertedLists
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, min_cosine: float, recall: float
    ) -> Quantiser:
        """Train on shuffled unit vectors, with enough probes to reach ``recall`` for pairs at exactly ``min_cosine``.

        The probe count is calibrated on a quarter of the sample that is held out from coarse quantiser training.
        """
        n_held_out = len(sample) // 4
        coarse = InvertedLists.fit(sample[n_held_out:], n_lists)
        residuals = _split_subspaces(
            sample - coarse.centres(coarse.nearest(sample, 1)[:, 0])
        )
        codebooks = np.array(
            [_kmeans(part, _CODEWORDS) for part in residuals.astype(np.float32)]
        )
        return cls(
            coarse,
            codebooks,
            _calibrate_probes(sample[:n_held_out], coarse, min_cosine, recall),
        )

    @property
    def width(self) -> int:
        return len(self.codebooks) * SUBSPACE_WIDTH

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest list ids (assigned list first), PQ codes and L2 reconstruction error."""
        list_ids = self.lists.nearest(vectors, self.probes)
        residuals = _split_subspaces(
            vectors - self.lists.centres(list_ids[:, 0])
        ).astype(np.float32)
        codes = np.array(
            [
                _nearest(part, codebook)
                for part, codebook in zip(residuals, self.codebooks)
            ]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.sqrt(np.square(residuals - decoded).sum(axis=(0, 2))),
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return the squared asymmetric distances from a list's encoded vectors (rows) to raw queries (columns).

        The dot products of each query's residual with all codewords are precomputed, so each pair costs one
        table lookup per subspace.
        """
        residuals = (queries - self.lists.centres(np.array([list_id]))).astype(
            np.float32
        )
        decoded = self.codebooks[np.arange(len(self.codebooks)), codes]
        distances = np.square(decoded).sum(axis=(1, 2))[:, None] + np.square(
            residuals
        ).sum(axis=1)
        for part, codebook, part_codes in zip(
            _split_subspaces(-2 * residuals), self.codebooks, codes.T
        ):
            distances += (codebook @ part.T).take(part_codes, axis=0)
        return distances


def quantise_to_int8(vectors: np.ndarray) -> np.ndarray:
    """Scale and round each vector to int8, preserving its direction but not its magnitude."""
    return np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(
        np.int8
    )


def from_bytes(quantised: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dequantise the output of ``quantise_to_int8``, returning unit vectors and an L2 error bound for each."""
    norms = np.linalg.norm(quantised.astype(np.float32), axis=1)
    # The rounding error is at most 0.5 per component, and normalising at most doubles the relative error.
    return quantised / norms[:, None], math.sqrt(quantised.shape[1]) / norms


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)


def _split_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, len(points) // _BATCH_ROWS + 1)


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distances to the centroids, minus each point's squared norm."""
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    return distances


def _smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(values, axis=1)[:, :k]
    return np.take_along_axis(values, indices, axis=1), indices


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _partial_squared_distances(batch, centroids).argmin(axis=1)
            for batch in _split_batches(points)
        ]
    )


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.array(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        ).T
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _calibrate_probes(
    sample: np.ndarray, lists: InvertedLists, min_cosine: float, recall: float
) -> int:
    """Return the smallest probe count that reaches ``recall`` on synthetic pairs with similarity ``min_cosine``."""
    # The sample is too small to estimate recall, so probe every list.
    if len(sample) < _MIN_CALIBRATION_ROWS:
        return len(lists)
    vectors, targets = sample[
        np.random.default_rng(0).integers(len(sample), size=(2, _CALIBRATION_PAIRS))
    ]
    orthogonal = targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    rotated = min_cosine * vectors + np.sqrt(1 - min_cosine**2) * orthogonal
    max_probes = 16
    while True:
        a_lists = lists.nearest(vectors, max_probes)
        b_lists = lists.nearest(rotated, max_probes)
        recall_at_k = np.logical_or.accumulate(
            (a_lists == b_lists[:, :1]) | (b_lists == a_lists[:, :1]), axis=1
        ).mean(axis=0)
        if recall_at_k[-1] >= recall:
            return int(np.argmax(recall_at_k >= recall)) + 1
        max_probes *= 2
