"""Product quantization to one byte per subvector, with codebooks fitted on all rows by k-means (Lloyd's algorithm).

Components are converted to the integers ``floor(scale * x)``, so sums are exact and the result is independent
of partitioning. Each iteration is one scan: a task assigns blocks of subvectors to centroids with ``dual_tree``
and emits one sum and count per centroid. Vectors are never shuffled, and only the codebooks reach the driver.

Input rows have a ``vec_id`` and an ``embedding``. Rows whose vector is null or contains a null or non-finite
component are dropped. Duplicate rows are each counted. Vectors are zero-padded to the maximum length, rounded
up to a multiple of ``parts``, so an empty vector becomes the zero vector.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    greatest,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadcheck.llm import dual_tree
from loadcheck.llm.arrays import ByteStringArray
from loadcheck.llm.frames import map_batches, stage, unpack_documents
from loadcheck.operators.joins import lookup_join
from loadcheck.runtime import repartition_small_input

# Maximum number of rows whose subvectors are indexed in one tree.
_BLOCK_ROWS = 1 << 14
# Number of id hash buckets. The per-bucket minimums give an upper bound on the ids of the initial centroids.
_ID_GROUPS = 4096


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for vectors multiplied by ``scale``; ``entries`` has axes (subspace, centroid, dimension)."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """The SHA-256 digest of all components, serialized as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index per subspace and its squared quantization error."""
        codes = []
        errors = np.zeros(len(column), np.int64)
        for subvectors, centroids in zip(self.parts_of(column), self.entries):
            codes.append(dual_tree.assign_nearest(subvectors, centroids).nearest)
            errors += dual_tree.squared_norms(subvectors - centroids[codes[-1]])
        return np.column_stack(codes).astype(np.uint8), errors

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale

    def parts_of(self, column: pa.Array) -> np.ndarray:
        """Split vectors into integer subvectors with axes (subspace, row, dimension).

        Raises ``ValueError`` if a vector is too long or squared distances could overflow.
        """
        parts, _, subvector_dim = self.entries.shape
        lengths = pc.list_value_length(column).to_numpy()
        values = np.floor(
            pc.list_flatten(column).to_numpy().astype(np.float64) * self.scale
        )
        if lengths.max(initial=0) > parts * subvector_dim:
            raise ValueError(
                f"the codebooks are for vectors of at most {parts * subvector_dim} components"
            )
        if np.abs(values).max(initial=0) >= math.isqrt(
            2**61 // (parts * subvector_dim)
        ):
            raise ValueError(
                f"at scale {self.scale}, the squared distances of these vectors do not fit 64 bits"
            )
        padded = np.zeros((len(column), parts * subvector_dim), np.int64)
        padded[np.arange(parts * subvector_dim) < lengths[:, None]] = values
        return np.ascontiguousarray(
            padded.reshape(len(column), parts, subvector_dim).swapaxes(0, 1)
        )


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Fit ``entries`` centroids in each of ``parts`` subspaces with ``rounds`` iterations of k-means.

    Centroids are initialized from the vectors with the smallest ids, with null ids last and ties broken by
    vector. Each iteration sets a centroid to the floored mean of its subvectors; empty clusters keep their
    centroid. A table with fewer than ``entries`` rows yields one centroid per row, so an empty table yields none.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError("there must be at least one part, and from 1 to 256 entries")
    valid_vectors = _filter_valid_vectors(vectors).select("vec_id", "embedding")
    codebooks = _init_codebooks(valid_vectors, parts, entries, scale)
    for _ in range(rounds if codebooks.entries.size else 0):
        codebooks = _update_codebooks(
            repartition_small_input(valid_vectors.select("embedding")), codebooks
        )
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (squared quantization error in scaled integer units)."""
    df = repartition_small_input(_filter_valid_vectors(vectors)).select(
        struct("*").alias("doc"), "embedding"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            codes, errors = codebooks.encode(block[1])
            packed = ByteStringArray(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            ).to_arrow()
            yield pa.record_batch(
                {"doc": block[0], "code": packed.cast(pa.binary()), "error": errors}
            )

    encoded = df.mapInArrow(
        encode_batches,
        StructType([df.schema["doc"], *StructType.fromDDL("code binary, error long")]),
    )
    return unpack_documents(encoded, code=col("code"), error=col("error"))


def with_label_error(encoded: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` per ``label``. Null labels form one group."""
    df = stage(encoded.select(struct("*").alias("doc"), "label", "error"))
    totals = stage(df.groupBy("label").agg(F.sum("error").alias("total")))
    return unpack_documents(
        lookup_join(df, totals, ["label"]), label_error=col("total")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # array_contains returns null, not false, on a miss in an array with a null, so those rows are dropped too.
    non_finite_checks = [
        array_contains("embedding", value) for value in (math.nan, math.inf, -math.inf)
    ]
    return vectors.filter(~greatest(*non_finite_checks))


def _init_codebooks(
    vectors: DataFrame, parts: int, entries: int, scale: int
) -> Codebooks:
    """Initialize centroids from the vectors with the smallest ids.

    Prefiltering by an upper bound on those ids avoids having every task send its own top-k rows.
    """
    buckets = vectors.groupBy(pmod(xxhash64("vec_id"), lit(_ID_GROUPS)))
    bucket_stats = buckets.agg(
        F.min("vec_id").alias("least"), F.max(size("embedding")).alias("length")
    ).collect()
    min_ids = sorted(
        bucket.least for bucket in bucket_stats if bucket.least is not None
    )
    candidates = (
        vectors
        if len(min_ids) < entries
        else vectors.filter(col("vec_id") <= min_ids[entries - 1])
    )
    seed_rows = candidates.orderBy(asc_nulls_last("vec_id"), "embedding").take(entries)
    subvector_dim = max([1, *(-(-bucket.length // parts) for bucket in bucket_stats)])
    template = Codebooks(np.zeros((parts, 0, subvector_dim), np.int64), scale)
    return replace(
        template,
        entries=template.parts_of(
            pa.array([row[1] for row in seed_rows], pa.list_(pa.float64()))
        ),
    )


def _update_codebooks(embeddings: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. Each cluster's totals are its per-dimension sums followed by its size."""
    parts, num_centroids, subvector_dim = codebooks.entries.shape

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = np.zeros((parts, num_centroids, subvector_dim + 1), np.int64)
        for block in _iter_blocks(batches):
            for subspace, subvectors in enumerate(codebooks.parts_of(block[0])):
                assignment = dual_tree.assign_nearest(
                    subvectors, codebooks.entries[subspace]
                )
                totals[subspace] += np.column_stack(
                    [
                        assignment.sums,
                        np.bincount(assignment.nearest, minlength=num_centroids),
                    ]
                )
        slots = np.flatnonzero(totals)
        yield [slots, totals.ravel()[slots]]

    aggregated = (
        map_batches(embeddings, aggregate_partition, "slot long, total long")
        .groupBy("slot")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros((parts, num_centroids, subvector_dim + 1), np.int64)
    totals.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BLOCK_ROWS)
    )
