"""A factorisation machine that scores documents for quality (Rendle, "Factorization Machines", 2010).

Each pairwise feature interaction is the dot product of two low-rank factor vectors. The sum over all pairs
equals (square of the sum - sum of the squares) / 2, so scoring is linear in a document's feature count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, struct

from loadcheck.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from loadcheck.llm.frames import append_columns, sample_rows, stage
from loadcheck.llm.quality_features import (
    SparseFeatures,
    extract_features,
    metadata_slots,
    slot_count,
)
from loadcheck.runtime import repartition_small_input

# Small training sets run extra epochs to reach this many gradient steps.
_MIN_STEPS = 600
_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3
_FACTOR_INIT_SCALE = 0.01
# Initial value of the Adagrad accumulators, so a feature seen only once does not get a full-size update.
_INITIAL_ACCUMULATOR = 1e-3


@dataclass
class FactorisationMachine:
    """A model with a global ``bias``, plus a linear weight and a latent factor vector per feature slot."""

    metadata: Sequence[str]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the sum of its factor vectors, scaled by feature value."""
        scaled_factors = self.factors[features.slots] * features.values[:, None].astype(
            np.float32
        )
        factor_sums = segment_sums(scaled_factors, features.offsets).astype(float)
        feature_terms = (
            self.weights[features.slots] * features.values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        return (
            self.bias
            + segment_sums(feature_terms, features.offsets)
            + np.square(factor_sums).sum(axis=1) / 2,
            factor_sums,
        )

    def train(
        self,
        features: SparseFeatures,
        targets: np.ndarray,
        epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimise logistic loss with mini-batch Adagrad, applying weight decay to the parameters each batch uses."""
        weight_accumulator = np.full_like(self.weights, _INITIAL_ACCUMULATOR)
        factor_accumulator = np.full_like(self.factors, _INITIAL_ACCUMULATOR)
        epochs = max(epochs, math.ceil(_MIN_STEPS * _BATCH_ROWS / len(targets)))
        order = np.concatenate([rng.permutation(len(targets)) for _ in range(epochs)])
        for batch_indices in np.split(
            order, range(_BATCH_ROWS, len(order), _BATCH_ROWS)
        ):
            batch = features.take(batch_indices)
            margins, factor_sums = self.margins(batch)
            rows = offsets_to_segment_ids(batch.offsets)
            gradients = (
                (_sigmoid(margins) - targets[batch_indices])[rows]
                * batch.values
                / _BATCH_ROWS
            )
            slots, inverse = np.unique(batch.slots, return_inverse=True)
            # A factor's gradient is proportional to the sum of the other features' scaled factors.
            other_sums = (
                factor_sums[rows] - self.factors[batch.slots] * batch.values[:, None]
            )
            factor_gradients = np.column_stack(
                [
                    np.bincount(inverse, gradients * other_sum)
                    for other_sum in other_sums.T
                ]
            )
            _adagrad_update(
                self.weights, weight_accumulator, slots, np.bincount(inverse, gradients)
            )
            _adagrad_update(self.factors, factor_accumulator, slots, factor_gradients)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    rank: int = 4,
    epochs: int = 4,
) -> FactorisationMachine:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_rows`` ids are sampled by hash, and only their features are collected to the driver. Training
    runs for at least ``epochs`` epochs. Null ids and labels are ignored, labels are averaged per id, and
    documents are deduplicated by id. If there are no labelled documents, every score is 0.5.
    """
    targets = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sampled_targets = stage(sample_rows(targets, "doc_id", max_rows))
    slots = [
        slot.alias(f"slot_{i}") for i, slot in enumerate(metadata_slots(docs, metadata))
    ]
    inputs = docs.select("doc_id", "text", *slots)
    examples = inputs.join(broadcast(sampled_targets), "doc_id").groupBy(
        "doc_id", "target"
    )
    examples = examples.agg(F.min(struct(*inputs.columns[1:])).alias("row")).select(
        "doc_id", "target", "row.*"
    )
    schema = "slots array<int>, values array<float>"
    examples_with_features = append_columns(
        examples, inputs.columns[1:], _build_feature_arrays, schema
    )
    table = examples_with_features.drop("text").toArrow().sort_by("doc_id")

    num_slots = slot_count(metadata)
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        list(metadata),
        0.0,
        np.zeros(num_slots, np.float32),
        np.zeros((num_slots, rank), np.float32),
    )
    if len(table):
        features = SparseFeatures(
            lengths_to_offsets(pc.list_value_length(table["slots"]).to_numpy()),
            *(pc.list_flatten(table[name]).to_numpy() for name in ("slots", "values")),
        )
        targets = table["target"].to_numpy()
        model.bias = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
        active_slots = np.flatnonzero(np.bincount(features.slots))
        model.factors[active_slots] = rng.normal(
            0, _FACTOR_INIT_SCALE, (len(active_slots), rank)
        )
        model.train(features, targets, epochs, rng)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score``, the probability of label 1 predicted from the text and the model's metadata columns.

    Null text is scored as an empty string. A null in a metadata column is treated as a separate category.
    """

    def score(*columns: pa.Array) -> list[np.ndarray]:
        return [_sigmoid(model.margins(extract_features(*columns))[0])]

    return append_columns(
        repartition_small_input(docs),
        ["text", *metadata_slots(docs, model.metadata)],
        score,
        "score double",
    )


def _build_feature_arrays(*columns: pa.Array) -> list[pa.Array]:
    features = extract_features(*columns)
    return [
        pa.LargeListArray.from_arrays(features.offsets, values)
        for values in (features.slots, features.values)
    ]


def _adagrad_update(
    parameters: np.ndarray,
    accumulator: np.ndarray,
    slots: np.ndarray,
    loss_gradient: np.ndarray,
) -> None:
    gradient = loss_gradient + _WEIGHT_DECAY * parameters[slots]
    accumulator[slots] += np.square(gradient)
    parameters[slots] -= _LEARNING_RATE * gradient / np.sqrt(accumulator[slots])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
