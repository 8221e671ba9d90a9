"""Shingle sets, their MinHash signatures, and the sequential Bayesian test that prunes candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012: signatures are compared a batch at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold is negligible.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np

from loadcheck.llm.arrays import (
    ByteStringArray,
    mark_segment_starts,
    splitmix64,
    lengths_to_offsets,
    random_uint64,
    ranges,
    offsets_to_segment_ids,
    split_words,
)

# Bytes per LSH band. A signature stores one byte per MinHash value.
BAND_BYTES = 6
_BATCH_SIZE = 32
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings for finding sets with a Jaccard similarity of at least ``threshold``.

    ``miss_probability`` is the false negative rate for a pair exactly at the threshold, split evenly
    between banding and pruning. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingles need a word, and threshold and miss_probability must lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**BAND_BYTES))
        )

    def shingle_sets(self, texts: ByteStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct shingles as sorted 64-bit hashes, and per-text offsets."""
        words, word_offsets = split_words(texts)
        hashes = np.append(words.hashes(), np.uint64(0))
        word_counts = np.diff(word_offsets)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - self.shingle_words + 1, 1), 0
        )
        starts = ranges(word_offsets[:-1], shingle_counts)
        ends = np.repeat(word_offsets[1:], shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            shingles = splitmix64(
                shingles + hashes[np.where(starts + i < ends, starts + i, -1)]
            )
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = mark_segment_starts(shingles, offsets_to_segment_ids(offsets))
        return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of signature bytes per set. Empty sets get an all-zero signature."""
        multipliers = (
            random_uint64(self.bands * BAND_BYTES, stream=1).astype(np.uint32) | 1
        )
        values = (shingles >> 32).astype(np.uint32)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        min_hashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        signatures = np.zeros((len(non_empty), len(multipliers)), np.uint8)
        signatures[non_empty] = splitmix64(min_hashes.T.astype(np.uint64)) >> 56
        return signatures

    def looks(self) -> list[tuple[int, int]]:
        """Return the pruning schedule: (bytes compared so far, minimum matches to keep a pair) for each batch.

        With a Beta(1, 0) prior, which favours similarity, the match rate after m matches in n comparisons has
        posterior Beta(m + 1, n - m). Its mass above a rate r equals the Binomial(n, r) CDF at m, so it also
        bounds the probability of pruning any given pair at the threshold.
        """
        signature_length = self.bands * BAND_BYTES
        batch_ends = [
            *range(_BATCH_SIZE, signature_length, _BATCH_SIZE),
            signature_length,
        ]
        match_rate = self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY
        alpha = self.miss_probability / 2 / len(batch_ends)
        posteriors = (
            accumulate(
                _binomial_pmf(end, matches, match_rate) for matches in range(end + 1)
            )
            for end in batch_ends
        )
        return [
            (end, sum(mass < alpha for mass in masses))
            for end, masses in zip(batch_ends, posteriors)
        ]

    def reaches(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using integers so pairs exactly at it pass."""
        exact_threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_sizes * exact_threshold.denominator
            >= union_sizes * exact_threshold.numerator
        )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    schedule: list[tuple[int, int]],
) -> np.ndarray:
    """Return the indices of the candidate pairs that pass every step of the pruning schedule."""
    candidates = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    start = 0
    for end, min_matches in schedule:
        batch = np.ascontiguousarray(signatures[:, start:end])
        matches += np.count_nonzero(
            batch[left[candidates]] == batch[right[candidates]], axis=1
        )
        candidates = candidates[matches >= min_matches]
        matches = matches[matches >= min_matches]
        start = end
    return candidates


def _binomial_pmf(trials: int, successes: int, probability: float) -> float:
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    return math.exp(
        log_coefficient
        + successes * math.log(probability)
        + (trials - successes) * math.log1p(-probability)
    )
