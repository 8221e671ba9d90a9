"""Lattices of all segmentations of words into the pieces of a subword vocabulary.

Under a unigram model (Kudo, "Subword Regularization", 2018), a segmentation's probability is the product of
its piece probabilities, and a word's probability is the sum over its segmentations. The forward-backward
recursions run in log space and are vectorised across words.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from sentencepiece import SentencePieceProcessor

from loadcheck.llm.arrays import (
    ByteStringArray,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

_WORD_START = "▁"
# When only ranks are available, pieces are weighted by Zipf's law: 1 / (rank + _ZIPF_OFFSET).
_ZIPF_OFFSET = 10
_LONG_WORD_BYTES = 1 << 10
_WINDOW_BYTES = 1 << 16


@dataclass(frozen=True)
class Pieces:
    """A subword vocabulary of byte strings with their ``prior`` probabilities, indexed by a trie.

    The trie's sorted ``edges`` are encoded as ``node * 256 + byte``. Edge ``i`` leads to node ``i + 1``, and
    ``piece_at`` maps each node to the id of the piece that ends there, or -1.
    """

    spellings: list[bytes]
    prior: np.ndarray
    edges: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> Pieces:
        """Build the vocabulary from piece weights, adding missing single bytes so every word can be segmented."""
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        ) | dict(weights)
        prefixes = {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        nodes = {
            prefix: i
            for i, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        edges = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        piece_at = np.full(len(nodes), -1, np.int32)
        piece_at[[nodes[piece] for piece in weights]] = np.arange(len(weights))
        prior = np.array(list(weights.values()))
        return cls(list(weights), prior / prior.sum(), edges, piece_at)

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> Pieces:
        """Load a SentencePiece vocabulary. Scores are read as ranks if all are integers, else as log probabilities."""
        vocabulary = SentencePieceProcessor(model_proto=model)
        special_token_checks = (
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_unused,
            vocabulary.is_byte,
        )
        ids = [
            i
            for i in range(len(vocabulary))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array(vocabulary.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        probabilities = (
            1 / (ranks + _ZIPF_OFFSET)
            if np.array_equal(scores, scores.round())
            else np.exp(scores)
        )
        weights = defaultdict(float)
        for piece, probability in zip(vocabulary.id_to_piece(ids), probabilities):
            weights[piece.replace(_WORD_START, " ").encode()] += probability
        return cls.of(weights)

    @cached_property
    def longest(self) -> int:
        """The length of the longest piece, in bytes."""
        return max(map(len, self.spellings))

    def matches(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return a matrix where ``[n - 1, i]`` is the id of the ``n``-byte piece at offset ``i``, or -1.

        Matches at offset ``i`` are not extended beyond ``max_lengths[i]`` bytes.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        ids_by_length = []
        while len(starts):
            keys = nodes * 256 + data[starts + len(ids_by_length)]
            edge_indices = np.searchsorted(self.edges, keys)
            has_edge = self.edges.take(edge_indices, mode="clip") == keys
            starts = starts[has_edge]
            nodes = edge_indices[has_edge] + 1
            ids_by_length.append(np.full(len(data), -1, np.int32))
            ids_by_length[-1][starts] = self.piece_at[nodes]
            can_extend = max_lengths[starts] > len(ids_by_length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return np.array(ids_by_length)


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space, weighted by natural log probabilities.

    A position that no piece spans is a boundary in every segmentation. The *sections* between these
    boundaries are independent, so their path sums are computed together rather than byte by byte.
    """

    def __init__(
        self, words: ByteStringArray, pieces: Pieces, log_probabilities: np.ndarray
    ):
        # Each word has a position for its leading space, one per byte, and an end position where no piece starts.
        offsets = lengths_to_offsets(words.lengths + 2)
        self._words = offsets_to_segment_ids(offsets)
        positions = np.arange(offsets[-1])
        data = np.insert(words.data, np.repeat(words.offsets, 2)[1:-1], 0x20)
        self._pieces = pieces.matches(data, offsets[1:][self._words] - 1 - positions)
        self._pieces[:, offsets[1:] - 1] = -1
        self._weights = np.append(log_probabilities, -np.inf)

        longest_match = np.zeros(len(data), np.int64)
        for length, piece_ids in enumerate(self._pieces, start=1):
            longest_match[piece_ids >= 0] = length
        self._is_joint = np.append(
            True, np.maximum.accumulate(positions + longest_match)[:-1] <= positions[1:]
        )
        boundaries = np.flatnonzero(self._is_joint)
        has_match = longest_match[boundaries[:-1]] > 0
        self._starts = boundaries[:-1][has_match]
        self._ends = boundaries[1:][has_match]
        self._forward = self._sum_paths(forwards=True)

    @property
    def log_likelihoods(self) -> np.ndarray:
        """Each word's marginal log probability."""
        return np.bincount(self._words[self._starts], self._forward[self._ends])

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighted by word frequency."""
        backward = self._sum_paths(forwards=False)
        section_totals = backward[self._is_joint][np.cumsum(self._is_joint) - 1]
        prefix_scores = np.where(self._is_joint, 0, self._forward) - section_totals
        suffix_scores = np.where(self._is_joint, 0, backward)
        lengths, starts = np.nonzero(self._pieces >= 0)
        piece_ids = self._pieces[lengths, starts]
        posteriors = np.exp(
            prefix_scores[starts]
            + self._weights[piece_ids]
            + suffix_scores[starts + lengths + 1]
        )
        return np.bincount(
            piece_ids,
            posteriors * frequencies[self._words[starts]],
            len(self._weights) - 1,
        )

    def _sum_paths(self, forwards: bool) -> np.ndarray:
        """Compute the forward or backward log probability of each position within its section."""
        log_sums = np.zeros(len(self._words))
        for step, positions in self._wavefront(forwards):
            lengths = np.arange(1, min(step, len(self._pieces)) + 1)[:, None]
            sources = positions - lengths if forwards else positions + lengths
            path_scores = self._weights[
                self._pieces[lengths - 1, sources if forwards else positions]
            ]
            # Skip pieces of length `step`: their source is the boundary, whose sum belongs to another section.
            path_scores[: step - 1] += log_sums[sources[: step - 1]]
            max_scores = path_scores.max(axis=0)
            log_sums[positions] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return log_sums

    def _wavefront(self, forwards: bool) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each step (1, 2, ...) and the positions that far from the start or end of all sections long enough."""
        order = np.argsort(self._ends - self._starts)
        lengths = (self._ends - self._starts)[order]
        origins = (self._starts if forwards else self._ends)[order]
        for step in range(1, lengths[-1] + 1):
            yield step, origins[np.searchsorted(lengths, step) :] + (
                step if forwards else -step
            )


class LongLattice:
    """Segmentation lattice for one word of any length. Matches pieces per window and stores only the path sums."""

    def __init__(self, word: np.ndarray, pieces: Pieces, log_probabilities: np.ndarray):
        self._data = np.insert(word, 0, 0x20)
        self._pieces = pieces
        self._weights = log_probabilities
        self._forward = self._sum_paths(forwards=True)

    @property
    def log_likelihoods(self) -> np.ndarray:
        """The word's marginal log probability."""
        return self._forward[-1:]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighted by the word's frequency."""
        backward = self._sum_paths(forwards=False)
        counts = np.zeros(len(self._weights))
        for starts, ends, piece_ids in self._windows(order=1):
            posteriors = np.exp(
                self._forward[starts]
                + self._weights[piece_ids]
                + backward[ends]
                - self._forward[-1]
            )
            counts += np.bincount(piece_ids, posteriors, len(counts))
        return counts * frequencies[0]

    def _sum_paths(self, forwards: bool) -> np.ndarray:
        log_sums = array("d", [-math.inf]) * (len(self._data) + 1)
        log_sums[0 if forwards else -1] = 0
        for starts, ends, piece_ids in self._windows(order=1 if forwards else -1):
            sources, targets = (starts, ends) if forwards else (ends, starts)
            for source, target, weight in zip(
                sources.tolist(), targets.tolist(), self._weights[piece_ids].tolist()
            ):
                path_score = log_sums[source] + weight
                current_sum = log_sums[target]
                log_sums[target] = max(path_score, current_sum) + math.log1p(
                    math.exp(-abs(path_score - current_sum))
                )
        return np.frombuffer(log_sums)

    def _windows(
        self, order: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of each window's matching pieces, by ascending or descending start offset."""
        for offset in range(0, len(self._data), _WINDOW_BYTES)[::order]:
            data = self._data[offset : offset + _WINDOW_BYTES + self._pieces.longest]
            piece_ids = self._pieces.matches(data, np.arange(len(data), 0, -1))[
                :, :_WINDOW_BYTES
            ]
            starts, lengths = (
                indices[::order] for indices in np.nonzero(piece_ids.T >= 0)
            )
            yield offset + starts, offset + starts + lengths + 1, piece_ids[
                lengths, starts
            ]


def build_lattices(
    words: ByteStringArray, pieces: Pieces, log_probabilities: np.ndarray
) -> Iterator[tuple[np.ndarray, Lattice | LongLattice]]:
    """Yield (word indices, lattice) pairs: one for all short words and one for each long word."""
    is_long = words.lengths > _LONG_WORD_BYTES
    if len(short_indices := np.flatnonzero(~is_long)):
        yield short_indices, Lattice(
            words.take(short_indices), pieces, log_probabilities
        )
    for i in np.flatnonzero(is_long):
        word = words.data[words.offsets[i] : words.offsets[i + 1]]
        yield np.array([i]), LongLattice(word, pieces, log_probabilities)
