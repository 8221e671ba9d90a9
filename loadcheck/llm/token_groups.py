"""Align two tokenizations of a text into groups of tokens that cover the same byte spans.

For each tokenizer, a dictionary maps cumulative token end offsets to token indices. The sorted offsets
common to both dictionaries are the boundaries that split both id lists into groups.

Neither tokenizer produces tokens that cross a single space into the next word. A batch of texts is therefore
split into words at those spaces and deduplicated, so each distinct word is encoded and aligned only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadcheck.llm.arrays import (
    ByteStringArray,
    lengths_to_offsets,
    ranges,
    find_segment_offsets,
    segment_sums,
)
from loadcheck.llm.bpe import Vocabulary

# A packed token is a little-endian unsigned 32-bit id, with this bit set on the last token of a group.
GROUP_END_FLAG = 1 << 31

# UTF-8 lead bytes of all Unicode whitespace and of U+2581, the SentencePiece space marker.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Target input size per call, since the tokenizers use on the order of 100x their input size in memory.
_CALL_BYTES = 1 << 11


@dataclass(frozen=True)
class TokenGroups:
    """One tokenizer's aligned groups for a batch of texts, stored as packed tokens and per-text offsets."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TokenGroups:
        """Build from an Arrow column of packed tokens, treating nulls as empty."""
        packed = ByteStringArray.of(column)
        return cls(packed.data.view("<u4"), packed.offsets // 4)

    def to_arrow(self) -> pa.Array:
        return ByteStringArray(
            self.tokens.astype("<u4", copy=False).view(np.uint8), 4 * self.offsets
        ).to_arrow()

    @cached_property
    def ids(self) -> np.ndarray:
        return self.tokens & GROUP_END_FLAG - 1

    @cached_property
    def bounds(self) -> np.ndarray:
        """Group boundaries, as offsets into ``tokens``."""
        return np.append(0, np.flatnonzero(self.tokens >= GROUP_END_FLAG) + 1)

    @cached_property
    def group_offsets(self) -> np.ndarray:
        """Text boundaries, as offsets into the sequence of groups."""
        return np.searchsorted(self.bounds, self.offsets)


def find_group_ends(
    a_lengths: Iterable[int], b_lengths: Iterable[int]
) -> tuple[list[int], list[int]]:
    """Return the index of each group's last token in both tokenizations, given token lengths in bytes."""
    a_index = dict(zip(accumulate(a_lengths), count()))
    b_index = dict(zip(accumulate(b_lengths), count()))
    common_ends = sorted(a_index.keys() & b_index.keys())
    return [a_index[end] for end in common_ends], [b_index[end] for end in common_ends]


def format_groups(a: TokenGroups, b: TokenGroups) -> pa.Array:
    """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, or as an empty string if it has no tokens."""
    num_tokens = len(a.tokens) + len(b.tokens)
    a_positions = np.arange(len(a.tokens)) + np.repeat(b.bounds[:-1], np.diff(a.bounds))
    b_positions = np.arange(len(b.tokens)) + np.repeat(a.bounds[1:], np.diff(b.bounds))
    ids = np.empty(num_tokens, np.uint32)
    delimiters = np.full(num_tokens, ord(","), np.uint8)
    ids[a_positions], ids[b_positions] = a.ids, b.ids
    (
        delimiters[a_positions[a.bounds[1:] - 1]],
        delimiters[b_positions[b.bounds[1:] - 1]],
    ) = ord("|"), ord(";")
    digits = ByteStringArray.of(pa.array(ids).cast(pa.large_string()))
    text_offsets = a.offsets + b.offsets
    delimited = ByteStringArray(
        np.insert(digits.data, digits.offsets[1:], delimiters),
        digits.offsets[text_offsets] + text_offsets,
    )
    return pc.binary_slice(delimited.to_arrow(), 0, -1)


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized models for tokenizer A (a ``tokenizers`` byte-level BPE) and tokenizer B (SentencePiece)."""

    byte_bpe: str
    sentencepiece: bytes
    a_bytes: list[bytes]
    b_bytes: list[bytes]

    @classmethod
    def load(
        cls, spark: SparkSession, byte_bpe_path: str, sentencepiece_path: str
    ) -> TokenizerPair:
        """Load both models from any Spark-readable path.

        Raises ``ValueError`` unless B adds a leading space, preserves all other spaces and never merges words.
        """
        byte_bpe = spark.read.text(byte_bpe_path, wholetext=True).first().value
        model = bytes(
            spark.read.format("binaryFile").load(sentencepiece_path).first().content
        )
        processor = SentencePieceProcessor(model_proto=model)
        b_bytes = [
            _piece_bytes(processor, token_id) for token_id in range(len(processor))
        ]
        preserves_spaces = (
            b"".join(b_bytes[token_id] for token_id in processor.encode(" a  b "))
            == b"  a  b "
        )
        if not preserves_spaces or any(
            re.search(rb"[^ ] ", piece) for piece in b_bytes
        ):
            raise ValueError(
                "the SentencePiece model must add a leading space, keep all spaces and split at them"
            )
        return cls(byte_bpe, model, Vocabulary.parse(byte_bpe).token_bytes, b_bytes)


class Aligner:
    """Encodes and aligns texts with both tokenizers, which are initialized lazily inside the task."""

    def __init__(self, pair: TokenizerPair):
        self._pair = pair

    def align(self, column: pa.Array) -> tuple[TokenGroups, TokenGroups]:
        """Return both tokenizers' aligned groups for each text, after prepending a space.

        A text has no groups if it is null or empty, or if either tokenization does not round-trip to the same bytes.
        """
        words, word_offsets = _words(column)
        encoded = words.to_arrow().dictionary_encode()
        distinct_words = ByteStringArray.of(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        word_groups, is_aligned = self._align_words(distinct_words)
        in_valid_text = np.repeat(
            segment_sums(~is_aligned[word_ids], word_offsets) == 0,
            np.diff(word_offsets),
        )

        def gather(groups: TokenGroups) -> TokenGroups:
            sizes = np.diff(groups.offsets)[word_ids] * in_valid_text
            return TokenGroups(
                groups.tokens[ranges(groups.offsets[word_ids], sizes)],
                lengths_to_offsets(sizes)[word_offsets],
            )

        return gather(word_groups[0]), gather(word_groups[1])

    def _align_words(
        self, words: ByteStringArray
    ) -> tuple[list[TokenGroups], np.ndarray]:
        """Align words in batches, retrying failed batches word by word. Return the groups and a success mask."""
        raw = words.data.tobytes()
        is_aligned = np.ones(len(words), bool)
        # The first or last word of a text may contain whitespace that would merge with an adjacent word's.
        starts = words.offsets[:-1]
        batch_offsets = find_segment_offsets(
            starts // _CALL_BYTES, np.cumsum(~_is_word_start(words.data)[starts])
        )
        pending = list(pairwise(batch_offsets.tolist()))[::-1]
        chunks = [[np.zeros(0, np.uint32)] * 2]
        while pending:
            start, end = pending.pop()
            if chunk := self._align_bytes(
                raw[words.offsets[start] : words.offsets[end]]
            ):
                chunks.append(chunk)
            elif end - start > 1:
                pending += [(i, i + 1) for i in reversed(range(start, end))]
            else:
                is_aligned[start] = False
        word_ends = lengths_to_offsets(words.lengths * is_aligned)
        word_groups = []
        for tokens, lengths in zip(
            map(np.concatenate, zip(*chunks)), self._token_lengths
        ):
            word_groups.append(
                TokenGroups(
                    tokens,
                    np.searchsorted(
                        lengths_to_offsets(lengths[tokens & GROUP_END_FLAG - 1]),
                        word_ends,
                    ),
                )
            )
        return word_groups, is_aligned

    def _align_bytes(self, data: bytes) -> list[np.ndarray] | None:
        """Return both packed tokenizations of space-prefixed bytes, or ``None`` if either fails to round-trip."""
        text, (a, b) = data.decode(errors="replace"), self._tokenizers
        ids = a.encode(text, add_special_tokens=False).ids, b.encode(text[1:])
        pieces = [
            [vocab[i] for i in token_ids]
            for vocab, token_ids in zip((self._pair.a_bytes, self._pair.b_bytes), ids)
        ]
        if any(b"".join(token_bytes) != data for token_bytes in pieces):
            return None
        return list(
            map(
                _pack_tokens,
                ids,
                find_group_ends(map(len, pieces[0]), map(len, pieces[1])),
            )
        )

    @cached_property
    def _tokenizers(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        byte_bpe = Tokenizer.from_str(self._pair.byte_bpe)
        byte_bpe.encode_special_tokens = True
        byte_bpe.no_truncation()
        byte_bpe.no_padding()
        return byte_bpe, SentencePieceProcessor(model_proto=self._pair.sentencepiece)

    @cached_property
    def _token_lengths(self) -> list[np.ndarray]:
        return [
            np.array(list(map(len, vocab)))
            for vocab in (self._pair.a_bytes, self._pair.b_bytes)
        ]


def _words(column: pa.Array) -> tuple[ByteStringArray, np.ndarray]:
    """Prepend a space to each non-empty text and return the space-prefixed words with per-text offsets."""
    texts = ByteStringArray.of(column)
    is_nonempty = texts.lengths > 0
    data = np.insert(texts.data, texts.offsets[:-1][is_nonempty], 0x20)
    offsets = lengths_to_offsets(texts.lengths + is_nonempty)
    is_start = _is_word_start(data)
    is_start[offsets[:-1][is_nonempty]] = True
    starts = np.flatnonzero(is_start)
    return ByteStringArray(data, np.append(starts, len(data))), np.searchsorted(
        starts, offsets
    )


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are neither preceded by a space nor followed by whitespace."""
    mask = np.zeros(len(data), bool)
    mask[1:-1] = (
        (data[1:-1] == 0x20) & (data[:-2] != 0x20) & ~_IS_WHITESPACE_LEAD_BYTE[data[2:]]
    )
    return mask


def _pack_tokens(ids: Sequence[int], last_of_groups: Sequence[int]) -> np.ndarray:
    tokens = np.array(ids, np.uint32)
    tokens[last_of_groups] |= GROUP_END_FLAG
    return tokens


def _piece_bytes(processor: SentencePieceProcessor, token_id: int) -> bytes:
    piece = processor.id_to_piece(token_id)
    return (
        bytes.fromhex(piece[3:5])
        if processor.is_byte(token_id)
        else piece.replace("▁", " ").encode()
    )
