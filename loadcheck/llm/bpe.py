"""Streaming byte-level BPE encoder and decoder.

Future input can only change tokens within a fixed distance of the end of the text read so far, and that
distance can be derived from the merge list (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoder emits all earlier tokens, so its state is bounded regardless of text or
word length. Similarly, the decoder only buffers the bytes of an incomplete character.
"""

from __future__ import annotations

import codecs
import json
import sys
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from loadcheck.llm.arrays import ByteStringArray, find_segment_offsets
from loadcheck.llm.frames import append_columns
from loadcheck.runtime import repartition_small_input

# The ByteLevel pre-tokenizer's split pattern. Tokens never cross pre-token boundaries.
_PRETOKEN_PATTERN_TEMPLATE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"""

# Maximum number of characters the pattern reads past the end of a pre-token.
_PATTERN_LOOKAHEAD = 3
_READ_SIZE = 1 << 14
_MAX_SHORT_PRETOKEN_LENGTH = 64
_MAX_CACHED_PRETOKENS = 1 << 18
_NO_MERGE_RANK = 1 << 30


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model: the bytes of each token id, and the rank and result of each merge."""

    token_bytes: list[bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]
    lookahead: int
    piece_pattern: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file from any path that Spark can read."""
        return cls.parse(spark.read.text(path, wholetext=True).first().value)

    @classmethod
    def parse(cls, tokenizer_json: str) -> Vocabulary:
        """Parse tokenizer JSON, raising ``ValueError`` unless it defines plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {idx: text.encode() for text, idx in special_ids.items()}
        id_to_bytes |= {
            idx: bytes(map(alphabet.__getitem__, text))
            for text, idx in token_to_id.items()
            if idx not in id_to_bytes
        }
        token_bytes = [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            token_bytes,
            [token_to_id[symbol] for symbol in sorted(alphabet, key=alphabet.get)],
            {(left, right): rank for rank, (left, right, _) in enumerate(merges)},
            [merged for _, _, merged in merges],
            special_ids,
            compute_safe_lookahead(merges, token_bytes),
            _build_pretoken_pattern(),
        )

    def merge(self, data: bytes) -> list[int]:
        """Tokenize bytes by applying the lowest-rank merge, leftmost first, until none applies."""
        get_rank = self.ranks.get
        merged_ids = self.merged_ids
        ids = list(map(self.byte_ids.__getitem__, data))
        ranks = [
            *map(get_rank, zip(ids, ids[1:]), repeat(_NO_MERGE_RANK)),
            _NO_MERGE_RANK,
        ]
        while (rank := min(ranks)) < _NO_MERGE_RANK:
            idx = ranks.index(rank)
            ids[idx] = merged = merged_ids[rank]
            del ids[idx + 1], ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank((ids[idx - 1], merged), _NO_MERGE_RANK)
            if idx + 1 < len(ids):
                ranks[idx] = get_rank((merged, ids[idx + 1]), _NO_MERGE_RANK)
        return ids


def compute_safe_lookahead(
    merges: list[tuple[int, int, int]], token_bytes: list[bytes]
) -> int:
    """Return a lookahead, in bytes, after which further input cannot change a token.

    Consider tokenizing a text with and without a continuation, one merge at a time. The results agree to
    the left of a frontier, which starts at the end of the text. The frontier only moves when a merge
    crosses it, and then by the length of the left token. ``max_shift`` tracks how far the frontier can
    have moved when a given token immediately follows it.
    """
    max_shift: dict[int, int] = defaultdict(int)
    used_ids = set()
    for left, right, merged in merges:
        used_ids.update((left, right))
        if merged in used_ids:
            raise ValueError(
                "a merge uses a token that a later merge makes, so no lookahead can be derived"
            )
        max_shift[left] = max(
            max_shift[left], max_shift[right] + len(token_bytes[left])
        )
        max_shift[merged] = max(max_shift[merged], max_shift[left])
    return max(max_shift.values(), default=0)


class Encoder:
    """Encodes a text stream into token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._piece = regex.compile(vocabulary.piece_pattern, regex.V1)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._special_length = max(map(len, special_tokens), default=0)
        self._known = _PretokenCache(self._close)
        self._text = ""
        self._open_piece = b""

    @property
    def held_back(self) -> int:
        """The buffer size: characters not yet pre-tokenized, plus bytes whose tokens are not yet stable."""
        return len(self._text) + len(self._open_piece)

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the token ids of one text as they become stable. Chunk boundaries do not affect the ids."""
        self._text, self._open_piece = "", b""
        for chunk in chunks:
            self._text += chunk
            # The trailing characters may be the prefix of a special token.
            yield from self._take_specials(
                before=len(self._text) - self._special_length
            )
            yield self._take_pieces(
                before=len(self._text) - self._special_length - _PATTERN_LOOKAHEAD
            )
        yield from self._take_specials(before=len(self._text))
        yield self._whole_pieces(self._piece.findall(self._text))

    def _take_specials(self, before: int) -> Iterator[bytes]:
        consumed = 0
        for match in self._special.finditer(self._text):
            if match.start() >= before:
                break
            yield self._whole_pieces(
                self._piece.findall(self._text[consumed : match.start()])
            )
            yield _pack_token_ids([self._vocabulary.special_ids[match[0]]])
            consumed = match.end()
        self._text = self._text[consumed:]

    def _take_pieces(self, before: int) -> bytes:
        pretokens = self._piece.findall(self._text)
        end = len(self._text)
        pending = ""
        while pretokens and end > before:
            pending = pretokens.pop()
            end -= len(pending)
        ids = self._whole_pieces(pretokens)
        # A long pre-token is a run of one character class, so matching can resume anywhere inside it.
        safe_length = min(len(pending), before - end) - _PATTERN_LOOKAHEAD
        if safe_length > _MAX_SHORT_PRETOKEN_LENGTH:
            ids += self._extend(pending[:safe_length].encode())
            end += safe_length
        self._text = self._text[end:]
        return ids

    def _whole_pieces(self, pretokens: list[str]) -> bytes:
        """Encode complete pre-tokens. If a partial pre-token is buffered, the first one completes it."""
        first_ids = (
            self._close(pretokens.pop(0)) if self._open_piece and pretokens else b""
        )
        return first_ids + b"".join(map(self._known.__getitem__, pretokens))

    def _close(self, pretoken: str) -> bytes:
        if len(pretoken) <= _MAX_SHORT_PRETOKEN_LENGTH and not self._open_piece:
            return _pack_token_ids(self._vocabulary.merge(pretoken.encode()))
        stable_ids = self._extend(pretoken.encode())
        remainder, self._open_piece = self._open_piece, b""
        return stable_ids + _pack_token_ids(self._vocabulary.merge(remainder))

    def _extend(self, data: bytes) -> bytes:
        """Append bytes to the buffered pre-token, one window at a time, and return the ids that are now stable."""
        vocabulary, stable_ids = self._vocabulary, []
        step = vocabulary.lookahead + _MAX_SHORT_PRETOKEN_LENGTH
        for start in range(0, len(data), step):
            window = self._open_piece + data[start : start + step]
            consumed = 0
            for token_id in vocabulary.merge(window):
                end = consumed + len(vocabulary.token_bytes[token_id])
                if end + vocabulary.lookahead > len(window):
                    break
                stable_ids.append(token_id)
                consumed = end
            self._open_piece = window[consumed:]
        return _pack_token_ids(stable_ids)


class Decoder:
    """Decodes a stream of packed ids into text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self._token_bytes = np.array([*vocabulary.token_bytes, b""], object)

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Yield the characters of one text as they are completed. Chunks must contain whole ids."""
        return _decode_utf8_stream(b"".join(self._lookup(chunk)) for chunk in chunks)

    def text_of(self, ids: bytes) -> str:
        """Decode all the token ids of one text, in chunks of bounded size."""
        return "".join(self.decode(_iter_byte_chunks(ids)))

    def _lookup(self, chunk: bytes) -> list[bytes]:
        return self._token_bytes.take(np.frombuffer(chunk, "<u4"), mode="clip").tolist()


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and the token count ``n_tokens``.

    The ids match the ``tokenizers`` library with no special tokens inserted; a special token that appears
    literally in the text is encoded as its id. Null or empty text has no tokens. With ``verify``, also
    decode the ids and add a ``round_trip`` flag indicating whether the result matches the original bytes.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_batch(column: pa.Array) -> list:
        texts = list(ByteStringArray.of(column))
        ids = [
            b"".join(encoder.encode(_decode_utf8_stream(_iter_byte_chunks(text))))
            for text in texts
        ]
        results = [ids, [len(packed) // 4 for packed in ids]]
        if verify:
            results.append(
                [
                    decoder.text_of(packed).encode() == text
                    for packed, text in zip(ids, texts)
                ]
            )
        return results

    schema = "token_ids binary, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return append_columns(repartition_small_input(docs), ["text"], encode_batch, schema)


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed ``token_ids``, including special tokens, into a ``decoded`` column. Null decodes to ''."""
    decoder = Decoder(vocabulary)

    def decode_batch(column: pa.Array) -> list:
        return [list(map(decoder.text_of, ByteStringArray.of(column)))]

    return append_columns(encoded_df, ["token_ids"], decode_batch, "decoded string")


class _PretokenCache(dict):
    """Cache of token ids for short pre-tokens, cleared when full."""

    def __init__(self, encode):
        self._encode = encode

    def __missing__(self, pretoken: str) -> bytes:
        ids = self._encode(pretoken)
        if len(self) >= _MAX_CACHED_PRETOKENS:
            self.clear()
        if len(pretoken) <= _MAX_SHORT_PRETOKEN_LENGTH:
            self[pretoken] = ids
        return ids


def _build_pretoken_pattern() -> str:
    """Build the pre-token regex, excluding letters and digits too new for the installed ``tokenizers`` library."""
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode)))
    )
    unassigned = [char for char in alphanumerics if unicodedata.category(char) == "Cn"]
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    codepoints = np.array(
        [
            *(ord(char) for char in unassigned if len(split(f"!{char}")) == 1),
            sys.maxunicode,
        ]
    )
    runs = find_segment_offsets(codepoints - np.arange(len(codepoints)))
    excluded = "".join(
        f"{chr(first)}-{chr(last)}"
        for first, last in zip(codepoints[runs[:-1]], codepoints[runs[1:] - 1])
    )
    letter = rf"[a-zA-Z[\p{{L}}--[{excluded}]]]"
    number = rf"[\p{{N}}--[{excluded}]]"
    return _PRETOKEN_PATTERN_TEMPLATE.format(letter=letter, number=number)


def _pack_token_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _iter_byte_chunks(data: bytes) -> Iterator[bytes]:
    return (
        data[start : start + _READ_SIZE] for start in range(0, len(data), _READ_SIZE)
    )


def _decode_utf8_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode UTF-8 incrementally, buffering incomplete characters between chunks."""
    return codecs.iterdecode(chunks, "utf-8", "replace")


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary symbols to bytes. Printable bytes are represented by their own character."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + idx): byte for idx, byte in enumerate(non_printable)
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalisation, prefixes or suffixes is supported"
        )
