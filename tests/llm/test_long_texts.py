"""Tests that processing very long texts in windows bounds memory without changing results, using random texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from loadcheck.llm import arrays, suffix_dedup
from loadcheck.llm.arrays import ByteStringArray, split_words
from loadcheck.llm.minhash import MinHash
from loadcheck.llm.quality_features import extract_features
from loadcheck.runtime import create_small_df
from tests.support import assert_rows_equal


def random_text(size: int, seed: int = 0) -> str:
    symbols = np.frombuffer(b"abcdefghijklmnopqrsT    ", np.uint8)
    return (
        symbols[
            np.random.default_rng(seed).integers(
                len(symbols), size=size, dtype=np.uint8
            )
        ]
        .tobytes()
        .decode()
    )


def segments_of(texts: pa.Array) -> list:
    batch = pa.record_batch(
        {"id_key": [1], "text_hash": [1], "copies": [1], "text": texts}
    )
    return list(suffix_dedup._iter_segments(200, 50, iter([batch])))


def signatures_of(texts: pa.Array) -> np.ndarray:
    return MinHash().signatures(*MinHash().shingle_sets(ByteStringArray.of(texts)))


@pytest.mark.parametrize("work", [segments_of, signatures_of, extract_features])
def test_peak_memory_for_16_mb_text_is_under_300_mb(work):
    texts = pa.array([random_text(16_000_000)])
    tracemalloc.start()
    try:
        work(texts)
        assert tracemalloc.get_traced_memory()[1] < 300e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("window", [1, 7, 64])
def test_hashes_and_features_do_not_depend_on_window_size(monkeypatch, window):
    column = pa.array(["", None, random_text(200), "", "x" * 150, " ", "Ünï 12!\n", ""])
    words = list(split_words(ByteStringArray.of(column))[0])
    hashes = ByteStringArray.of(column).hashes()
    features = extract_features(column)
    monkeypatch.setattr(arrays, "_WINDOW_BYTES", window)
    windowed = extract_features(column)
    assert words == [
        word for text in ByteStringArray.of(column) for word in text.lower().split()
    ]
    assert np.array_equal(ByteStringArray.of(column).hashes(), hashes)
    assert np.array_equal(windowed.slots, features.slots) and np.array_equal(
        windowed.values, features.values
    )


def test_finds_passage_across_window_boundary_without_flagging_overlap(spark):
    boundary = arrays._WINDOW_BYTES
    long_text = random_text(2 * arrays._WINDOW_BYTES + 5000)
    docs = create_small_df(
        spark,
        [(1, long_text), (2, f"<{long_text[boundary - 100 : boundary + 130]}>")],
        "doc_id long, text string",
    )
    spans_df = suffix_dedup.find_repeated_passages(docs).select("doc_id", "spans")
    assert_rows_equal(
        spans_df, [(1, [(boundary - 100, boundary + 130)]), (2, [(1, 231)])]
    )
