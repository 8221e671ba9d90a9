"""Tests comparing lattice likelihoods with brute-force segmentation, and the unigram baseline with exact counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loadcheck.llm.arrays import ByteStringArray
from loadcheck.llm.lattice import Lattice, Pieces, build_lattices
from loadcheck.llm.likelihood import score_texts
from loadcheck.llm.queries import SENTENCEPIECE_FILE, text_likelihoods
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    write_documents_table,
    generate_text,
    tokenizer_file,
    split_words,
)
from tests.support import assert_rows_equal, collect

SMALL_VOCAB = Pieces.of(
    {
        b" ": 9,
        b"a": 8,
        b"b": 7,
        b" a": 6,
        b"ab": 5,
        b"ba": 4,
        b" abab": 3,
        b"b ": 2,
        b"  ": 0.01,
    }
)


@pytest.fixture(scope="module")
def pieces():
    return Pieces.from_sentencepiece(
        Path(tokenizer_file(SENTENCEPIECE_FILE)).read_bytes()
    )


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_ids = [
        i for i, piece in enumerate(SMALL_VOCAB.spellings) if text.startswith(piece)
    ]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_segmentations(text[len(SMALL_VOCAB.spellings[i]) :])
    ]


def test_forward_backward_sums_over_all_segmentations():
    words = [b"abab", b"b", b"bababab", "abaébab".encode(), b"ab"]
    frequencies = np.array([3, 1, 2, 5, 7])
    lattice = Lattice(
        ByteStringArray.of(pa.array(words)), SMALL_VOCAB, np.log(SMALL_VOCAB.prior)
    )
    counts = np.zeros(len(SMALL_VOCAB.prior))
    for word, frequency, log_likelihood in zip(
        words, frequencies, lattice.log_likelihoods
    ):
        paths = [
            (path, SMALL_VOCAB.prior[path].prod())
            for path in enumerate_segmentations(b" " + word)
        ]
        total = sum(weight for _, weight in paths)
        assert log_likelihood == pytest.approx(math.log(total))
        for path, weight in paths:
            np.add.at(counts, path, frequency * weight / total)
    assert lattice.expected_counts(frequencies) == pytest.approx(counts)


def test_very_long_word_does_not_underflow():
    (single_path_score,) = Lattice(
        ByteStringArray.of(pa.array([b"c" * 5000])),
        SMALL_VOCAB,
        np.log(SMALL_VOCAB.prior),
    ).log_likelihoods
    assert single_path_score == pytest.approx(
        np.log(SMALL_VOCAB.prior[ord(" ")]) + 5000 * np.log(SMALL_VOCAB.prior[ord("c")])
    )
    (multi_path_score,) = Lattice(
        ByteStringArray.of(pa.array([b"ab" * 2500])),
        SMALL_VOCAB,
        np.log(SMALL_VOCAB.prior),
    ).log_likelihoods
    assert (
        2500 * np.log(SMALL_VOCAB.prior[SMALL_VOCAB.spellings.index(b"ab")])
        < multi_path_score
        < -1000
    )


@pytest.mark.parametrize("training", ["doc_id % 2 = 0", "false"])
def test_baseline_counts_training_tokens_only(spark, pieces, training):
    rows = [(i, generate_text(i, 30)) for i in range(20)] + EDGE_CASE_ROWS
    doc_tokens = [[*split_words(row[1]), None] for row in rows]
    train_mask = [
        training != "false" and row[0] is not None and row[0] % 2 == 0 for row in rows
    ]
    counts = Counter(
        token
        for tokens, is_train in zip(doc_tokens, train_mask)
        if is_train
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            row[0],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(base_score, 4),
        )
        for row, tokens in zip(rows, doc_tokens)
        for base_score in [
            sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        ]
    ]
    scored = score_texts(
        documents(spark, rows), pieces, expr(training), frequent_words=25
    )
    assert_rows_equal(
        scored.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", F.round("base_score", 4)
        ),
        expected,
    )
    assert all(-math.inf < row["score"] < 0 for row in collect(scored))


def test_training_favours_unseen_in_distribution_text(spark, pieces):
    docs = documents(
        spark,
        [(i, generate_text(i, 100)) for i in range(50)]
        + [(50, generate_text(40, 100)[::-1])],
    )

    def compute_scores(**options) -> dict[int, float]:
        return dict(
            score_texts(docs, pieces, col("doc_id") < 40, **options)
            .select("doc_id", "score")
            .collect()
        )

    untrained = compute_scores(passes=0)
    trained = compute_scores()
    assert all(trained[doc_id] > 0.7 * untrained[doc_id] for doc_id in range(40, 50))
    assert trained[40] > 0.7 * trained[50]
    assert compute_scores(frequent_words=0) == pytest.approx(trained)


def test_windowed_lattices_match_full_lattice_for_long_word(monkeypatch):
    monkeypatch.setattr("loadcheck.llm.lattice._WINDOW_BYTES", 7)
    words = ByteStringArray.of(pa.array([b"ab", b"ab" * 600 + b"cba" * 99, b"b"]))
    weights = np.log(SMALL_VOCAB.prior)
    full_lattice = Lattice(words, SMALL_VOCAB, weights)
    frequencies = np.array([2, 3, 4])
    counts = 0
    for word_indices, lattice in build_lattices(words, SMALL_VOCAB, weights):
        assert lattice.log_likelihoods == pytest.approx(
            full_lattice.log_likelihoods[word_indices]
        )
        counts += lattice.expected_counts(frequencies[word_indices])
    assert counts == pytest.approx(full_lattice.expected_counts(frequencies))


def test_query_scores_match_reference_expectation_maximisation(spark, pieces, tmp_path):
    rows = [
        (i, generate_text(i, 3, "aa" if i % 3 else "cc").upper()) for i in range(15)
    ] + [(15, None)]
    held_out = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    prior = dict(zip(pieces.spellings, 1000 * pieces.prior))

    def list_segmentations(suffix: bytes) -> list[list[bytes]]:
        prefixes = [
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in prior
        ]
        return (
            [
                [prefix, *path]
                for prefix in prefixes
                for path in list_segmentations(suffix[len(prefix) :])
            ]
            if suffix
            else [[]]
        )

    def score_segmentations(
        word: bytes, counts: dict, total: float
    ) -> list[tuple[list[bytes], float]]:
        return [
            (path, math.prod(counts[piece] / total for piece in path))
            for path in list_segmentations(b" " + word)
        ]

    counts = prior
    for _ in range(2):
        previous_counts, total, counts = counts, sum(counts.values()), dict(prior)
        for word in (
            word
            for doc_id, text in rows
            if doc_id not in held_out
            for word in split_words(text)
        ):
            paths = score_segmentations(word, previous_counts, total)
            marginal = sum(weight for _, weight in paths)
            for piece, weight in (
                (piece, weight) for path, weight in paths for piece in path
            ):
                counts[piece] += weight / marginal
    eos_count = len(rows) - len(held_out) + 0.5
    total = sum(counts.values()) + eos_count
    results_by_id = {
        row["doc_id"]: row
        for row in collect(
            text_likelihoods(spark, write_documents_table(tmp_path, rows))
        )
    }
    for doc_id, text in rows:
        marginals = [
            sum(weight for _, weight in score_segmentations(word, counts, total))
            for word in split_words(text)
        ]
        assert results_by_id[doc_id]["score"] == pytest.approx(
            math.log10(math.prod(marginals) * eos_count / total)
        )
        assert results_by_id[doc_id]["held_out"] == (doc_id in held_out)
