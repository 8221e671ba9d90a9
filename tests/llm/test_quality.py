"""Tests for the factorisation machine: agreement with its mathematical definition and held-out accuracy."""

from __future__ import annotations

import zlib
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from loadcheck.llm import queries
from loadcheck.llm.quality import FactorisationMachine, fit_quality_model, score_quality
from loadcheck.llm.quality_features import (
    SparseFeatures,
    extract_features,
    metadata_slots,
    slot_count,
)
from loadcheck.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    write_documents_table,
    generate_text,
)
from tests.support import assert_rows_equal, collect, write_parquet_file

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    num_slots = slot_count([])
    model = FactorisationMachine(
        [], 0.3, rng.normal(size=num_slots), rng.normal(size=(num_slots, 3))
    )
    features = extract_features(pa.array([generate_text(1, 40), None, "a a a", ""]))
    for (start, end), margin in zip(
        pairwise(features.offsets), model.margins(features)[0]
    ):
        entries = list(zip(features.slots[start:end], features.values[start:end]))
        interaction_sum = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert len(dict(entries)) == len(entries)
        assert margin == pytest.approx(
            0.3 + sum(model.weights[i] * x for i, x in entries) + interaction_sum,
            abs=1e-4,
        )


def test_features_do_not_depend_on_neighbouring_texts():
    texts = [row[1] for row in EDGE_CASE_ROWS]
    batch_features = extract_features(pa.array(texts))
    per_text_features = [
        extract_features(pa.array([text], pa.string())) for text in texts
    ]
    assert batch_features.slots.tolist() == [
        slot for features in per_text_features for slot in features.slots
    ]
    assert batch_features.values.tolist() == [
        value for features in per_text_features for value in features.values
    ]


def test_learns_interaction_between_word_and_source(spark):
    rows = [
        (
            i,
            f"{['buy', 'say'][i % 2]} {generate_text(i, 3)}",
            "aa",
            ["shop", None][i // 2 % 2],
        )
        for i in range(800)
    ]
    labels = [(i, int(i % 2 == i // 2 % 2)) for i in range(800)]
    docs = documents(spark, rows)
    model = fit_quality_model(
        docs,
        create_small_df(spark, labels[:600], LABELS_SCHEMA),
        ["source"],
        max_rows=500,
    )
    scored = collect(score_quality(docs.filter("doc_id >= 600"), model))
    assert (
        np.mean([(row["score"] > 0.5) == labels[row["doc_id"]][1] for row in scored])
        > 0.95
    )


def test_ignores_invalid_labels_and_averages_conflicting_labels(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 50)),
            (2, "$$$ " * 50),
            (3, generate_text(3, 50, "cc")),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = create_small_df(
        spark,
        [(1, 1), (2, 0), (3, 0), (3, 1), (None, 1), (904, None), (77, 1), (900, 0)],
        LABELS_SCHEMA,
    )
    scores = dict(
        score_quality(docs, fit_quality_model(docs, labels))
        .select("doc_id", "score")
        .collect()
    )
    assert [scores[1], scores[2], scores[3]] == pytest.approx([1, 0, 0.5], abs=0.15)
    assert scores[900] == scores[901]
    unlabelled = score_quality(docs, fit_quality_model(docs, labels.limit(0)))
    assert_rows_equal(unlabelled.select("score").distinct(), [(0.5,)])


def test_held_out_accuracy_on_the_sample_documents(spark, sample_tables):
    labels = {row["doc_id"]: row["quality"] for row in sample_tables.rows("labels")}
    held_out = collect(
        queries.quality_scores(spark, sample_tables.folder).filter(col("held_out"))
    )
    assert (
        np.mean(
            [
                row["predicted"] == labels[row["doc_id"]]
                for row in held_out
                if row["doc_id"] in labels
            ]
        )
        > 0.95
    )


def test_training_uses_every_row_of_large_sample():
    num_rows = 50_000
    model = FactorisationMachine(
        [], 0.0, np.zeros(num_rows, np.float32), np.zeros((num_rows, 2), np.float32)
    )
    one_hot_features = SparseFeatures(
        np.arange(num_rows + 1), np.arange(num_rows), np.ones(num_rows, np.float32)
    )
    model.train(one_hot_features, np.ones(num_rows), 1, np.random.default_rng(0))
    assert model.weights.min() > 0


def test_query_scores_match_pairwise_reference_without_label_leakage(spark, tmp_path):
    rows = [
        (i, generate_text(i, 20) if i % 2 else f"$$$ {i} " * 9) for i in range(40)
    ] + EDGE_CASE_ROWS[:9]
    held_out = {row[0]: zlib.crc32(str(row[0]).encode()) % 5 == 0 for row in rows}
    train_labels = [(i, i % 2) for i in range(40) if not held_out[i]]
    flipped_labels = [(i, 1 - i % 2) for i in range(40) if held_out[i]]
    write_parquet_file(
        tmp_path / "labels.parquet", train_labels + flipped_labels, LABELS_SCHEMA
    )
    scored = {
        row["doc_id"]: row
        for row in collect(
            queries.quality_scores(spark, write_documents_table(tmp_path, rows))
        )
    }

    docs = documents(spark, rows)
    model = fit_quality_model(
        docs, create_small_df(spark, train_labels, LABELS_SCHEMA), ["n_chars"]
    )
    assert flipped_labels and scored.keys() == held_out.keys()
    for doc_id, text, slot in docs.select(
        "doc_id", "text", *metadata_slots(docs, ["n_chars"])
    ).collect():
        features = extract_features(pa.array([text], pa.string()), pa.array([slot]))
        entries = list(zip(features.slots, features.values))
        interaction_sum = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        score = 1 / (
            1
            + np.exp(
                -model.bias
                - sum(model.weights[i] * x for i, x in entries)
                - interaction_sum
            )
        )
        expected = (
            doc_id,
            held_out[doc_id],
            pytest.approx(score, abs=1e-4),
            score >= 0.3,
        )
        assert tuple(scored[doc_id].values()) == expected
