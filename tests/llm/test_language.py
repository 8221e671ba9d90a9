"""Tests for language identification: held-out accuracy and texts with no identifiable language."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from loadcheck.llm import language, queries
from loadcheck.llm.arrays import random_uint64
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    write_documents_table,
    generate_text,
)
from tests.support import assert_rows_equal, collect


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (i, generate_text(i, 200, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 20 + ["aa"])
    ]
    mislabelled = [
        (100, generate_text(100, 200, "bb"), "aa"),
        (101, generate_text(101, 200, "cc"), None),
    ]
    return language.fit_language_filters(documents(spark, rows + mislabelled))


def test_predicts_language_of_unseen_short_texts(filters):
    langs = list(SYLLABLES) * 30
    predicted, scores = filters.predict(
        pa.array(
            [generate_text(1000 + i, 5, lang).upper() for i, lang in enumerate(langs)]
        )
    )
    assert predicted == langs
    assert scores.min() > 0.7


def test_prediction_uses_full_text(filters):
    assert filters.predict(
        pa.array([generate_text(1, 3000, "aa") + generate_text(2, 9000, "cc")])
    )[0] == ["cc"]


def test_text_without_letters_is_undetermined_and_ties_use_most_common_language(
    filters,
):
    predicted, scores = filters.predict(pa.array([None, "", " 12 ?! 🚗", "漢"]))
    assert (predicted, scores.tolist()) == (["und", "und", "und", "aa"], [0, 0, 0, 0])


def test_scores_are_corrected_for_false_positives():
    dense_filters = language.LanguageFilters.of(
        {f"l{i}": random_uint64(30_000, stream=i) for i in range(11)}
    )
    assert dense_filters.planes.shape[0] == 2
    assert dense_filters.false_positive_rates.min() > 0.02
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FFF, 50_000)
    assert (
        dense_filters.predict(pa.array(["".join(map(chr, code_points))]))[1][0] < 0.003
    )


def test_only_unknown_and_letterless_texts_are_rejected(spark, filters):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 3)),
            (2, "漢字かな" * 9),
            (3, "123"),
            (4, None),
            (5, generate_text(5, 40, "bb")),
        ],
    )
    assert_rows_equal(
        language.keep_known_languages(docs, filters), docs.filter("doc_id IN (1, 5)")
    )


def test_all_texts_are_undetermined_without_training_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions_df = language.identify_language(
        docs, language.fit_language_filters(docs.filter("lang IS NULL"))
    )
    assert_rows_equal(
        predictions_df.select("lang_pred", "score"),
        [("und", 0.0)] * len(EDGE_CASE_ROWS),
    )


def test_held_out_accuracy_on_the_sample_documents(spark, sample_tables):
    labels = {row["doc_id"]: row["lang"] for row in sample_tables.rows("documents")}
    held_out = collect(
        queries.predicted_languages(spark, sample_tables.folder).filter("held_out")
    )
    assert len(held_out) > 200
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.98
    )


def reference_ngrams(text: str | None) -> list[str]:
    normalised = re.sub(
        " +",
        " ",
        "".join(
            char if char.isalpha() else " " for char in f" {(text or '').lower()} "
        ),
    )
    return [
        normalised[i : i + length]
        for length in (2, 3, 4)
        for i in range(len(normalised) - length + 1)
    ]


def test_query_scores_match_exact_ngram_sets(spark, tmp_path):
    rows = [
        (i, f"{generate_text(i, 300, lang)} {generate_text(i, i, 'bb')}", lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (90, None, "aa"),
        (91, "12 ?", "aa"),
        (92, generate_text(92, 300, "cc"), None),
    ]
    held_out = {row[0] for row in rows if zlib.crc32(b"%d" % row[0]) % 4 == 2}
    counts = defaultdict(Counter)
    for doc_id, text, lang in rows:
        if lang and doc_id not in held_out:
            counts[lang].update(reference_ngrams(text))
    rates = {
        lang: Counter(
            {ngram: n / lang_counts.total() for ngram, n in lang_counts.items()}
        )
        for lang, lang_counts in counts.items()
    }
    ngrams_by_lang = {
        lang: {
            ngram
            for ngram, rate in lang_rates.items()
            if 4 * rate >= max(other_rates[ngram] for other_rates in rates.values())
        }
        for lang, lang_rates in rates.items()
    }
    predictions_df = queries.predicted_languages(
        spark, write_documents_table(tmp_path, rows)
    )
    predictions_by_id = {row["doc_id"]: row for row in collect(predictions_df)}
    for doc_id, text, _ in rows:
        ngrams = reference_ngrams(text)
        hit_rates = [
            (np.mean([ngram in lang_ngrams for ngram in ngrams]), lang)
            for lang, lang_ngrams in ngrams_by_lang.items()
            if ngrams
        ]
        score, lang = max(hit_rates, default=(0, "und"))
        assert tuple(predictions_by_id[doc_id].values()) == (
            doc_id,
            doc_id in held_out,
            lang,
            pytest.approx(score, abs=0.02),
        )


def test_ngrams_are_preserved_across_window_boundaries(filters, monkeypatch):
    texts = pa.array([row[1] and row[1][:90] for row in EDGE_CASE_ROWS])
    languages, scores = filters.predict(texts)
    for size in (1, 2, 7):
        monkeypatch.setattr(language, "_WINDOW_CHARACTERS", size)
        assert filters.predict(texts) == (languages, pytest.approx(scores))


@pytest.mark.parametrize("seed", [0, 100, 200])
def test_language_is_recognised_when_training_data_is_mostly_duplicates(spark, seed):
    distinct_docs = documents(
        spark,
        [
            (i, generate_text(seed + i, 200, lang), lang)
            for i, lang in enumerate(["aa", "cc"] * 30)
        ],
    )
    duplicate_docs = spark.range(400_000).select(
        "id", lit(generate_text(seed, 4, "cc")), lit("cc"), lit("web"), lit(0)
    )
    filters = language.fit_language_filters(distinct_docs.union(duplicate_docs))
    assert_rows_equal(
        language.keep_known_languages(distinct_docs, filters), distinct_docs
    )
