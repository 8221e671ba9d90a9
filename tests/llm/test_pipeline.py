"""Tests for the corpus pipeline on synthetic cases, and for every operator on empty tables and clashing columns."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from loadcheck.llm import (
    bpe,
    chunk_dedup,
    fingerprints,
    language,
    likelihood,
    mixing,
    near_duplicates,
    quality,
    suffix_dedup,
)
from loadcheck.llm.frames import stage
from loadcheck.llm.lattice import Pieces
from loadcheck.llm.queries import BYTE_BPE_FILE, MIX_RECIPE
from loadcheck.runtime import get_shared_dir
from loadcheck.sources.dataset import table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    tokenizer_file,
)
from tests.support import assert_rows_equal, collect

# Column names that the operators use internally or that require quoting.
CLASHING_COLUMNS = "doc id_key text_hash node root rank size SCORE spans copy copies draw priority row _0 _1 a.b a`b".split()

OPERATORS = {
    "language": lambda docs: language.identify_language(
        docs, language.fit_language_filters(docs)
    ),
    "near_duplicates": near_duplicates.find_near_duplicates,
    "mixing": lambda docs: mixing.plan_mix(docs, MIX_RECIPE),
    "suffix_dedup": suffix_dedup.find_repeated_passages,
    "chunk_dedup": chunk_dedup.find_duplicate_chunks,
    "fingerprints": fingerprints.with_fingerprints,
    "likelihood": lambda docs: likelihood.score_texts(docs, Pieces.of({b"ka": 1.0})),
    "quality": lambda docs: quality.score_quality(
        docs,
        quality.fit_quality_model(
            docs, docs.select("doc_id", lit(1).alias("quality")), ["source", "n_chars"]
        ),
    ),
    "bpe": lambda docs: bpe.encode_texts(
        docs, bpe.Vocabulary.load(docs.sparkSession, tokenizer_file(BYTE_BPE_FILE))
    ),
}


def with_clashing_columns(docs):
    return docs.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name):
    docs = documents(spark, EDGE_CASE_ROWS)
    result_df = OPERATORS[name](with_clashing_columns(docs))
    empty_df = OPERATORS[name](docs.limit(0))
    assert_rows_equal(result_df.select("doc_id"), docs.select("doc_id"))
    assert collect(empty_df) == []
    added_columns = [
        column for column in empty_df.columns if column not in docs.columns
    ]
    for row in collect(result_df):
        assert all(row[column] != "mine" for column in added_columns)
        assert all(
            row[column] == "mine"
            for column in CLASHING_COLUMNS
            if column in row and column not in added_columns
        )


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(1, 60)
    clean = {i: generate_text(100 + i, 120, ["aa", "bb"][i % 2]) for i in range(30)}
    overlapping = {
        30: f"{generate_text(30, 90)}.{passage}!",
        31: f"{generate_text(31, 90)}?{passage};",
    }
    duplicates = {40: clean[0], 41: replace_random_words(clean[2], 1, 1)}
    input_texts = clean | overlapping | duplicates
    rows = [
        (doc_id, text, ["aa", "bb"][doc_id % 2 * (doc_id < 30)], f"s{doc_id % 3}")
        for doc_id, text in input_texts.items()
    ]
    docs = with_clashing_columns(
        documents(
            spark, [*rows, rows[4], (50, "12 34"), (51, None), (52, "漢字" * 40, None)]
        )
    )
    outputs, input_dtypes = {}, docs.dtypes
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        outputs[name] = sorted((row["doc_id"], row["text"]) for row in collect(docs))

    assert [doc_id for doc_id, _ in outputs["language_id"]] == sorted(
        [*clean, 4, *overlapping, *duplicates]
    )
    assert (
        dict(outputs["minhash_near_dedup"]) == clean | overlapping
        and len(outputs["minhash_near_dedup"]) == 32
    )
    assert dict(outputs["suffix_array_dedup"]) == clean | {
        doc_id: text.replace(passage, "") for doc_id, text in overlapping.items()
    }
    assert set(outputs["source_mixing"]) <= set(outputs["suffix_array_dedup"])
    assert len(outputs["source_mixing"]) == pytest.approx(1.5 * 32, abs=2)
    assert docs.filter(col("n_chars") != length("text")).isEmpty()
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert_rows_equal(
        encoded.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id, _ in outputs["source_mixing"]],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_runs_from_input_directory(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    existing_paths = set(Path(get_shared_dir(spark)).glob("*"))
    encoded = collect(corpus_pipeline.run(spark, str(tmp_path)))
    assert len(set(Path(get_shared_dir(spark)).glob("*")) - existing_paths) == len(
        corpus_pipeline.STAGES
    )
    assert all(row["round_trip"] and row["n_tokens"] for row in encoded)
    assert bool(encoded) == bool(rows)
    for _, transform in corpus_pipeline.STAGES:
        assert transform(
            spark, documents(spark, rows), str(tmp_path)
        ).count() <= 2 * len(rows)
