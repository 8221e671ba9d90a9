"""Corpus preprocessing pipeline: language filtering, MinHash and substring deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All
stages except the last preserve the columns of ``documents``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadcheck.llm import bpe, language, mixing, near_duplicates, suffix_dedup
from loadcheck.llm.frames import stage
from loadcheck.llm.queries import BYTE_BPE_FILE, MIX_RECIPE, tokenizer_path
from loadcheck.runtime import materialize_step
from loadcheck.sources import dataset


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labeled in ``lang``."""
    return language.keep_known_languages(docs, language.fit_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings, drop documents left empty, and recompute ``n_chars``."""
    return suffix_dedup.remove_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words, repeating a document at most twice."""
    return mixing.mix_sources(docs, MIX_RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with packed ``token_ids``; ``round_trip`` flags whether they decode to the original text."""
    vocabulary = bpe.Vocabulary.load(spark, tokenizer_path(BYTE_BPE_FILE))
    return bpe.encode_texts(
        docs.select("doc_id", "lang", "source", "text"), vocabulary, verify=True
    ).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    A stage's intermediate tables are deleted once its output is written.
    """
    docs = dataset.read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize_step(partial(stage_fn, spark, docs, sf_dir), stage)
    return docs
