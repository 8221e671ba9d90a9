"""Predefined queries that apply each operator to the ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, sha2

from loadcheck.llm import (
    bpe,
    chunk_dedup,
    embedding_dedup,
    language,
    likelihood,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    suffix_dedup,
    token_alignment,
    vector_codes,
)
from loadcheck.llm.frames import stage, staged
from loadcheck.llm.lattice import Pieces
from loadcheck.llm.minhash import MinHash
from loadcheck.llm.token_groups import TokenizerPair
from loadcheck.sources import dataset

MIX_RECIPE = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on 75% of them."""
    docs = dataset.read(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    filters = language.fit_language_filters(docs.filter(~col("held_out")))
    return language.identify_language(
        docs.select("doc_id", "held_out", "text"), filters
    ).drop("text")


@staged
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicates.find_near_duplicates(
        _read_texts(spark, data_dir), MinHash(shingle_words=3, threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, cycling source weights 5, 2 and 1, capped at two epochs."""
    docs = dataset.read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs, MIX_RECIPE).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


@staged
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and return removal statistics and a hash of the remaining text."""
    report = suffix_dedup.find_repeated_passages(
        _read_texts(spark, data_dir), length=200
    )
    return report.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("remainder", 256).alias("kept_sha256"),
    )


def deduplicated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text after removing runs of chunks that already appear in an earlier document."""
    report = chunk_dedup.find_duplicate_chunks(_read_texts(spark, data_dir))
    return report.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        col("remainder").cast("string").alias("text"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that have the same label and a cosine similarity of at least 0.93."""
    return embedding_dedup.find_similar_vectors(
        dataset.read(spark, data_dir, "embeddings"), min_cosine=0.93
    )


@staged
def text_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword model and a word-level baseline, both trained on 80% of the documents."""
    model = (
        spark.read.format("binaryFile")
        .load(tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir))
        .first()
        .content
    )
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(1, of=5))
    return likelihood.score_texts(
        docs, Pieces.from_sentencepiece(bytes(model)), is_training=~col("held_out")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, training on 80% of ``labels`` with ``n_chars`` as a metadata feature."""
    n_chars = coalesce("n_chars", length("text"), lit(0)).alias("n_chars")
    held_out = _in_fold(0, of=5)
    docs = dataset.read(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", n_chars
    )
    model = quality.fit_quality_model(
        docs, dataset.read(spark, data_dir, "labels").filter(~held_out), ["n_chars"]
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", predicted
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(
        spark, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    encoded = bpe.encode_texts(_read_texts(spark, data_dir), vocabulary).drop("text")
    return bpe.decode_tokens(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@staged
def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, keeping them in the last one, and hash the result."""
    deduplicated = line_dedup.deduplicate_lines(
        _read_texts(spark, data_dir), min_length=20, min_documents=3
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


@staged
def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to four bytes and report the quantisation error per vector and per label."""
    vectors = dataset.read(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = vector_codes.fit_codebooks(
        vectors, parts=4, entries=256, rounds=4, scale=1024
    )
    encoded = vector_codes.with_label_error(
        vector_codes.encode_vectors(vectors, codebooks).drop("embedding")
    )
    code = lower(F.hex("code"))
    digest = lit(codebooks.sha256)
    return encoded.select(
        "vec_id",
        code.alias("code"),
        "error",
        "label_error",
        digest.alias("codebooks_sha256"),
    )


@staged
def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by document frequency."""
    tokenizers = TokenizerPair.load(
        spark,
        *(
            tokenizer_path(name, tokenizer_dir)
            for name in (BYTE_BPE_FILE, SENTENCEPIECE_FILE)
        ),
    )
    aligned = stage(
        token_alignment.align_tokens(_read_texts(spark, data_dir), tokenizers).drop(
            "text"
        )
    )
    scored = token_alignment.score_links(
        aligned, stage(token_alignment.count_pairs(aligned))
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to the held-out ``fold``, and false for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
