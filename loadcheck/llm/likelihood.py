"""Text scoring by marginal likelihood under a subword unigram model.

The model is initialised with the pieces and scores of an existing vocabulary, then fitted to the corpus
by expectation maximisation (EM). Pieces never cross word boundaries, so a text's lattice is the
concatenation of its word lattices, and each distinct word in the corpus is scored once.

The word table grows with the corpus and stays distributed. Only the most frequent words, which would be
hot keys in a join, are sent to every task; the remaining words are joined with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from loadcheck.functions.names import column
from loadcheck.llm.arrays import (
    ByteStringArray,
    lengths_to_offsets,
    segment_sums,
    split_words,
)
from loadcheck.llm.frames import (
    append_columns,
    iter_blocks,
    map_batches,
    map_blocks,
    stage,
    unpack_documents,
)
from loadcheck.llm.lattice import Pieces, build_lattices
from loadcheck.operators.joins import salted_join
from loadcheck.runtime import repartition_small_input

_COUNT_BLOCK_BYTES = 1 << 23
_MAX_FREQUENT_WORD_LENGTH = 64
_BINS_PER_DOUBLING = 8
# Total pseudo-count given to the vocabulary's prior, in observed pieces.
_PRIOR_WEIGHT = 1000.0
_SUM_COLUMNS = ["n_known", "log_counts", "score"]


def score_texts(
    docs: DataFrame,
    pieces: Pieces,
    is_training: Column | None = None,
    passes: int = 2,
    frequent_words: int = 1 << 18,
) -> DataFrame:
    """Replace ``text`` with ``score``, its log10 probability, and metrics from a word-level baseline.

    Each text is tokenised into ASCII-lowercased words plus an end-of-sequence (EOS) token; null or empty
    text has only the EOS token. The model is fitted in ``passes`` EM iterations on the rows where
    ``is_training`` is true, including duplicates. With no training rows, it keeps the vocabulary's scores.

    ``base_score`` is the log10 probability under token counts with add-0.5 smoothing. ``n_tokens`` is the
    text's token count, ``n_known`` is how many of those were seen in training, and ``train_tokens`` is the
    total number of training tokens. ``frequent_words`` caps the lookup table sent to every task and does
    not affect the result.
    """
    training_flag = (
        lit(True) if is_training is None else coalesce(is_training, lit(False))
    )
    flagged_docs = docs.select("text", training_flag.alias("training"))
    partial_counts = map_blocks(
        repartition_small_input(flagged_docs),
        _count_words,
        "text binary, trained long, seen long",
        _COUNT_BLOCK_BYTES,
    )
    word_counts = stage(
        partial_counts.groupBy("text").agg(
            F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
        )
    )
    eos_count = flagged_docs.filter("training").count()
    word_tokens, vocab_size = word_counts.agg(
        F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    train_tokens = (word_tokens or 0) + eos_count
    vocab_size = vocab_size + (eos_count > 0)

    log_probabilities, eos_log_prob = _fit_unigram_model(
        repartition_small_input(word_counts.filter(col("trained") > 0)),
        pieces,
        eos_count,
        passes,
    )

    def score_words(words: pa.Array) -> list[np.ndarray]:
        scores = np.empty(len(words))
        for word_indices, lattice in build_lattices(
            ByteStringArray.of(words), pieces, log_probabilities
        ):
            scores[word_indices] = lattice.log_likelihoods / math.log(10)
        return [scores]

    scored_words = append_columns(
        repartition_small_input(word_counts), ["text"], score_words, "score double"
    )
    is_known = (col("trained") > 0).cast("long")
    log_count = log10(col("trained") + 0.5)
    word_stats = stage(
        scored_words.select(
            "text",
            "seen",
            is_known.alias("n_known"),
            log_count.alias("log_counts"),
            "score",
        )
    )

    n_tokens = col("n_words") + 1
    log_total = math.log10(train_tokens + 0.5 * (vocab_size + 1))
    return unpack_documents(
        _sum_over_words(docs, word_stats, frequent_words),
        n_tokens=n_tokens,
        n_known=col("n_known") + int(eos_count > 0),
        train_tokens=lit(train_tokens).cast("long"),
        base_score=col("log_counts")
        + math.log10(eos_count + 0.5)
        - n_tokens * log_total,
        score=col("score") + eos_log_prob / math.log(10),
    )


def _count_words(block: pa.RecordBatch) -> list:
    words, offsets = split_words(ByteStringArray.of(block["text"]))
    encoded = words.to_arrow().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    is_training = np.repeat(
        block["training"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    return [
        encoded.dictionary,
        *(
            np.bincount(ids, minlength=vocab_size)
            for ids in (word_ids[is_training], word_ids)
        ),
    ]


def _fit_unigram_model(
    word_counts: DataFrame, pieces: Pieces, eos_count: int, passes: int
) -> tuple[np.ndarray, float]:
    """Run EM and return the jointly normalised natural log probabilities of the pieces and the EOS token."""

    def to_log_probabilities(counts: np.ndarray) -> tuple[np.ndarray, float]:
        total = counts.sum() + eos_count + 0.5
        return np.log(counts / total), math.log((eos_count + 0.5) / total)

    counts = pieces.prior * _PRIOR_WEIGHT
    for _ in range(passes):
        e_step = partial(_expected_counts, pieces, np.log(counts / counts.sum()))
        expected = (
            map_batches(word_counts, e_step, "piece int, uses double")
            .groupBy("piece")
            .sum("uses")
            .toArrow()
        )
        counts = pieces.prior * _PRIOR_WEIGHT
        counts[expected[0].to_numpy()] += expected[1].to_numpy()
    return to_log_probabilities(counts)


def _expected_counts(
    pieces: Pieces, log_probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    counts = np.zeros(len(log_probabilities))
    for block in iter_blocks(batches, "text"):
        for word_indices, lattice in build_lattices(
            ByteStringArray.of(block["text"]), pieces, log_probabilities
        ):
            counts += lattice.expected_counts(block["trained"].to_numpy()[word_indices])
    yield [np.flatnonzero(counts), counts[counts > 0]]


def _sum_over_words(
    docs: DataFrame, word_stats: DataFrame, frequent_words: int
) -> DataFrame:
    """Return each row's non-text columns as ``doc``, its ``n_words``, and ``word_stats`` summed over its words."""
    frequent = _collect_frequent_words(word_stats, frequent_words)
    doc_struct = struct(*map(column, docs.drop("text").columns)).alias("doc")
    schema = "n_words long, n_known long, log_counts double, score double, rare array<binary>"
    rows = repartition_small_input(docs.select(doc_struct, "text"))
    partial_sums = append_columns(
        rows,
        ["text"],
        partial(_sum_over_frequent_words, frequent),
        schema,
        _COUNT_BLOCK_BYTES,
    )
    partial_sums = stage(
        partial_sums.drop("text").withColumn("row", monotonically_increasing_id())
    )

    # Salt the join: a frequent word that is too long for the per-task lookup table is still a hot key.
    rare_words = salted_join(
        partial_sums.select("row", explode("rare").alias("text")), word_stats, ["text"]
    )
    rare_sums = rare_words.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    totals = (
        (col(name) + coalesce(f"rare_{name}", lit(0))).alias(name)
        for name in _SUM_COLUMNS
    )
    return partial_sums.join(rare_sums, "row", "left").select("doc", "n_words", *totals)


def _collect_frequent_words(word_stats: DataFrame, max_words: int) -> pa.Table:
    """Collect at most ``max_words`` short words, taking whole frequency bins in descending order."""
    short_words = word_stats.filter(octet_length("text") <= _MAX_FREQUENT_WORD_LENGTH)
    frequency_bin = floor(log2("seen") * _BINS_PER_DOUBLING)
    bin_sizes = dict(
        sorted(short_words.groupBy(frequency_bin).count().collect(), reverse=True)
    )
    top_bins = [
        bin_id
        for bin_id, total in zip(bin_sizes, accumulate(bin_sizes.values()))
        if total <= max_words
    ]
    return (
        short_words.filter(frequency_bin.isin(top_bins))
        .drop("seen")
        .toArrow()
        .combine_chunks()
    )


def _sum_over_frequent_words(frequent: pa.Table, texts: pa.Array) -> list:
    words, offsets = split_words(ByteStringArray.of(texts))
    indices = (
        pc.index_in(words.to_arrow(), frequent["text"].cast(pa.large_binary()))
        .fill_null(-1)
        .to_numpy()
    )
    sums = [
        segment_sums(np.append(frequent[name].to_numpy(), 0)[indices], offsets)
        for name in _SUM_COLUMNS
    ]
    is_rare = indices < 0
    rare_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_rare)[offsets], words.to_arrow().filter(is_rare)
    )
    return [np.diff(offsets), *sums, rare_words]
