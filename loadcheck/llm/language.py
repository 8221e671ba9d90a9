"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are
stored as the bit columns of one table, so ANDing a few rows yields a bitmask of all languages that contain
an n-gram. The prediction is the language with the most hits after correcting for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, create_map, lit

from loadcheck.llm.arrays import (
    ByteStringArray,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from loadcheck.llm.frames import (
    append_columns,
    iter_blocks,
    map_batches,
    unused_column_name,
    stage,
    hash_uniform,
)
from loadcheck.operators.joins import lookup_join
from loadcheck.runtime import repartition_small_input

UNDETERMINED = "und"

_NGRAM_LENGTHS = (2, 3, 4)
_NUM_HASHES = 3
_BITS_PER_NGRAM = 8
_WINDOW_CHARACTERS = 1 << 19
# Lookup table from a byte value to its eight bits, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most frequent first. Language ``i`` is bit ``i % 8`` of ``planes[i // 8]``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngram_hashes: dict[str, np.ndarray]) -> LanguageFilters:
        """Build the filters from each language's n-gram hashes."""
        size = (
            1
            << (
                _BITS_PER_NGRAM * max(map(len, ngram_hashes.values()), default=0) + 1024
            ).bit_length()
        )
        planes = np.zeros((-(-len(ngram_hashes) // 8), size), np.uint8)
        fp_rates = np.zeros(len(ngram_hashes))
        for i, hashes in enumerate(ngram_hashes.values()):
            bits = np.zeros(size, np.uint8)
            bits[np.concatenate(_bloom_filter_indices(hashes, size))] = 1
            planes[i // 8] |= bits << i % 8
            fp_rates[i] = bits.mean() ** _NUM_HASHES
        return cls(list(ngram_hashes), planes, fp_rates)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and the estimated fraction of its n-grams that match it."""
        num_texts = len(texts)
        if not self.languages:
            return [UNDETERMINED] * num_texts, np.zeros(num_texts)
        mask_counts = np.zeros((len(self.planes), num_texts * 256))
        for row_ids, hashes in _iter_ngram_hashes(texts):
            slots = _bloom_filter_indices(hashes, self.planes.shape[1])
            for plane_counts, plane in zip(mask_counts, self.planes):
                masks = reduce(np.bitwise_and, (plane[slot] for slot in slots))
                plane_counts += np.bincount(
                    row_ids << 8 | masks, minlength=len(plane_counts)
                )
        mask_counts = mask_counts.reshape(-1, num_texts, 256)
        totals = mask_counts[0].sum(axis=1, keepdims=True)
        hit_counts = np.hstack(list(mask_counts @ _BYTE_TO_BITS))[
            :, : len(self.languages)
        ]
        # Correct for false positives: observed hits are the true hits plus this fraction of all other n-grams.
        fp_rates = self.false_positive_rates
        scores = np.clip(
            (hit_counts - fp_rates * totals) / (1 - fp_rates) / np.maximum(totals, 1),
            0,
            1,
        )
        best_matches = zip(scores.argmax(axis=1), totals[:, 0])
        return [
            self.languages[i] if total else UNDETERMINED for i, total in best_matches
        ], scores.max(axis=1)


def fit_language_filters(
    labelled_docs: DataFrame,
    texts_per_language: int = 4000,
    min_rate: float = 2e-6,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Fit language filters on the rows where both ``text`` and ``lang`` are non-null.

    About ``texts_per_language`` distinct texts per language are sampled by hash, or all of them if a
    language has fewer. Duplicate texts count once. An n-gram is added to a language's filter if its
    relative frequency in that language is at least ``min_rate`` and at least ``min_ratio`` times its
    relative frequency in any other language. The first threshold caps the filter at ``1 / min_rate``
    entries; the second excludes n-grams from quotations and mislabelled texts.
    """
    examples = labelled_docs.select("lang", "text").dropna()
    stats = examples.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    text_counts = {
        row.lang: row.texts
        for row in sorted(stats.collect(), key=lambda row: (-row.rows, row.lang))
    }
    if not text_counts:
        return LanguageFilters.of({})
    fractions = create_map(
        *(
            lit(x)
            for lang, n in text_counts.items()
            for x in (lang, texts_per_language / n)
        )
    )
    sample = examples.filter(hash_uniform("text") < fractions[col("lang")]).distinct()
    sample = sample.repartition(
        labelled_docs.sparkSession.sparkContext.defaultParallelism
    ).sortWithinPartitions("lang")

    partial_counts = map_batches(
        sample, _count_ngrams, "lang string, gram long, n long"
    )
    ngram_counts = stage(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = ngram_counts.groupBy("lang").agg(F.sum("n").alias("total"))
    selected_ngrams = (
        lookup_join(ngram_counts, totals, ["lang"])
        .withColumn("rate", col("n") / col("total"))
        .filter(col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= min_ratio * col("top_rate"))
        .select("lang", "gram")
        .toArrow()
    )
    langs = selected_ngrams["lang"].to_numpy()
    hashes = selected_ngrams["gram"].to_numpy().view(np.uint64)
    return LanguageFilters.of({lang: hashes[langs == lang] for lang in text_counts})


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams that match the predicted language.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if ``filters`` has no
    languages. Ties are broken by the most training rows, then by language name.
    """
    return append_columns(
        repartition_small_input(docs),
        ["text"],
        filters.predict,
        "lang_pred string, score double",
    )


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Drop documents that have no letters or score below ``min_score`` for every known language."""

    def is_known_language(texts: pa.Array) -> list[np.ndarray]:
        languages, scores = filters.predict(texts)
        return [(np.array(languages) != UNDETERMINED) & (scores >= min_score)]

    flag_col = unused_column_name(docs)
    return (
        append_columns(
            repartition_small_input(docs),
            ["text"],
            is_known_language,
            f"{flag_col} boolean",
        )
        .filter(flag_col)
        .drop(flag_col)
    )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram row indices and hashes, one window at a time. Consecutive non-letters collapse to one separator."""
    padded = [
        f" {text.decode(errors='replace').lower()} "
        for text in ByteStringArray.of(texts)
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    joined = "".join(padded)
    symbols = np.zeros(0, np.uint64)
    row_ids = np.zeros(0, np.int64)
    for start in range(0, len(joined), _WINDOW_CHARACTERS):
        code_points = np.frombuffer(
            joined[start : start + _WINDOW_CHARACTERS].encode("utf-32-le"), np.uint32
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        text_starts = offsets - start
        keep_mask = is_letter | np.append(joined[start - 1].isalpha(), is_letter[:-1])
        keep_mask[
            text_starts[(text_starts >= 0) & (text_starts < len(code_points))]
        ] = True
        # Carry over the previous window's last symbols to cover n-grams that span the window boundary.
        overlap = min(len(symbols), max(_NGRAM_LENGTHS) - 1)
        symbols = np.append(
            symbols[len(symbols) - overlap :], (code_points * is_letter)[keep_mask]
        )
        row_ids = np.append(
            row_ids[len(row_ids) - overlap :],
            offsets_to_segment_ids(text_starts.clip(0, len(code_points)))[keep_mask],
        )
        hashes = splitmix64(symbols + 1)
        for length in range(2, max(_NGRAM_LENGTHS) + 1):
            hashes = splitmix64(hashes[:-1] + symbols[length - 1 :])
            if length in _NGRAM_LENGTHS:
                is_valid = row_ids[: len(hashes)] == row_ids[length - 1 :]
                is_valid[: max(overlap - length + 1, 0)] = False
                yield row_ids[length - 1 :][is_valid], hashes[is_valid]


def _bloom_filter_indices(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    base = hashes.view(np.int64)
    step = (hashes >> 32).view(np.int64) | 1
    return [(base + i * step) & (size - 1) for i in range(_NUM_HASHES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block in iter_blocks(batches, "text"):
        langs = block["lang"].dictionary_encode()
        for lang_id, lang in enumerate(langs.dictionary):
            for _, hashes in _iter_ngram_hashes(
                block["text"].filter(langs.indices.to_numpy() == lang_id)
            ):
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield [pa.repeat(lang, len(ngrams)), ngrams, counts]
