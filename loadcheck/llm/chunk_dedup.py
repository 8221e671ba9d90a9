"""Deduplicate passages by hashing content-defined chunks and keeping the first occurrence of each."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadcheck.llm.arrays import ByteStringArray, mark_segment_starts
from loadcheck.llm.chunking import find_local_max_boundaries
from loadcheck.llm.frames import ROW_KEY, select_keyed_texts, map_blocks, stage, staged
from loadcheck.llm.spans import remove_spans, report_removed_spans
from loadcheck.operators.joins import salted_join
from loadcheck.runtime import repartition_small_input


def find_duplicate_chunks(
    docs: DataFrame, radius: int = 16, min_bytes: int = 128
) -> DataFrame:
    """Report runs of consecutive duplicate chunks in the format of ``spans.report_removed_spans``.

    A chunk is a duplicate if it occurs in a document with a smaller id or earlier in the same text, so at
    least one occurrence is always kept. Null ids sort first, and rows with the same id are not
    deduplicated against each other. Runs shorter than ``min_bytes`` are kept to preserve common phrases.
    Chunks average about ``2 * radius`` bytes, and a few may remain at each end of a repeated passage
    because their boundaries differ between copies. Spans never split a character.
    """
    return report_removed_spans(docs, _locate_duplicate_chunks(docs, radius), min_bytes)


def remove_duplicate_chunks(
    docs: DataFrame, radius: int = 16, min_bytes: int = 128
) -> DataFrame:
    """Remove the spans reported by ``find_duplicate_chunks`` from the texts, using ``spans.remove_spans``."""
    return remove_spans(docs, _locate_duplicate_chunks(docs, radius), min_bytes)


@staged
def _locate_duplicate_chunks(docs: DataFrame, radius: int) -> DataFrame:
    schema = (
        "id_key long, text_hash long, start int, end int, digest long, again boolean"
    )
    chunks = stage(
        map_blocks(
            repartition_small_input(select_keyed_texts(docs)),
            partial(_chunk_and_hash_block, radius),
            schema,
        )
    )
    id_ranges = chunks.groupBy("digest").agg(
        F.min("id_key").alias("owner"), F.max("id_key").alias("last")
    )
    shared_digests = stage(id_ranges.filter(col("owner") < col("last")).drop("last"))
    cross_doc_duplicates = salted_join(chunks, shared_digests, ["digest"]).filter(
        col("id_key") > col("owner")
    )
    span_columns = [*ROW_KEY, "start", "end"]
    return cross_doc_duplicates.select(*span_columns).union(
        chunks.filter("again").select(*span_columns)
    )


def _chunk_and_hash_block(radius: int, block: pa.RecordBatch) -> list:
    texts = ByteStringArray.of(block["text"])
    boundaries = find_local_max_boundaries(texts, radius)
    starts, ends = boundaries[:-1], boundaries[1:]
    digests = texts.digests(starts, ends)
    text_indices = texts.owners(starts)
    order = np.argsort(digests, kind="stable")
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = ~mark_segment_starts(digests[order], text_indices[order])
    text_starts = texts.offsets[text_indices]
    return [
        *block.select(ROW_KEY).take(text_indices).columns,
        starts - text_starts,
        ends - text_starts,
        digests,
        is_repeat,
    ]
