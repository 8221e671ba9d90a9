"""Test BWT merging and repeated-passage detection against a brute-force sliding-window reference."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, sha2, spark_partition_id, when

from loadcheck.llm import bwt, queries, suffix_dedup
from loadcheck.llm.arrays import ByteStringArray
from loadcheck.llm.frames import stage
from loadcheck.llm.suffix_dedup import find_repeated_passages, remove_repeated_passages
from loadcheck.runtime import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    write_documents_table,
    replace_random_words,
    generate_text,
    sha256,
)
from tests.support import assert_rows_equal

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=7,
)


def make_texts(strings: list[bytes]) -> ByteStringArray:
    return ByteStringArray.of(pa.array(strings, pa.binary()))


def find_repeated_window_starts(strings: list[bytes], length: int) -> list[list[int]]:
    counts = Counter(
        text[i : i + length] for text in strings for i in range(len(text) - length + 1)
    )
    return [
        [i for i in range(len(text)) if counts[text[i : i + length]] > 1]
        for text in strings
    ]


def reference_suffix_dedup(rows, length: int) -> list[tuple]:
    strings = [(row[1] or "").encode() for row in rows]
    report = []
    for row, text, starts in zip(
        rows, strings, find_repeated_window_starts(strings, length)
    ):
        removal_mask = bytearray(len(text))
        for start in starts:
            removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        remainder = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        report.append(
            (row[0], len(text), sum(removal_mask), len(spans), spans, remainder)
        )
    return report


def test_compute_bwt_matches_known_example():
    last_column, suffix_array = bwt.compute_bwt(make_texts([b"banana"]))
    assert (
        bytes(symbol - 1 if symbol else ord("$") for symbol in last_column)
        == b"annb$aa"
    )
    assert suffix_array.tolist() == [6, 5, 3, 1, 0, 4, 2]


@settings(deadline=None, max_examples=200)
@given(STRINGS, STRINGS, st.integers(1, 45))
def test_merge_sorts_suffixes_and_computes_lcp(left, right, depth):
    transforms, suffixes = [], []
    for strings in (left, right):
        last_column, order = bwt.compute_bwt(make_texts(strings))
        local_suffixes = [text[i:] for text in strings for i in range(len(text) + 1)]
        transforms.append(last_column)
        suffixes += [local_suffixes[i][:depth] for i in order]
    order, lcp_array = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in order]
    assert merged == sorted(suffixes)
    for previous, suffix, lcp in zip(merged, merged[1:], lcp_array[1:]):
        exact_lcp = len(os.path.commonprefix([previous, suffix]))
        assert (
            lcp == depth if exact_lcp == depth else exact_lcp // 2 <= lcp <= exact_lcp
        )


@settings(deadline=None, max_examples=200)
@given(STRINGS, st.integers(1, 12), st.integers(0, 2))
def test_repeated_substring_starts_match_brute_force(strings, length, num_duplicated):
    texts = make_texts(strings)
    copy_counts = 1 + (np.arange(len(strings)) < num_duplicated)
    starts = find_repeated_window_starts(strings + strings[:num_duplicated], length)
    expected = [
        offset + start
        for offset, text_starts in zip(texts.offsets[:-1], starts)
        for start in text_starts
    ]
    assert (
        np.flatnonzero(
            bwt.mark_repeated_substring_starts(texts, length, copy_counts)
        ).tolist()
        == expected
    )


def test_no_bytes_are_removed_when_merge_returns_nothing(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_merge", lambda length, segments: [])
    assert_rows_equal(
        find_repeated_passages(documents(spark, EDGE_CASE_ROWS))
        .select("n_removed")
        .distinct(),
        [(0,)],
    )


def test_query_returns_hash_of_deduplicated_text(spark, tmp_path):
    expected = [
        (*row[:4], sha256(row[5]))
        for row in reference_suffix_dedup(EDGE_CASE_ROWS, 200)
    ]
    assert_rows_equal(
        queries.repeated_passages(
            spark, write_documents_table(tmp_path, EDGE_CASE_ROWS)
        ),
        expected,
    )


@pytest.mark.parametrize(("length", "max_segments"), [(200, 2000), (200, 3), (21, 5)])
def test_removed_bytes_match_brute_force(spark, length, max_segments):
    passage = generate_text(1, 70, "cc")
    base = generate_text(2, 400)
    line = generate_text(3, 14)
    texts = [
        f"{generate_text(10 + i, 30)}{passage[i % 5 :]}{generate_text(50 + i, i)}\n{line}\n{generate_text(90 + i, 30)}"
        for i in range(25)
    ]
    texts += [
        base,
        *(replace_random_words(base, i, 4) for i in range(6)),
        generate_text(4, 50) * 2,
        "z" * 200,
        "y" * 201,
    ]
    shared = generate_text(5, 99)
    texts += [
        f"<{shared[:200]}>",
        f"[{shared[:200]}]",
        f"<{shared[200:399]}>",
        f"[{shared[200:399]}]",
    ]
    # Matches must not cross document boundaries: the first two share a 200-byte passage with the third only if concatenated.
    texts += [
        generate_text(6, 60)[:150],
        generate_text(6, 60)[150:300],
        generate_text(6, 60),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_repeated_passages(documents(spark, rows), length, max_segments)
    assert_rows_equal(
        result_df.drop("text", "lang", "source", "n_chars"),
        reference_suffix_dedup(rows, length),
    )


def test_removal_preserves_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(1, 60)
    docs_df = documents(
        spark,
        [
            (1, f"aé{passage}éz"),
            (2, f"bĩ{passage}èy"),
            (3, f"{passage}\n"),
            (4, None),
            (5, " "),
        ],
    )
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [(1, "az"), (2, "by"), (4, None), (5, " ")]
    )


def test_skewed_duplicate_rows_are_distributed_across_tasks(spark):
    row_id = col("id")
    text = when(row_id % 2 == 0, generate_text(1, 60)).otherwise(
        sha2(row_id.cast("string"), 512)
    )
    doc_id = when(row_id % 2 == 1, row_id)
    docs_df = stage(
        spark.range(0, 2400, 1, 12).select(doc_id.alias("doc_id"), text.alias("text"))
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, small_partition_conf):
        report_df = find_repeated_passages(docs_df).withColumn(
            "task", spark_partition_id()
        )
        partition_ids = [
            row.task
            for row in report_df.select("task", "n_removed").collect()
            if row.n_removed
        ]
    assert len(partition_ids) == 1200
    assert max(Counter(partition_ids).values()) < 400
