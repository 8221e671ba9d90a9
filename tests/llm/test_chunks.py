"""Tests for content-defined chunking and chunk-based deduplication and fingerprinting."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from loadcheck.llm import chunking
from loadcheck.llm.arrays import ByteStringArray
from loadcheck.llm.chunk_dedup import remove_duplicate_chunks
from loadcheck.llm.fingerprints import (
    compute_containment,
    fingerprints,
    with_containment,
    with_fingerprints,
)
from loadcheck.llm.queries import deduplicated_chunks
from loadcheck.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    write_documents_table,
    generate_text,
)
from tests.support import assert_rows_equal, collect

CHUNKERS = {
    "peaks": lambda texts: chunking.find_local_max_boundaries(texts, 16),
    "normalised": chunking.normalised_boundaries,
}
GEAR_TABLE = [int(chunking.gear_hashes(np.array([byte]))[0]) for byte in range(256)]


def split_into_chunks(chunker: str, *strings: str | None) -> list[bytes]:
    texts = ByteStringArray.of(pa.array(strings, pa.string()))
    return [
        texts.data[start:end].tobytes()
        for start, end in pairwise(CHUNKERS[chunker](texts))
    ]


def test_gear_hashes_match_rolling_hash_reference():
    data = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(chunking.gear_hashes(np.array([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert chunking.gear_hashes(data).tolist() == expected


@pytest.mark.parametrize("chunker", CHUNKERS)
def test_chunking_is_lossless_and_independent_of_batching(chunker):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        generate_text(i, i) for i in range(40)
    ]
    assert split_into_chunks(chunker, *texts) == [
        chunk for text in texts for chunk in split_into_chunks(chunker, text)
    ]
    assert (
        b"".join(split_into_chunks(chunker, *texts))
        == "".join(text or "" for text in texts).encode()
    )


@pytest.mark.parametrize("chunker", CHUNKERS)
def test_insertion_changes_only_nearby_chunks(chunker):
    text = generate_text(1, 3000)
    original_chunks = split_into_chunks(chunker, text)
    changed_counts = [
        len(
            set(original_chunks)
            - set(split_into_chunks(chunker, f"{text[:pos]}+{text[pos:]}"))
        )
        for pos in range(0, 9000, 300)
    ]
    assert len(original_chunks) > 300 and np.mean(changed_counts) < 3


def test_normalised_chunk_sizes_are_within_bounds():
    sizes = [
        len(chunk)
        for chunk in split_into_chunks(
            "normalised", generate_text(1, 9000) + "x" * 2000
        )[:-1]
    ]
    assert min(sizes) >= 16 and max(sizes) <= chunking.MAX_CHUNK_BYTES
    assert np.mean([size < 100 for size in sizes]) > 0.95


def test_chunk_deduplication_matches_sequential_reference(spark, tmp_path):
    passage = generate_text(1, 60, "cc")
    rows = [
        (i, f"{generate_text(10 + i, i)} {passage} {generate_text(50 + i, 30)}")
        for i in range(20)
    ]
    rows += [(20, generate_text(2, 90) * 2), *EDGE_CASE_ROWS]
    sort_keys = {row[0]: -(2**63) if row[0] is None else row[0] for row in rows}
    first_doc_by_chunk = {}
    for row in sorted(rows, key=lambda row: sort_keys[row[0]], reverse=True):
        first_doc_by_chunk |= dict.fromkeys(
            split_into_chunks("peaks", row[1]), sort_keys[row[0]]
        )

    def deduplicate_text(doc_id, text) -> bytes:
        result, duplicate_run, seen = b"", b"", set()
        for chunk in [*split_into_chunks("peaks", text), b""]:
            if chunk and (
                chunk in seen or first_doc_by_chunk[chunk] < sort_keys[doc_id]
            ):
                duplicate_run += chunk
            else:
                result = (
                    result
                    + (duplicate_run if len(duplicate_run) < 128 else b"")
                    + chunk
                )
                duplicate_run = b""
            seen.add(chunk)
        return result

    actual_df = deduplicated_chunks(
        spark, write_documents_table(tmp_path, rows)
    ).select("doc_id", "text")
    assert_rows_equal(
        actual_df, [(row[0], deduplicate_text(*row[:2]).decode()) for row in rows]
    )


def test_keeps_only_first_occurrence_of_fifty_word_passage(spark):
    pairs = [
        (2 * i + copy_no, generate_text(i, 51)) for i in range(60) for copy_no in (0, 1)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(1000 + doc_id, 40)} {passage} {generate_text(2000 + doc_id, 40)} All rights reserved",
        )
        for doc_id, passage in pairs
    ]
    deduplicated = {
        row["doc_id"]: row["text"]
        for row in collect(remove_duplicate_chunks(documents(spark, rows)))
    }
    assert [doc_id for doc_id, text in rows if deduplicated[doc_id] != text] == list(
        range(1, 120, 2)
    )


def test_containment_is_fraction_of_bytes_in_shared_chunks():
    text = generate_text(1, 900)
    other_text = generate_text(2, 900)
    pairs = [
        (text, text + other_text),
        (text + other_text, text),
        (text, other_text),
        (text, "shifted " + text),
        ("a", "a"),
    ]
    actual = compute_containment(
        *(pa.array(fingerprints(pa.array(texts))) for texts in zip(*pairs))
    )
    chunk_sets = [
        [set(split_into_chunks("normalised", doc)) for doc in pair] for pair in pairs
    ]
    assert actual == pytest.approx(
        [
            sum(map(len, left & right)) / sum(map(len, left))
            for left, right in chunk_sets
        ]
    )
    assert actual == pytest.approx([1, 0.5, 0, 1, 1], abs=0.03)


def test_empty_and_null_texts_match_only_each_other(spark):
    pairs_df = create_small_df(
        spark,
        [(None, ""), ("", "a"), ("a", None), ("é" * 999, "é" * 999)],
        "a string, b string",
    )
    result_df = with_containment(
        with_fingerprints(pairs_df, {"fa": "a", "fb": "b"}), {"share": ("fa", "fb")}
    )
    assert [(row["fa"] == row["fb"], row["share"]) for row in collect(result_df)] == [
        (1, 1),
        (0, 0),
        (0, 0),
        (1, 1),
    ]


def reference_chunks(text: str | None) -> set[bytes]:
    """Chunk a text byte by byte and return the distinct chunks.

    A boundary requires six leading zero bits in the rolling hash once the chunk has 16 bytes,
    four once it has 48 bytes, and is forced at 256 bytes.
    """
    chunks, chunk, rolling_hash = set(), b"", 0
    for byte in (text or "").encode():
        chunk = chunk + bytes([byte])
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        if (
            len(chunk) == 256
            or len(chunk) >= 16
            and rolling_hash < 2**10
            or len(chunk) >= 48
            and rolling_hash < 2**12
        ):
            chunks, chunk = chunks | {chunk}, b""
    return (chunks | {chunk}) - {b""}


def test_containment_matches_reference_with_conflicting_column_names(spark):
    pairs = [
        (
            f"{generate_text(i, 90)} {generate_text(0, 9 * i, 'cc')}{'x' * 600}",
            generate_text(0, 200, "cc"),
        )
        for i in range(20)
    ]
    pairs_df = create_small_df(
        spark,
        [(*pair, 1, 2) for pair in pairs],
        "a string, b string, Print int, NEAR int",
    )
    result_df = with_containment(
        with_fingerprints(pairs_df, {"Print": "a", "other": "b"}),
        {"near": ("Print", "other")},
    )
    assert result_df.columns == ["a", "b", "Print", "other", "near"]
    for row in collect(result_df):
        chunks_a = reference_chunks(row["a"])
        chunks_b = reference_chunks(row["b"])
        assert row["near"] == pytest.approx(
            sum(map(len, chunks_a & chunks_b)) / sum(map(len, chunks_a))
        )
