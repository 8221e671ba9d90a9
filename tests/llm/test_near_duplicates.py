"""Tests comparing MinHash near-deduplication and connected components with an all-pairs reference."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lpad, spark_partition_id, when

from loadcheck.llm import frames, near_duplicates
from loadcheck.llm.components import find_roots, merge_components
from loadcheck.llm.minhash import BAND_BYTES, MinHash, prune_candidate_pairs
from loadcheck.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from loadcheck.llm.queries import near_duplicate_groups
from loadcheck.runtime import materialize, session_settings, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    write_documents_table,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, physical_plan


def find_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def reference_near_duplicates(
    rows, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    doc_words = [split_words(row[1]) for row in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in doc_words
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    labels = find_connected_components(
        len(rows),
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and len(a & b) >= threshold * len(a | b)
        ],
    )
    member_ids = [
        [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    ]
    min_ids = [min(group, default=None) for group in member_ids]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def families() -> list[tuple]:
    """Build rows with near-duplicates above and below the threshold, a chain of small edits, and a shared passage."""
    base = generate_text(1, 150)
    passage = generate_text(2, 60)
    chain = [generate_text(3, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        base,
        base.upper(),
        *(replace_random_words(base, i, 1 + i % 7) for i in range(70)),
        *chain,
    ]
    texts += [f"{passage} {generate_text(100 + i, 4 + i % 9)}" for i in range(40)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def steps(spark, monkeypatch):
    """Capture the intermediate DataFrames a test writes, with auto-broadcast disabled to simulate large tables."""
    captured_dfs = []
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df, *args: captured_dfs.append(df) or materialize(df, *args),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield captured_dfs


@pytest.mark.parametrize(
    ("size", "threshold", "block_rows"), [(3, "0.85", 6), (5, "0.8", 20)]
)
def test_components_match_all_pairs_reference(spark, size, threshold, block_rows):
    rows = families() + EDGE_CASE_ROWS
    result_df = find_near_duplicates(
        documents(spark, rows), MinHash(size, float(threshold)), block_rows
    )
    assert_rows_equal(
        result_df, reference_near_duplicates(rows, size, Fraction(threshold))
    )


def test_query_matches_all_pairs_reference(spark, tmp_path):
    rows = families() + EDGE_CASE_ROWS
    assert_rows_equal(
        near_duplicate_groups(spark, write_documents_table(tmp_path, rows)),
        reference_near_duplicates(rows, 3, Fraction("0.85")),
    )


def test_pair_exactly_at_threshold_is_near_duplicate(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text("a", 102)),
        (2, make_text("a", 87)),
        (3, make_text("b", 102)),
        (4, make_text("b", 86)),
    ]
    result_df = find_near_duplicates(documents(spark, rows), MinHash(3, 0.85))
    assert_rows_equal(
        result_df,
        [(1, 100, 1, True), (2, 85, 1, False), (3, 100, 3, True), (4, 84, 4, True)],
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    expected_rows = [
        (1, text),
        (5, other_text),
        (6, ""),
        (7, ""),
        (None, generate_text(3, 50)),
    ]
    duplicate_rows = [
        (1, text),
        (2, replace_random_words(text, 1, 1)),
        (None, text),
        (9, other_text),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, expected_rows + duplicate_rows)),
        documents(spark, expected_rows),
    )
    assert (
        drop_near_duplicates(
            documents(spark, [(1, text), (1, replace_random_words(text, 1, 1))])
        ).count()
        == 1
    )


def test_edge_case_rows_are_grouped_in_one_pass_over_all_bands(spark, steps):
    rows = families() + EDGE_CASE_ROWS * 2
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), MinHash(3, 0.85)),
        reference_near_duplicates(rows, 3, Fraction("0.85")),
    )
    assert (
        sum(
            "substring(signature" in plan and "Sample" not in plan
            for plan in map(physical_plan, steps)
        )
        == 1
    )


def test_texts_are_shuffled_only_for_lookup_and_comparison(spark, steps):
    text = generate_text(1, 300)
    duplicate_rows = [
        (None, text),
        (1, replace_random_words(text, 1, 1)),
        (1, replace_random_words(text, 2, 1)),
        (2, None),
    ] * 2
    assert_rows_equal(
        find_near_duplicates(documents(spark, duplicate_rows)),
        reference_near_duplicates(duplicate_rows, 5, Fraction("0.8")),
    )
    # In deduplication steps, the physical plan names the text column "first".
    shuffle_pattern = (
        r"\) Exchange\nInput .*\b(?:text|first)#.*\nArguments: hashpartitioning\((\w+)"
    )
    assert [
        key
        for step in steps
        for key in re.findall(shuffle_pattern, physical_plan(step))
    ] == ["id_key", "cell"]


def test_skewed_bucket_is_counted_exactly_across_multiple_tasks(spark, steps):
    minhash = MinHash(threshold=0.99, miss_probability=0.2)
    node = col("id")
    # Synthetic single-band signatures: 5,000 sets share one signature, 200 form pairs, and the rest are unique.
    group = when(node < 5000, 0).when(node < 5200, node - node % 2).otherwise(node)
    signature = lpad(group.cast("string"), BAND_BYTES, "0").cast("binary")
    signatures_df = spark.range(6000).select(
        node.alias("node"), signature.alias("signature")
    )
    members = near_duplicates._get_bucket_members(signatures_df, minhash)
    assert_rows_equal(
        members.select("node", "size"),
        [(i, 5000 if i < 5000 else 2) for i in range(5200)],
    )
    assert (
        max(
            row["count"]
            for row in steps[0].groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs():
    minhash = MinHash(threshold=0.8, miss_probability=0.02)
    rng = np.random.default_rng(0)

    def measure_retention_rate(similarity: float) -> float:
        base, noise = rng.integers(
            256, size=(2, 20_000, minhash.bands * BAND_BYTES), dtype=np.uint8
        )
        signatures = np.vstack(
            [base, np.where(rng.random(base.shape) < similarity, base, noise)]
        )
        return (
            len(
                prune_candidate_pairs(
                    signatures,
                    np.arange(20_000),
                    np.arange(20_000) + 20_000,
                    minhash.looks(),
                )
            )
            / 20_000
        )

    assert 0.99 <= measure_retention_rate(0.8) < 1
    assert measure_retention_rate(0.5) < 0.01


def test_long_paths_and_hubs_resolve_to_component_roots(spark):
    nodes = random.Random(1).sample(range(300), 300)
    path_edges = zip(nodes[:120], nodes[1:120])
    hub_edges = [(nodes[120], node) for node in nodes[120:250]]
    edges = [*path_edges, *hub_edges, (nodes[260], nodes[261])]
    expected = find_connected_components(300, edges)
    roots_df = find_roots(create_small_df(spark, edges * 2, "node long, root long"))
    assert_rows_equal(
        roots_df, [(node, root) for node, root in enumerate(expected) if node != root]
    )
    assert merge_components(np.arange(300), *np.array(edges).T).tolist() == expected
