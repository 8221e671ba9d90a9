"""Tests for source mixing: hand-computed targets and sampling properties."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from loadcheck.llm import queries
from loadcheck.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    write_documents_table,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, collect, physical_plan

MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # With a 1,500-word budget, "Z" is capped first, then "a" and null; "é" gets the remainder.
    sizes = {"Z": 50, "a": 150, "é": 500, None: 300}
    rows = [
        (i, "w " * size, "aa", source) for i, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(documents(spark, rows), MIX).select(
        "source", "source_size", "target", "taken"
    )
    assert_rows_equal(
        plan,
        [
            ("Z", 50, 100.0, 100),
            ("a", 150, 300.0, 300),
            ("é", 500, 500.0, 500),
            (None, 300, 600.0, 600),
        ],
    )


def test_sampled_sizes_are_within_half_a_document_of_source_targets(spark):
    sources = ["hot", "hot", "hot", "a", "b", "c", None]
    rows = [
        (i, generate_text(i, 1 + i * 7 % 40), "aa", sources[i % 7]) for i in range(3000)
    ]
    docs = documents(
        spark, rows + [row for row in EDGE_CASE_ROWS if row[0] not in (909, 910)]
    )
    plan = plan_mix(docs, MIX)
    by_source = defaultdict(list)
    for row in collect(plan):
        assert row["size"] == len(split_words(row["text"]))
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
        by_source[row["source"]].append(row)
    for group in by_source.values():
        assert (
            abs(sum(row["taken"] for row in group) - group[0]["target"])
            <= max(row["size"] for row in group) / 2
        )
        copy_counts = {row["copies"] for row in group if row["size"]}
        assert max(copy_counts, default=0) - min(copy_counts, default=0) <= 1
    total_target, total_size = (
        sum(group[0][name] for group in by_source.values())
        for name in ("target", "source_size")
    )
    assert total_target == pytest.approx(1.5 * total_size)
    assert_rows_equal(plan_mix(docs.repartition(7), MIX), plan)
    assert "Python" not in physical_plan(plan) and "InArrow" not in physical_plan(plan)


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    docs = documents(spark, [(i, "one word") for i in range(8000)])
    mixed = collect(
        mix_sources(
            docs,
            MixConfig(budget=1.25, max_epochs=2, priority=col("doc_id") % 2 * 3 + 1),
        )
    )
    repeats_by_parity = Counter(
        doc_id % 2
        for doc_id, copies in Counter(row["doc_id"] for row in mixed).items()
        if copies == 2
    )
    assert (len(mixed), list(mixed[0])) == (10_000, docs.columns)
    assert repeats_by_parity[1] / 4000 == pytest.approx(0.4, abs=0.02)
    assert repeats_by_parity[0] / 4000 == pytest.approx(0.1, abs=0.02)


def test_budget_above_caps_samples_max_epochs_copies(spark):
    docs = documents(
        spark, [(1, "a b", "aa", "x"), (2, "c", "aa", "y"), (3, None, "aa", "z")]
    )
    assert_rows_equal(
        plan_mix(docs, MixConfig(budget=9, max_epochs=3)).select("doc_id", "copies"),
        [(1, 3), (2, 3), (3, 0)],
    )


def test_weights_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        MixConfig(weights=(1, 0))


def reference_pareto_sample(docs, quota: float, priority_fn) -> set[int]:
    """Return the document IDs in one source's Pareto sample, computed with a full sort."""
    hashed_rows = docs.select(
        "doc_id", "text", xxhash64(lit(0), "doc_id", "text")
    ).collect()
    size_and_draw = {
        doc_id: (len(split_words(text)), (row_hash % 2**64 // 4096 + 0.5) / 2**52)
        for doc_id, text, row_hash in hashed_rows
    }
    selected_ids, inclusion_probs = set(), {}
    while not inclusion_probs or max(inclusion_probs.values()) >= 1:
        selected_ids |= {
            doc_id for doc_id, prob in inclusion_probs.items() if prob >= 1
        }
        weights = {
            doc_id: priority_fn(doc_id, size)
            for doc_id, (size, _) in size_and_draw.items()
            if doc_id not in selected_ids
        }
        remaining_quota = quota - sum(
            size_and_draw[doc_id][0] for doc_id in selected_ids
        )
        weighted_size = sum(
            size_and_draw[doc_id][0] * weight for doc_id, weight in weights.items()
        )
        inclusion_probs = {
            doc_id: weight * remaining_quota / weighted_size
            for doc_id, weight in weights.items()
        }
    for doc_id in sorted(
        inclusion_probs,
        key=lambda i: size_and_draw[i][1]
        / (1 - size_and_draw[i][1])
        * (1 / inclusion_probs[i] - 1),
    ):
        if size_and_draw[doc_id][0] / 2 > remaining_quota:
            break
        selected_ids.add(doc_id)
        remaining_quota -= size_and_draw[doc_id][0]
    return selected_ids


def test_query_matches_reference_pareto_sample(spark, tmp_path):
    rows = [
        (i, generate_text(i, 1 + i * 7 % 40), "aa", "ab"[i % 2]) for i in range(600)
    ]
    rows += [(i, generate_text(i, 30), "aa", "a") for i in range(600, 1000)]
    plan = collect(queries.source_mix(spark, write_documents_table(tmp_path, rows)))
    for source, weight in (("a", 5 / 7), ("b", 2 / 7)):
        source_rows = [row for row in plan if row["source"] == source]
        target = 1.5 * weight * sum(len(split_words(row[1])) for row in rows)
        full_epochs, quota = divmod(target, source_rows[0]["source_size"])
        docs = documents(spark, rows).filter(col("source") == source)
        sample = reference_pareto_sample(
            docs, quota, lambda _, size: math.log2(size + 2)
        )
        assert source_rows[0]["target"] == pytest.approx(target)
        assert all(
            row["taken"] == (full_epochs + (row["doc_id"] in sample)) * row["size"]
            for row in source_rows
        )


def test_high_priority_documents_are_always_sampled_and_others_fill_remaining_quota(
    spark,
):
    docs = documents(spark, [(i, generate_text(i, 1 + i % 9)) for i in range(3000)])
    plan = plan_mix(
        docs, MixConfig(budget=0.7, priority=F.pow(lit(8), col("doc_id") % 5))
    )
    sample = reference_pareto_sample(
        docs, plan.first().target, lambda doc_id, _: 8 ** (doc_id % 5)
    )
    assert {doc_id for doc_id in range(3000) if doc_id % 5 > 1} < sample
    assert_rows_equal(plan.filter("copies = 1").select("doc_id"), zip(sample))
