"""Tests for line deduplication against exact key counts, and for sorted-run compaction, joins and crash recovery."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from loadcheck.llm import line_runs, queries
from loadcheck.llm.line_dedup import LineIndex, deduplicate_lines, drop_lines
from loadcheck.llm.line_runs import Run, SortedRuns
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    write_documents_table,
    generate_text,
    sha256,
)
from tests.support import SimulatedCrash, assert_rows_equal, physical_plan, stop

NOTICE = "All rights are reserved by nobody."


def reference_line_dedup(
    rows, min_length: int = 20, min_documents: int = 3
) -> list[tuple]:
    def normalise_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_key, result = defaultdict(set), []
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalise_line(line)].add(
                float("-inf") if doc_id is None else doc_id
            )
    canonical_doc_ids = {
        k: max(ids)
        for k, ids in doc_ids_by_key.items()
        if len(k) >= min_length and len(ids) >= min_documents
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalise_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def make_rows_with_shared_lines() -> list[tuple]:
    rng = random.Random(0)
    pool = [generate_text(seed, 6) for seed in range(150)] + [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "🚗" * 19,
        f" {NOTICE}",
    ]
    pool += [NOTICE, NOTICE.upper(), f" \t{NOTICE}\x0b\x0c\r"] * 10 + pool[-6:] * 2
    rows = [
        (3 * i - 50, "\n".join(rng.choices(pool, k=rng.randint(1, 6))))
        for i in range(150)
    ]
    return [
        *rows,
        *EDGE_CASE_ROWS,
        (None, NOTICE),
        *[(1000, f"{generate_text(1000, 9)}\n")] * 3,
        (5, f"{NOTICE}\n" * 30_000),
    ]


def test_query_matches_reference_line_dedup(spark, tmp_path):
    rows = make_rows_with_shared_lines()
    expected = [
        (doc_id, *counts, sha256(text or ""))
        for doc_id, text, *counts in reference_line_dedup(rows)
    ]
    assert_rows_equal(
        queries.deduplicated_lines(spark, write_documents_table(tmp_path, rows)),
        expected,
    )


@pytest.mark.parametrize(
    ("min_length", "min_documents", "batches"), [(20, 2, 1), (0, 4, 3)]
)
def test_handles_custom_thresholds_and_column_name_collisions(
    spark, min_length, min_documents, batches
):
    rows = make_rows_with_shared_lines()
    extra_columns = {
        name: lit("own")
        for name in ("N_Lines", "line_nos", "hash_high", "batch_no", "doc", "id_key")
    }
    deduplicated_df = deduplicate_lines(
        documents(spark, rows).withColumns(extra_columns),
        min_length,
        min_documents,
        batches,
        2,
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows, min_length, min_documents),
    )
    assert_rows_equal(
        deduplicated_df.select(list(extra_columns)[1:]).distinct(), [("own",) * 5]
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.deduplicated_lines(
        spark, write_documents_table(tmp_path, [])
    ).isEmpty()


def test_compaction_merges_runs_into_next_level_and_preserves_hashes(spark, workspace):
    def make_hashes(start: int, end: int):
        return spark.range(start, end).select(
            col("id").alias("hash_high"), lit(0).cast("long").alias("hash_low")
        )

    runs = SortedRuns(spark, workspace.database, buckets=2, fan_in=2)
    layouts = []
    for batch in range(7):
        runs.add_unseen(make_hashes(0, 10 * batch + 10))
        assert_rows_equal(
            runs.entries_with(batch), make_hashes(10 * batch, 10 * batch + 10)
        )
        runs.compact()
        layouts.append(runs.runs())
    assert layouts[2] == [Run(0, 2, 3), Run(1, 0, 2)]
    assert layouts[3] == [Run(2, 0, 4)]
    assert layouts[6] == [Run(0, 6, 7), Run(1, 4, 6), Run(2, 0, 4)]
    assert len(runs.entries_with(0).inputFiles()) == 2


def test_batch_join_does_not_shuffle_or_sort_existing_runs(
    spark, workspace, monkeypatch
):
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan)
    index = LineIndex(spark, workspace.database, buckets=4)
    for batch_no in range(3):
        index.add_documents(
            documents(
                spark, [(i, generate_text(9 * batch_no + i, 9)) for i in range(20)]
            ),
            batch_no,
        )
    plan_tree = plans[-1].split("\n\n")[0]
    assert (
        plan_tree.count("SortMergeJoin LeftAnti"),
        plan_tree.count("Exchange"),
        plan_tree.count("Sort ("),
    ) == (2, 1, 1)


@pytest.mark.parametrize("step", ["_write", "release"])
def test_deduplicates_across_batches_after_crash(spark, workspace, monkeypatch, step):
    batches = [
        documents(spark, [(i, f"{generate_text(i, 9)}\n{NOTICE}")]) for i in range(3)
    ]

    def index_batches() -> LineIndex:
        index = LineIndex(spark, workspace.database, buckets=2, fan_in=2)
        for batch_no, batch in enumerate(batches):
            index.add_documents(batch, batch_no)
        return index

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SortedRuns if step == "_write" else line_runs.storage, step, stop)
        index_batches()
    index = index_batches()
    common_lines = index.common_lines(min_documents=3)
    assert [drop_lines(batch, common_lines).first().n_dropped for batch in batches] == [
        0,
        1,
        1,
    ]
    assert index.common_lines(min_documents=4).isEmpty()
    with pytest.raises(ValueError, match="batch 3 has to be added"):
        index.add_documents(batches[0], 4)
