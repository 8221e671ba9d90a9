"""Tests for connected components with broadcast joins disabled, so hub nodes require salting."""

from __future__ import annotations

from pyspark.sql.functions import col, spark_partition_id

from loadcheck.llm.components import find_roots, with_component_ids
from loadcheck.runtime import session_settings, create_small_df
from tests.support import to_multiset


def test_skewed_component_is_labelled_across_multiple_tasks(spark):
    # The hub has neighbours with both lower and higher node IDs.
    edges = create_small_df(
        spark,
        [*((1500, neighbour) for neighbour in range(3000)), (3001, 3000)],
        "node long, root long",
    )
    nodes = spark.range(3003).select(
        col("id").alias("node"), (5000 - col("id")).alias("first_id")
    )
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        rows = (
            with_component_ids(nodes, find_roots(edges))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert to_multiset((row.root, row.component_id) for row in rows) == {
        (0, 2001): 3000,
        (3000, 1999): 2,
        (3002, 1998): 1,
    }
    assert max(to_multiset(row.task for row in rows).values()) < 2000
