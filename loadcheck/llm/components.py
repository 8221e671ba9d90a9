"""Connected components, computed in memory for small graphs and across the cluster for large ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from loadcheck.llm.frames import stage
from loadcheck.operators.joins import salted_join


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which ``labels`` maps each node to the smallest node in its component."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = left[labels_differ]
        right = right[labels_differ]
        labels = labels.copy()
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def find_roots(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``root``) edges to one row per non-root node, pointing to its component's smallest node.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the grandparent and
    all other edges to the parents of their endpoints, so path lengths halve and the edge count never grows
    (based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Skew
    from high-degree nodes is handled by partial aggregation and salted joins.
    """
    edges = _deduplicate_edges(edges, col("node"), col("root"), lit(True))
    while not edges.filter("moved").isEmpty():
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = salted_join(edges, parents, ["node"])
        joined = salted_join(
            joined, parents.toDF("root", "above"), ["root"], "left", keyed_like=edges
        )
        new_root = coalesce("above", "root")
        new_node = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = _deduplicate_edges(
            joined,
            new_node,
            new_root,
            (new_node != col("node")) | (new_root != col("root")),
        )
    return edges.drop("moved")


def with_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``, and ``component_id``, the smallest ``first_id`` in its component."""
    nodes_with_roots = stage(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    component_ids = stage(
        nodes_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return salted_join(nodes_with_roots, component_ids, ["root"]).drop("first_id")


def _deduplicate_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return stage(
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    )
