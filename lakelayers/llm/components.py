"""Distributed connected components for large graphs, including those with high-degree nodes and long chains."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.tasks import ship_library
from lakelayers.tables.scratch import materialize_with_metrics

# A task contracts this many Arrow batches of edges at a time, which is a million edges by default.
_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node id in its ``component``.

    The root (smallest node) of each component is omitted. A node's parents always have smaller ids. Each
    iteration hooks a node's other parents to its smallest one and applies pointer jumping, which halves
    chain lengths. High-degree nodes only appear as skewed join keys, which Spark splits. Each iteration
    is materialized.
    """
    ship_library(edges.sparkSession)
    pointers, metrics = _build_parent_pointers(edges.toDF("node", "parent"))
    while metrics["nodes"]:
        parents = pointers.select("node", "parent")
        grandparents = parents.toDF("parent", "grandparent")
        shortcut_edges = parents.join(grandparents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        hook_edges = pointers.select(F.explode("other_parents"), "parent")
        prev_metrics, (pointers, metrics) = metrics, _build_parent_pointers(
            shortcut_edges.union(hook_edges)
        )
        # Once no node has multiple parents, parent ids can only decrease, so an unchanged sum means convergence.
        if metrics == prev_metrics and not metrics["forks"]:
            break
    return pointers.select("node", F.col("parent").alias("component"))


def local_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``, computed in memory."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _build_parent_pointers(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize each node's parents and return them with convergence metrics.

    Each task contracts its edges locally first, so it contributes at most one parent per node.
    """
    parents = F.collect_set("parent")
    # Sorting makes contraction deterministic across task retries, so lost shuffle output can be recomputed.
    pointers = (
        edges.sortWithinPartitions("parent", "node")
        .mapInArrow(_contract_edges, "node bigint, parent bigint")
        .groupBy("node")
        .agg(
            F.min("parent").alias("parent"),
            F.array_remove(parents, F.min("parent")).alias("other_parents"),
        )
    )
    multi_parent_count = F.count_if(F.size("other_parents") > 0)
    parent_sum = F.sum(F.col("parent").cast("decimal(28)"))
    return materialize_with_metrics(
        pointers, nodes=F.count("*"), forks=multi_parent_count, total=parent_sum
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.concat_batches(batch_group)
        nodes, endpoints = np.unique(
            np.concatenate([col.to_numpy() for col in edges.columns]),
            return_inverse=True,
        )
        parents = nodes[
            local_components(
                endpoints[: len(edges)], endpoints[len(edges) :], len(nodes)
            )
        ]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )
