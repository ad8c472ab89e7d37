"""Connected components using a distributed union-find."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, struct

from footfall.llm.ragged import Batches
from footfall.llm.shingles import mix64
from footfall.plans.joins import salted_join
from footfall.plans.lineage import materialize


def union_find(edges: DataFrame, level: int = 0) -> DataFrame:
    """Map each ``node`` in ``edges`` (two long columns) to the ``root`` of its component.

    Tasks run a local union-find on each batch. A node that appears in several trees is assigned
    to the largest, and edges linking the other roots to it are merged at the next recursion
    level. Nodes are rehashed at each level to pick new roots, so the graph shrinks by a constant
    factor even for a long chain. The components do not depend on partitioning, so the edges of a
    high-degree node need not fit in one task. Every level is materialized to shared storage.
    """
    partitioned_edges = edges.toDF("node", "other").hint("rebalance", "other")
    # Sort for determinism: a retried task must see the same batches to build the same trees.
    partitioned_edges = partitioned_edges.sortWithinPartitions("other", "node")
    trees = partitioned_edges.mapInArrow(
        partial(_union_edges, level=level), "node long, root long, size long"
    )
    largest_tree_root = F.max(struct("size", "root"))["root"]
    forest = trees.groupBy("node").agg(
        largest_tree_root.alias("root"), collect_set("root").alias("roots")
    )
    forest = materialize(forest, "forest")
    root_edges = forest.select(explode("roots").alias("node"), "root").filter(
        "node != root"
    )
    if root_edges.isEmpty():
        return forest.select("node", "root")

    root_mapping = union_find(root_edges, level + 1).toDF("root", "top")
    joined = salted_join(forest, root_mapping, ["root"], "left", spread_by=["node"])
    return materialize(
        joined.select("node", coalesce("top", "root").alias("root")), "roots"
    )


def local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to ``n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _union_edges(batches: Batches, level: int) -> Batches:
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        _, first_indices, local_ids = np.unique(
            mix64(mix64(endpoints) + level), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = local_roots(len(first_indices), *local_ids.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "size": np.bincount(roots)[roots]}
        )
