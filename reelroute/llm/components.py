"""Connected components for a DataFrame of edges, or for a small in-memory edge list within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from reelroute.workspace import ScratchSpace, ObservedFrame


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in the component.

    ``edges_df`` has two numeric columns. Edges are directed from the larger node to the smaller. Each iteration keeps
    only a node's smallest parent, advances to that parent's own smallest parent (pointer jumping), and connects the
    node's other parents to the same target. Path lengths halve in each iteration until every component is a star.
    """
    endpoints = edges_df.columns
    node = col("node")
    parent = col("parent")
    min_parent = col("least")
    edges = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    ).filter(node != parent)
    while True:
        min_parents = scratch.store(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        hops = edges.join(min_parents, "node").join(
            min_parents.toDF("least", "beyond"), "least", "left"
        )
        updated_edges = hops.groupBy(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            coalesce("beyond", min_parent).alias("parent"),
        ).agg(bool_or((parent != min_parent) | isnotnull("beyond")).alias("changed"))
        observed = ObservedFrame(updated_edges, n_changed=count_if("changed"))
        materialized = scratch.store(observed.frame)
        edges = materialized.drop("changed")
        if not observed.totals(materialized)["n_changed"]:
            return edges.toDF("node", "root")


def spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges from ``src`` to ``dst`` to a forest of stars with the same connected components."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = nodes[root] != nodes
    return nodes[non_root], nodes[root[non_root]]
