"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.llm.tasks import rebatch_by_key
from patronlens.operators.joins import lookup_join, measure_bytes

# Edges point from the higher node id to the lower.
EDGE_SCHEMA = "node long, parent long"
EDGE_BATCH_SIZE = 500_000


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (`left`, `right`) index pair, updating `labels` in place to each component's minimum index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Convert node pairs to star graphs, with one edge from each non-root node to its component's minimum node."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    labels = np.arange(len(nodes))
    union_components(labels, indices[: len(left)], indices[len(left) :])
    is_leaf = nodes != nodes[labels]
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[labels[is_leaf]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its component's root (the minimum node id).

    Each iteration contracts edges locally within each task, then repoints every edge to its grandparent (pointer
    jumping), so path lengths halve and the edge count never grows.
    """
    while True:
        edges = materialize(_contract_edges(edges))
        unconverged_df = materialize(_find_unconverged_nodes(edges))
        size_bytes = measure_bytes(unconverged_df)
        if not size_bytes:
            return edges
        joined_df = lookup_join(edges, unconverged_df, ["parent"], "left", size_bytes)
        edges = joined_df.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def min_per_component(nodes: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Return (node, lowest) for each node with an edge, where `lowest` is the minimum `column` in its component."""
    star_edges = connected_components(edges)
    members_df = star_edges.union(
        star_edges.select(F.col("parent").alias("node"), "parent").distinct()
    )
    members_df = materialize(members_df.join(nodes.select("node", column), "node"))
    component_min_df = materialize(
        members_df.groupBy("parent").agg(F.min(column).alias("lowest"))
    )
    return lookup_join(members_df, component_min_df, ["parent"]).select(
        "node", "lowest"
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges locally. Partition by the higher node to avoid skew: the lower may be a huge component's root."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "node", EDGE_BATCH_SIZE):
            yield build_star_edges(table["node"].to_numpy(), table["parent"].to_numpy())

    return (
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither star roots nor leaves as `parent`, with their minimum parent as `grandparent`."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (parent, grandparent)"
    )
    degrees_df = endpoints_df.groupBy("parent").agg(
        F.min("grandparent").alias("grandparent"), F.count("*").alias("edges")
    )
    return degrees_df.filter(F.isnotnull("grandparent") & (F.col("edges") > 1)).drop(
        "edges"
    )
