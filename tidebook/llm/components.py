"""Connected components of a graph of duplicates, by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count and converges quickly even on long chains. Neighbour lists are never
collected: the minimum neighbour is aggregated, then broadcast to the edges of high-degree nodes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.operators.joins import attach_group_stats
from tidebook.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest reachable node), where they differ.

    ``edge_list`` has two integer columns. Edge direction, duplicates, self-loops and edges with a
    null endpoint are ignored. Every step is materialized, so losing an executor requires
    recomputing at most part of one step.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("lowest")
    # Edges always point from the larger node to the smaller one.
    edges = edge_list.toDF("node", "other").where(node != neighbour)
    edges = edges.select(
        F.greatest(node, neighbour).alias("node"),
        F.least(node, neighbour).alias("other"),
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        reversed_edges = edges.select(neighbour.alias("node"), node.alias("other"))
        node_stats = _build_adjacency(edges.unionByName(reversed_edges))
        if (
            node_stats.where((min_neighbour < node) & (F.col("degree") > 1)).count()
            == 0
        ):
            return edges.withColumnRenamed("other", "component")

        # Large-star: link each node's larger neighbours to the minimum of it and its neighbours.
        edges = attach_group_stats(reversed_edges, node_stats, ["node"], "degree")
        edges = edges.select(
            neighbour.alias("node"), F.least(node, min_neighbour).alias("other")
        )
        edges = materialize(edges, "edges")

        # Small-star: link each node and its other smaller neighbours to its minimum neighbour.
        edges = attach_group_stats(edges, _build_adjacency(edges), ["node"], "degree")
        source_node = F.when(neighbour == min_neighbour, node).otherwise(neighbour)
        edges = edges.select(source_node.alias("node"), min_neighbour.alias("other"))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components within a task, giving each pair of rows the lower of its two labels.

    Labels must be less than the row count. Rows that already share a label stay in one component.
    """
    while True:
        labels_differ = labels[left] != labels[right]
        if not labels_differ.any():
            return labels
        left = left[labels_differ]
        right = right[labels_differ]
        endpoint_labels = labels[left], labels[right]
        parents = np.arange(len(labels))
        np.minimum.at(
            parents, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
        labels = parents[labels]


def _build_adjacency(edges: DataFrame) -> DataFrame:
    node_stats = edges.groupBy("node").agg(
        F.min("other").alias("lowest"), F.count("*").alias("degree")
    )
    return materialize(node_stats, "nodes")
