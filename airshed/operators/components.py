"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.slices import RangeSlices
from airshed.sources.workspace import materialize


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each `node` that has an edge to an `other` node with a representative node ID as its `component`.

    Each value of `scope` defines a separate graph. Every iteration ranks the nodes randomly and merges each one
    into the lowest-ranked node within two hops. A star graph converges in one iteration, and even a long chain
    takes only O(log n). Large components are never collected into a single partition, and the edges of a
    high-degree node are distributed across many tasks.
    """
    edges = _deduplicate_edges(edges, scope)
    mappings = []
    while not edges.isEmpty():
        neighbors_expr = "stack(4, node, node, node, other, other, node, other, other) AS (node, other)"
        neighbors = edges.selectExpr(*scope, neighbors_expr)
        slices = RangeSlices(neighbors, [*scope, "other"], ["node"])
        min_neighbor = F.expr(
            f"min_by(other, xxhash64({len(mappings)}, other)) AS other"
        )
        one_hop = materialize(neighbors.groupBy(*scope, "node").agg(min_neighbor))
        two_hop = _relabel(
            neighbors.filter("node != other"), one_hop, slices
        ).unionByName(one_hop)
        mappings.append(materialize(two_hop.groupBy(*scope, "node").agg(min_neighbor)))
        reversed_edges = _relabel(edges, mappings[-1], slices).selectExpr(
            *scope, "other AS node", "node AS other"
        )
        edges = _deduplicate_edges(
            _relabel(reversed_edges.distinct(), mappings[-1], slices), scope
        )
    labels = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        labels = _relabel(
            mapping, labels, RangeSlices(mapping, [*scope, "other"], ["node"])
        )
    return labels.select(*scope, "node", F.col("other").alias("component"))


def _deduplicate_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Drop self-loops and duplicate undirected edges, then materialize the result."""
    endpoints = "least(node, other) AS node", "greatest(node, other) AS other"
    return materialize(
        edges.filter("node != other").selectExpr(*scope, *endpoints).distinct()
    )


def _relabel(edges: DataFrame, labels: DataFrame, slices: RangeSlices) -> DataFrame:
    """Replace each `other` endpoint with its label, if any. `labels` maps `node` to its representative `other`."""
    lookup = labels.withColumnRenamed("other", "_label").withColumnRenamed(
        "node", "other"
    )
    return (
        slices.join(edges, lookup, "left")
        .withColumn("other", F.coalesce("_label", "other"))
        .drop("_label")
    )
