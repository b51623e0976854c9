"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each pass is a grouped minimum
followed by a join that can split a skewed key across tasks, so no task has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.joins import lookup_join_aggregated
from gridcast.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given undirected edges `(a, b)`, map each `node` to its `root`, the smallest node in its component.

    Roots have no output row of their own. Each pass is materialized to truncate lineage and tolerate
    executor loss.
    """
    oriented_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join_aggregated(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = lookup_join_aggregated(edges, min_neighbours, ["node"])
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_upper").alias("has_lower")
    )
    return nodes.filter("has_lower AND degree > 1").isEmpty()
