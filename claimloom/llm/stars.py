"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps use a pre-aggregated minimum and a many-to-one join, so a node's neighbours never have
to be collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from claimloom.llm.scratch import ScratchDir
from claimloom.operators.joins import lookup


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Given edges (`node`, `other`), label each `node` with its `component`, the smallest node reachable from it.

    Component roots are omitted from the result. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = input_edges.select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    edges = scratch.table(edges.where("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node itself."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    joined = lookup(edges, _min_neighbours(edges), ["high"], "inner")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where("is_high AND degree > 1").isEmpty()
