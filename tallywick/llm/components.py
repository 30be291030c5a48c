"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.execution import broadcast_if_small
from tallywick.llm.lineage import checkpoint_and_release_shuffles


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is its component's minimum.

    ``input_edges`` has the same two columns, with ``root < node``. Each step is an aggregation and
    a join that Spark can split, so no single task has to hold all of a node's neighbours.
    """
    edges = checkpoint_and_release_shuffles(input_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_release_shuffles(
            _small_star(checkpoint_and_release_shuffles(_large_star(edges)))
        )
    return edges


def with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").count() == 0
