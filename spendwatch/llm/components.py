"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from spendwatch.llm.frames import Materializer


def connected_components(pairs: DataFrame, save: Materializer) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A root is its component's smallest node.

    ``pairs`` is a two-column edge list. In each iteration, a node takes its smallest neighbour as
    its parent, moves its other edges to that parent and shortcuts to its grandparent (Liu and
    Tarjan, "Simple Concurrent Connected Components Algorithms", 2022), halving path lengths. Only
    min aggregations and joins are used. The aggregations are materialized first, because Spark
    splits a skewed join only if both sides come directly from a shuffle. This prevents a single
    task from receiving all of a large component.
    """
    edges = save(_orient_edges(pairs))
    while True:
        parents = save(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        updated_edges = save(
            joined.select(
                when(is_parent_edge, col("node"))
                .otherwise(col("parent"))
                .alias("node"),
                coalesce("above", "root").alias("root"),
                (is_parent_edge & col("above").isNull()).alias("settled"),
            )
        )
        if updated_edges.where(~col("settled")).isEmpty():
            return edges
        edges = _orient_edges(updated_edges.drop("settled"))


def _orient_edges(pairs: DataFrame) -> DataFrame:
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    return edges.where(col("node") != col("root")).distinct()


def with_root(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's node, defaulting to the node itself."""
    joined = df.join(components.toDF(node_col, "root"), node_col, "left")
    return joined.withColumn("root", coalesce("root", node_col))
