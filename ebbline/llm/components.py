"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from ebbline.llm.frames import checkpoint_to_storage
from ebbline.operators.joins import skew_join


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its smallest node, which gets no output row of its own.

    Edges point from the larger node to the smaller, and a node's smallest target is its parent. Each iteration
    redirects the parent edge to the grandparent (pointer jumping) and moves every other edge to the parents of its
    endpoints. This halves path lengths until each component is a star centred on its smallest node.
    """
    edges = _canonicalise_edges(node_pairs)
    node = col("node")
    target = col("target")
    parent = col("parent")
    while True:
        endpoints_by_node = edges.union(edges.select(target, lit(None))).groupBy(node)
        degrees = count(target).alias("leaving"), count_if(target.isNull()).alias(
            "arriving"
        )
        node_stats = checkpoint_to_storage(
            endpoints_by_node.agg(F.min(target).alias("parent"), *degrees), "parents"
        )
        if node_stats.filter("leaving > 1 OR leaving = 1 AND arriving > 0").isEmpty():
            return edges.toDF("node", "component")
        node_parents = node_stats.filter("leaving > 0").selectExpr(
            "node", "parent", "leaving AS size"
        )
        target_parents = node_stats.filter("arriving > 0").selectExpr(
            "node AS target", "parent AS onward", "arriving AS size"
        )
        joined_df = skew_join(
            edges, node_parents.drop("size"), "node", target, sizes=node_parents
        )
        joined_df = skew_join(
            joined_df, target_parents.drop("size"), "target", node, sizes=target_parents
        )
        src = when(target == parent, node).otherwise(parent)
        dst = coalesce("onward", target)
        edges = _canonicalise_edges(joined_df.select(src, dst))


def _canonicalise_edges(node_pairs: DataFrame) -> DataFrame:
    endpoints = "one", "other"
    edges = node_pairs.toDF(*endpoints).select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("target")
    )
    return checkpoint_to_storage(
        edges.filter(col("node") != col("target")).distinct(), "links"
    )
