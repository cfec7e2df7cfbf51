"""Following links between rows: roots of a forest and connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.sources.lineage import cut_lineage


def follow(forest: DataFrame) -> DataFrame:
    """(node, root, hops) for every node of ``forest`` (columns node, parent), which has no cycle.

    Each round doubles the distance that a node looks ahead, so a chain of n links takes about
    log2(n) rounds.
    """
    paths = cut_lineage(forest.select("node", F.col("parent").alias("root"), F.lit(1).alias("hops"),
                                      F.lit(True).alias("moved")))
    while not paths.where("moved").isEmpty():
        ahead = paths.select(F.col("node").alias("root"), F.col("root").alias("next"), F.col("hops").alias("more"))
        paths = cut_lineage(paths.join(ahead, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), F.col("next").isNotNull().alias("moved")))
    return paths.drop("moved")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); root is the least node it is connected to.

    In each round every node hangs on its least lesser neighbour, each tree shrinks into its root,
    and the links between different trees go on.  Two rounds halve the nodes at least.  Minima
    combine before the shuffle, so a node with very many links is no burden.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        trees = follow(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))).drop("hops")
        labels = cut_lineage(_moved(labels, trees, "root"))
        ends = _moved(_moved(edges, trees, "a"), trees, "b").where("a <> b")
        edges = cut_lineage(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return labels


def _moved(rows: DataFrame, trees: DataFrame, column: str) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by the roots of their trees."""
    to = trees.select(F.col("node").alias(column), F.col("root").alias("_to"))
    return rows.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to").select(*rows.columns)
