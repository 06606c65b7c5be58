"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, functions as F

from callmeter.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame, turns: int | None = None) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node that it reaches.

    Links are undirected; those with a null end or equal ends are passed over.
    Returns ``node, component`` with one row per linked node.  Each turn hangs
    every neighbour of a node below the smallest one, first the larger
    neighbours and then the smaller, until all hang below their component's
    smallest node.  A node with many neighbours is reduced to one row per task
    before its minimum is shuffled.

    ``turns`` ends the work early.  Nodes with one label are then still
    connected, but a component may carry several labels, and a node may have
    more than one.
    """
    tree = stored(links.filter("a != b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
                  .distinct())
    seen = None
    for turn in count(1):
        both = tree.union(tree.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        lowest = both.groupBy("child").agg(F.min("parent").alias("low")).select(
            F.col("child").alias("node"), F.least("child", "low").alias("low"))
        hung = (both.join(lowest, both["child"] == lowest["node"]).filter("parent > child")
                .select(F.col("parent").alias("child"), F.col("low").alias("parent")).distinct())
        roots = hung.groupBy("child").agg(F.min("parent").alias("low"))
        joined = hung.join(roots.withColumnRenamed("child", "node"), F.col("child") == F.col("node"))
        tree = stored(joined.select(F.explode(F.array(F.struct("child", F.col("low").alias("parent")),
                                                      F.struct(F.col("parent").alias("child"),
                                                               F.col("low").alias("parent")))).alias("link"))
                      .select("link.child", "link.parent").filter("child != parent").distinct())
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if state == seen or turn == turns:
            return tree.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                tree.select("parent", "parent").distinct())
        seen = state
