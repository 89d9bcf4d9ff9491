"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b): root is the smallest node it is linked to.

    Alternates two steps until nothing changes: every node sends its larger neighbours, then its
    smaller ones, to the smallest of them all.  The number of steps grows with the logarithm of
    the longest path.  Nodes are bigints; an edge from a node to itself keeps it as a component.
    """
    def to_smallest(rows: DataFrame) -> DataFrame:
        smallest = rows.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return rows.join(smallest, "a")

    edges = stage(edges, "component-edges")  # what made them need not run again
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "component-edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = edges.union(edges.select("b", "a"))
        larger = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stage(larger.where("a <> b").distinct(), "component-edges")
        smaller = to_smallest(larger)
        edges = stage(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(smaller.select("a", F.col("m").alias("b"))).where("a <> b").distinct(),
                      "component-edges")
    return (nodes.join(edges, nodes["node"] == edges["a"], "left")
            .select("node", F.coalesce("b", "node").alias("root")))
