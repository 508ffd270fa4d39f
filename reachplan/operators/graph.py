"""Groups of linked things: connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.session import checkpoint_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every linked node.

    Every pass hangs each node's larger neighbours below its smallest one, and
    then its smaller neighbours too, until only stars around the smallest nodes
    are left. Long chains shrink by a constant factor per pass. Each pass is
    checkpointed, so a lost executor costs one pass. Links with a null end and
    links of a node to itself say nothing and are left out.
    """
    checkpoint_root(links.sparkSession)
    ends = F.array_sort(F.array(left, right))
    edges = links.where(F.col(left) != F.col(right)).select(ends[1].alias("child"), ends[0].alias("parent")).distinct()
    before = None
    while True:
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
        state = edges.select(F.count("*"), F.bit_xor(F.xxhash64("child", "parent")), F.sum(F.hash("child", "parent").cast("long"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("parent").distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("root")).union(roots.select("parent", "parent"))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node become children of the smallest of the node and its neighbours."""
    neighbours = edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")).union(edges)
    smallest = neighbours.groupBy("child").agg(F.min("parent").alias("top"))
    smallest = smallest.select(F.col("child").alias("parent"), F.least("child", "top").alias("top"))
    return edges.join(smallest, "parent").select("child", F.col("top").alias("parent")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Each node keeps its smallest parent, below which its other parents go."""
    smallest = edges.groupBy("child").agg(F.min("parent").alias("top"))
    others = edges.join(smallest, "child").where(F.col("parent") != F.col("top")).select(F.col("parent").alias("child"), "top")
    return others.union(smallest).distinct().withColumnRenamed("top", "parent")
