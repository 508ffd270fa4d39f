"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachplan.llm.common import write_once


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node``, ``root``.

    Alternates two star contractions until nothing changes, which takes a number
    of rounds that grows with the logarithm of the component size. Neighbour
    minima are pre-aggregated before each shuffle and the only joins carry one
    row per node on one side, so adaptive execution can split a node that holds
    a large share of all links. Links with a null end and links of a node to
    itself are ignored; an empty table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    edges = write_once(edges, "links")
    seen = None
    while True:
        # Point every larger neighbour of a node at the node's smallest neighbour.
        both = edges.select(F.col("lo").alias("n"), F.col("hi").alias("m")).union(edges.select("hi", "lo"))
        least = both.groupBy("n").agg(F.min("m").alias("m")).select(F.col("n").alias("lo"), F.least("n", "m").alias("to"))
        large = edges.join(least, "lo").select("hi", F.col("to").alias("lo")).distinct()
        # Point a node and its smaller neighbours at the smallest of them.
        first = large.groupBy("hi").agg(F.min("lo").alias("to"))
        moved = large.join(first, "hi").where(F.col("lo") != F.col("to")).select(F.col("lo").alias("hi"), F.col("to").alias("lo"))
        edges = write_once(moved.union(first.select("hi", F.col("to").alias("lo"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            )
        seen = now
