"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexica.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the links (a, b): the smallest node that a node reaches.

    Every round moves each node's larger neighbours, then its smaller ones, to the
    smallest neighbour it knows, until each component is a star around its
    smallest node.  The number of rounds grows with the logarithm of the nodes.
    A node of any degree is handled by aggregations and joins.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    while True:
        links = stored(links, "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:  # every node is linked to its component's smallest node alone
            members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        links = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
