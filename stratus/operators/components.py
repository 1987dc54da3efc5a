"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but the smallest of each component.

    ``component`` is the smallest node that can be reached.  Links are rewired
    in rounds, first to the smallest neighbour of each node among its larger
    neighbours and then among its smaller ones, until every node hangs on the
    smallest one; the number of rounds grows with the logarithm of the longest
    path.  Each step is a minimum by key, combined before the shuffle, and a
    join, so that a node with very many links isn't gathered anywhere.  Links
    with a null end and links of a node to itself say nothing and are left out.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, seen = saved(pairs, "links"), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p")).select("p.*")
        pairs = saved(down.where("a <> b").distinct(), "links")
