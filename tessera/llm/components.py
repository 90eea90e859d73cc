"""Connected components of an edge table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b longs); a component's id is its smallest node.

    Each round links every neighbour of a node to the smallest node around it, once
    towards larger neighbours and once towards smaller ones, until the edges are
    stars.  Chains shrink at least by half, so the rounds grow with the logarithm of
    the longest one.  Minima are combined before the shuffle, so a node with very
    many neighbours is no hot group.  Loops and repeated edges do no harm.
    """
    a, b = F.col("a"), F.col("b")
    now = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    mark = None
    for _ in range(max_rounds):
        both = now.union(now.select(b, a))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b"))
        down = larger.where(a != b).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a").select(F.when(b == F.col("m"), a).otherwise(b).alias("a"), F.col("m").alias("b"))
        now = stored(smaller.where(a != b).distinct(), "links")
        last, mark = mark, tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == last:
            return now.select(a.alias("node"), b.alias("component")).union(now.select(b.alias("node"), b.alias("component")).distinct())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
