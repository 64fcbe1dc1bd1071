"""Connected components of a graph of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node in `links`, which has
    columns a and b. Null ends and loops link nothing.

    Each round points every node's neighbours to the smallest of them: first the larger
    neighbours, then the smaller ones. The number of rounds grows with the logarithm of the
    longest chain. Each round is stored, so a lost executor costs one round.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        edges = smaller.select("x.a", "x.b").where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select("b").distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))
