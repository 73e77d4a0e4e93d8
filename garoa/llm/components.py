"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garoa.llm import corpus


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, near: DataFrame) -> DataFrame:
    """Each `b` of `links` tied to the smallest node among `a` and what `near` links it to."""
    low = near.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """For columns `a` and `b` of linked nodes: each `node` with the smallest one it is connected to.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Both
    are partial aggregates and a join, so a node with very many links needs no
    task of its own; the number of turns grows with the logarithm of the path
    lengths. Nodes without links are not returned, nor are null ends.
    """
    links = corpus.settle(links.where("a <> b").distinct(), "links")
    before = None
    while True:
        both = _both_ways(links)
        large = _to_smallest(both.where("b > a"), both).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            down.join(low, "a")
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("link"))
            .select("link.a", F.col("link.low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = corpus.settle(small, "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
