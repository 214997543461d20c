"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns a and b): node, component.

    Every node's neighbours are tied to the smallest one near it, first those
    above the node and then those below, until nothing changes.  Each round
    works on the edges alone and stores them, so no neighbourhood is ever
    gathered in one place.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(below, "a")
        tied = smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(tied.unionByName(below.select("a", F.col("m").alias("b"))).distinct(), "edges")
        before, state = state, _state(now)
        if state == before:
            break
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A checksum of the set of edges."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(mixed.bitwiseAND(0xFFFFFFFF)), F.bit_xor(mixed)).first())
