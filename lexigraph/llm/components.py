"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``) to the smallest node of its component.

    Alternating star contraction (Kiveris et al., "Connected Components in MapReduce and
    Beyond"): each half-step hangs the neighbours of a node under their smallest member.
    Neighbour lists are only ever aggregated to a minimum, never gathered, so a hub with
    very many links is no burden. The number of rounds grows with the logarithm of the
    longest chain. Returns ``node`` and ``component`` for nodes other than the smallest.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    seen = None
    while True:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.where("a <> b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        under = hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = stored(under.union(lowest.select("a", "low")).distinct(), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
