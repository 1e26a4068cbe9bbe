"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component``: the smallest node reachable, for every node that has an edge.

    Alternates two steps until the edges stop changing: every node hands the smallest of its
    neighbours to its larger neighbours, then to its smaller ones. The number of rounds grows
    with the logarithm of the longest path. Minima are combined before the shuffle; no group
    of neighbours is gathered. Null ends and self-loops are ignored; an empty table gives no rows.
    """
    edges = (
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low")))
        .distinct()
    )
    edges = cut_lineage(edges)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        smallest = smallest.withColumn("least", F.least("node", "least"))
        # Every edge (high, low) seen from its low end: high now hangs below low's smallest neighbour.
        large = edges.join(smallest, edges["low"] == smallest["node"]).select("high", F.col("least").alias("low")).distinct()
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        small = large.join(least, large["high"] == least["node"]).select(
            F.explode(
                F.array(
                    F.struct(F.col("high"), F.col("least").alias("low")),
                    F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
                )
            ).alias("e")
        )
        edges = cut_lineage(small.select("e.high", "e.low").where("high > low").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
