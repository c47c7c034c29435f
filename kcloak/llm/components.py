"""Connected components of an edge table by alternating star contraction.

Every pass hangs nodes on the smallest neighbour they know, first the larger
neighbours, then the smaller ones, until each component is one star.  That
takes a number of passes in the order of the logarithm of the longest chain.
The edges are written to the checkpoint folder after each pass, so the plan
stays short and a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcloak.functions.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge.

    Edges have columns ``a`` and ``b``; direction, repeats and loops don't matter.
    """
    stars = materialize(_oriented(edges.filter("a <> b").select("a", "b")))
    before = None
    while True:
        stars = materialize(_small_star(_large_star(stars)))
        # Sums over the edge set tell whether the pass changed anything.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    center = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(center)


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node ``a`` to the smaller node ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _oriented(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(least, "a")
    return _oriented(joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .unionByName(least.select("a", F.col("m").alias("b"))))
