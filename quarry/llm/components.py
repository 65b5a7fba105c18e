"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (two columns of one type) to the smallest node it is connected to.

    Returns ``node`` and ``root``, with one row for each node that is not itself a root.  Nodes
    with a hot number of links are safe: minima are combined before the shuffle.  Each round is
    checkpointed, and the number of rounds grows with the logarithm of the longest path.
    """
    checkpoint_root(edges.sparkSession)
    now, seen = edges.toDF("a", "b").filter("a <> b").distinct().checkpoint(), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return now.toDF("node", "root")
        seen = state
        now = _small_star(_large_star(now)).filter("a <> b").distinct().checkpoint()
