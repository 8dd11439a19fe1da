"""Connected components of a link table, each named by its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """Number and fingerprint of distinct edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with edges ``(a, b)``: ``(id, component)`` for
    every id that has a link to another one.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then each node and its smaller
    neighbours to the smallest.  The number of links never grows, and the
    rounds grow with the logarithm of the longest chain.  Each round is
    checkpointed in the shared folder, so a lost executor costs one round.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").filter("a <> b").distinct())
        edges = small.checkpoint()
        # A finished graph is a star per component, which both steps leave as it is.
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
