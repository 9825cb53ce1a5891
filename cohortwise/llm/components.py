"""Connected components of a link table, without gathering any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.session import reliable_checkpoint


def _around(links: DataFrame) -> DataFrame:
    """Each node with each neighbour."""
    return links.select("a", "b").union(links.select(F.col("b"), F.col("a")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long ids): the
    component is its smallest node. Nodes without a link don't appear.

    Each round hangs every node's larger neighbours on the smallest node near it,
    then does the same among the smaller ones, until only stars are left. The
    number of rounds grows with the logarithm of the longest chain. Minima are
    taken before rows are shuffled, and links stay at most as many as they were.
    """
    links = reliable_checkpoint(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        near = _around(links)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = near.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select("a", F.col("m").alias("b")).union(small.filter("b <> m").select("b", "m")).distinct()
        after = reliable_checkpoint(small)
        # Stars: no node is both hung up and hung upon, and none hangs twice.
        hung = after.groupBy("a").count()
        done = hung.filter("count > 1").isEmpty() and after.select(F.col("b").alias("a")).join(hung, "a", "left_semi").isEmpty()
        links = after
        if done:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
