"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (
        both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    ).distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").union(least).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    Returns ``node, component`` for every node that has a link to another node;
    links to itself and links with a null end are ignored, repeats are harmless.
    Two star operations alternate until nothing changes, a number of rounds that
    grows with the logarithm of the graph's size. Each round is checkpointed,
    and no node's neighbours are ever gathered in one row.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        edges = _to_smallest_below(_to_smallest_neighbour(edges)).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
