"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``component`` is the smallest node reachable; a node that is missing from
    the result is its own component.  Links may repeat, point either way or
    name a node twice; links with a NULL end are ignored.

    Every round turns each node's neighbourhood into a star around its smallest
    member, first for the larger neighbours and then for the smaller ones, so
    the number of rounds grows with the logarithm of the longest chain.  A node
    with very many neighbours costs one partial minimum per task, and its links
    are only ever joined, which adaptive execution can split.
    """
    edges = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    state = _fingerprint(edges)
    while state[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    low = both.groupBy("node").agg(F.min("component").alias("low"))
    return (both.where(F.col("component") > F.col("node")).join(low, "node")
            .select(F.col("component").alias("node"), F.least("low", "node").alias("component")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("node").agg(F.min("component").alias("low"))
    pair = F.explode(F.array(F.struct(F.col("node"), F.col("low")),
                             F.struct(F.col("component").alias("node"), F.col("low"))))
    return (edges.join(low, "node").select(pair.alias("pair"))
            .select("pair.node", F.col("pair.low").alias("component"))
            .where(F.col("node") != F.col("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum; one row reaches the driver."""
    mixed = F.xxhash64("node", "component")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed % 1_000_003), F.bit_xor(mixed)).first())
