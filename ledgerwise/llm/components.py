"""Connected components of a large set of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import checkpointed


def _toward_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to its smallest neighbour instead of to the node.

    With `both_ways` the larger neighbours move, otherwise the node and its smaller ones do.
    """
    near = edges
    if both_ways:
        near = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = near.groupBy("high").agg(F.min("low").alias("least")).hint("merge")
    if both_ways:
        moved = near.join(smallest, "high").filter("low > high").select(
            F.col("low").alias("high"), F.least("high", "least").alias("low")
        )
    else:
        moved = near.join(smallest, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        moved = moved.unionByName(smallest.select("high", F.col("least").alias("low")))
    return moved.distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    `links` has two columns of node numbers, in any order and repeated at will. Links with a null
    end or from a node to itself don't count. Alternating large-star and small-star rounds
    shrink the graph to one star for each component; each round is written to the checkpoint folder.
    No side of a join is broadcast, so the driver never holds the links.
    """
    a, b = links.columns
    edges = checkpointed(
        links.dropna()
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .filter("high != low")
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        edges = checkpointed(_toward_smallest(_toward_smallest(edges, both_ways=True), both_ways=False))
