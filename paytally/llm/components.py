"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.storage import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has the long columns ``a`` and ``b``; self-loops and rows with a null are
    ignored. Returns ``node`` and ``component``, without the components' smallest nodes.
    Each pass links all larger neighbours of a node, then all smaller ones, to the
    node's smallest neighbour, which turns every component into a star in a number of
    passes that grows with the logarithm of its diameter. Minima are map-side combined,
    so a node's neighbours are never gathered in one task.
    """
    links = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                 .distinct(), "links")
    before = None
    while before != (now := _signature(links)):
        before = now
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low")) \
            .select("node", F.least("node", "low").alias("low"))
        larger = (both.join(lowest, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.col("low").alias("component")).distinct())
        smallest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(smallest, "node").where("component <> low") \
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
        links = keep(smaller.union(smallest).distinct(), "links")
    return links


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
