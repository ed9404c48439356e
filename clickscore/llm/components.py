"""Connected components of a graph held in a DataFrame.

Alternating large-star and small-star steps: each step re-links the neighbours
of a node to the smallest node known around it, until every node points at the
smallest one it can reach. The number of rounds grows with the logarithm of
the graph's size. A step is an aggregation and a join on the node; no task
holds the neighbours of a node as a list. The joins shuffle both sides by the
node instead of sending one to every executor: that side would pass through the
driver, which keeps it for a while, again in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.session import checkpoint_root


def _with_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(smallest.hint("merge"), "u").select("u", "v", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v) but the smallest of each component.

    ``component`` is the smallest node reachable. Edges with a null end and
    loops are ignored; repeated and reversed edges are harmless.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_smallest(large)
        links = (
            small.select("u", F.col("m").alias("v"))
            .union(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct()
            .checkpoint()
        )
