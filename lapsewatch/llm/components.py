"""Connected components of a link table, as alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.staging import staged


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root") % (1 << 40))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: each linked node that isn't its component's smallest, and that smallest.

    ``links`` has two long columns ``a, b``.  Each pass hangs the larger
    neighbours of every node on its smallest neighbour, then the smaller ones,
    until every component is one star.  Hubs are only ever reduced by ``min``
    and joined, never gathered; passes grow with the logarithm of a component's
    size.  Self links and nulls are ignored; no links give no rows.
    """
    a, b = F.col("a"), F.col("b")
    edges = staged(links.where(a != b).select(F.greatest(a, b).alias("node"),
                                              F.least(a, b).alias("root")).distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array("node", "root")).alias("node"),
                         F.col("least").alias("root"))
                 .where("node != root").distinct())
        edges = staged(small, "links")
    return edges
