"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for nodes that are not roots.

    ``links`` has two long columns, ``a`` and ``b``.  Each round hangs a node's larger
    neighbours, then its smaller ones, on the smallest neighbour.  It ends when a round changes
    nothing, after about log(nodes) rounds, and each round's links replace the last one's.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                          F.least("a", "b").alias("root"))
                  .distinct().checkpoint())
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node").toDF("node", "root"))
        lowest = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("low"))
        larger = (both.join(lowest, "node").where("root > node")
                      .select(F.col("root").alias("node"), F.col("low").alias("root")))
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        edges = (larger.join(lowest, "node").where("root <> low")
                       .select(F.col("root").alias("node"), F.col("low").alias("root"))
                       .union(lowest.select("node", F.col("low").alias("root")))
                       .distinct().checkpoint())
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges


def _signature(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
                      .first())
