"""Connected components of a graph of links, as Spark joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import kept


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for links ``a``, ``b`` of integers.

    Nodes without links are left out.  Each pass hangs the larger neighbours
    of every node on its smallest one, then does the same with the smaller
    neighbours, until each component is a star around its smallest node; the
    passes grow with the logarithm of the number of nodes.
    """
    edge = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    edges = kept(links.where("a <> b").select(*edge).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
        edges = (
            both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "least")
        ).distinct()
        edges = edges.withColumnRenamed("least", "low")
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        hung = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = kept(hung.where("high <> low").union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct()
            )
        before = now
