"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``component``, for every node of
    ``links`` (columns ``a`` and ``b``) but the smallest ones themselves.

    Links are rewired until each component is a star: every node passes the smallest node it
    knows to its larger neighbours, then to its smaller ones.  A path halves with each round,
    so few rounds are needed, and no node's neighbours are ever gathered in one place.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(spark, larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")
        ).select("x.*").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
