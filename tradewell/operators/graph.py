"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewell.workspace import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it reaches, for all nodes of ``edges`` (a, b).

    Each round hangs a node's larger neighbours on its smallest one and then its
    smaller neighbours likewise, until every component is a star around its
    smallest node.  That takes few rounds also for long chains.  The edges of a
    round are written to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = hung.distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        joined = hung.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = joined.select("e.a", F.col("e.m").alias("b")).where(F.col("a") != F.col("b")).distinct().checkpoint()
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
