"""Connected components of a graph that is held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propsales.session import shared_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with,
    for every node of ``links`` (columns ``a`` and ``b``).

    Alternates two steps that hang a node's larger, then its smaller neighbours
    under the smallest of them, until nothing changes: the number of rounds
    grows with the logarithm of the longest path.  Each round is written to the
    session's checkpoint folder.
    """
    shared_root(links.sparkSession)  # sets a checkpoint folder in a local session
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = (both.where("b > a").join(least, "a")
                     .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = (edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                 .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
