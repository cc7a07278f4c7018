"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; rows with a
    NULL are left out. Each round ties the neighbours of every node to the
    smallest of them, first the larger neighbours and then the smaller ones,
    until each component is a star around its smallest node. The number of
    rounds grows with the logarithm of the longest path. A node with very many
    links is pre-aggregated, and the links are kept in the shared checkpoint
    folder between rounds.
    """
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.where("a <> b").select(*larger).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a")
        links = (
            joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(joined.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
