"""Connected components of a graph that lies in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b): columns node and root, the smallest node of its component.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, which ends after about the logarithm of the
    longest path. Rounds are aggregations and joins on single links, so a node
    with very many links is pre-aggregated and its join partition can be
    split. Nodes must not be null; an empty table gives no rows.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        pairs = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = (pairs.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        pairs = stored(pairs, "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = pairs.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        state = now
