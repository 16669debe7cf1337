"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisa.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every linked node.

    ``links`` has two columns of ids. Nodes are hooked in turn to the smallest of their
    neighbours (large star) and of their smaller neighbours (small star) until only
    stars are left, which takes about as many rounds as the logarithm of the longest
    chain. Each round is written to the shared folder.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    edges = stored(edges, "links")
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()):
        both = edges.union(edges.select(F.col("component"), F.col("node"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("component"))
        large = large.where("node != component").distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node")
        hooked = small.select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = stored(hooked.union(least.toDF("node", "component")).where("node != component").distinct(), "links")
    return edges.union(edges.select("component", "component").distinct())
