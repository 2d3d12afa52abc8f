"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.session import shared_root


def components(edges: DataFrame) -> DataFrame:
    """The least node each node is connected to: node, component. ``edges`` has long a and b.

    Every round ties each node's larger neighbours, then its smaller ones, to the least node
    around it, until nothing changes: a few rounds even for long chains. A node's neighbours
    are reduced by an aggregate and joined back, never gathered. Rounds are checkpointed in
    the shared folder. Loops and nulls are ignored.
    """
    shared_root(edges.sparkSession)
    links = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()  # every a now exceeds its b
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = (
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionAll(least.select("a", F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
