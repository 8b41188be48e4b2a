"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node reachable.

    Each pass hangs a node's larger neighbours, then its smaller ones, on the
    smallest node it sees, until only stars are left; the number of passes
    grows with the logarithm of the longest chain. No neighbour list is ever
    gathered: minima are pre-aggregated and joined back.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    before = None
    while True:
        edges = materialize(edges.distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(least, "a").where("b != m").select(
            F.col("b").alias("a"), F.col("m").alias("b")
        ).unionByName(least.withColumnRenamed("m", "b"))
