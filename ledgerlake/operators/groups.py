"""Groups of rows that belong together because they share keys, directly or through others.

Rows are linked through the keys they hold rather than with each other, so a key
shared by thousands of rows costs as many links, not their square.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import materialize


def links_by_key(rows: DataFrame, member: str, *keys: str) -> DataFrame:
    """(a, b): every member with the smallest one that has the same value in one of ``keys``.

    A null key links nothing.
    """
    found = []
    for key in keys:
        held = rows.where(F.col(key).isNotNull()).select(F.col(member).alias("a"), F.col(key).alias("key"))
        least = held.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
        found.append(held.join(least, "key").where("a != b").select("a", "b"))
    return reduce(DataFrame.unionByName, found)


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, leader) for every member of ``links`` (a, b) but the leaders: the smallest member within reach.

    Every pass first hangs the neighbours of a member on the least of them,
    and then lets each member follow its leader's leader. Distances shrink by
    half or more, so a chain of thousands takes about as many passes as its
    length has binary digits. Each member has one leader at the end.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        leader = links.groupBy("a").agg(F.min("b").alias("leader"), F.count("*").alias("n"))
        leader = materialize(leader, "leaders")
        above = leader.select(F.col("a").alias("leader"), F.col("leader").alias("top"))
        crowded = leader.where("n > 1").limit(1).count() > 0
        chained = leader.join(above, "leader", "left_semi").limit(1).count() > 0
        if not crowded and not chained:
            return leader.select(F.col("a").alias("member"), "leader")
        # a member's other neighbours hang on its leader, the member on its leader's leader
        others = links.join(leader.where("n > 1").select("a", "leader"), "a").where("b != leader").select(F.col("b").alias("a"), F.col("leader").alias("b"))
        own = leader.join(above, "leader", "left").select("a", F.coalesce("top", "leader").alias("b"))
        joined = others.unionByName(own).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = materialize(joined.where("a != b").distinct(), "links")
