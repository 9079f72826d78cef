"""Connected components of a link table, computed by joins only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.session import cut_lineage


def _links(a: Column, b: Column) -> list[Column]:
    return [F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two integer node columns; the result has ``node`` and
    ``component``, one row per node with at least one link to another node.
    Links from a node to itself, repeated links and links with a null end say
    nothing and are ignored; no links give an empty table.

    Each round hangs every node's larger neighbours on its smallest neighbour,
    then does the same with its smaller neighbours, until every component is a
    star around its smallest node. The number of rounds grows with the
    logarithm of the longest chain, a hub's links are only ever aggregated and
    joined (never gathered in one task), and each round is stored.
    """
    stars = cut_lineage(links.where(F.col(a) != F.col(b)).select(*_links(F.col(a), F.col(b))).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo") % 1_000_003)).first()
        if state == before or state[0] == 0:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                stars.select("lo", "lo").distinct())
        before = state
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.where("hi > lo").join(least, "hi")
        stars = cut_lineage(smaller.select("hi", F.col("m").alias("lo"))
                            .union(smaller.where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
                            .distinct())
