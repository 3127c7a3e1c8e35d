"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns node, component.

    ``links`` has columns a and b. Alternates two steps until nothing changes:
    every node hands its larger neighbours to its smallest one, then its
    smaller neighbours. The number of rounds grows with the logarithm of the
    longest chain. Rounds are written to shared storage. Links from a node to
    itself and links with a null end are ignored.
    """
    links = staged(_pointed(links), "links")
    before = None
    while (now := _summary(links)) != before:
        before = now
        links = staged(_to_smallest(_pointed(_larger_to_smallest(links))), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _pointed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_smallest(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()
