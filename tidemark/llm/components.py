"""Connected components of a link table, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), one row (node, component) per linked node; a component is named by its smallest node.

    Every round first ties each node's larger neighbours, then its smaller ones, to its smallest
    neighbour. Chains shrink by a constant factor a round, until every node is tied to its component's
    smallest one. A node with many links is never gathered: its smallest neighbour is an aggregate
    and the ties are a join.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select("a", "b", "least")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("tie"))
                 .select("tie.*").where("a != b").distinct())
        links = stored(small, "links")
        # Done when no node has two ties and no tie ends at a node that has one itself.
        ends = links.groupBy("a").agg(F.count("*").alias("ties"))
        if links.join(ends.where("ties > 1"), "a", "left_semi").isEmpty() and \
                links.join(ends.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
