"""Connected components of a graph given as links between whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it is connected to.

    Alternates two steps until the links stand still: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Components
    become stars in a number of rounds that grows with the logarithm of their
    size.  Only minima are aggregated, so a node with very many links costs no
    task more than its share.  Links from a node to itself add nothing.
    """
    stars = cut_lineage(links.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        count = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if count == state:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct())
        state = count
        both = stars.union(stars.select("low", "high"))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        larger = (both.join(least, both["high"] == least["node"]).where("low > high")
                  .select(F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct())
        least = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        smaller = (larger.join(least, larger["high"] == least["node"]).where("low != least")
                   .select(F.col("low").alias("high"), F.col("least").alias("low")))
        stars = cut_lineage(smaller.union(least.select("node", "least")).distinct())
