"""Connected components of a graph given as links, as joins and aggregates.

Links are turned towards the smallest neighbour until every node points at
the smallest node of its component.  Each step is stored, so a lost
executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seisflow.session import stored


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """For each node ``a``: it and its neighbours ``b``, all pointing at the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), "low")
    low = F.least("low", "a")
    return links.join(smallest, F.col("a") == F.col("node")).select(
        F.explode(F.array(F.struct(F.col("b").alias("a"), low.alias("b")),
                          F.struct(F.col("a").alias("a"), low.alias("b")))).alias("x")).select("x.*")


def _settled(links: DataFrame) -> bool:
    """Whether every node that points at another points at one only, which itself points at none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where(
        "out > 1 or (out = 1 and into = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node."""
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    while not _settled(links):
        # Larger neighbours first: every node hands them its smallest neighbour.
        both = links.union(links.select("b", "a"))
        larger = stored(_point_to_smallest(both).where("a > b").distinct(), "component-links")
        # Then smaller neighbours: they meet at the smallest.
        links = stored(_point_to_smallest(larger).where("a > b").distinct(), "component-links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b")).distinct()
