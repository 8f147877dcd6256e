"""Connected components of a large graph, by repeated contraction towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.storage import stored


def are_stars(links: DataFrame) -> bool:
    """Whether every id either points at one other id or is pointed at, and never both."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).union(
        links.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("id").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    return roles.agg(F.count_if(F.expr("leaf > 0 and leaf + centre > 1"))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id that occurs in ``links`` (columns ``a`` and ``b``).

    Every step links each id and its larger neighbours to its smallest
    neighbour, then each id and its smaller neighbours, until all links point at
    the smallest id of a component. Steps only sum up neighbours, so an id with
    a great many links is spread over the tasks that hold them. Returns ``id``
    and ``component_id``; ids linked with nothing are not listed.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).union(
            least.where("a != to")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).where("a != b").union(lowest)
        edges = stored(small.distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(edges.select("b", "b").distinct())
