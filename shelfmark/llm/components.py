"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every id that the edges ``a``, ``b`` name.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours to its smallest one, then ties itself and its smaller neighbours
    to the smallest of those. Every step is a join on the node, which adaptive
    execution splits where one node has very many neighbours, as the smallest ones are stored first. Edges with a null
    end are ignored; an edge from an id to itself makes a component of one.
    """
    edges = stored(edges.where("a IS NOT NULL AND b IS NOT NULL").distinct())
    alone = edges.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("component"))
    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()) != before:
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")))
        large = stored(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
    ends = pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = pairs.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(roots).unionByName(alone).groupBy("id").agg(F.min("component").alias("component"))
