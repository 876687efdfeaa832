"""Find the catalog ids of GraphQL records that lack one, by their titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import parse_whole_number, search_key


def recovered_ids(rest: DataFrame, graph: DataFrame, export: DataFrame) -> DataFrame:
    """The GraphQL records without a catalog id, with all their columns, ``found_id`` and ``candidates``.

    A record's title (romaji, else English) is looked up among all titles that the REST
    listing and the CSV export give to catalog ids; case and spaces don't count.
    ``candidates`` tells how many ids have it. Only if it is one does the record get that id.
    """
    key = search_key(F.coalesce("title.romaji", "title.english"))
    lacking = graph.where("idMal IS NULL").withColumn("_key", F.when(key != "", key))
    known = rest.select(search_key(F.col("title")).alias("_key"), F.col("mal_id").alias("_id")).unionByName(
        export.select(search_key(F.col("name")).alias("_key"), parse_whole_number(F.col("anime_id")).alias("_id"))
    )
    wanted = known.where("_id IS NOT NULL").join(lacking.select("_key").distinct(), "_key", "left_semi").distinct()
    owners = wanted.groupBy("_key").agg(F.count("*").alias("candidates"), F.min("_id").alias("_id"))
    named = lacking.where("_key IS NOT NULL").join(owners, "_key", "left")
    # Records without a title are not joined, or they would all meet in one task.
    nameless = lacking.where("_key IS NULL").withColumns({"candidates": F.lit(None).cast("long"), "_id": F.lit(None).cast("long")})
    both = named.unionByName(nameless).withColumn("candidates", F.coalesce("candidates", F.lit(0)))
    return both.select(*graph.columns, F.when(F.col("candidates") == 1, F.col("_id")).alias("found_id"), "candidates")


def with_recovered_ids(graph: DataFrame, recovered: DataFrame) -> DataFrame:
    """All GraphQL records, those in ``recovered`` with the id found for them."""
    found = recovered.withColumn("idMal", F.col("found_id")).select(*graph.columns)
    return graph.where("idMal IS NOT NULL").unionByName(found)
