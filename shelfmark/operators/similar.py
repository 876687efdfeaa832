"""Recommend for every title the titles most like it by genres and themes.

Titles with the same tags share their neighbours, so distinct sets of tags are looked up
instead of titles, and never compared with each other. For every part of a set, the
titles with that part and the fewest other tags are known. What a title and a neighbour
have in common is such a part, and titles that hold it with fewer other tags are more
alike, so the nearest neighbours of a set are among those of its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def title_tags(master: DataFrame) -> DataFrame:
    """``mal_id``, best ``score`` and the sorted ``tags`` of every catalog id that has any."""
    lists = [F.coalesce(c, F.array().cast("array<string>")) for c in ("genres", "themes")]
    each = master.where("mal_id IS NOT NULL").select("mal_id", "score", F.explode_outer(F.concat(*lists)).alias("tag"))
    tag = F.lower("tag")
    real = F.when((F.trim("tag") != "") & (tag != UNKNOWN), tag)
    titles = each.groupBy("mal_id").agg(F.round(F.max("score"), 6).alias("score"), F.sort_array(F.collect_set(real)).alias("tags"))
    return titles.where(F.size("tags") > 0)


def _parts(tags: str) -> Column:
    """All sets that can be made of some tags, but for the empty one."""
    none = F.array(F.array().cast("array<string>"))
    grow = lambda made, tag: F.concat(made, F.transform(made, lambda part: F.concat(part, F.array(tag))))
    return F.filter(F.aggregate(tags, none, grow), lambda part: F.size(part) > 0)


def similar_titles(master: DataFrame, top: int = 10, most_tags: int = 12) -> DataFrame:
    """The ``top`` titles most like each title: tags that both have, divided by tags that either has.

    Ties go to the higher score, then the lower id. Titles that share no tag are never
    listed, so some titles have fewer neighbours or none. Sets of more than ``most_tags``
    tags have too many parts; they are compared with every set that shares a tag.
    """
    titles = title_tags(master)
    member = F.struct(F.size("tags").alias("other"), (-F.col("score")).alias("minus_score"), "mal_id")
    best = Window.partitionBy("tags").orderBy("member")
    first = titles.select("tags", member.alias("member")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= top + 1)
    sets = first.groupBy("tags").agg(F.collect_list("member").alias("members"))
    few = F.size("tags") <= most_tags

    parts = sets.where(few).select("tags", "members", F.explode(_parts("tags")).alias("part"))
    each = parts.select("part", F.explode("members").alias("member"))
    smallest = each.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("member"))).where(F.col("place") <= top + 1)
    holders = smallest.groupBy("part").agg(F.collect_list("member").alias("members"))
    met = parts.select("tags", "part").join(holders, "part").select("tags", F.size("part").alias("both"), F.inline("members"))

    tagged = sets.select("tags", "members", F.explode("tags").alias("tag"))
    named = lambda rows, end: rows.select("tag", *[F.col(c).alias(c + end) for c in ("tags", "members")])
    pairs = [(named(tagged.where(~few), "_a"), named(tagged, "_b")), (named(tagged.where(few), "_a"), named(tagged.where(~few), "_b"))]
    shared = F.array_intersect("tags_a", "tags_b")
    for a, b in pairs:
        both = a.join(b, "tag").where(F.element_at(shared, 1) == F.col("tag"))
        met = met.unionByName(both.select(F.col("tags_a").alias("tags"), F.size(shared).alias("both"), F.inline("members_b")))

    similarity = F.max(F.col("both") / (F.size("tags") + F.col("other") - F.col("both"))).alias("similarity")
    found = met.groupBy("tags", "mal_id", "minus_score").agg(similarity)
    order = Window.partitionBy("tags").orderBy(F.desc("similarity"), "minus_score", "mal_id")
    listed = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top + 1)
    listed = listed.groupBy("tags").agg(F.sort_array(F.collect_list(F.struct("rank", "mal_id", "similarity", "minus_score"))).alias("found"))
    fit = F.slice(F.filter("found", lambda x: x["mal_id"] != F.col("mal_id")), 1, top)
    own = titles.select("mal_id", "tags").join(listed, "tags").select("mal_id", F.posexplode(fit).alias("at", "like"))
    return own.select(
        "mal_id", (F.col("at") + 1).alias("position"), F.col("like.mal_id").alias("similar_mal_id"),
        "like.similarity", (-F.col("like.minus_score")).alias("score"),
    )
