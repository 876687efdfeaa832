"""How titles changed over time: the periods of equal status, episodes and score, and the gain in members per day.

The records of a title are put in order within each day, and days are linked by one
row each. So a title that holds a large share of all records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ("status", "episodes", "score")


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")).alias("day")


def title_history(rest: DataFrame) -> DataFrame:
    """``mal_id``, ``valid_from``, ``valid_to`` and the tracked values of each period in which they did not change.

    Records count in the order of ``fetched_at``, whenever they landed. Of records of a
    title fetched at the same time, the highest crawl and page counts, then the highest
    values. NULL is a value like any other. ``valid_to`` is NULL for the current period.
    """
    newest = F.max(F.struct("crawl_id", "page", *TRACKED)).alias("newest")
    seen = rest.groupBy("mal_id", _utc_day("fetched_at"), "fetched_at").agg(newest)
    seen = seen.select("mal_id", "day", "fetched_at", F.struct(*[F.col(f"newest.{c}") for c in TRACKED]).alias("now"))
    days, within = Window.partitionBy("mal_id").orderBy("day"), Window.partitionBy("mal_id", "day").orderBy("fetched_at")

    last = seen.groupBy("mal_id", "day").agg(F.max_by("now", "fetched_at").alias("now"))
    earlier = last.select("mal_id", "day", F.lag("now").over(days).alias("day_before"))
    linked = seen.withColumn("before", F.lag("now").over(within)).join(earlier, ["mal_id", "day"])
    # A state is never NULL itself, so NULL means that there is none before.
    starts = linked.where(~F.col("now").eqNullSafe(F.coalesce("before", "day_before")))

    first = starts.groupBy("mal_id", "day").agg(F.min("fetched_at").alias("first"))
    later = first.select("mal_id", "day", F.lead("first").over(days).alias("day_after"))
    periods = starts.withColumn("next", F.lead("fetched_at").over(within)).join(later, ["mal_id", "day"])
    return periods.select("mal_id", F.col("fetched_at").alias("valid_from"), F.coalesce("next", "day_after").alias("valid_to"), "now.*")


def rising_titles(rest: DataFrame, top: int = 10) -> DataFrame:
    """For each UTC day of fetching, the ``top`` titles that gained most members a day since they were last fetched.

    The latest record of a day counts (then the highest crawl, page and number of
    members). Titles without an earlier day or without a gain are left out.
    """
    latest = F.max(F.struct("fetched_at", "crawl_id", "page", "members", "title")).alias("latest")
    daily = rest.groupBy("mal_id", _utc_day("fetched_at")).agg(latest).select("mal_id", "day", "latest.members", F.trim("latest.title").alias("title"))
    order = Window.partitionBy("mal_id").orderBy("day")
    gains = daily.select("*", F.lag("day").over(order).alias("since"), (F.col("members") - F.lag("members").over(order)).alias("gained"))
    rates = gains.where("gained > 0").withColumn("per_day", F.col("gained") / F.date_diff("day", "since"))
    best = Window.partitionBy("day").orderBy(F.desc("per_day"), "mal_id")
    ranked = rates.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    return ranked.select("day", "position", "mal_id", "title", "since", "gained", "per_day")
