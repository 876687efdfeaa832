"""Queries over the master catalog: search, rankings, studio and genre statistics.

All functions take the master as a DataFrame and return a lazy DataFrame. Top-k
results are written as ``orderBy(...).limit(k)`` so Spark plans them as a
per-partition top-k (``TakeOrderedAndProject``) instead of a full sort, and
grouped top-k as a ranked window that Spark pre-limits per map task.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import contains_literal, search_key, sum_as_exact
from shelfmark.schemas import MASTER_COLUMNS

DEFAULT_TOP = 10
DEFAULT_MORE_THAN = 10
DEFAULT_MIN_SCORE = 8.0

_SIGNED_DIGITS = re.compile(r"^[+-]?[0-9]+$")


def ranking_order() -> list[Column]:
    """Highest score first; ties by catalog id (NULLs last), then title."""
    return [F.col("score").desc(), F.col("mal_id").asc_nulls_last(), F.col("title").asc()]


def search_order() -> list[Column]:
    """Newest release year first; ties by catalog id (NULLs last), then title."""
    return [F.col("release_year").desc(), F.col("mal_id").asc_nulls_last(), F.col("title").asc()]


def parse_year(year) -> int | None:
    """A year parameter as an int; None or blank means no filter. Other text is an error."""
    if year is None:
        return None
    if isinstance(year, bool):
        raise ValueError(f"not a year: {year!r}")
    if isinstance(year, int):
        return year
    text = str(year).strip(" ")
    if text == "":
        return None
    if not _SIGNED_DIGITS.match(text):
        raise ValueError(f"not a year: {year!r}")
    return int(text)


def clean_genre(genre: str | None) -> str | None:
    """A genre parameter trimmed of outer spaces; None stays None."""
    return None if genre is None else genre.strip(" ")


def has_genre(genre: Column | str, genres: Column | None = None) -> Column:
    """True when the genres array holds an element equal to ``genre`` ignoring case."""
    g = F.lower(F.lit(genre) if isinstance(genre, str) else genre)
    arr = F.col("genres") if genres is None else genres
    return F.coalesce(F.exists(arr, lambda x: F.lower(x) == g), F.lit(False))


def filter_year(master: DataFrame, year=None) -> DataFrame:
    """Keep rows of one release year; no filter when ``year`` is None or blank."""
    y = parse_year(year)
    return master if y is None else master.where(F.col("release_year") == F.lit(y))


def filter_genre(master: DataFrame, genre: str | None = None) -> DataFrame:
    """Keep rows whose genres hold ``genre`` (trimmed, any case); no filter when None or blank."""
    g = clean_genre(genre)
    return master if not g else master.where(has_genre(g))


def filter_min_score(master: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Keep rows scoring at least ``min_score`` (inclusive)."""
    return master.where(F.col("score") >= F.lit(float(min_score)))


def filter_title(master: DataFrame, text: str) -> DataFrame:
    """Rows whose title or English title contains ``text`` ignoring case and spaces."""
    key = search_key(F.lit(text))
    return master.where(
        (key != "")
        & F.coalesce(
            contains_literal(search_key(F.col("title")), key)
            | contains_literal(search_key(F.col("title_english")), key),
            F.lit(False),
        )
    )


def sql_over(df: DataFrame, sql: str, values: dict, name: str = "master") -> DataFrame:
    """The rows of one SELECT over ``df``, which the statement calls ``name``.

    ``values`` fill the statement's ``:named`` parameters, so user text is never
    pasted into it. Only a query fits in the brackets; anything else fails to parse.
    """
    view = f"{name}_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"WITH {name} AS (SELECT * FROM {view}) SELECT * FROM (\n{sql}\n)", args=values)


def title_search(master: DataFrame, text: str) -> DataFrame:
    """Every matching master row, all columns, newest year first."""
    return filter_title(master, text).orderBy(*search_order())


def with_position(top: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of an already limited result 1..n in ``order``."""
    pos = F.row_number().over(Window.orderBy(*order)).cast("int").alias(name)
    return top.select(pos, *top.columns)


def top_rankings(master: DataFrame, year=None, genre: str | None = None, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` highest-scored rows after the optional year and genre filters, numbered."""
    kept = filter_genre(filter_year(master, year), genre)
    top = kept.orderBy(*ranking_order()).limit(n)
    return with_position(top, ranking_order())


def random_pick(
    master: DataFrame,
    genre: str | None,
    min_score: float = DEFAULT_MIN_SCORE,
    seed: int | None = None,
) -> DataFrame:
    """One uniformly random row among those of ``genre`` scoring at least ``min_score``.

    The genre filter always applies: a blank or missing genre gives no row.
    With a seed the draw is a hash of the seed and the row's content, so it
    does not depend on partitioning and the same seed gives the same row.
    Identical rows hash alike; they are drawn together, as often as they repeat.
    """
    g = clean_genre(genre) or ""
    pool = filter_min_score(master.where(F.lit(g != "") & has_genre(g)), min_score)
    if seed is None:
        return pool.orderBy(F.rand()).limit(1)
    # The smallest of n exponential draws is distributed as one draw over n.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *pool.columns), 11) + 1) / F.lit(2.0**53)
    copies = pool.groupBy(*pool.columns).agg(F.count("*").alias("_copies"))
    return copies.orderBy(-F.log(uniform) / F.col("_copies")).limit(1).drop("_copies")


def head_sample(df: DataFrame, n: int = 100, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by``; by default by a hash of the row, then the row itself.

    The default order makes the choice repeatable for the same input and
    independent of partitioning; it is a per-task top-k, never a full sort.
    """
    if order_by is None:
        order_by = [F.xxhash64(*[F.col(c) for c in df.columns])] + [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order_by).limit(n)


def dataset_status(master: DataFrame) -> DataFrame:
    """One row: number of rows, mean score (zeros included), oldest and newest year."""
    return master.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.try_divide(sum_as_exact(F.col("score")), F.count("score").cast("double")).alias("avg_score"),
        F.min("release_year").cast("int").alias("oldest_year"),
        F.max("release_year").cast("int").alias("newest_year"),
    )


def title_studio_pairs(master: DataFrame) -> DataFrame:
    """One row per studio element of each master row (repeats kept)."""
    return master.select("mal_id", "title", "score", F.explode("studios").alias("studio"))


def title_genre_pairs(master: DataFrame) -> DataFrame:
    """One row per genre element of each master row (repeats kept)."""
    return master.select("mal_id", "title", "release_year", "score", F.explode("genres").alias("genre"))


def mean_score(c: str = "score") -> Column:
    """Reproducible mean of a double column (see ``sum_as_exact``)."""
    return F.try_divide(sum_as_exact(F.col(c)), F.count(c).cast("double"))


def studio_stats(master: DataFrame) -> DataFrame:
    """Per studio as stored: mean score, titles with a catalog id, best score."""
    return (
        title_studio_pairs(master)
        .groupBy("studio")
        .agg(
            mean_score().alias("avg_score"),
            F.count("mal_id").alias("title_count"),
            F.max("score").alias("top_score"),
        )
    )


def studio_trends(stats: DataFrame, more_than: int = DEFAULT_MORE_THAN, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` studios with the best mean score among those with more than ``more_than`` titles."""
    order = [F.col("avg_score").desc(), F.col("studio").asc()]
    top = stats.where(F.col("title_count") > more_than).orderBy(*order).limit(n)
    return with_position(top, order, "rank").select("rank", "studio", "avg_score", "title_count", "top_score")


def studio_trends_for_genre(master: DataFrame, genre: str, more_than: int = DEFAULT_MORE_THAN, n: int = DEFAULT_TOP) -> DataFrame:
    """Studio trends over the master rows of one genre only."""
    return studio_trends(studio_stats(filter_genre(master, genre)), more_than, n)


def lower_genres(master: DataFrame) -> Column:
    """The row's genres lower-cased, each at most once."""
    return F.array_distinct(F.transform("genres", lambda g: F.lower(g)))


def genre_stats(master: DataFrame) -> DataFrame:
    """Per lower-cased genre: titles, mean and best score, titles without a score."""
    return (
        master.select("score", F.explode(lower_genres(master)).alias("genre"))
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            mean_score().alias("avg_score"),
            F.max("score").alias("top_score"),
            F.count_if(F.col("score") == 0).alias("unscored"),
        )
    )


def hidden_gem_pool_sizes(master: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Per lower-cased genre: how many rows qualify for the random pick, and the best of them."""
    good = F.col("score") >= F.lit(float(min_score))
    return (
        master.select("score", F.explode(lower_genres(master)).alias("genre"))
        .groupBy("genre")
        .agg(F.count_if(good).alias("pool"), F.max(F.when(good, F.col("score"))).alias("best"))
    )


def year_distribution(master: DataFrame) -> DataFrame:
    """Per release year (0 included): titles, mean score, titles with a score."""
    return master.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("titles"),
        mean_score().alias("avg_score"),
        F.count_if(F.col("score") > 0).alias("scored"),
    )


def genre_year_top_rankings(master: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The top-``n`` ranking for every (release year, lower-cased genre) pair in the master.

    A ranked window with a ``position <= n`` filter lets Spark cut each group to
    ``n`` rows inside every map task before the shuffle, so a large group (such
    as unknown year 0) never moves whole.
    """
    pairs = master.select(
        "release_year", "mal_id", "title", "score", F.explode(lower_genres(master)).alias("genre")
    )
    w = Window.partitionBy("release_year", "genre").orderBy(*ranking_order())
    return (
        pairs.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("release_year", "genre", "position", "mal_id", "title", "score")
    )


def master_key_fanout(master: DataFrame, graph: DataFrame, csv: DataFrame) -> DataFrame:
    """Catalog ids held by several master rows, with the conformed GraphQL and CSV rows behind them."""
    multi = (
        master.where(F.col("mal_id").isNotNull())
        .groupBy("mal_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
    g = graph.where(F.col("mal_id").isNotNull()).groupBy("mal_id").agg(F.count(F.lit(1)).alias("graph_rows"))
    c = csv.where(F.col("mal_id").isNotNull()).groupBy("mal_id").agg(F.count(F.lit(1)).alias("csv_rows"))
    return (
        multi.join(g, "mal_id", "left")
        .join(c, "mal_id", "left")
        .select(
            "mal_id",
            "rows",
            F.coalesce("graph_rows", F.lit(0)).alias("graph_rows"),
            F.coalesce("csv_rows", F.lit(0)).alias("csv_rows"),
        )
    )
