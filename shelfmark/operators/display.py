"""Display text for master rows and studio trends, with fallbacks for missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import flatten_array


def two_decimals(c: Column) -> Column:
    """A number rounded half-up to two decimals, as text ("8.125" gives "8.13")."""
    return F.round(c.cast("decimal(38,17)"), 2).cast("string")


def _text_or(c: Column, fallback: str) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit(fallback)).otherwise(c)


def _number_present(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def _array_or(c: Column, fallback: str) -> Column:
    return F.when(F.coalesce(F.size(c), F.lit(0)) > 0, flatten_array(c)).otherwise(F.lit(fallback))


def title_cards(master: DataFrame) -> DataFrame:
    """One row of display text per master row.

    Missing means NULL, 0, empty text or an empty array; each field has its own fallback.
    """
    return master.select(
        F.col("title"),
        F.when(_number_present(F.col("mal_id")), F.col("mal_id").cast("string")).otherwise("N/A").alias("id_text"),
        F.when(_number_present(F.col("score")), F.concat(two_decimals(F.col("score")), F.lit("/10")))
        .otherwise("N/A")
        .alias("score_text"),
        F.when(F.col("rank") > 0, F.concat(F.lit("#"), F.col("rank").cast("bigint").cast("string")))
        .otherwise("N/A")
        .alias("rank_text"),
        F.when(_number_present(F.col("episodes")), F.col("episodes").cast("bigint").cast("string"))
        .otherwise("0")
        .alias("episodes_text"),
        F.when(_number_present(F.col("favorites")), F.col("favorites").cast("bigint").cast("string"))
        .otherwise("0")
        .alias("favorites_text"),
        _text_or(F.col("title_english"), "N/A").alias("english_text"),
        _text_or(F.col("type"), "N/A").alias("type_text"),
        _text_or(F.col("status"), "N/A").alias("status_text"),
        F.when(_number_present(F.col("release_year")), F.col("release_year").cast("string"))
        .otherwise("Unknown")
        .alias("year_text"),
        _text_or(F.col("duration"), "Unknown").alias("duration_text"),
        _text_or(F.col("season"), "Unknown").alias("season_text"),
        _text_or(F.col("source"), "Original").alias("source_text"),
        _text_or(F.col("rating"), "Not Rated").alias("rating_text"),
        _array_or(F.col("genres"), "N/A").alias("genres_text"),
        _array_or(F.col("studios"), "Unknown").alias("studios_text"),
        _array_or(F.col("themes"), "None Listed").alias("themes_text"),
    )


def score_bar(c: Column) -> Column:
    """A bar of ``floor(score * 2)`` plus signs."""
    return F.repeat(F.lit("+"), F.floor(c * 2).cast("int"))


def studio_score_bars(trends: DataFrame) -> DataFrame:
    """Display rows for studio trends: two-decimal mean score and a bar of plus signs."""
    return trends.select(
        "rank",
        "studio",
        two_decimals(F.col("avg_score")).alias("score_text"),
        score_bar(F.col("avg_score")).alias("bar"),
        "title_count",
    )
