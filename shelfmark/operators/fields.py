"""Field-level views of the conforming rules, one raw row in, one row out.

These expose a single rule (a parsed year, a split list, a filtered studio list)
next to the raw text it came from, so a data team can audit the rule in
isolation. They reuse exactly the expressions the conformers use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import (
    parse_decimal_or_zero,
    parse_whole_number,
    rescale_score,
    search_key,
    split_list,
    trim_spaces,
)
from shelfmark.operators.conform import csv_mapping, graph_studio_names, graph_studios, rest_mapping


def csv_year_and_season(export: DataFrame) -> DataFrame:
    """Release year and season parsed from the CSV export's premiered and aired text."""
    m = csv_mapping()
    return export.select(
        "anime_id", "premiered", "aired", m["release_year"].alias("release_year"), m["season"].alias("season")
    )


def rest_release_year(rest: DataFrame) -> DataFrame:
    """Release year of each REST record: its year, else the year its airing start date names, else 0."""
    return rest.select(
        "mal_id", "year", F.col("aired.from").alias("aired_from"), rest_mapping()["release_year"].alias("release_year")
    )


def graph_studio_allowlist(graph: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Raw GraphQL studio names beside the normalised, allow-listed studio list."""
    frame, studios = graph_studios(graph, allowlist)
    return frame.select("id", graph_studio_names(frame).alias("raw_names"), studios.alias("studios"))


def csv_number_parsing(export: DataFrame) -> DataFrame:
    """Numeric CSV fields parsed from text; sentinels and junk become 0.0."""
    return export.select(
        parse_whole_number(F.col("anime_id")).alias("mal_id"),
        *[parse_decimal_or_zero(F.col(c)).alias(c) for c in ("score", "episodes", "rank", "favorites", "members")],
    )


def csv_list_split(export: DataFrame) -> DataFrame:
    """Comma-joined CSV list fields split into arrays on the exact separator ", "."""
    return export.select(
        "anime_id", *[split_list(F.col(c)).alias(c) for c in ("genres", "studios", "producers", "licensors")]
    )


def graph_title_fallback(graph: DataFrame) -> DataFrame:
    """GraphQL display title (romaji, else English), trimmed, and the 0-10 score."""
    return graph.select(
        "id",
        trim_spaces(F.coalesce(F.col("title.romaji"), F.col("title.english"))).alias("title"),
        trim_spaces(F.col("title.english")).alias("title_english"),
        rescale_score(F.col("averageScore")).alias("score"),
    )


def search_keys(requests: DataFrame) -> DataFrame:
    """Search requests with the key the title search matches, and whether it is blank."""
    key = search_key(F.col("text"))
    return requests.where(F.col("kind") == "search").select(
        "request_id", "text", key.alias("search_key"), F.coalesce(key == "", F.lit(True)).alias("blank")
    )
