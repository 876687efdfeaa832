"""Conform each raw source to the master schema.

Every source becomes a mapping from master column to a Column expression, applied
in a single ``select`` so Catalyst collapses it into one projection next to the
scan. Only the REST listing is reduced to one row per catalog id (its re-crawls
repeat titles); the GraphQL and CSV sources keep every row, so repeated keys
there fan out the merge by design.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import (
    allowlist_filter,
    first_year_in_text,
    parse_decimal_or_zero,
    parse_whole_number,
    rescale_score,
    season_from_text,
    split_list,
    struct_names,
    trim_spaces,
    year_from_date_text,
)
from shelfmark.functions.arrays import UNKNOWN_STUDIO, lower_trim_all
from shelfmark.schemas import MASTER_COLUMNS, MASTER_TYPES

# Largest allow-list folded into the projection as a literal; longer lists are joined.
MAX_INLINE_ALLOWLIST = 10_000

# Order that picks the newest REST record of a title: fetch time, then crawl, then page.
REST_RECENCY = ("fetched_at", "crawl_id", "page")


def _typed(expr: Column, dtype) -> Column:
    return expr.try_cast(dtype) if _needs_try(dtype) else expr.cast(dtype)


def align_schema(df: DataFrame, mapping: Mapping[str, Column]) -> DataFrame:
    """Select master columns in master order, cast to master types.

    Columns missing from ``mapping`` become typed NULLs; extra input columns are dropped.
    """
    cols = []
    for name in MASTER_COLUMNS:
        dtype = MASTER_TYPES[name]
        expr = mapping.get(name)
        if expr is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(_typed(expr, dtype).alias(name))
    return df.select(*cols)


def _needs_try(dtype) -> bool:
    return dtype.typeName() in ("integer", "long", "double")


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_by`` values.

    Uses ``max_by`` in a grouped aggregate, so every map task first reduces its
    own rows to one per key before the shuffle: a key holding a large share of
    all rows never lands whole in one task. Rows still tied are interchangeable.
    """
    payload = [c for c in df.columns if c != key]
    aggs = [F.max_by(F.struct(*payload), F.struct(*order_by)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_latest.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def rest_mapping() -> dict[str, Column]:
    """Master expressions over one raw REST record."""
    return {
        "mal_id": F.col("mal_id"),
        "title": trim_spaces(F.col("title")),
        "title_english": trim_spaces(F.col("title_english")),
        "release_year": F.coalesce(
            F.col("year").try_cast("int"), year_from_date_text(F.col("aired.from")), F.lit(0)
        ),
        "score": F.col("score"),
        "episodes": F.col("episodes"),
        "duration": F.col("duration"),
        # The REST listing's popularity lives in members; its favorites field stays unused.
        "favorites": F.col("members"),
        "type": F.col("type"),
        "status": F.lit(None).cast("string"),
        "genres": struct_names(F.col("genres")),
        "source": F.col("source"),
        "season": F.col("season"),
        "studios": struct_names(F.col("studios")),
        "themes": struct_names(F.col("themes")),
        "rank": F.col("rank"),
        "rating": F.col("rating"),
    }


def conform_rest(rest: DataFrame) -> DataFrame:
    """REST records in master shape, one row per catalog id: the newest fetch wins.

    Records fetched at the same instant of the same page are ordered by their
    conformed values, so the choice between them is the same on every run.
    """
    recency = [f"_by_{c}" for c in REST_RECENCY]
    return latest_per_key(conformed_with_recency(rest), "mal_id", SNAPSHOT_ORDER).drop(*recency)


# Order that picks the newest conformed REST record: fetch order, then the conformed values.
SNAPSHOT_ORDER = [f"_by_{c}" for c in REST_RECENCY] + [c for c in MASTER_COLUMNS if c != "mal_id"]


def conformed_with_recency(records: DataFrame) -> DataFrame:
    """REST records in master shape plus the fetch order columns that pick the newest."""
    mapping = rest_mapping()
    return records.select(
        *[_typed(mapping[c], MASTER_TYPES[c]).alias(c) for c in MASTER_COLUMNS],
        *[F.col(c).alias(f"_by_{c}") for c in REST_RECENCY],
    )


def latest_rest_record(rest: DataFrame) -> DataFrame:
    """Per catalog id: which crawl, page and fetch time the kept REST record has, and how many rows carried the id."""
    picked = latest_per_key(
        rest.select("mal_id", *REST_RECENCY), "mal_id", REST_RECENCY, count_as="records"
    )
    return picked.select("mal_id", "crawl_id", "page", "fetched_at", "records")


def read_allowlist(allowlist: DataFrame, column: str = "studio_name", limit: int = MAX_INLINE_ALLOWLIST):
    """The allow-list as Python strings when it has at most ``limit`` names, else None.

    Only ``limit + 1`` rows are ever fetched, so the size bound is checked
    before anything large could reach the driver.
    """
    rows = allowlist.select(column).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [r[0] for r in rows]


def graph_studio_names(graph: DataFrame) -> Column:
    """Studio node names of a GraphQL record, NULL when studios or its nodes is NULL."""
    return struct_names(F.col("studios.nodes"))


def graph_studios_joined(graph: DataFrame, allowlist: DataFrame, column: str = "studio_name") -> DataFrame:
    """Allow-list filtering as a join, for allow-lists too long to inline.

    Adds ``_studios``: kept names, first-seen order, ["Unknown"] when none. Each
    distinct list of names is filtered once and found again by its content, so the
    result does not depend on how rows are read or dealt out.
    """
    listed = graph.withColumn("_names", F.coalesce(lower_trim_all(graph_studio_names(graph)), F.array().cast("array<string>")))
    names = listed.select("_names").distinct().select("_names", F.posexplode("_names").alias("_pos", "_name"))
    allowed = allowlist.select(F.lower(F.trim(F.col(column))).alias("_name")).distinct()
    kept = names.join(allowed, "_name", "left_semi").groupBy("_names").agg(F.sort_array(F.collect_list(F.struct("_pos", "_name"))).alias("_kept"))
    found = kept.select("_names", F.array_distinct(F.col("_kept._name")).alias("_studios"))
    unknown = F.array(F.lit(UNKNOWN_STUDIO))
    return listed.join(found, "_names", "left").withColumn("_studios", F.coalesce("_studios", unknown)).select(*graph.columns, "_studios")


def graph_mapping(studios: Column) -> dict[str, Column]:
    """Master expressions over one raw GraphQL record, given its filtered studios."""
    return {
        "mal_id": F.col("idMal"),
        "title": trim_spaces(F.coalesce(F.col("title.romaji"), F.col("title.english"))),
        "title_english": trim_spaces(F.col("title.english")),
        "release_year": F.coalesce(F.col("seasonYear").try_cast("int"), F.lit(0)),
        "score": rescale_score(F.col("averageScore")),
        "episodes": F.col("episodes"),
        "duration": F.col("duration").cast("string"),
        "favorites": F.col("favourites"),
        "type": F.col("format"),
        "status": F.col("status"),
        "genres": F.col("genres"),
        "source": F.col("source"),
        "season": F.col("season"),
        "studios": studios,
        "themes": F.array().cast("array<string>"),
    }


def graph_studios(graph: DataFrame, allowlist, column: str = "studio_name"):
    """Return ``(frame, studios_column)`` with allow-listed studios for each GraphQL row.

    A short allow-list (the usual case) is folded into the projection as a
    literal array, so no join or shuffle is needed; a long one is joined.
    ``allowlist`` is a DataFrame, or a list of names already read.
    """
    if isinstance(allowlist, (list, tuple)):
        return graph, allowlist_filter(graph_studio_names(graph), list(allowlist))
    allowed = read_allowlist(allowlist, column)
    if allowed is not None:
        return graph, allowlist_filter(graph_studio_names(graph), allowed)
    joined = graph_studios_joined(graph, allowlist, column)
    return joined, F.col("_studios")


def conform_graph(graph: DataFrame, allowlist) -> DataFrame:
    """GraphQL records in master shape; every row kept, scores rescaled, studios allow-listed."""
    frame, studios = graph_studios(graph, allowlist)
    return align_schema(frame, graph_mapping(studios))


def csv_mapping() -> dict[str, Column]:
    """Master expressions over one line of the CSV export (all fields text)."""
    year = F.coalesce(
        F.when(first_year_in_text(F.col("premiered")) > 0, first_year_in_text(F.col("premiered"))),
        first_year_in_text(F.col("aired")),
        F.lit(0),
    )
    return {
        "mal_id": parse_whole_number(F.col("anime_id")),
        "title": F.col("name"),
        "title_english": F.col("english_name"),
        "release_year": year,
        "score": parse_decimal_or_zero(F.col("score")),
        "episodes": parse_decimal_or_zero(F.col("episodes")),
        "duration": F.col("duration"),
        "favorites": parse_decimal_or_zero(F.col("favorites")),
        "type": F.col("type"),
        "status": F.col("status"),
        "genres": split_list(F.col("genres")),
        "source": F.col("source"),
        "season": season_from_text(F.col("aired")),
        "studios": split_list(F.col("studios")),
        "themes": F.array().cast("array<string>"),
        "rank": parse_decimal_or_zero(F.col("rank")),
        "rating": F.col("rating"),
    }


def conform_csv(export: DataFrame) -> DataFrame:
    """CSV export lines in master shape; every line kept, numbers and lists parsed from text."""
    return align_schema(export, csv_mapping())
