"""Raw and master schemas.

The raw schemas are declared so that JSON and CSV readers never infer types
(inference costs a pass over the data and drifts with dirty input). The master
schema is the single conformed shape every source is mapped to.
"""

from __future__ import annotations

from pyspark.sql import types as T

_NAMED = T.ArrayType(
    T.StructType([T.StructField("mal_id", T.LongType()), T.StructField("name", T.StringType())])
)

# Records of the paged REST listing, one row per element of a landed page.
REST_SCHEMA = T.StructType(
    [
        T.StructField("mal_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("approved", T.BooleanType()),
        T.StructField("title", T.StringType()),
        T.StructField("title_english", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("episodes", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("airing", T.BooleanType()),
        T.StructField(
            "aired",
            T.StructType([T.StructField("from", T.StringType()), T.StructField("to", T.StringType())]),
        ),
        T.StructField("duration", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_by", T.LongType()),
        T.StructField("rank", T.LongType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("members", T.LongType()),
        T.StructField("favorites", T.LongType()),
        T.StructField("synopsis", T.StringType()),
        T.StructField("background", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("producers", _NAMED),
        T.StructField("licensors", _NAMED),
        T.StructField("studios", _NAMED),
        T.StructField("genres", _NAMED),
        T.StructField("themes", _NAMED),
        T.StructField("demographics", _NAMED),
    ]
)

# Records of the paged GraphQL listing.
GRAPH_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("idMal", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField(
            "title",
            T.StructType(
                [
                    T.StructField("romaji", T.StringType()),
                    T.StructField("english", T.StringType()),
                    T.StructField("native", T.StringType()),
                ]
            ),
        ),
        T.StructField("format", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("episodes", T.LongType()),
        T.StructField("duration", T.LongType()),
        T.StructField("season", T.StringType()),
        T.StructField("seasonYear", T.LongType()),
        T.StructField("averageScore", T.LongType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("favourites", T.LongType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField(
            "studios",
            T.StructType(
                [T.StructField("nodes", T.ArrayType(T.StructType([T.StructField("name", T.StringType())])))]
            ),
        ),
    ]
)

# The CSV export: snake_case column name and the header text the export writes.
EXPORT_HEADERS = [
    ("anime_id", "anime_id"),
    ("name", "Name"),
    ("english_name", "English name"),
    ("other_name", "Other name"),
    ("score", "Score"),
    ("genres", "Genres"),
    ("synopsis", "Synopsis"),
    ("type", "Type"),
    ("episodes", "Episodes"),
    ("aired", "Aired"),
    ("premiered", "Premiered"),
    ("status", "Status"),
    ("producers", "Producers"),
    ("licensors", "Licensors"),
    ("studios", "Studios"),
    ("source", "Source"),
    ("duration", "Duration"),
    ("rating", "Rating"),
    ("rank", "Rank"),
    ("popularity", "Popularity"),
    ("favorites", "Favorites"),
    ("scored_by", "Scored By"),
    ("members", "Members"),
    ("image_url", "Image URL"),
]

EXPORT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in EXPORT_HEADERS])

PAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("year_text", T.StringType()),
        T.StructField("genre_text", T.StringType()),
    ]
)

ALLOWLIST_SCHEMA = T.StructType([T.StructField("studio_name", T.StringType())])

_STRINGS = T.ArrayType(T.StringType())

# The conformed master catalog, with what each column means.
MASTER_FIELDS = [
    ("mal_id", T.LongType(), "Catalog id shared by the three sources; NULL for titles only one listing names without it"),
    ("title", T.StringType(), "Main (romaji) title"),
    ("title_english", T.StringType(), "English title"),
    ("release_year", T.IntegerType(), "Year first aired; 0 when unknown"),
    ("score", T.DoubleType(), "Consensus score 0-10 over the sources that scored it; 0 when none did"),
    ("episodes", T.DoubleType(), "Episode count; 0 when unknown"),
    ("duration", T.StringType(), "Episode duration as the source wrote it"),
    ("favorites", T.DoubleType(), "Popularity count; 0 when unknown"),
    ("type", T.StringType(), "TV, Movie, OVA and so on; Unknown when missing"),
    ("status", T.StringType(), "Airing status; Unknown when missing"),
    ("genres", _STRINGS, "Genre names"),
    ("source", T.StringType(), "Original material"),
    ("season", T.StringType(), "Airing season; Unknown when missing"),
    ("studios", _STRINGS, "Studio names"),
    ("themes", _STRINGS, "Theme names"),
    ("rank", T.DoubleType(), "Rank copied from a source; 0 when unknown"),
    ("rating", T.StringType(), "Age rating; Unknown when missing"),
]

MASTER_COLUMNS = [name for name, _, _ in MASTER_FIELDS]

MASTER_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True, {"comment": text}) for name, dtype, text in MASTER_FIELDS]
)

MASTER_TYPES = {name: dtype for name, dtype, _ in MASTER_FIELDS}

ARRAY_COLUMNS = ["genres", "studios", "themes"]
