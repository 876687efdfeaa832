"""Merge the three conformed sources into master rows.

Semantics: a full outer join of REST to GraphQL on catalog id, then of the CSV
export on (REST id, else GraphQL id). NULL keys never match and survive as their
own rows; repeated keys multiply rows. Each master column then takes the first
non-NULL value in a fixed source order, and the score is the consensus of the
sources that scored the title.

Plan: a plain full outer join cannot be split by adaptive skew handling, and all
NULL keys would hash to one task. So each source gets an empty row for every key
it lacks, which turns the full joins into inner joins (adaptive execution splits
their hot keys on either side), and NULL-key rows are routed around the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import consensus_score
from shelfmark.schemas import MASTER_COLUMNS, MASTER_TYPES

SOURCES = ("r", "g", "c")

# Which sources may supply each master column, in priority order.
COLUMN_SOURCES = {name: SOURCES for name in MASTER_COLUMNS}
COLUMN_SOURCES.update({"themes": ("r", "c"), "rank": ("r", "c"), "rating": ("r", "c")})

# Master columns whose NULL becomes a placeholder after the merge.
ZERO_DEFAULTS = ("release_year", "episodes", "favorites", "rank")
UNKNOWN_DEFAULTS = ("status", "type", "season", "rating")
UNKNOWN = "Unknown"


def prefix_columns(df: DataFrame, prefix: str, columns=MASTER_COLUMNS) -> DataFrame:
    """Rename every column to ``{prefix}_{name}`` and add a ``_in_{prefix}`` presence flag."""
    return df.selectExpr(*[f"`{c}` AS `{prefix}_{c}`" for c in columns], f"true AS `_in_{prefix}`")


def _cols(present: dict[str, str], emit: tuple[str, ...] = SOURCES) -> str:
    """Select list of the joined columns of ``emit`` in canonical order.

    ``present`` maps a source to the relation that supplies its columns; other
    sources become typed NULLs and a false presence flag. Every part of the
    join uses this one order, so the parts are unioned by position.
    """
    cols = []
    for s in emit:
        for name in MASTER_COLUMNS:
            col = f"{s}_{name}"
            if s in present:
                cols.append(f"{present[s]}.`{col}`")
            else:
                cols.append(f"CAST(NULL AS {MASTER_TYPES[name].simpleString()}) AS `{col}`")
    for s in emit:
        flag = f"_in_{s}"
        cols.append(f"COALESCE({present[s]}.{flag}, false) AS {flag}" if s in present else f"false AS {flag}")
    return ", ".join(cols)


def _source(view: str, prefix: str) -> str:
    cols = ", ".join(f"`{c}` AS `{prefix}_{c}`" for c in MASTER_COLUMNS)
    return f"SELECT {cols}, true AS _in_{prefix} FROM {{{view}}}"


def _padded(s: str) -> str:
    """A source's rows with a key, and an empty row for every key that only other sources have."""
    return f"""SELECT {_cols({s: s}, (s,))}, {s}_mal_id AS _k{s} FROM {s} WHERE {s}_mal_id IS NOT NULL
  UNION ALL SELECT {_cols({}, (s,))}, _k AS _k{s} FROM keys WHERE NOT _has_{s}"""


def _joined_ctes() -> str:
    """CTEs ending in ``joined``: the full outer join of the sources, written as inner joins.

    Every source gets an empty row for each key it lacks, found from the keys alone
    (combined per task before the shuffle); the inner joins of these are the full outer
    join. Adaptive execution can split a hot key of an inner join on either side, which
    it cannot do for an outer join, so a key holding a large share of either source
    never lands whole in one task. NULL keys never match and bypass the joins.
    """
    every_key = "\n  UNION ALL ".join(
        f"SELECT {s}_mal_id AS _k, " + ", ".join(f"{str(o == s).lower()} AS _has_{o}" for o in SOURCES) + f" FROM {s} WHERE {s}_mal_id IS NOT NULL"
        for s in SOURCES
    )
    # The key of the first join is computed anew: were it a column the rows are already dealt out by,
    # the second join would take them as they are, and neither join could be split.
    return f"""
r AS ({_source("rest", "r")}),
g AS ({_source("graph", "g")}),
c AS ({_source("csv", "c")}),
keys AS (SELECT _k, {", ".join(f"max(_has_{s}) AS _has_{s}" for s in SOURCES)} FROM ({every_key}) GROUP BY _k),
ra AS ({_padded("r")}),
ga AS ({_padded("g")}),
ca AS ({_padded("c")}),
rg AS (SELECT *, greatest(_kr, _kg) AS _key FROM ga JOIN ra ON _kg = _kr),
joined AS (
  SELECT {_cols({"r": "rg", "g": "rg", "c": "ca"})} FROM rg JOIN ca ON rg._key = ca._kc
  UNION ALL SELECT {_cols({"r": "r"})} FROM r WHERE r.r_mal_id IS NULL
  UNION ALL SELECT {_cols({"g": "g"})} FROM g WHERE g.g_mal_id IS NULL
  UNION ALL SELECT {_cols({"c": "c"})} FROM c WHERE c.c_mal_id IS NULL
)"""


def _consensus_sql() -> str:
    usable = [f"({s}_score IS NOT NULL AND {s}_score <> 0)" for s in SOURCES]
    total = " + ".join(f"CASE WHEN {u} THEN {s}_score ELSE 0.0D END" for u, s in zip(usable, SOURCES))
    count = " + ".join(f"CASE WHEN {u} THEN 1 ELSE 0 END" for u in usable)
    return f"COALESCE(try_divide({total}, CAST({count} AS DOUBLE)), 0.0D)"


def _merged_columns() -> list[str]:
    cols = []
    for name in MASTER_COLUMNS:
        dtype = MASTER_TYPES[name].simpleString()
        if name == "score":
            expr = _consensus_sql()
        else:
            expr = "COALESCE(" + ", ".join(f"`{s}_{name}`" for s in COLUMN_SOURCES[name]) + ")"
        if name in ZERO_DEFAULTS:
            expr = f"COALESCE({expr}, CAST(0 AS {dtype}))"
        elif name in UNKNOWN_DEFAULTS:
            expr = f"COALESCE({expr}, '{UNKNOWN}')"
        cols.append(f"CAST({expr} AS {dtype}) AS `{name}`")
    return cols


_JOIN_SQL = "WITH " + _joined_ctes() + "\nSELECT * FROM joined"
_MERGE_SQL = "WITH " + _joined_ctes() + "\nSELECT " + ", ".join(_merged_columns()) + " FROM joined"


def join_sources(rest: DataFrame, graph: DataFrame, csv: DataFrame) -> DataFrame:
    """Side-by-side rows of the full outer join of the three conformed sources.

    Columns: ``r_*``, ``g_*``, ``c_*`` for every master column (NULL when that
    source gave the row no record) and ``_in_r``, ``_in_g``, ``_in_c`` flags.
    """
    return rest.sparkSession.sql(_JOIN_SQL, rest=rest, graph=graph, csv=csv)


def priority_merge(joined: DataFrame) -> DataFrame:
    """Master rows from joined source columns: first non-NULL per column, consensus score, defaults."""
    return joined.selectExpr(*_merged_columns())


def merge_sources(rest: DataFrame, graph: DataFrame, csv: DataFrame) -> DataFrame:
    """Master rows from the three conformed sources (REST, GraphQL, CSV), as one statement."""
    return rest.sparkSession.sql(_MERGE_SQL, rest=rest, graph=graph, csv=csv)


def fill_defaults(df: DataFrame, zero=ZERO_DEFAULTS, unknown=UNKNOWN_DEFAULTS) -> DataFrame:
    """Replace NULL with 0 in the ``zero`` columns and with "Unknown" in the ``unknown`` columns."""
    values = {c: 0 for c in zero if c in df.columns}
    values.update({c: UNKNOWN for c in unknown if c in df.columns})
    return df.fillna(values)


def source_overlap_profile(joined: DataFrame) -> DataFrame:
    """Merged rows counted by which sources contributed, with how many have no key."""
    key = F.coalesce(*[F.col(f"{s}_mal_id") for s in SOURCES])
    return (
        joined.select(
            F.col("_in_r").alias("in_rest"),
            F.col("_in_g").alias("in_graph"),
            F.col("_in_c").alias("in_csv"),
            key.alias("mal_id"),
        )
        .groupBy("in_rest", "in_graph", "in_csv")
        .agg(F.count(F.lit(1)).alias("titles"), F.count_if(F.col("mal_id").isNull()).alias("null_key"))
    )


def consensus_view(joined: DataFrame) -> DataFrame:
    """Each merged row's source scores beside the consensus score the master stores."""
    scores = [F.col(f"{s}_score") for s in SOURCES]
    usable = [F.when(s.isNotNull() & (s != 0), F.lit(1)).otherwise(F.lit(0)) for s in scores]
    return joined.select(
        F.coalesce(*[F.col(f"{s}_mal_id") for s in SOURCES]).alias("mal_id"),
        F.col("r_score").alias("rest_score"),
        F.col("g_score").alias("graph_score"),
        F.col("c_score").alias("csv_score"),
        (usable[0] + usable[1] + usable[2]).cast("int").alias("sources"),
        consensus_score(*scores).alias("score"),
    )


def score_disagreement(consensus: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Rows whose usable source scores (neither NULL nor 0) spread by more than ``threshold``."""
    usable = F.filter(
        F.array("rest_score", "graph_score", "csv_score"), lambda s: s.isNotNull() & (s != 0)
    )
    return (
        consensus.select("mal_id", "score", usable.alias("_s"))
        .where(F.size("_s") >= 2)
        .select("mal_id", F.array_min("_s").alias("low"), F.array_max("_s").alias("high"), "score")
        .where((F.col("high") - F.col("low")) > threshold)
        .select("mal_id", "low", "high", (F.col("high") - F.col("low")).alias("spread"), "score")
    )
