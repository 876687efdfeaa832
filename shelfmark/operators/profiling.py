"""Source profiling: vocabularies, spelling variants, repeated and single-source keys.

Every profile is a grouped aggregate, so Spark counts inside each map task first
and only per-task partial counts cross the shuffle; a value or key holding a
large share of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import parse_whole_number, search_key, split_list, struct_names
from shelfmark.functions.numbers import sum_as_exact
from shelfmark.functions.rows import FINGERPRINT, fingerprint

# Category columns whose raw values each source's vocabulary profile lists.
VOCABULARY_COLUMNS = {
    "rest": ("type", "status", "season", "source", "rating"),
    "graph": ("format", "status", "season", "source"),
    "csv": ("type", "status", "source", "rating"),
}


def source_keys(rest: DataFrame, graph: DataFrame, export: DataFrame) -> dict[str, Column]:
    """The catalog-id expression of each raw source."""
    return {
        "rest": F.col("mal_id"),
        "graph": F.col("idMal"),
        "csv": parse_whole_number(F.col("anime_id")),
    }


def _vocabulary(df: DataFrame, source: str, columns) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.lit(source).alias("source"), F.inline(pairs))


def vocabulary_profile(rest: DataFrame, graph: DataFrame, export: DataFrame) -> DataFrame:
    """Rows per (source, category column, raw value), NULL as its own value."""
    frames = {"rest": rest, "graph": graph, "csv": export}
    parts = [_vocabulary(frames[s], s, cols) for s, cols in VOCABULARY_COLUMNS.items()]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("source", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def studio_names(rest: DataFrame, graph: DataFrame, export: DataFrame) -> DataFrame:
    """Every studio name as written in any source, one row per occurrence."""
    r = rest.select(F.explode(struct_names(F.col("studios"))).alias("name"))
    g = graph.select(F.explode(struct_names(F.col("studios.nodes"))).alias("name"))
    c = export.select(F.explode(split_list(F.col("studios"))).alias("name")).where(F.col("name") != "UNKNOWN")
    return r.unionByName(g).unionByName(c).where(F.col("name").isNotNull())


def studio_name_variants(rest: DataFrame, graph: DataFrame, export: DataFrame) -> DataFrame:
    """Studio names written in more than one way (same when trimmed and lower-cased)."""
    names = studio_names(rest, graph, export).withColumn("norm", F.lower(F.trim("name")))
    spellings = names.groupBy("norm", "name").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("norm")
        .agg(F.sort_array(F.collect_list("name")).alias("spellings"), F.sum("n").alias("occurrences"))
        .where(F.size("spellings") >= 2)
    )


def studio_canonical_names(rest: DataFrame, graph: DataFrame, export: DataFrame) -> DataFrame:
    """One canonical spelling per studio: its most frequent written form across the sources.

    Studios are grouped by their trimmed, lower-cased name; the canonical
    spelling is the form written most often (ties go to the smallest in binary
    order). Mapping every spelling to it lets studio statistics count one
    studio once instead of once per spelling.
    """
    names = studio_names(rest, graph, export).withColumn("norm", F.lower(F.trim("name")))
    spellings = names.groupBy("norm", "name").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("norm").agg(
        F.min_by("name", F.struct((-F.col("n")).alias("k"), F.col("name"))).alias("canonical"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("occurrences"),
    )


def studio_stats_canonical(master: DataFrame, rest: DataFrame, graph: DataFrame, export: DataFrame) -> DataFrame:
    """Studio statistics that count a studio once however it is written.

    Names are the same when equal without outer spaces and case. A master row
    counts once per studio. A studio goes by its most frequent spelling in the
    sources, ties by binary order; unknown ones are one studio, "Unknown".
    """
    names = studio_names(rest, graph, export).select(F.trim("name").alias("name"))
    spellings = names.groupBy(F.lower("name").alias("norm"), "name").count()
    canonical = spellings.groupBy("norm").agg(F.min_by("name", F.struct(-F.col("count"), "name")).alias("studio"))
    once = F.array_distinct(F.transform("studios", lambda s: F.lower(F.trim(s))))
    held = master.select("mal_id", "score", F.explode(once).alias("norm")).where("norm <> ''")
    stats = held.groupBy("norm").agg(
        F.try_divide(sum_as_exact(F.col("score")), F.count("score").cast("double")).alias("avg_score"),
        F.count("mal_id").alias("title_count"),
        F.max("score").alias("top_score"),
    )
    name = F.when(F.col("norm") == "unknown", "Unknown").otherwise(F.coalesce("studio", "norm"))
    return stats.join(canonical, "norm", "left").select(name.alias("studio"), "avg_score", "title_count", "top_score")


def duplicate_key_report(rest: DataFrame, graph: DataFrame, export: DataFrame) -> DataFrame:
    """Catalog ids repeated within a source: rows, exact repeats and distinct versions."""
    keys = source_keys(rest, graph, export)
    frames = {"rest": rest, "graph": graph, "csv": export}
    parts = []
    for source, df in frames.items():
        versions = (
            fingerprint(df, df.columns)
            .select(keys[source].alias("_key"), FINGERPRINT)
            .where(F.col("_key").isNotNull())
            .groupBy("_key", FINGERPRINT)
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        parts.append(
            versions.groupBy("_key")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("rows") >= 2)
            .select(
                F.lit(source).alias("source"),
                F.col("_key").alias("mal_id"),
                "rows",
                (F.col("rows") - F.col("distinct_versions")).alias("exact_repeats"),
                "distinct_versions",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def single_source_ids(rest: DataFrame, graph: DataFrame, export: DataFrame) -> DataFrame:
    """Catalog ids only one source knows, with that source and its row count."""
    keys = source_keys(rest, graph, export)
    frames = {"rest": rest, "graph": graph, "csv": export}
    counts = None
    for source, df in frames.items():
        part = (
            df.select(keys[source].alias("mal_id"))
            .where(F.col("mal_id").isNotNull())
            .groupBy("mal_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("source", F.lit(source))
        )
        counts = part if counts is None else counts.unionByName(part)
    return (
        counts.groupBy("mal_id")
        .agg(F.count(F.lit(1)).alias("_sources"), F.max("source").alias("source"), F.max("rows").alias("rows"))
        .where(F.col("_sources") == 1)
        .select("mal_id", "source", "rows")
    )


# Relative standard error of the distinct-count sketch; 0.5% keeps 2% at four standard errors.
DISTINCT_RSD = 0.005


def approx_distinct_titles(rest: DataFrame, graph: DataFrame, export: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct catalog ids per source (HyperLogLog++), with exact row counts."""
    keys = source_keys(rest, graph, export)
    frames = {"rest": rest, "graph": graph, "csv": export}
    parts = [
        df.agg(
            F.lit(source).alias("source"),
            F.approx_count_distinct(keys[source], rsd).cast("double").alias("distinct_ids"),
            F.count(F.lit(1)).alias("rows"),
        )
        for source, df in frames.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Sketch accuracy: rank error is at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_score_quantiles(master: DataFrame, qs=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the positive master scores, one row per q."""
    est = master.where(F.col("score") > 0).agg(
        F.percentile_approx("score", list(qs), accuracy).alias("_v")
    )
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("score"))
    return est.select(F.inline(zipped)).select(F.col("q").cast("double"), F.col("score").cast("double"))


def approx_top_studios(pairs: DataFrame, share: float = 0.0075) -> DataFrame:
    """Studios holding more than ``share`` of all title-studio occurrences, with their counts.

    Counts are exact grouped counts (pre-aggregated per task), which is cheap
    because only one row per studio per task crosses the shuffle; the
    threshold sits between the must-report (1%) and must-not-report (0.5%) bands.
    """
    counts = pairs.groupBy("studio").agg(F.count(F.lit(1)).alias("_n"))
    total = pairs.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") > total * F.lit(share)).select(
        "studio", F.col("_n").cast("double").alias("occurrences")
    )


def title_duplicates_across_ids(master: DataFrame) -> DataFrame:
    """Titles that appear under more than one catalog id once case and spaces are ignored.

    Such titles are usually one work the sources filed under different ids,
    which the merge cannot join. One row per normalised title: how many
    distinct ids carry it, the smallest and largest of them, and the master
    rows involved. Counted in two grouped steps, each combined per task.
    """
    keyed = master.where(F.col("mal_id").isNotNull()).select(
        search_key(F.col("title")).alias("title_key"), "mal_id"
    ).where(F.col("title_key").isNotNull() & (F.col("title_key") != ""))
    per_id = keyed.groupBy("title_key", "mal_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_id.groupBy("title_key")
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.min("mal_id").alias("min_id"),
            F.max("mal_id").alias("max_id"),
            F.sum("_rows").alias("rows"),
        )
        .where(F.col("ids") >= 2)
    )
