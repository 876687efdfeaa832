"""Catalog jobs over a folder of raw tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
The master is derived lazily from the raw tables (conform, merge) unless a job
stores it; Catalyst prunes every scan to the columns a job really needs.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import flatten_array
from shelfmark.operators import analytics, crawl, display, fields, harmonise, health, history, joins, merge, profiling, recovery, requests, similar
from shelfmark.operators.conform import conform_csv, conform_graph, conform_rest, latest_rest_record
from shelfmark.plans.storage import table_root
from shelfmark.schemas import ARRAY_COLUMNS, MASTER_COLUMNS, MASTER_SCHEMA
from shelfmark.sources.sinks import CSV_NULL, latest_version, new_version_path, publish_parquet, write_csv_sample
from shelfmark.sources import pages
from shelfmark.sources.tables import RawTables, read_table, table_path

log = logging.getLogger(__name__)

DEFAULT_SEARCH = "Hoshi no"
DEFAULT_YEAR = 2019
DEFAULT_RANKING_GENRE = "comedy"
DEFAULT_PICK_GENRE = "sci-fi"
DEFAULT_TRENDS_GENRE = "action"
SAMPLE_ROWS = 100


def conformed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three conformed sources (REST, GraphQL, CSV) of a catalog folder."""
    raw = RawTables.load(spark, tables_dir)
    return conform_rest(raw.rest), conform_graph(raw.graph, raw.allowlist), conform_csv(raw.export)


def joined_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-by-side source columns of the merge join."""
    return merge.join_sources(*conformed(spark, tables_dir))


MASTER_INPUTS = ("rest_records", "graph_records", "export_rows", "studio_allowlist")

# Raise this with every change to what the conform and merge rules produce, so
# that a master stored under the old rules is built again.
RULES_VERSION = 3


def compute_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master catalog rows, computed lazily from the raw tables."""
    return merge.merge_sources(*conformed(spark, tables_dir))


def storage_order(df: DataFrame) -> DataFrame:
    """Sort each task's rows by release year before writing.

    Parquet then keeps narrow year ranges per row group, so a year filter on
    the stored master skips most row groups; no shuffle is added.
    """
    return df.sortWithinPartitions("release_year", "mal_id")


def input_fingerprint(spark: SparkSession, tables_dir: str, names=MASTER_INPUTS) -> str:
    """A digest of the master's rules and the files behind its inputs (path, size, modification time).

    Only the file listing is read, never the contents, and the executors combine
    it to one row. A stored master tagged with the same digest was built from
    exactly these files by the same rules.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_path(tables_dir, n) for n in names])
        .select("path", "length", F.unix_micros("modificationTime").alias("changed"))
    )
    marks = [F.xxhash64(F.lit(i), "path", "length", "changed").cast("decimal(20)") for i in range(2)]
    total = listing.agg(F.count("*"), *[F.sum(m) for m in marks]).first()
    return hashlib.sha256(repr((RULES_VERSION, *map(str, total))).encode("utf-8")).hexdigest()


def master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored master of these inputs, built and stored first when there is none.

    Queries read the stored Parquet master, as a catalog service would, instead
    of re-merging the raw sources every time; the stored version is tied to a
    digest of the input files, so a changed input is never answered from a
    stale master.
    """
    root = table_root(spark, tables_dir, "master")
    tag = input_fingerprint(spark, tables_dir)
    path = latest_version(spark, root, tag)
    if path is None:
        path, rows = publish_parquet(storage_order(compute_master(spark, tables_dir)), root, name="master", tag=tag)
        log.info("master catalog: %d rows at %s", rows, path)
    return spark.read.schema(MASTER_SCHEMA).parquet(path)


# ---- entry job -------------------------------------------------------------


def build_master_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform and merge the three sources, store the master as Parquet and return it.

    Each run writes a new committed version (replacing the previous one for
    readers) and logs the row count, observed during the write.
    """
    tag = input_fingerprint(spark, tables_dir)
    path, rows = publish_parquet(
        storage_order(compute_master(spark, tables_dir)), table_root(spark, tables_dir, "master"), name="master", tag=tag
    )
    log.info("master catalog: %d rows at %s", rows, path)
    return spark.read.schema(MASTER_SCHEMA).parquet(path)


def build_master_from_landed(
    spark: SparkSession,
    rest_pages: str,
    graph_pages: str,
    export_csv: str,
    allowlist: DataFrame,
    out_root: str,
) -> DataFrame:
    """The entry job from landed files: read the REST and GraphQL page folders and the CSV export,
    conform, merge and store the master under ``out_root``; return the stored master.

    Each file is read once, into a table beside the master. Pages that do not parse and
    CSV lines that do not split into the export's fields are set aside there (and
    logged); everything that parses is built from. A failed read or write raises.
    """
    landed = {
        "rest": pages.read_rest_pages(spark, rest_pages),
        "graph": pages.read_graph_pages(spark, graph_pages),
        "csv": pages.read_export_csv(spark, export_csv),
    }
    records = {}
    for name, read in landed.items():
        folder = new_version_path(os.path.join(out_root, f"landed_{name}"))
        stored = pages.append_raw(read, folder, ("crawl_id",) if name != "csv" else ())
        if bad := stored.quarantine.count():
            log.warning("%s: %d unparsable files, records or lines set aside in %s", name, bad, folder)
        records[name] = stored.records
    m = merge.merge_sources(conform_rest(records["rest"]), conform_graph(records["graph"], allowlist), conform_csv(records["csv"]))
    path, rows = publish_parquet(storage_order(m), os.path.join(out_root, "master"), name="master")
    log.info("master catalog: %d rows at %s", rows, path)
    return spark.read.schema(MASTER_SCHEMA).parquet(path)


def merge_with_recovered_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows after GraphQL records without a catalog id got the one that their title belongs to.

    A table lists each such record with the id found, if any, and the number of candidates.
    """
    raw = RawTables.load(spark, tables_dir)
    found = recovery.recovered_ids(raw.rest, raw.graph, raw.export)
    path, rows = publish_parquet(found, table_root(spark, tables_dir, "recovered_ids"), name="recovered")
    log.info("%d records without a catalog id looked up: %s", rows, path)
    graph = recovery.with_recovered_ids(raw.graph, spark.read.schema(found.schema).parquet(path))
    return merge.merge_sources(conform_rest(raw.rest), conform_graph(graph, raw.allowlist), conform_csv(raw.export))


def publish_master_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the master partitioned by release year and return it read back whole.

    A year filter on the returned table reads only that year's partition.
    """
    path, rows = publish_parquet(
        compute_master(spark, tables_dir), table_root(spark, tables_dir, "master_by_year"), ["release_year"], "master_by_year"
    )
    log.info("master by year: %d rows at %s", rows, path)
    return spark.read.parquet(path).select(*MASTER_COLUMNS)


def csv_sample_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write up to 100 master rows, arrays joined into text, as one CSV file; return the sample.

    The rows are the first ones by a hash of their content, so the same input
    always gives the same sample, and the choice is a per-task top-k.
    """
    m = master(spark, tables_dir)
    order = [F.xxhash64(*[F.col(c) for c in MASTER_COLUMNS])] + [F.col(c).asc_nulls_first() for c in MASTER_COLUMNS]
    chosen = analytics.head_sample(m, SAMPLE_ROWS, order)
    sample = chosen.select(*[flatten_array(F.col(c)).alias(c) if c in ARRAY_COLUMNS else F.col(c) for c in MASTER_COLUMNS])
    path = write_csv_sample(sample, table_root(spark, tables_dir, "sample"))
    return (
        spark.read.schema(sample.schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .csv(path)
    )


# ---- conforming and merging ------------------------------------------------


def conform_rest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """REST records in master shape, the newest fetch per catalog id."""
    return conform_rest(read_table(spark, tables_dir, "rest_records"))


def conform_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GraphQL records in master shape: scores rescaled, studios allow-listed, every row kept."""
    return conform_graph(read_table(spark, tables_dir, "graph_records"), read_table(spark, tables_dir, "studio_allowlist"))


def conform_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV export lines in master shape: numbers, years, seasons and lists parsed from text."""
    return conform_csv(read_table(spark, tables_dir, "export_rows"))


def merge_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows merged from the three conformed sources (computed, not stored)."""
    return compute_master(spark, tables_dir)


def latest_rest_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which REST record each catalog id keeps (crawl, page, fetch time) and how many rows carried the id."""
    return latest_rest_record(read_table(spark, tables_dir, "rest_records"))


def join_rest_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct REST ids full-outer matched to every GraphQL row on catalog id."""
    rest_ids = read_table(spark, tables_dir, "rest_records").select(F.col("mal_id").alias("rest_mal_id")).distinct()
    graph = read_table(spark, tables_dir, "graph_records").select(
        F.col("id").alias("graph_id"), F.col("idMal").alias("graph_mal_id")
    )
    return joins.full_outer_join(rest_ids, graph, "rest_mal_id", "graph_mal_id")


def source_overlap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows counted by the combination of sources that contributed to them."""
    return merge.source_overlap_profile(joined_sources(spark, tables_dir))


def consensus_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merged row's three source scores beside the consensus score."""
    return merge.consensus_view(joined_sources(spark, tables_dir))


def score_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows whose usable source scores spread by more than one point."""
    return merge.score_disagreement(merge.consensus_view(joined_sources(spark, tables_dir)))


def source_columns_prefixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge join before any column is merged: every source's columns side by side."""
    joined = joined_sources(spark, tables_dir)
    return joined.select(*[f"{s}_{c}" for s in merge.SOURCES for c in MASTER_COLUMNS])


# ---- field rules -----------------------------------------------------------


def csv_year_and_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year and airing season parsed from the CSV export's free text."""
    return fields.csv_year_and_season(read_table(spark, tables_dir, "export_rows"))


def rest_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year of each REST record: its year, else the year its airing date starts with, else 0."""
    return fields.rest_release_year(read_table(spark, tables_dir, "rest_records"))


def graph_studio_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GraphQL studio names beside the normalised, allow-listed studio list."""
    return fields.graph_studio_allowlist(
        read_table(spark, tables_dir, "graph_records"), read_table(spark, tables_dir, "studio_allowlist")
    )


def csv_number_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV export's numeric fields parsed; sentinels and junk become 0."""
    return fields.csv_number_parsing(read_table(spark, tables_dir, "export_rows"))


def csv_list_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV export's comma-joined lists split into arrays."""
    return fields.csv_list_split(read_table(spark, tables_dir, "export_rows"))


def graph_title_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GraphQL display title (romaji, else English) and the 0-10 score."""
    return fields.graph_title_fallback(read_table(spark, tables_dir, "graph_records"))


def search_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests with the normalised key a title search matches."""
    return fields.search_keys(read_table(spark, tables_dir, "lookup_requests"))


# ---- master queries --------------------------------------------------------


def title_search(spark: SparkSession, tables_dir: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    """Master rows whose title or English title contains the text, ignoring case and spaces."""
    return analytics.title_search(master(spark, tables_dir), text)


def top_rankings(spark: SparkSession, tables_dir: str, year=DEFAULT_YEAR, genre=DEFAULT_RANKING_GENRE) -> DataFrame:
    """The ten best-scored master titles, optionally for one year and one genre."""
    return analytics.top_rankings(master(spark, tables_dir), year, genre)


def studio_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per studio: mean score, titles with a catalog id, best score."""
    return analytics.studio_stats(master(spark, tables_dir))


def studio_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten studios with the best mean score among those with more than ten titles."""
    return analytics.studio_trends(analytics.studio_stats(master(spark, tables_dir)))


def studio_trends_for_genre(spark: SparkSession, tables_dir: str, genre: str = DEFAULT_TRENDS_GENRE) -> DataFrame:
    """Studio trends over the titles of one genre."""
    return analytics.studio_trends_for_genre(master(spark, tables_dir), genre)


def studio_score_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studio trends as display text: two-decimal score and a bar of plus signs."""
    return display.studio_score_bars(studio_trends(spark, tables_dir))


def random_pick(spark: SparkSession, tables_dir: str, genre: str = DEFAULT_PICK_GENRE, seed: int | None = None) -> DataFrame:
    """One random master title of a genre scoring at least 8."""
    return analytics.random_pick(master(spark, tables_dir), genre, seed=seed)


def dataset_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: master rows, mean score, oldest and newest release year."""
    return analytics.dataset_status(master(spark, tables_dir))


def title_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every master row as display text with fallbacks for missing values."""
    return display.title_cards(master(spark, tables_dir))


def title_studio_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per master row and studio."""
    return analytics.title_studio_pairs(master(spark, tables_dir))


def title_genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per master row and genre."""
    return analytics.title_genre_pairs(master(spark, tables_dir))


def genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: titles, mean and best score, titles without a score."""
    return analytics.genre_stats(master(spark, tables_dir))


def hidden_gem_pool_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: how many titles qualify for the random pick, and the best of them."""
    return analytics.hidden_gem_pool_sizes(master(spark, tables_dir))


def year_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year: titles, mean score and scored titles."""
    return analytics.year_distribution(master(spark, tables_dir))


def genre_year_top_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-ten ranking of every (release year, genre) pair."""
    return analytics.genre_year_top_rankings(master(spark, tables_dir))


def master_key_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids held by several master rows, with the GraphQL and CSV rows behind them."""
    r, g, c = conformed(spark, tables_dir)
    return analytics.master_key_fanout(merge.merge_sources(r, g, c), g, c)


def harmonised_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master with one vocabulary for type, status, source and season."""
    return harmonise.harmonised(master(spark, tables_dir))


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten titles most like each title by genres and themes."""
    return similar.similar_titles(master(spark, tables_dir))


def title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each title's status, episodes and score stayed as they were."""
    return history.title_history(read_table(spark, tables_dir, "rest_records"))


def rising_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten titles that gained members fastest, for each day of crawling."""
    return history.rising_titles(read_table(spark, tables_dir, "rest_records"))


# ---- health ----------------------------------------------------------------


def health_report_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per master column."""
    return health.health_report(master(spark, tables_dir))


def health_report_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw REST records."""
    return health.health_report(read_table(spark, tables_dir, "rest_records"))


def health_report_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw GraphQL records."""
    return health.health_report(read_table(spark, tables_dir, "graph_records"))


def health_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw CSV export."""
    return health.health_report(read_table(spark, tables_dir, "export_rows"))


# ---- profiling -------------------------------------------------------------


def _raw3(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "rest_records"),
        read_table(spark, tables_dir, "graph_records"),
        read_table(spark, tables_dir, "export_rows"),
    )


def vocabulary_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category values per source and column, with row counts."""
    return profiling.vocabulary_profile(*_raw3(spark, tables_dir))


def studio_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studio names written in more than one way across the sources."""
    return profiling.studio_name_variants(*_raw3(spark, tables_dir))


def studio_canonical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per studio (trimmed, lower-cased): its most frequent spelling, how many spellings and occurrences."""
    return profiling.studio_canonical_names(*_raw3(spark, tables_dir))


def studio_stats_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studio statistics over canonical names, so that a studio written in several ways counts once."""
    return profiling.studio_stats_canonical(master(spark, tables_dir), *_raw3(spark, tables_dir))


# Numbers that the CSV export holds as text.
EXPORT_NUMBERS = ("anime_id", "score", "episodes", "rank", "popularity", "favorites", "scored_by", "members")


def zero_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zeros per numeric column of the three sources and the master: placeholders that a check for missing values overlooks."""
    rest, graph, export = _raw3(spark, tables_dir)
    datasets = {"rest": rest, "graph": graph, "csv": export, "master": master(spark, tables_dir)}
    return health.zero_report(datasets, {"csv": EXPORT_NUMBERS})


TITLES_WITH_TEXT = """
SELECT type, count(*) AS titles, max(score) AS top_score FROM master
WHERE release_year BETWEEN :first_year AND :last_year AND contains(title_english, :text)
GROUP BY type"""


def sql_over_master(spark: SparkSession, tables_dir: str, sql: str = TITLES_WITH_TEXT, **values) -> DataFrame:
    """The rows of one SELECT over the table ``master``; ``values`` fill its named parameters and are never read as SQL.

    By default, titles and best score per type among the English titles of two decades that hold "It's".
    Any statement other than a query is an error, as is a parameter without a value.
    """
    if sql is TITLES_WITH_TEXT:
        values = {"first_year": 2000, "last_year": 2019, "text": "It's"} | values
    return analytics.sql_over(master(spark, tables_dir), sql, values)


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids repeated within a source: rows, exact repeats, distinct versions."""
    return profiling.duplicate_key_report(*_raw3(spark, tables_dir))


def single_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids only one source knows."""
    return profiling.single_source_ids(*_raw3(spark, tables_dir))


def title_duplicates_across_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles carried by several catalog ids once case and spaces are ignored."""
    return profiling.title_duplicates_across_ids(master(spark, tables_dir))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct catalog ids per source (HyperLogLog++), with exact row counts."""
    return profiling.approx_distinct_titles(*_raw3(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of the positive master scores."""
    return profiling.approx_score_quantiles(master(spark, tables_dir))


def approx_top_studios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studios holding more than a set share of all title-studio occurrences."""
    return profiling.approx_top_studios(analytics.title_studio_pairs(master(spark, tables_dir)))


# ---- crawl bookkeeping -----------------------------------------------------


def page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: every page up to the highest seen, whether it landed and its record count."""
    return crawl.page_audit(
        read_table(spark, tables_dir, "page_log"),
        read_table(spark, tables_dir, "rest_records"),
        read_table(spark, tables_dir, "graph_records"),
    )


def crawl_resume_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages a stopped crawl still has to fetch, with the reason."""
    return crawl.crawl_resume_plan(read_table(spark, tables_dir, "page_log"))


def landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from the last fetch of a page's records to its file landing; late pages flagged."""
    return crawl.landing_lag(
        read_table(spark, tables_dir, "page_log"),
        read_table(spark, tables_dir, "rest_records"),
        read_table(spark, tables_dir, "graph_records"),
    )


def crawl_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, crawl and landing day: pages landed, failed attempts, bytes and records."""
    return crawl.crawl_coverage_by_day(
        read_table(spark, tables_dir, "page_log"),
        read_table(spark, tables_dir, "rest_records"),
        read_table(spark, tables_dir, "graph_records"),
    )


# ---- batched menu requests -------------------------------------------------


def lookup_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every menu request checked; those that cannot run get a reason and are set aside.

    The invalid requests, with all their inputs and the reason, are written to
    a quarantine table so they can be inspected or answered later.
    """
    reqs = read_table(spark, tables_dir, "lookup_requests")
    checked = requests.lookup_request_validation(reqs, master(spark, tables_dir))
    path, rows = publish_parquet(
        requests.invalid_requests(reqs, checked), table_root(spark, tables_dir, "request_quarantine"), name="quarantine"
    )
    log.info("quarantined %d requests at %s", rows, path)
    return checked


def batch_title_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search request answered at once."""
    return requests.batch_title_search(read_table(spark, tables_dir, "lookup_requests"), master(spark, tables_dir))


def batch_top_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rankings request answered at once."""
    reqs = read_table(spark, tables_dir, "lookup_requests")
    m = master(spark, tables_dir)
    return requests.batch_top_rankings(reqs, requests.lookup_request_validation(reqs, m), m)


def batch_random_pick(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Every surprise request answered at once, each with its own random pick."""
    reqs = read_table(spark, tables_dir, "lookup_requests")
    m = master(spark, tables_dir)
    return requests.batch_random_pick(reqs, requests.lookup_request_validation(reqs, m), m, seed=seed)
