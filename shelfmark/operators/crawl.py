"""Crawl bookkeeping from the page log: audits, resume plans and landing lag.

The page log has one row per landed page file (with its HTTP status, size and
attempt); the records tables say how many rows each page actually produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRAWL_SOURCES = ("rest", "graph")
# A page file of this many bytes is an empty JSON array: the crawl has no more pages.
EMPTY_PAGE_BYTES = 2
# A page file shorter than this (and longer than an empty array) was cut off.
MIN_FULL_PAGE_BYTES = 1000
LATE_AFTER_SECONDS = 86_400

PAGE_KEY = ["source", "crawl_id", "page"]


def records_per_page(rest: DataFrame, graph: DataFrame) -> DataFrame:
    """Record rows per (source, crawl_id, page), repeats counted."""
    parts = [
        df.groupBy("crawl_id", "page").agg(F.count(F.lit(1)).alias("records")).withColumn("source", F.lit(name))
        for name, df in (("rest", rest), ("graph", graph))
    ]
    return parts[0].unionByName(parts[1])


def _pages_upto(last: Column) -> Column:
    """Page numbers 1..last (none when last < 1)."""
    return F.when(last >= 1, F.sequence(F.lit(1), last.cast("int"))).otherwise(F.array().cast("array<int>"))


def page_audit(page_log: DataFrame, rest: DataFrame, graph: DataFrame) -> DataFrame:
    """Per source and crawl: every page up to the highest seen, whether it landed and its record count."""
    log = page_log.where(F.col("source").isin(*CRAWL_SOURCES))
    ok = F.col("http_status") == 200
    landed = log.groupBy(*PAGE_KEY).agg(
        F.max(ok).alias("landed"), F.max(F.when(ok, F.col("landed_at"))).alias("last_landed_at")
    )
    records = records_per_page(rest, graph)
    highest = (
        log.select(*PAGE_KEY)
        .unionByName(records.select(*PAGE_KEY))
        .groupBy("source", "crawl_id")
        .agg(F.max("page").alias("_last"))
    )
    grid = highest.select("source", "crawl_id", F.explode(_pages_upto(F.col("_last"))).alias("page"))
    return (
        grid.join(landed, PAGE_KEY, "left")
        .join(records, PAGE_KEY, "left")
        .select(
            *PAGE_KEY,
            F.coalesce("landed", F.lit(False)).alias("landed"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            "last_landed_at",
        )
    )


def crawl_resume_plan(page_log: DataFrame) -> DataFrame:
    """Pages still to fetch per source and crawl, with why: missing, failed or truncated.

    A crawl ends at its first empty page (an empty JSON array), else after the
    highest page logged. A page counts as landed when an HTTP 200 file of it is
    an empty array or at least ``MIN_FULL_PAGE_BYTES`` long.
    """
    ok = F.col("http_status") == 200
    size = F.col("byte_size")
    good = ok & ((size == EMPTY_PAGE_BYTES) | (size >= MIN_FULL_PAGE_BYTES))
    per_page = page_log.groupBy(*PAGE_KEY).agg(F.max(good).alias("_landed"), F.max(ok).alias("_any_ok"))
    ends = page_log.groupBy("source", "crawl_id").agg(
        F.coalesce(
            F.min(F.when(ok & (size == EMPTY_PAGE_BYTES), F.col("page"))), F.max("page") + 1
        ).alias("_end")
    )
    grid = ends.select("source", "crawl_id", F.explode(_pages_upto(F.col("_end") - 1)).alias("page"))
    return (
        grid.join(per_page, PAGE_KEY, "left")
        .where(~F.coalesce("_landed", F.lit(False)))
        .select(
            *PAGE_KEY,
            F.when(F.col("_any_ok").isNull(), F.lit("missing"))
            .when(~F.col("_any_ok"), F.lit("failed"))
            .otherwise(F.lit("truncated"))
            .alias("reason"),
        )
    )


def landing_lag(page_log: DataFrame, rest: DataFrame, graph: DataFrame) -> DataFrame:
    """Seconds between the last fetch of a page's records and the page file landing."""
    fetched = [
        df.groupBy("crawl_id", "page").agg(F.max("fetched_at").alias("last_fetched_at")).withColumn("source", F.lit(name))
        for name, df in (("rest", rest), ("graph", graph))
    ]
    last = fetched[0].unionByName(fetched[1])
    lag = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("last_fetched_at")))
    seconds = F.when(lag >= 0, F.floor(lag / F.lit(1_000_000))).otherwise(F.ceil(lag / F.lit(1_000_000)))
    return (
        page_log.where(F.col("http_status") == 200)
        .join(last, PAGE_KEY, "inner")
        .select(
            *PAGE_KEY,
            "attempt",
            "landed_at",
            "last_fetched_at",
            seconds.cast("bigint").alias("lag_seconds"),
        )
        .withColumn("late", F.col("lag_seconds") > LATE_AFTER_SECONDS)
    )


def crawl_coverage_by_day(page_log: DataFrame, rest: DataFrame, graph: DataFrame) -> DataFrame:
    """Per source, crawl and UTC landing day: pages landed, failed attempts, bytes and records.

    A day on which a crawl lands few pages or many failed attempts is a
    stalled crawl. A page landed twice on one day counts once, with its
    records once; bytes count every landed file.
    """
    log = page_log.where(F.col("source").isin(*CRAWL_SOURCES)).withColumn(
        "day", F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("landed_at")))
    )
    ok = F.col("http_status") == 200
    per_day = log.groupBy("source", "crawl_id", "day").agg(
        F.count_if(~ok).alias("failed_attempts"), F.sum(F.when(ok, F.col("byte_size")).otherwise(0)).alias("bytes")
    )
    landed_pages = log.where(ok).select("source", "crawl_id", "day", "page").distinct()
    pages = (
        landed_pages.join(records_per_page(rest, graph), PAGE_KEY, "left")
        .groupBy("source", "crawl_id", "day")
        .agg(F.count(F.lit(1)).alias("pages_landed"), F.sum(F.coalesce("records", F.lit(0))).alias("records"))
    )
    return per_day.join(pages, ["source", "crawl_id", "day"], "left").select(
        "source",
        "crawl_id",
        "day",
        F.coalesce("pages_landed", F.lit(0)).cast("bigint").alias("pages_landed"),
        F.col("failed_attempts").cast("bigint"),
        F.col("bytes").cast("bigint"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )
