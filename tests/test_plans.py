"""Physical plans: no Python evaluation, top-k as per-task top-k, pushed filters, single scans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfmark.operators import analytics, health
from shelfmark.plans import catalog


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_master_queries(spark, tiny_dir):
    for job in (catalog.master, catalog.studio_trends, catalog.batch_title_search, catalog.batch_top_rankings, catalog.page_audit):
        text = plan_text(job(spark, tiny_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_top_k_is_taken_per_task(spark, tiny_dir):
    m = catalog.master(spark, tiny_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in plan_text(analytics.filter_genre(m, "comedy").orderBy(*analytics.ranking_order()).limit(10))
        assert "TakeOrderedAndProject" in plan_text(analytics.random_pick(m, "drama"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_grouped_top_k_is_limited_before_shuffle(spark, tiny_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(catalog.genre_year_top_rankings(spark, tiny_dir))
        batch = plan_text(catalog.batch_top_rankings(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "WindowGroupLimit" in batch


def test_year_filter_prunes_partitions(spark, tiny_dir):
    stored = catalog.publish_master_by_year(spark, tiny_dir)
    text = plan_text(stored.where(F.col("release_year") == 2019))
    assert "PartitionFilters: [isnotnull(release_year" in text and "= 2019" in text


def test_scans_prune_columns(spark, tiny_dir):
    text = plan_text(catalog.health_report_csv(spark, tiny_dir))
    assert text.count("FileScan parquet") == 1
    rest_scan = plan_text(catalog.latest_rest_record_job(spark, tiny_dir))
    assert "synopsis" not in rest_scan and "ReadSchema: struct<mal_id:bigint,crawl_id:bigint,page:int,fetched_at:timestamp>" in rest_scan


def test_health_report_scans_once(spark, tiny_dir):
    df = spark.read.parquet(os.path.join(tiny_dir, "graph_records.parquet"))
    assert plan_text(health.health_report(df)).count("FileScan") == 1


def test_rest_dedup_combines_before_shuffle(spark, tiny_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(catalog.conform_rest_job(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_max_by" in text


def test_merge_splits_hot_keys_on_both_sides(spark):
    from shelfmark.operators import merge
    from shelfmark.schemas import MASTER_COLUMNS, MASTER_SCHEMA

    def source(n, hot, share, seed):
        df = spark.range(n).select(
            F.when(F.rand(seed) < share, F.lit(hot)).otherwise(F.col("id") % 2000).alias("mal_id"),
            F.concat(F.lit("t"), F.col("id").cast("string")).alias("title"),
            (F.rand(seed + 1) * 10).alias("score"),
        )
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(MASTER_SCHEMA[c].dataType).alias(c) for c in MASTER_COLUMNS])

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rest = source(8000, 777, 0.0, 1).dropDuplicates(["mal_id"])
        # A third of the GraphQL rows share one key, a third of the CSV rows another.
        m = merge.merge_sources(rest, source(30000, 777, 0.33, 3), source(30000, 4242, 0.33, 5))
        m.collect()
        text = plan_text(m)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert text.count("SortMergeJoin(skew=true)") >= 2


def test_changed_rules_call_for_a_new_master(spark, tiny_dir, monkeypatch):
    before = catalog.input_fingerprint(spark, tiny_dir)
    assert catalog.input_fingerprint(spark, tiny_dir) == before
    monkeypatch.setattr(catalog, "RULES_VERSION", -1)
    assert catalog.input_fingerprint(spark, tiny_dir) != before
