"""Laws the jobs must satisfy whatever the data: random picks, estimates, merge invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.operators import analytics
from shelfmark.plans import catalog
from shelfmark.sources.tables import read_table


def test_master_keeps_every_key_and_null_key(spark, odd_dir):
    m = catalog.master(spark, odd_dir)
    rest = read_table(spark, odd_dir, "rest_records").select("mal_id")
    graph = read_table(spark, odd_dir, "graph_records")
    keys = {r[0] for r in m.select("mal_id").distinct().collect()}
    assert {r[0] for r in rest.distinct().collect()} <= keys
    assert {r[0] for r in graph.select("idMal").where("idMal IS NOT NULL").distinct().collect()} <= keys
    assert m.where("mal_id IS NULL").count() == graph.where("idMal IS NULL").count() + catalog.conform_csv_job(spark, odd_dir).where("mal_id IS NULL").count()


def test_consensus_between_source_scores(spark, odd_dir):
    c = catalog.consensus_score(spark, odd_dir)
    usable = F.filter(F.array("rest_score", "graph_score", "csv_score"), lambda s: s.isNotNull() & (s != 0))
    bad = c.where(
        (F.col("score") != 0)
        & ((F.col("score") < F.array_min(usable) - 1e-9) | (F.col("score") > F.array_max(usable) + 1e-9))
    )
    assert bad.count() == 0


def test_result_does_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, catalog.studio_stats(spark, odd_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, catalog.studio_stats(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_random_pick_comes_from_pool_and_is_seeded(spark, small_dir):
    m = catalog.master(spark, small_dir)
    pool = analytics.filter_min_score(analytics.filter_genre(m, "sci-fi"))
    pool_rows = {(r.mal_id, r.title) for r in pool.collect()}
    pick = analytics.random_pick(m, " Sci-Fi ").collect()
    assert len(pick) == (1 if pool_rows else 0)
    if pool_rows:
        assert (pick[0].mal_id, pick[0].title) in pool_rows
        a = analytics.random_pick(m, "sci-fi", seed=7).first()
        b = analytics.random_pick(m, "sci-fi", seed=7).first()
        assert a == b


def test_random_pick_counts_repeated_rows(spark):
    rows = [(1, "often", 9.0, ["Drama"])] * 9 + [(2, "once", 9.0, ["Drama"])]
    m = spark.createDataFrame(rows, "mal_id bigint, title string, score double, genres array<string>").coalesce(1).cache()
    picked = [analytics.random_pick(m, "drama", seed=seed).first().title for seed in range(80)]
    assert 62 <= picked.count("often") <= 79  # 72 expected


def test_approx_distinct_within_two_percent(spark, small_dir):
    est = {r.source: r for r in catalog.approx_distinct_titles(spark, small_dir).collect()}
    rest = read_table(spark, small_dir, "rest_records")
    exact = rest.select("mal_id").distinct().count()
    assert abs(est["rest"].distinct_ids - exact) <= 0.02 * exact
    assert est["rest"].rows == rest.count()


def test_approx_quantiles_rank_error(spark, small_dir):
    scores = sorted(r[0] for r in catalog.master(spark, small_dir).where("score > 0").select("score").collect())
    n = len(scores)
    for r in catalog.approx_score_quantiles(spark, small_dir).collect():
        lo = sum(1 for s in scores if s < r.score)
        hi = sum(1 for s in scores if s <= r.score)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_studios_bands(spark, small_dir):
    pairs = catalog.title_studio_pairs(spark, small_dir)
    n = pairs.count()
    exact = {r.studio: r["count"] for r in pairs.groupBy("studio").count().collect()}
    got = {r.studio: r.occurrences for r in catalog.approx_top_studios(spark, small_dir).collect()}
    for s, cnt in exact.items():
        if cnt > 0.01 * n:
            assert s in got and abs(got[s] - cnt) <= 0.005 * n
        if cnt < 0.005 * n:
            assert s not in got


def test_csv_sample_is_repeatable(spark, tiny_dir):
    a = sorted(map(tuple, catalog.csv_sample_export(spark, tiny_dir).collect()), key=repr)
    b = sorted(map(tuple, catalog.csv_sample_export(spark, tiny_dir).collect()), key=repr)
    assert a == b and len(a) == min(100, catalog.master(spark, tiny_dir).count())


def test_csv_sample_rows_are_master_rows(spark, odd_dir):
    from shelfmark.functions import flatten_array
    from shelfmark.schemas import ARRAY_COLUMNS, MASTER_COLUMNS

    m = catalog.master(spark, odd_dir)
    flat = m.select(*[flatten_array(F.col(c)).alias(c) if c in ARRAY_COLUMNS else F.col(c) for c in MASTER_COLUMNS])
    master_rows = {tuple(r) for r in flat.collect()}
    sample = [tuple(r) for r in catalog.csv_sample_export(spark, odd_dir).collect()]
    assert len(sample) == min(100, len(master_rows) and m.count())
    missing = [r for r in sample if r not in master_rows]
    assert not missing, missing[:3]
