"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import analytics, crawl, display, health, merge, profiling
from shelfmark.operators.conform import align_schema, conform_rest
from shelfmark.schemas import MASTER_COLUMNS, MASTER_SCHEMA, REST_SCHEMA


def master_rows(spark, rows):
    """Master-shaped rows from dicts; missing columns are NULL."""
    data = [tuple(r.get(c) for c in MASTER_COLUMNS) for r in rows]
    return spark.createDataFrame(data, MASTER_SCHEMA)


def conformed(spark, rows):
    return align_schema(master_rows(spark, rows), {c: F.col(c) for c in MASTER_COLUMNS})


def test_null_keys_and_repeated_keys_fan_out(spark):
    r = conformed(spark, [{"mal_id": 1, "title": "r1", "score": 8.0}])
    g = conformed(spark, [
        {"mal_id": None, "title": "g-null-a"}, {"mal_id": None, "title": "g-null-b"},
        {"mal_id": 1, "title": "g1a", "score": 7.0}, {"mal_id": 1, "title": "g1b", "score": 9.0},
        {"mal_id": 2, "title": "g2"},
    ])
    c = conformed(spark, [{"mal_id": 2, "title": "c2", "score": 6.0}, {"mal_id": 3, "title": "c3"}, {"mal_id": None, "title": "c-null"}])
    out = merge.merge_sources(r, g, c).select("mal_id", "title", "score").collect()
    got = sorted((x.mal_id or 0, x.title, x.score) for x in out)
    assert got == sorted([
        (0, "g-null-a", 0.0), (0, "g-null-b", 0.0), (0, "c-null", 0.0),
        (1, "r1", 7.5), (1, "r1", 8.5),
        (2, "g2", 6.0),
        (3, "c3", 0.0),
    ])


def test_placeholders_win_over_later_sources(spark):
    r = conformed(spark, [{"mal_id": 5, "release_year": 0, "genres": []}])
    g = conformed(spark, [{"mal_id": 5, "release_year": 2010, "genres": ["Drama"], "themes": []}])
    c = conformed(spark, [])
    row = merge.merge_sources(r, g, c).first()
    assert row.release_year == 0 and row.genres == []


def test_graph_only_row_defaults(spark):
    r = conformed(spark, [])
    g = conformed(spark, [{"mal_id": 9, "title": "only graph", "themes": [], "score": 0.0}])
    c = conformed(spark, [])
    row = merge.merge_sources(r, g, c).first()
    assert row.themes is None and row.rank == 0.0 and row.rating == "Unknown" and row.status == "Unknown"
    assert row.episodes == 0.0 and row.favorites == 0.0 and row.release_year == 0


def test_conform_rest_keeps_newest_fetch(spark):
    t = dt.datetime(2026, 3, 1)
    base = {f.name: None for f in REST_SCHEMA.fields}
    rows = []
    for fetched, crawl, page, members in [(t, 1, 1, 10), (t + dt.timedelta(days=1), 1, 2, 20), (t + dt.timedelta(days=1), 2, 1, 30), (t, 3, 9, 40)]:
        r = dict(base, mal_id=7, fetched_at=fetched, crawl_id=crawl, page=page, members=members, year=2001, title=" T ")
        rows.append(tuple(r[f.name] for f in REST_SCHEMA.fields))
    df = spark.createDataFrame(rows, REST_SCHEMA)
    out = conform_rest(df).collect()
    assert len(out) == 1 and out[0].favorites == 30.0 and out[0].title == "T" and out[0].status is None


def test_studio_stats_counts_keys_and_means_zeros(spark):
    m = master_rows(spark, [
        {"mal_id": 1, "score": 6.0, "studios": ["S"]}, {"mal_id": 2, "score": 0.0, "studios": ["S"]},
        {"mal_id": None, "score": 9.0, "studios": ["S"]}, {"mal_id": 3, "score": 5.0, "studios": None},
        {"mal_id": 4, "score": 5.0, "studios": []},
    ])
    row = analytics.studio_stats(m).first()
    assert (row.studio, row.avg_score, row.title_count, row.top_score) == ("S", 5.0, 2, 9.0)


def test_studio_trends_needs_more_than_ten(spark):
    rows = [{"mal_id": i, "score": 7.0, "studios": ["ten"]} for i in range(10)]
    rows += [{"mal_id": i, "score": 6.0, "studios": ["eleven"]} for i in range(11)]
    out = analytics.studio_trends(analytics.studio_stats(master_rows(spark, rows))).collect()
    assert [(r.rank, r.studio) for r in out] == [(1, "eleven")]


def test_dataset_status(spark):
    m = master_rows(spark, [{"score": 8.0, "release_year": 2000}, {"score": 0.0, "release_year": 0}])
    assert tuple(analytics.dataset_status(m).first()) == (2, 4.0, 0, 2000)


def test_filters(spark):
    # Made-up titles for the test.
    m = master_rows(spark, [
        {"mal_id": 1, "title": "Red Widget", "genres": ["Sci-Fi"], "score": 8.0, "release_year": 2019},
        {"mal_id": 2, "title": "It's On", "title_english": None, "genres": None, "score": 7.99, "release_year": 2019},
        {"mal_id": 3, "title": None, "title_english": "r%t", "genres": [], "score": 9.0},
    ])
    def ids(df):
        return sorted(r.mal_id for r in df.collect())

    assert ids(analytics.filter_title(m, "redwid")) == [1]
    assert ids(analytics.filter_title(m, "R E D")) == [1]
    assert ids(analytics.filter_title(m, "r%t")) == [3]
    assert ids(analytics.filter_title(m, "it's")) == [2]
    assert ids(analytics.filter_title(m, "  ")) == []
    assert ids(analytics.filter_genre(m, " sci-fi ")) == [1]
    assert ids(analytics.filter_genre(m, "Sci")) == []
    assert ids(analytics.filter_min_score(m)) == [1, 3]
    assert ids(analytics.filter_year(m, " 2019 ")) == [1, 2]
    assert ids(analytics.filter_year(m, "")) == [1, 2, 3]


def test_bad_year_is_an_error(spark):
    import pytest

    for bad in ("1999.0", "20x4", "x"):
        with pytest.raises(ValueError):
            analytics.parse_year(bad)
    assert analytics.parse_year("-1") == -1


def test_random_pick_blank_genre_is_empty(spark):
    m = master_rows(spark, [{"mal_id": 1, "genres": [""], "score": 9.0}])
    assert analytics.random_pick(m, "  ").count() == 0


def test_health_rules(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), ("", [], {"nodes": []}, []), ("Unknown", ["x"], {"nodes": None}, ["y"]),
         ("N/A", ["y"], None, None), ("UNKNOWN", ["z"], {"nodes": [{"name": "a"}]}, []), ("0", ["q"], {"nodes": []}, [])],
        "t string, genres array<string>, studios struct<nodes: array<struct<name: string>>>, themes array<string>",
    )
    row = health.health_report(df).first()
    assert (row.t, row.genres, row.studios, row.themes) == (4, 2, 4, 2)


def test_page_audit_example(spark):
    t = dt.datetime(2026, 3, 1)
    log = spark.createDataFrame(
        [("rest", 1, 1, "rest_page_1.json", t, 3000, 200, 1), ("rest", 1, 3, "rest_page_3.json", t, 2, 200, 1)],
        "source string, crawl_id bigint, page int, file_name string, landed_at timestamp, byte_size bigint, http_status int, attempt int",
    )
    rest = spark.createDataFrame([(1, 1), (1, 1)], "crawl_id bigint, page int")
    graph = spark.createDataFrame([], "crawl_id bigint, page int")
    got = sorted((r.page, r.landed, r.records) for r in crawl.page_audit(log, rest, graph).collect())
    assert got == [(1, True, 2), (2, False, 0), (3, True, 0)]


def test_resume_plan_reasons(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(1, 3000, 200), (2, 500, 200), (3, 0, 429), (5, 2, 200), (6, 3000, 200)]
    log = spark.createDataFrame(
        [("rest", 1, p, f"rest_page_{p}.json", t, b, s, 1) for p, b, s in rows],
        "source string, crawl_id bigint, page int, file_name string, landed_at timestamp, byte_size bigint, http_status int, attempt int",
    )
    got = sorted((r.page, r.reason) for r in crawl.crawl_resume_plan(log).collect())
    assert got == [(2, "truncated"), (3, "failed"), (4, "missing")]


def test_full_outer_join_matches_plain_full_outer(spark):
    from shelfmark.operators.joins import full_outer_join

    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "lk bigint, lv string")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z"), (None, "w")], "rk bigint, rv string")
    got = sorted(map(tuple, full_outer_join(left, right, "lk", "rk").collect()), key=repr)
    want = sorted(map(tuple, left.join(right, left.lk == right.rk, "full").collect()), key=repr)
    assert got == want


def test_sql_over_the_master_binds_parameters(spark):
    # Made-up title with SQL wildcards and a quote, bound as a parameter.
    m = master_rows(spark, [{"mal_id": 1, "title": "it's 100%"}, {"mal_id": 2, "title": "its 1000"}])
    out = analytics.sql_over(m, "SELECT mal_id FROM master WHERE title = :t", {"t": "it's 100%"}).collect()
    assert [r.mal_id for r in out] == [1]
    for bad, values in (("SELECT mal_id FROM master WHERE title = :t", {}), ("SHOW TABLES", {}), ("SELECT 1; SELECT 2", {}), ("SELECT nothing FROM master", {})):
        with pytest.raises(Exception):
            analytics.sql_over(m, bad, values).collect()


def test_blank_genre_is_no_filter(spark):
    m = master_rows(spark, [{"mal_id": 1, "genres": ["Drama"]}, {"mal_id": 2, "genres": None}])
    assert {r.mal_id for r in analytics.filter_genre(m, " ").collect()} == {1, 2}
    assert {r.mal_id for r in analytics.filter_genre(m, " drama ").collect()} == {1}


def test_scores_are_rounded_once(spark):
    m = master_rows(spark, [{"mal_id": 1, "score": 7.98499999999}, {"mal_id": 2, "score": 7.985}])
    assert {r.id_text: r.score_text for r in display.title_cards(m).collect()} == {"1": "7.98/10", "2": "7.99/10"}


def test_canonical_studio_counts_once(spark):
    names = "array<struct<name string>>"
    rest = spark.createDataFrame([([("Ufo",), ("UFO",)],), ([("UFO ",)],)], f"studios {names}")
    graph = spark.createDataFrame([(([("unknown",)],),)], f"studios struct<nodes {names}>")
    export = spark.createDataFrame([("ufo, Bee",), ("UNKNOWN",)], "studios string")
    rows = [{"mal_id": 1, "score": 8.0, "studios": ["ufo", " UFO", ""]}, {"mal_id": None, "score": 0.0, "studios": ["Ufo"]}, {"mal_id": 3, "score": 5.0, "studios": ["UNKNOWN", None]}]
    got = profiling.studio_stats_canonical(master_rows(spark, rows), rest, graph, export).collect()
    assert {tuple(r) for r in got} == {("UFO", 4.0, 1, 8.0), ("Unknown", 5.0, 1, 5.0)}


def test_zero_report_reads_numbers_in_text(spark):
    text = spark.createDataFrame([("0", "x"), (" 0.0 ", ""), ("UNKNOWN", "10"), (None, "-0")], "a string, b string")
    plain = spark.createDataFrame([(0, 1.5, "0"), (None, 0.0, "0")], "a int, b double, c string")
    got = health.zero_report({"text": text, "plain": plain}, {"text": ("a", "b")}).collect()
    assert {tuple(r) for r in got} == {("text", "a", 2, 4), ("text", "b", 1, 4), ("plain", "a", 1, 2), ("plain", "b", 1, 2)}


def test_fill_defaults(spark):
    df = spark.createDataFrame([(None, None, None)], "release_year int, rank double, status string")
    row = merge.fill_defaults(df).first()
    assert (row.release_year, row.rank, row.status) == (0, 0.0, "Unknown")


def test_long_allowlist_join_path_matches_inline_path(spark, odd_dir):
    from shelfmark.operators.conform import graph_studio_names, graph_studios_joined
    from shelfmark.functions import allowlist_filter
    from shelfmark.sources.tables import read_table

    graph = read_table(spark, odd_dir, "graph_records")
    allow = read_table(spark, odd_dir, "studio_allowlist")
    names = [r[0] for r in allow.collect()]
    inline = graph.select("id", graph_studio_names(graph).alias("n"), allowlist_filter(graph_studio_names(graph), names).alias("s"))
    joined = graph_studios_joined(graph.repartition(7), allow).select("id", graph_studio_names(graph).alias("n"), F.col("_studios").alias("s"))
    assert sorted(map(tuple, inline.collect()), key=repr) == sorted(map(tuple, joined.collect()), key=repr)


def test_priority_merge_over_joined_columns_equals_merge(spark):
    r = conformed(spark, [{"mal_id": 1, "title": "r", "score": 8.0, "rank": 3.0}])
    g = conformed(spark, [{"mal_id": 1, "title": "g", "score": 6.0, "status": "FINISHED"}, {"mal_id": None, "title": "n"}])
    c = conformed(spark, [{"mal_id": 2, "title": "c", "score": 0.0}])
    prefixed = merge.prefix_columns(r, "r")
    assert prefixed.columns[:2] == ["r_mal_id", "r_title"] and prefixed.columns[-1] == "_in_r"
    two_steps = sorted(map(repr, map(tuple, merge.priority_merge(merge.join_sources(r, g, c)).collect())))
    one_step = sorted(map(repr, map(tuple, merge.merge_sources(r, g, c).collect())))
    assert two_steps == one_step and len(one_step) == 3


def test_health_wrapper_with_data_list(spark):
    df = spark.createDataFrame(
        [(None, None), ({"data": []}, "x"), ({"data": None}, "Unknown"), ({"data": [{"name": "a"}]}, "N/A")],
        "producers struct<data: array<struct<name: string>>>, label string",
    )
    row = health.health_report(df).first()
    assert (row.producers, row.label) == (2, 3)


def test_merge_joins_each_source_once(spark):
    keyed = lambda ids, title: spark.createDataFrame([(i, title) for i in ids], "mal_id bigint, title string")
    sources = [align_schema(keyed(ids, t), {"mal_id": F.col("mal_id"), "title": F.col("title")}) for ids, t in
               (([1, 2, 3], "r"), ([2, 2, 4, 6, None], "g"), ([3, 2, 4, 5, 5, None], "c"))]
    merged = merge.merge_sources(*sources)
    rows = sorted((r.mal_id or 0, r.title) for r in merged.collect())
    assert rows == [(0, "c"), (0, "g"), (1, "r"), (2, "r"), (2, "r"), (3, "r"), (4, "g"), (5, "c"), (5, "c"), (6, "g")]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Join " in line for line in plan.splitlines()) == 2
