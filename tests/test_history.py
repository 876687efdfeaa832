"""Periods and gains of titles, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from shelfmark.operators.history import rising_titles, title_history

SCHEMA = "mal_id long, fetched_at timestamp, crawl_id long, page int, status string, episodes long, score double, members long, title string"


def at(day, hour=0):
    return datetime(2026, 3, day, hour)


def test_periods(spark, ansi):
    rows = [
        (1, at(1), 1, 1, "Airing", 1, 7.0), (1, at(1, 5), 1, 1, "Airing", 1, 7.0), (1, at(1, 6), 1, 1, "Airing", 2, 7.0),
        (1, at(2), 2, 1, "Airing", 2, 7.0), (1, at(5), 3, 1, "Airing", None, None), (1, at(9), 4, 1, "Airing", None, None),
        (1, at(9, 1), 4, 1, "Airing", 2, 7.0), (1, at(9, 1), 4, 1, "Airing", 2, 7.0),
        # Fetched at the same time: the higher crawl counts, then the higher page.
        (1, at(9, 1), 3, 9, "Late", 2, 7.0), (2, at(3), 1, 1, "Old", 1, 1.0), (2, at(3), 1, 2, None, 1, 1.0),
    ]
    table = spark.createDataFrame([(*r, 0, "t") for r in reversed(rows)], SCHEMA).repartition(4)
    assert sorted(map(tuple, title_history(table).collect())) == [
        (1, at(1), at(1, 6), "Airing", 1, 7.0), (1, at(1, 6), at(5), "Airing", 2, 7.0), (1, at(5), at(9, 1), "Airing", None, None),
        (1, at(9, 1), None, "Airing", 2, 7.0), (2, at(3), None, None, 1, 1.0),
    ]
    assert title_history(table.limit(0)).count() == 0


def test_gains(spark, ansi):
    rows = [
        (1, at(1, 1), 1, 1, 100), (1, at(1, 9), 1, 1, 120), (1, at(4), 2, 1, 180), (1, at(5), 3, 1, 180), (2, at(1), 1, 1, 10),
        (2, at(4), 2, 1, 20), (2, at(4), 2, 2, 70), (3, at(4), 2, 1, 9999), (4, at(1), 1, 1, 50), (4, at(4), 2, 1, 40),
    ]
    table = spark.createDataFrame([(i, t, c, p, "s", 1, 1.0, m, f" t{i} ") for i, t, c, p, m in rows], SCHEMA)
    day, since = date(2026, 3, 4), date(2026, 3, 1)
    assert sorted(map(tuple, rising_titles(table).collect())) == [(day, 1, 1, "t1", since, 60, 20.0), (day, 2, 2, "t2", since, 60, 20.0)]
    assert rising_titles(table, top=1).count() == 1
