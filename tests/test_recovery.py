"""Catalog ids found by title, and neighbours by tags."""

from __future__ import annotations

import random

import pytest

from shelfmark.operators.recovery import recovered_ids, with_recovered_ids
from shelfmark.operators.similar import similar_titles


def test_ids_found_by_title(spark, ansi):
    rest = spark.createDataFrame([(1, "Blue Sea"), (1, "Blue  Sea"), (2, "Twice"), (3, " twice"), (4, "")], "mal_id long, title string")
    export = spark.createDataFrame([("5.0", "Lone"), ("x", "Junk"), ("1", "BLUESEA")], "anime_id string, name string")
    titles = [("BLUE SEA ", None), (None, "lone"), ("Twice", None), ("Junk", None), ("", "Blue Sea"), (None, None), ("Lone", None)]
    graph = spark.createDataFrame(
        [(i, None if i < 6 else 9, t) for i, t in enumerate(titles)], "id long, idMal long, title struct<romaji: string, english: string>"
    )
    found = recovered_ids(rest, graph, export)
    got = {r.id: (r.found_id, r.candidates) for r in found.collect()}
    assert got == {0: (1, 1), 1: (5, 1), 2: (None, 2), 3: (None, 0), 4: (None, 0), 5: (None, 0)}
    assert {r.id: r.idMal for r in with_recovered_ids(graph, found).collect()} == {0: 1, 1: 5, 2: None, 3: None, 4: None, 5: None, 6: 9}


@pytest.mark.parametrize("most_tags", [0, 3, 12])
def test_neighbours_equal_brute_force(spark, most_tags):
    pick = random.Random(2)
    names = ["Action", "action", "Drama", "Space", "Music", "Sea", "Unknown", " ", None, "Rare"]
    rows = [
        (pick.choice([None, *range(60)]), pick.choice([0.0, 5.5, 7.25]), pick.choice([None, pick.choices(names, k=pick.randrange(5))]), pick.choices(names, k=1))
        for _ in range(150)
    ]
    tags, scores = {}, {}
    for i, score, genres, themes in rows:
        if i is not None:
            tags.setdefault(i, set()).update({t.lower() for t in [*(genres or []), *themes] if t and t.strip() and t != "Unknown"})
            scores[i] = max(scores.get(i, 0), score)
    expected = []
    for a in tags:
        near = sorted((-len(tags[a] & tags[b]) / len(tags[a] | tags[b]), -scores[b], b) for b in tags if b != a and tags[a] & tags[b])
        expected += [(a, i + 1, b, -s, -m) for i, (s, m, b) in enumerate(near[:10])]
    table = spark.createDataFrame(rows, "mal_id long, score double, genres array<string>, themes array<string>")
    assert sorted(map(tuple, similar_titles(table, most_tags=most_tags).collect())) == sorted(expected)
