"""SimHash groups against the plain definition: every pair of fingerprints compared."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from shelfmark.llm import near_texts
from shelfmark.llm.components import components
from shelfmark.llm.meeting import cells

SCHEMA = "doc_id long, text string, id string, key string, component string"


def plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, linked):
    """The smallest id that each id reaches; ``linked`` is a matrix."""
    low = np.array(ids)
    while not np.array_equal(low, new := np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1)):
        low = new
    return dict(zip(ids, low.tolist()))


def texts():
    """Made up for the test: copies, near copies, random word strings, empty and very long texts."""
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(["the", "Of", "and", "é", "x1", "moon", "sea", "SKY", "run"], 120)) for _ in range(60)]
    near = [" ".join((w := t.split())[:k] + ["new"] + w[k:]) for t in base[:20] for k in (5, 60, 119)]
    return [None, "", " \n", "one", "two words", "tab\tand\x0bspace", "ÀB c", "word " * 50_000, *base, *near, *[base[0]] * 40]


@pytest.mark.parametrize("shard", [2_000, 7], ids=["whole shards", "split shards"])
def test_groups_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(near_texts, "SHARD", shard)
    rows = [(i * 3, t, "x", "y", "z") for i, t in enumerate(texts())]
    got = {r.doc_id: r for r in near_texts.group_near_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [plain_fingerprint(r[1]) for r in rows]
    apart = np.bitwise_count(np.array(prints, np.uint64)[:, None] ^ np.array(prints, np.uint64)[None, :])
    want = plain_groups([r[0] for r in rows], apart <= 4)
    assert {k: r.fingerprint for k, r in got.items()} == {r[0]: f"{p:016x}" for r, p in zip(rows, prints)}
    assert {k: r.component_id for k, r in got.items()} == want
    assert len(set(want.values())) < len(want)


def test_trees_find_every_close_pair(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "SHARD", 20)
    rng = np.random.default_rng(5)
    centres = rng.integers(-(2**63), 2**63 - 1, 300)
    moved = [int(c) ^ sum(1 << b if b < 63 else -(1 << 63) for b in rng.choice(64, k, False).tolist()) for c in centres for k in (1, 2, 4, 5)]
    ids = np.unique(np.array([*centres.tolist(), *moved], np.int64))
    edges = near_texts.close_pairs(spark.createDataFrame([(i,) for i in ids.tolist()], "id long"), 4)
    found = {r.id: r.component for r in components(edges).collect()}
    apart = np.bitwise_count(ids.view(np.uint64)[:, None] ^ ids.view(np.uint64)[None, :])
    want = plain_groups(ids.tolist(), apart <= 4)
    assert {i: found.get(i, i) for i in ids.tolist()} == want


def test_nulls_and_no_rows(spark):
    got = near_texts.group_near_texts(spark.createDataFrame([(None, "a b", None, None, None), (None, "a b", None, None, None)], SCHEMA))
    assert [r.component_id for r in got.collect()] == [None, None]
    assert near_texts.group_near_texts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [3, 100])
def test_rows_of_a_key_meet_once(spark, size):
    rows = [(k, i, i % 3 > 0) for k, n in ((1, 40), (2, 5), (3, 1)) for i in range(100 * k, 100 * k + n)]
    met = {}
    dealt = cells(spark.createDataFrame(rows, "key long, id long, home boolean"), size).collect()
    for cell in {r.cell for r in dealt}:
        here = [r for r in dealt if r.cell == cell]
        assert len(here) <= 6 * size + 6
        for a in here:
            for b in here:
                if a.id != b.id and {a.side, b.side} in ({0}, {0, 1}, {1, 2}):
                    met[a.id, b.id] = met.get((a.id, b.id), 0) + 1
    assert met == {(a[1], b[1]): 1 for a in rows for b in rows if a[0] == b[0] and a[1] != b[1] and (a[2] or b[2])}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 300)] + [(900, 900), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(300)}, 900: 900}
