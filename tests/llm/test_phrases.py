"""Phrases against a plain count of every length on one machine."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shelfmark.llm import phrases


def plain(rows, longest=3, least=10, covered=50, top=2000):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, *words] = (score, a, counts[lang, *words[:k]], counts[lang, *words[k:]])
    inside = {
        (lang, *words[i : i + k])
        for (lang, *words), (_, f, *_) in found.items()
        for k in range(2, len(words))
        for i in range(len(words) - k + 1)
        if 100 * f >= covered * counts[lang, *words[i : i + k]]
    }
    out = []
    for lang in totals:
        own = [(-s, -a, " ".join(p[1:]).encode(), l, r) for p, (s, a, l, r) in found.items() if p[0] == lang and p not in inside]
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(own)[:top])]
    return sorted(out)


def invented(n):
    pick = random.Random(3)
    words = ["new", "York", "new", "york", "city", "É", "é", "of", "of", "the", "the", "the", "a\x00b", "x.", "red,", "sea\t"]
    rows = [(" ".join(pick.choices(words, k=pick.randrange(60))), pick.choice(["en", "en", "en", "fr", None])) for _ in range(n)]
    return rows + [(None, "en"), ("", None), ("...", "fr"), ("one two three", "xx")]


@pytest.mark.parametrize("longest, top", [(3, 2000), (2, 7), (4, 2000)])
def test_equals_plain_count(spark, longest, top):
    rows = invented(400)
    table = spark.createDataFrame([(i, *r, 0) for i, r in enumerate(rows)], "doc_id long, text string, lang string, n int").repartition(3)
    got = phrases.mine_phrases(table, longest=longest, top=top).collect()
    assert sorted(map(tuple, got)) == plain(rows, longest, top=top)


def test_partitions_too_large_to_hold(spark):
    rows = invented(300)
    table = spark.createDataFrame(rows, "text string, lang string")
    assert table.limit(0).transform(phrases.mine_phrases).count() == 0
    held = {tuple(r) for r in phrases.phrase_counts(table, 3, 10).collect()}
    assert held == {tuple(r) for r in phrases.phrase_counts(table, 3, 10, held=5).collect()}


def test_rare_windows_count_for_what_they_begin_with():
    names = ["lang", "w1", "w2", "w3", "n"]
    rows = [("en", "a", "b", "c", 4), ("en", "a", "b", "c", 6), ("en", "a", "b", "d", 3), ("en", "a", "x", "y", 2), ("en", "a", "", "", 1)]
    got = phrases.fold_rare(pa.table(list(map(list, zip(*rows))), names), names[:-1], 10)
    assert sorted(map(tuple, (r.values() for r in got.to_pylist()))) == [("en", "a", "", "", 3), ("en", "a", "b", "", 3), ("en", "a", "b", "c", 10)]
