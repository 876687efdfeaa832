"""Fingerprints and their search against the plain definitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfmark.llm import fingerprints

# Made up for the test.
TEXTS = [None, "", " \t\n", "One", "the The THE cat", "a  b\x0bc", "é È ß", "word " * 60_000 + "end", "x" * 50_000, "one"]


def plain(text):
    votes, total = np.zeros(64, object), 0
    for c in "\t\n\x0b\x0c\r":
        text = (text or "").replace(c, " ")
    for term in text.lower().split(" "):
        weight = min(len(term), 16) ** 2
        total += weight
        h = xxh64_intdigest(term.encode(), 42)
        votes += [weight * (h >> b & 1) for b in range(64)]
    value = sum(1 << b for b in range(64) if 2 * votes[b] > total)
    return value - (value >> 63 << 64)


def test_fingerprints_equal_the_definition(spark):
    rows = [(i, t, TEXTS[i - 1], "x", "y") for i, t in enumerate(TEXTS)] + [(None, "null key", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, which string, weight string")
    got = fingerprints.fingerprint_texts(docs, ["doc_id"], ["text", "other"]).collect()
    assert {tuple(r) for r in got} == {(r[0], plain(r[1]), plain(r[2])) for r in rows}
    assert fingerprints.fingerprint_texts(docs.where("false"), ["doc_id"], ["text"]).count() == 0


def test_half_changed_texts_are_closer_than_others(spark):
    text = "concat_ws(' ', transform(sequence(1, 200), i -> hex(xxhash64({}, i))))"
    rows = spark.range(200).withColumn("text", F.expr(text.format("id"))).withColumn("other", F.expr(text.format("id + 1000")))
    rows = rows.withColumn("edited", F.expr("concat(left(text, 1700), left(other, 1700))"))
    got = fingerprints.fingerprint_texts(rows, ["id"], ["text", "edited", "other"])
    near = fingerprints.likeness
    same, edited, other = got.agg(F.min(near("text", "text")), F.avg(near("text", "edited")), F.avg(near("text", "other"))).first()
    assert same == 1 and abs(edited - 0.5) < 0.1 and other < 0.15  # half of the terms are shared


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_search_finds_all_within_the_radius(spark, radius):
    rng = np.random.default_rng(4)
    base = rng.integers(-(2**63), 2**63 - 1, 150).tolist()
    moved = [b ^ sum(1 << i if i < 63 else -(1 << 63) for i in rng.choice(64, k, False).tolist()) for b in base for k in range(8)]
    frame = lambda values: spark.createDataFrame([(v,) for v in values] + [(None,)], "print long")
    got = {tuple(r) for r in fingerprints.within_radius(frame(base), frame(moved + moved[:50]), radius).collect()}
    apart = {(a, b, ((a ^ b) & (2**64 - 1)).bit_count()) for a in base for b in moved}
    assert got == {p for p in apart if p[2] <= radius}
