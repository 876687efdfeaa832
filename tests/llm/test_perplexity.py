"""Text scores: the baseline by its formula, the model by its sums and by what it learns."""

from __future__ import annotations

import math
import os
from collections import Counter
from uuid import uuid4

import numpy as np
import pytest

from shelfmark.llm import perplexity

SCHEMA = "doc_id long, text string, learn boolean, block long, word string"


@pytest.mark.parametrize("block", [12_000_000, 2_000], ids=["one block", "many blocks"])
def test_baseline_equals_its_formula(spark, monkeypatch, scratch_dir, block):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", block)
    monkeypatch.setattr(perplexity, "BATCH", block // 400)
    # Made up for the test.
    texts = [None, "", " \t", "The the cat", "a\x0bb ÀÉ", "unmet words", "word " * 20_000, "the cat sat"] * 3
    rows = [(i, t, i % 4 > 0, 1, "w") for i, t in enumerate(texts)] + [(None, "the cat", None, None, None)] * 2
    got = perplexity.score_texts(spark.createDataFrame(rows, SCHEMA), "learn", f"{scratch_dir}/{uuid4()}").collect()
    tokens = [[*(r[1] or "").encode().lower().split(), b"\n"] for r in rows]
    known = Counter(t for row, ts in zip(rows, tokens) if row[2] for t in ts)
    n, v = sum(known.values()), len(known)
    want = sorted((str(r[0]), len(ts), sum(known[t] > 0 for t in ts), n, round(sum(math.log10((known[t] + 0.1) / (n + 0.1 * (v + 1))) for t in ts), 3)) for r, ts in zip(rows, tokens))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == want
    assert all(r.score < 0 and r.perplexity > 1 for r in got)
    # Texts of one and two words give the chances to go from word to word, up to a factor for each word that
    # cancels on the way to the end mark. If all outcomes after each word sum to one, their matrix has the eigenvalue one.
    words = [w.decode() for w in known if w != b"\n"] + ["zzz"]
    asked = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    every = spark.createDataFrame([(i, r[1], r[2]) for i, r in enumerate(rows)] + [(100 + i, t, False) for i, t in enumerate(asked)], "doc_id long, text string, learn boolean")
    scores = {asked[r.doc_id - 100]: 10**r.score for r in perplexity.score_texts(every, "learn", f"{scratch_dir}/{uuid4()}").where("doc_id >= 100").collect()}
    steps = [[scores[""], *(scores[w] for w in words)]] + [[1.0, *(scores[f"{a} {b}"] / scores[a] for b in words)] for a in words]
    assert abs(max(np.linalg.eigvals(np.array(steps)).real) - 1) < 1e-6


def test_a_word_is_likelier_after_the_word_it_follows(spark, scratch_dir):
    # Made up for the test.
    texts = [(i, "red apples and green pears", True) for i in range(20)] + [(20, "red apples and green pears", False), (21, "pears and red green apples", False)]
    got = {r.doc_id: r for r in perplexity.score_texts(spark.createDataFrame(texts, "doc_id long, text string, learn boolean"), "learn", f"{scratch_dir}/{uuid4()}").collect()}
    assert abs(got[20].base_score - got[21].base_score) < 1e-9 and got[20].score > got[21].score + 1


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    text, _ = perplexity.spelled([bytes(w) for w in rng.integers(97, 100, (80_000, 5)).astype(np.uint8)])
    contexts = np.unique(text[(text >> 8 & 255) == 97] >> 8)[:40]
    every = (contexts[:, None] << 8 | np.arange(256)).ravel()
    found, times = np.unique(text[(text >> 8 & 255) == 97], return_counts=True)
    counts = dict(zip(found.tolist(), times.tolist()))
    p = perplexity.predict(every, np.array([counts.get(s, 0) for s in every.tolist()]), np.full(256, 1 / 256))
    assert np.allclose(p.reshape(-1, 256).sum(axis=1), 1)
    seen = np.array([counts.get(s, 0) for s in every.tolist()]).reshape(-1, 256)
    shares = seen / seen.sum(axis=1, keepdims=True)
    assert np.abs(p.reshape(-1, 256) - shares)[seen.sum(axis=1) > 2_000].max() < 0.05


def test_model_beats_the_baseline_on_held_out_documents(spark, small_dir, scratch_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).selectExpr("doc_id", "text", "doc_id % 5 > 0 AS learn")
    got = perplexity.score_texts(docs, "learn", f"{scratch_dir}/{uuid4()}").where("doc_id % 5 = 0").collect()
    assert len(got) == 200 and sum(r.score for r in got) > sum(r.base_score for r in got)


def test_only_tables_that_the_result_reads_stay(spark, scratch_dir):
    # Made up for the test.
    rows = [(i, "red apples and green pears", True) for i in range(3)]
    folder = f"{scratch_dir}/{uuid4()}"
    scored = perplexity.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn", folder)
    assert sorted(os.listdir(folder)) == ["counts", "pairs", "words2"]
    assert [f for f in os.listdir(f"{folder}/counts") if "=" in f] == ["part=texts"] and scored.count() == 3


def test_no_rows(spark, scratch_dir):
    assert perplexity.score_texts(spark.createDataFrame([], SCHEMA), "learn", f"{scratch_dir}/{uuid4()}").count() == 0
