"""Language identification by held-out accuracy; mixing by the shares and repetitions it reaches."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import language, mixing

SCHEMA = "doc_id long, text string, lang string, source string, row string, ticket int, score int"


def test_held_out_documents_are_told_apart(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    model = language.fit_languages(docs.where("doc_id % 2 = 0"), per_language=100)
    told = docs.where("doc_id % 2 = 1").select("lang", language.language_of("text", model).alias("told"))
    right, n = told.agg(F.avg((F.col("lang") == F.col("told.lang_pred")).cast("int")), F.count("*")).first()
    assert n == 500 and right > 0.98


def test_odd_texts_and_labels(spark):
    # Made up for the test.
    rows = [(1, "the cat and the dog", "en", None, None, 1, 1), (2, "der Hund und die Katze", "de", None, None, 1, 1), (3, None, "de", None, None, 1, 1), (4, "12 !", "en", None, None, 1, 1), (5, "the cat " * 50_000, None, None, None, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_languages(docs)
    got = {r.doc_id: r.told for r in docs.select("doc_id", language.language_of("text", model).alias("told")).collect()}
    assert {k: v.lang_pred for k, v in got.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en"}
    assert all(0 <= v.score <= 1 for v in got.values()) and got[3].score == 0
    untaught = language.fit_languages(docs.where("false"))
    assert {r[0].lang_pred for r in docs.select(language.language_of("text", untaught)).collect()} == {"und"}


def test_number_signs_are_no_letters():
    assert not any(map(language.has_letter, ["", "½ ²", "12 !", "_", "Ⅷ"])) and all(map(language.has_letter, ["é", "1 字"]))


@pytest.mark.parametrize("rate", [0.3, 1.0, 4.0, 40.0])
def test_copies_follow_a_poisson_distribution(spark, rate):
    docs = spark.range(4_000).selectExpr("id AS doc_id", "'abc' AS text", "'a' AS source")
    times = Counter(r.doc_id for r in mixing.mix_sources(docs, epochs=rate).collect())
    drawn = np.array([times[i] for i in range(4_000)])
    assert abs(drawn.mean() - rate) < 5 * (rate / 4_000) ** 0.5
    assert abs(drawn.var() / rate - 1) < 0.15
    assert abs((drawn == 0).mean() - np.exp(-rate)) < 0.04


def test_mixture_reaches_the_weights_and_keeps_the_columns(spark):
    rows = [(i, "word " * (1 + i % 5), "en", [None, "big", "big", "big", "small"][i % 5], "r", i, 1) for i in range(6_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"big": 1, None: 1, "gone": 0}, epochs=2, copy="n")
    assert mixed.columns == docs.columns + ["n"]
    sizes = {r.source: r.size for r in mixed.groupBy("source").agg((F.sum(F.length("text")) + F.count("*")).alias("size")).collect()}
    assert set(sizes) == {None, "big"} and abs(sizes["big"] / sizes[None] - 1) < 0.1
    assert mixed.count() == mixed.select("doc_id", "n").distinct().count()
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs.repartition(3), {"big": 1, None: 1}, epochs=2, copy="n").collect()))


def test_mixing_odd_rows(spark):
    rows = [(None, None, None, None, None, None, None)] * 3 + [(1, "", None, "a", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert set(mixing.mix_sources(docs, epochs=5).collect()) <= set(docs.collect())
    assert mixing.mix_sources(docs.where("false")).count() == 0
    assert mixing.mix_sources(docs, {"other": 1}).count() == 0
