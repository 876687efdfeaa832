"""Hand-worked cases for the column expressions, under ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.functions import (
    allowlist_filter,
    consensus_score,
    first_year_in_text,
    flatten_array,
    parse_decimal_or_zero,
    parse_whole_number,
    rescale_score,
    search_key,
    season_from_text,
    split_list,
    trim_spaces,
    year_from_date_text,
)
from shelfmark.operators.conform import csv_mapping
from shelfmark.operators.display import score_bar, two_decimals


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_rescale_score(spark, ansi):
    assert one_col(spark, [83, None], "bigint", rescale_score) == [8.3, 0.0]


def test_parse_decimal_or_zero(spark, ansi):
    got = one_col(spark, ["7.5", "UNKNOWN", "abc", None, "", "1,234", " 12 ", "1d", "NaN"], "string", parse_decimal_or_zero)
    assert got == [7.5, 0.0, 0.0, 0.0, 0.0, 0.0, 12.0, 0.0, 0.0]


def test_parse_whole_number(spark, ansi):
    got = one_col(spark, ["12", "12.0", "12.5", "x", None, "1e3", " 7 "], "string", parse_whole_number)
    assert got == [12, 12, None, None, None, None, 7]


def test_year_from_date_text(spark, ansi):
    got = one_col(
        spark, ["1998-04-03", "1998-12-31T23:00:00-05:00", "junk", "2005", "?", "TBA", None], "string", year_from_date_text
    )
    assert got == [1998, 1998, None, 2005, None, None, None]


def test_csv_year_prefers_premiered(spark, ansi):
    rows = [("winter 2005", "Dec 28, 2004"), ("UNKNOWN", "Apr 3, 1998 to 1999"), ("UNKNOWN", "Not available"),
            ("0000", "2001"), ("20056 2010", "Apr 3, 1998")]
    df = spark.createDataFrame(rows, "premiered string, aired string")
    m = csv_mapping()
    got = [tuple(r) for r in df.select(m["release_year"], m["season"]).collect()]
    assert got == [(2005, "fall"), (1998, "spring"), (0, "UNKNOWN"), (2001, "UNKNOWN"), (2005, "spring")]


def test_first_year_is_the_first_four_digits(spark, ansi):
    assert one_col(spark, ["20056", "a 1999 b", "x12", None], "string", first_year_in_text) == [2005, 1999, None, None]


def test_season_from_text(spark, ansi):
    got = one_col(spark, ["Dec 28, 2004", "Mar 2001", "2004", "apr 1", None, "Ju"], "string", season_from_text)
    assert got == ["fall", "winter", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_split_list_round_trips(spark, ansi):
    got = one_col(spark, ["Action, Drama", "UNKNOWN", "", None, "a,b, c"], "string", split_list)
    assert got == [["Action", "Drama"], ["UNKNOWN"], [""], None, ["a,b", "c"]]


def test_allowlist_filter(spark, ansi):
    df = spark.createDataFrame([([" BETA ", "Other", "alpha", "Beta"],), (["Other"],), ([],), (None,)], "x array<string>")
    got = [r[0] for r in df.select(allowlist_filter(F.col("x"), ["Alpha", "Beta "])).collect()]
    assert got == [["beta", "alpha"], ["Unknown"], ["Unknown"], ["Unknown"]]


def test_flatten_array(spark, ansi):
    assert one_col(spark, [["a", None, "b"], [], None], "array<string>", flatten_array) == ["a, b", "", ""]


def test_trim_spaces_keeps_tabs(spark, ansi):
    assert one_col(spark, ["  a\t ", " b "], "string", trim_spaces) == ["a\t", "b"]


def test_search_key(spark, ansi):
    # Made-up search texts for the test.
    got = one_col(spark, ["Red Widget", "It's On", "r%t ", None, "   "], "string", search_key)
    assert got == ["redwidget", "it'son", "r%t", None, ""]


@pytest.mark.parametrize(
    "scores, expected",
    [((8.0, 7.0, 9.0), 8.0), ((8.0, 0.0, 7.0), 7.5), ((None, 0.0, 6.0), 6.0), ((None, 0.0, 0.0), 0.0), ((None, None, None), 0.0)],
)
def test_consensus_score(spark, ansi, scores, expected):
    df = spark.createDataFrame([scores], "a double, b double, c double")
    assert df.select(consensus_score(F.col("a"), F.col("b"), F.col("c"))).first()[0] == expected


def test_display_rounding_and_bar(spark, ansi):
    df = spark.createDataFrame([(8.125,), (7.9,), (2.675,)], "x double")
    got = [tuple(r) for r in df.select(two_decimals(F.col("x")), score_bar(F.col("x"))).collect()]
    assert got == [("8.13", "+" * 16), ("7.90", "+" * 15), ("2.68", "+" * 5)]


def test_consensus_matches_a_plain_python_mean(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    score = st.one_of(st.none(), st.just(0.0), st.floats(min_value=0.01, max_value=10.0, allow_nan=False))
    cases = []

    @settings(max_examples=60, deadline=None)
    @given(st.tuples(score, score, score))
    def collect(triple):
        cases.append(triple)

    collect()
    df = spark.createDataFrame(cases, "a double, b double, c double")
    got = [r[0] for r in df.select(consensus_score(F.col("a"), F.col("b"), F.col("c"))).collect()]
    for triple, value in zip(cases, got):
        usable = [s for s in triple if s is not None and s != 0]
        total = 0.0
        for s in triple:
            total += s if (s is not None and s != 0) else 0.0
        assert value == (total / len(usable) if usable else 0.0)


def test_split_list_joins_back_to_the_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=80, deadline=None)
    @given(st.lists(st.sampled_from(["Action", "Sci-Fi", " padded ", "", "a,b", "UNKNOWN", "ü"]), max_size=5))
    def collect(parts):
        texts.append(", ".join(parts))

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(F.array_join(split_list(F.col("x")), ", ")).collect()]
    assert got == texts
