"""The scanner against plain regular expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfmark.llm.secret_scan import RULES, Rule, Scanner, find_secrets

NAME = "(?:" + "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key")) + ")"
PLAIN = {
    "assign": (re.compile(NAME + """["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def plain(text):
    kinds = enumerate(PLAIN.items())
    found = [(m.start(), i, m.end(), kind) for i, (kind, (rule, part, least)) in kinds for m in rule.finditer(text) if len(m[part]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def scanned(scanner, texts):
    return [[tuple(s.values()) for s in spans if s["kind"] in PLAIN] for spans in scanner.spans([t.encode() for t in texts])]


def test_equals_plain_expressions_on_random_texts():
    parts = ["token", "SECRET", "api_key", "apikey", "PassWord", "pass", "wd", ":", "=", " ", "'", '"', "abc", "deadbeef", "0123456789"]
    parts += ["AKIA", "ABCDEFGH12", "é", "日本", "\n", "-", "x", "password:token: "]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(20_000)]
    assert scanned(Scanner(RULES), texts) == [plain(t) for t in texts]


def test_secrets_longer_than_the_stretches_read_side_by_side():
    texts = ["x" * 5000 + "0f" * 90_000 + " é token" + " " * 70_000 + "= abcdef" + "g" * 300_000, "", "0f" * 12]
    assert scanned(Scanner(RULES), texts) == [plain(t) for t in texts]


def test_keys_of_known_formats():
    keys = {
        "github": "ghp_" + "Ab1" * 12, "google": "AIza" + "Sy-_9" * 7, "jwt": "eyJ" + "abc1" * 5 + ".eyJ" + "xyz2" * 5 + ".q-_w",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----", "slack": "xoxb-123456789012-AbCd", "stripe": "sk_live_" + "Zz9" * 8,
    }
    found = Scanner(RULES).spans([f"é {key}\n".encode() for key in keys.values()])
    assert [[tuple(s.values()) for s in spans] for spans in found] == [[(kind, 2, 2 + len(key))] for kind, key in keys.items()]


def test_clean_texts_have_none():
    texts = ["The secret of a good token economy: trust.", "password reset, please", "AKIA short", "face, bead, 1234567890", "a token = b"]
    assert scanned(Scanner(RULES), texts) == [[]] * 5


def test_rules_that_no_automaton_can_follow():
    for value in (r"(a)\1", "é+", "^a"):
        with pytest.raises(ValueError):
            Scanner((Rule("bad", value, 1),))


def test_column_keeps_every_row(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "日 secret='abcdef'"), (None, "token: 123456")]
    table = spark.createDataFrame(rows, "id long, text string").withColumn("kind", F.lit(0))
    got = sorted(((r.id or 0, [tuple(s) for s in r.found]) for r in table.select("id", find_secrets("text").alias("found")).collect()))
    assert got == [(0, [("assign", 0, 13)]), (1, []), (1, []), (2, []), (3, [("assign", 2, 16)])]
    assert table.limit(0).select(find_secrets("text")).count() == 0
