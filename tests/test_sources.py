"""Readers and writers on small files built here: pages, the CSV export, versioned tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from shelfmark.sources import sinks


def _page(records):
    return "[\n  " + ",\n  ".join(json.dumps(r) for r in records) + "\n]"


@pytest.fixture(scope="module")
def landed():
    # Made-up page files for the test, including a cut-off page and an empty one.
    root = tempfile.mkdtemp(prefix="pages-")
    crawl = os.path.join(root, "7")
    os.makedirs(crawl)
    rest = [
        {"mal_id": 1, "crawl_id": 7, "page": 1, "fetched_at": "2026-03-01T00:00:01.123456Z", "title": " Tab\tTitle ",
         "aired": {"from": "1998-04-03T00:00:00+09:00", "to": None}, "studios": [], "genres": [{"mal_id": 1, "name": "Drama"}]},
        {"mal_id": 2, "crawl_id": 7, "page": 1, "fetched_at": "2026-03-01T00:00:02Z", "title": "Line\nbreak ☆",
         "studios": None},
    ]
    with open(os.path.join(crawl, "rest_page_1.json"), "w", encoding="utf-8") as fh:
        fh.write(_page(rest))
    with open(os.path.join(crawl, "rest_page_2.json"), "w", encoding="utf-8") as fh:
        fh.write("[]")
    with open(os.path.join(crawl, "rest_page_3.json"), "w", encoding="utf-8") as fh:
        fh.write('[\n  {"mal_id": 3, "title": "cut of')
    return root


def test_published_versions_replace_each_other(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="published-"), "table")
    assert sinks.latest_version(spark, root) is None
    first, n1 = sinks.publish_parquet(spark.range(3).toDF("x"), root)
    second, n2 = sinks.publish_parquet(spark.range(5).toDF("x"), root)
    assert (n1, n2) == (3, 5) and first != second
    assert sinks.latest_version(spark, root) == second
    assert sinks.read_published(spark, root).count() == 5
    assert sinks.committed_versions(spark, root) == [first, second]
