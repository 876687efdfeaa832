"""Releases: whole or not there, the newest kept, and the difference between two."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfmark.plans.releases import Releases, release_changes


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changes_as_multisets(spark):
    schema = "id long, name string, tags array<string>, score double"
    same, old, new = (1, "a", ["x"], 1.5), (2, None, [], 0.0), (2, None, None, 0.0)
    before = spark.createDataFrame([same, same, old, (3, "c", None, None)], schema)
    after = spark.createDataFrame([same, same, same, new, (3, "c", None, None)], schema)
    assert rows(release_changes(before, after)) == [(*same, 1), (*new, 1), (*old, -1)]
    assert release_changes(after, after).count() == 0


def test_publishing_and_retiring(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    assert releases.names() == []
    with pytest.raises(FileNotFoundError):
        releases.read()
    made = [releases.publish(spark.range(n), keep=2) for n in (1, 2, 3)]
    assert releases.names() == made[1:] and releases.read().count() == 3 and releases.read(made[1]).count() == 2
    with pytest.raises(FileNotFoundError):
        releases.read(made[0])
    assert sorted(os.listdir(tmp_path / "releases")) == made[1:]

    # Another publisher leaves files that it did not write.
    last = Releases(spark, str(tmp_path)).publish(spark.range(4), keep=1)
    assert releases.names() == [last] and sorted(os.listdir(tmp_path / "releases")) == [*made[1:], last]


def test_failures_change_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Releases(spark, str(tmp_path / "nowhere"))
    releases = Releases(spark, str(tmp_path))
    name = releases.publish(spark.range(5))
    with pytest.raises(Exception, match="broken"):
        releases.publish(spark.range(5).select(F.raise_error(F.lit("broken")).cast("long").alias("id")))
    assert releases.names() == [name] and releases.read().count() == 5
