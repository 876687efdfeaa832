"""Streaming jobs on small arrival files built here, run, stopped and restarted on one checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from shelfmark.schemas import REST_SCHEMA

T0 = dt.datetime(2026, 3, 1, 10, 5)


def rest_row(mal_id, fetched, crawl=1, page=1, members=10, title="t"):
    r = {f.name: None for f in REST_SCHEMA.fields}
    r.update(mal_id=mal_id, fetched_at=fetched, crawl_id=crawl, page=page, members=members, title=title,
             producers=[], licensors=[], studios=[], genres=[], themes=[], demographics=[])
    return tuple(r[f.name] for f in REST_SCHEMA.fields)


def arrive(spark, inbox, name, rows):
    spark.createDataFrame(rows, REST_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, name))


def run_twice(spark, start, batches):
    """Deliver ``batches`` one at a time, restarting the job from its checkpoint after each."""
    base = tempfile.mkdtemp(prefix="stream-")
    inbox, checkpoint = os.path.join(base, "inbox"), os.path.join(base, "checkpoint")
    os.makedirs(inbox)
    for i, rows in enumerate(batches):
        arrive(spark, inbox, f"arrival-{i}", rows)
        stream = spark.readStream.schema(REST_SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
        query = start(stream, base, checkpoint)
        query.awaitTermination()
        query.stop()
    return base


def test_landed_rows_differ_by_a_microsecond(spark):
    from shelfmark.functions.rows import FINGERPRINT, fingerprint

    rows = spark.sql("SELECT 1 AS id, t FROM VALUES (TIMESTAMP '2026-03-01 00:00:00.000001 UTC'), (TIMESTAMP '2026-03-01 00:00:00.000002 UTC') AS v(t)")
    marks = [r[FINGERPRINT] for r in fingerprint(rows, ["id", "t"]).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    moved = [r[FINGERPRINT] for r in fingerprint(rows, ["id", "t"]).collect()]
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(set(marks)) == 2 and moved == marks
