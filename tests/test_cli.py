"""The command-line runner lists the jobs and runs one on a table folder."""

from __future__ import annotations

import os
import tempfile

from shelfmark import __main__ as cli


def test_lists_every_catalog_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("build_master_catalog", "top_rankings", "conform_rest", "batch_title_search"):
        assert name in out


def test_runs_a_job_and_saves_it(spark, tiny_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "rankings")
    assert cli.main(["top_rankings", tiny_dir, "--arg", "year=2019", "--arg", "genre=comedy", "--save", target]) == 0
    saved = spark.read.parquet(target)
    assert saved.columns[0] == "position" and saved.count() <= 10
