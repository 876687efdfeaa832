"""Command line: run one catalog job on a tables folder and show or save its result.

    python -m shelfmark top_rankings /data/catalog --arg year=2019 --arg genre=comedy
    python -m shelfmark build_master_catalog /data/catalog
    python -m shelfmark studio_trends /data/catalog --save /data/reports/trends --format csv
    python -m shelfmark --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shelfmark.plans import catalog


def jobs() -> dict:
    """Every job of ``shelfmark.plans.catalog`` that takes (spark, tables_dir, ...)."""
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if fn.__module__ != catalog.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name.removesuffix("_job")] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfmark", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--arg", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--save", help="write the whole result to this folder instead of printing")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    params = dict(a.split("=", 1) for a in args.arg)
    spark = SparkSession.builder.appName(f"shelfmark {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.save:
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.save)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
