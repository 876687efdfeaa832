"""Write tables: versioned Parquet publishing and the one-file CSV sample.

A published table lives under a root folder: each write goes to a fresh
version folder under ``data/``, and only after Spark has committed it is a
one-row commit record written under ``commits/``. Readers take the newest
committed version, so they always see a complete table and a new version
replaces the old one atomically. Nothing is ever deleted: a failed write
leaves an uncommitted folder nobody reads, and old versions stay readable
until an operator retires them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version string, path string, rows bigint, tag string"


def new_version_name() -> str:
    """A fresh version name that sorts by write time."""
    now = time.time()
    return time.strftime("v%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}-{uuid.uuid4().hex[:12]}"


def new_version_path(root: str) -> str:
    """A fresh, time-ordered folder under ``root``."""
    return os.path.join(root, new_version_name())


def is_missing(err: AnalysisException) -> bool:
    """True if a read failed because its path is not there; any other failure must stop the caller."""
    return err.getCondition() == "PATH_NOT_FOUND"


def _commit_folder(root: str, tag: str | None) -> str:
    """Commit records are filed by tag, so a lookup for one tag reads only its own records."""
    return os.path.join(root, "commits", f"tag={tag or 'none'}")


def committed_versions(spark: SparkSession, root: str, tag: str | None = None) -> list[str]:
    """Paths of the committed versions under ``root``, oldest first (empty when none).

    With ``tag``, only versions committed with that tag count.
    """
    folder = _commit_folder(root, tag) if tag else os.path.join(root, "commits")
    try:
        rows = (
            spark.read.schema(COMMIT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .json(folder)
            .select("version", "path", "tag")
            .collect()
        )
    except AnalysisException as err:
        if is_missing(err):
            return []
        raise
    return [r.path for r in sorted(rows, key=lambda r: r.version) if tag is None or r.tag == tag]


def latest_version(spark: SparkSession, root: str, tag: str | None = None) -> str | None:
    """The newest committed version folder (with ``tag``, if given), or None."""
    versions = committed_versions(spark, root, tag)
    return versions[-1] if versions else None


def publish_parquet(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    name: str = "rows",
    tag: str | None = None,
) -> tuple[str, int]:
    """Write ``df`` as a new committed version under ``root``; return (path, row count).

    The row count is observed while writing, so the data is computed once.
    A failed write raises and leaves no commit record.
    """
    spark = df.sparkSession
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    version = new_version_name()
    path = os.path.join(root, "data", version)
    if partition_by:
        # Rebalancing on the partition columns gives each folder a few well-sized files:
        # adaptive execution splits a folder holding a large share of rows over
        # several tasks and merges small ones, instead of every task writing to every folder.
        observed = observed.hint("rebalance", *partition_by)
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    _commit_record(spark, root, version, path, rows, tag)
    return path, rows


def read_published(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read the newest committed version of a published table."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# How a NULL is written in CSV files, so that it stays apart from empty text.
CSV_NULL = "\\N"


def _commit_record(spark: SparkSession, root: str, version: str, path: str, rows: int | None, tag: str | None) -> None:
    record = spark.createDataFrame([(version, path, rows, tag)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(os.path.join(_commit_folder(root, tag), version))


def write_csv_sample(df: DataFrame, root: str) -> str:
    """Write ``df`` (already limited) as one CSV file with a header, as a new committed version.

    Values are written exactly: no trimming, empty text as ``""`` and NULL as
    ``\\N``. The newest committed version replaces earlier samples for readers.
    """
    version = new_version_name()
    path = os.path.join(root, "data", version)
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .csv(path)
    )
    _commit_record(df.sparkSession, root, version, path, None, None)
    return path
