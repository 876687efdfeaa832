"""Publish releases of the master to a folder that the caller names, and tell what changed between two.

A release is a folder of Parquet files. A list, written after it, names the releases
that readers may open; the newest complete list counts. So readers never meet half
a release, and a publisher that stops on the way leaves everything as it was.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.rows import FINGERPRINT, fingerprint
from shelfmark.sources.files import delete_folder, finished_folders, folder_exists
from shelfmark.sources.sinks import new_version_name

log = logging.getLogger(__name__)


class Releases:
    """The releases in one folder. Use one publisher at a time and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        if not folder_exists(spark, folder):
            raise FileNotFoundError(f"no folder {folder} to hold releases")
        self.spark, self.folder = spark, folder.rstrip("/")
        self._made: set[str] = set()

    def names(self) -> list[str]:
        """The releases that can be opened, oldest first."""
        lists = finished_folders(self.spark, f"{self.folder}/lists")
        if not lists:
            return []
        rows = self.spark.read.schema("name string").json(f"{self.folder}/lists/{lists[-1]}").collect()
        return sorted(r.name for r in rows)

    def read(self, name: str | None = None) -> DataFrame:
        """One release, by default the newest."""
        names = self.names()
        if not names or name not in (None, *names):
            raise FileNotFoundError(f"no release {name or ''} in {self.folder}")
        return self.spark.read.parquet(f"{self.folder}/releases/{name or names[-1]}")

    def publish(self, master: DataFrame, keep: int = 5) -> str:
        """Store ``master`` as the newest release, keep the ``keep`` newest and return its name.

        Older releases leave the list at once. Their files are deleted where this object
        wrote them; those from earlier runs are only reported, for whoever owns the folder
        to delete. An error while writing is raised, and the list stays as it was.
        """
        if keep < 1:
            raise ValueError("keep at least the release that is published")
        name = new_version_name()
        before = self.names()
        master.write.mode("errorifexists").parquet(f"{self.folder}/releases/{name}")
        self._made.add(name)
        kept = [*before, name][-keep:]
        self.spark.createDataFrame([(n,) for n in kept], "name string").coalesce(1).write.json(f"{self.folder}/lists/{name}")
        for old in [n for n in before if n not in kept]:
            if old in self._made:
                delete_folder(self.spark, f"{self.folder}/releases/{old}")
            else:
                log.warning("release %s is retired; its files in %s can be deleted", old, self.folder)
        return name


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row of which ``new`` has more or fewer copies than ``old``, with the difference as ``copies``.

    All columns are compared, and NULL equals NULL. Unchanged rows, usually nearly all,
    cross the network as fingerprints only.
    """
    columns = new.columns
    marked = [fingerprint(df.select(*columns), columns).withColumn("copies", F.lit(n)) for df, n in ((old, -1), (new, 1))]
    both = marked[0].unionByName(marked[1])
    moved = both.groupBy(FINGERPRINT).agg(F.sum("copies").alias("copies")).where("copies <> 0").select(FINGERPRINT)
    rows = both.join(moved, FINGERPRINT, "left_semi")
    return rows.groupBy(*columns).agg(F.sum("copies").alias("copies"))
