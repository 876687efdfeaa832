"""Where jobs keep the tables they write.

Jobs write under the shared folder the session names in ``spark.checkpoint.dir``
(on a cluster, a distributed file system every executor can reach), in a
sub-folder per input catalog, so results of different inputs never mix. When
no checkpoint folder is configured, the session's warehouse folder is used.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

LIBRARY_FOLDER = "shelfmark"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else its warehouse folder."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path


def catalog_root(spark: SparkSession, tables_dir: str) -> str:
    """A folder for tables derived from one input catalog folder."""
    clean = os.path.normpath(tables_dir)
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(clean)) or "catalog"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return os.path.join(shared_dir(spark), LIBRARY_FOLDER, f"{tag}-{digest}")


def table_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Root folder of one derived table of an input catalog."""
    return os.path.join(catalog_root(spark, tables_dir), name)
