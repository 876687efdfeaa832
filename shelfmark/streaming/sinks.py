"""Idempotent micro-batch sinks built on ``foreachBatch``.

* ``append_distinct``: appends only rows the table does not already hold
  (compared by a content fingerprint, within the partitions the batch
  touches), so a replayed batch adds nothing.
* ``changelog``: appends each batch's updated aggregate rows tagged with the
  batch id; readers keep the newest row per key. Replays rewrite the same
  values under the same batch id, which readers collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.functions.rows import FINGERPRINT, fingerprint
from shelfmark.sources.sinks import is_missing

BATCH = "_batch_id"


def _existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing(err):
            return None
        raise


def append_distinct(path: str, columns: Sequence[str], partition_by: str, within: str | None = None):
    """A ``foreachBatch`` function appending the batch's rows not yet in the table at ``path``.

    Identical rows share every column, so they always land in the same
    ``partition_by`` partition (and the same ``within`` value): only those
    partitions of the stored table are read back (a partition filter on the
    few values the batch holds) and compared by fingerprint, and only rows of
    the same ``within`` values take part in the comparison.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = fingerprint(batch, columns).dropDuplicates([partition_by, FINGERPRINT])
        old = _existing(spark, path, rows.schema)
        if old is not None:
            touched = [r[0] for r in batch.select(partition_by).distinct().collect()]
            seen = old.where(F.col(partition_by).isin(touched))
            if within:
                seen = seen.join(batch.select(partition_by, within).distinct(), [partition_by, within], "left_semi")
            rows = rows.join(seen.select(partition_by, FINGERPRINT), [partition_by, FINGERPRINT], "left_anti")
        order = [partition_by] + ([within] if within else [])
        (
            rows.select(*columns, FINGERPRINT)
            .hint("rebalance", partition_by)
            .sortWithinPartitions(*order)
            .write.mode("append")
            .partitionBy(partition_by)
            .parquet(path)
        )

    return write


def changelog(path: str):
    """A ``foreachBatch`` function appending the batch's rows tagged with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a changelog table (without the batch column).

    The newest row is picked with ``max_by`` in a grouped aggregate, which is
    combined inside each task before the shuffle.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
