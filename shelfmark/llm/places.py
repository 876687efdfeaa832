"""Number rows in order at any size, without a task that sees all rows of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.tables import stored


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2 ... in ``order`` among the rows of equal ``group``, which is never null.

    Rows are dealt out by ranges of (group, order), so a large group spans many
    tasks. Each task numbers what it has; what earlier ranges hold of the same
    group comes on top. Rows equal in ``order`` may take each other's places.
    """
    ranged = stored(stored(rows).repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    held = ranged.groupBy(group, "_range").agg(F.count("*").alias("_held"))
    earlier = Window.partitionBy(group).orderBy("_range")
    before = held.select(group, "_range", (F.sum("_held").over(earlier) - F.col("_held")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    placed = ranged.join(before, [group, "_range"]).withColumn("place", F.col("_before") + inside - 1)
    return placed.select(*rows.columns, "place")
