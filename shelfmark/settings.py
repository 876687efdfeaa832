"""Session settings the jobs are designed for.

The jobs never change session settings themselves; whoever builds the session
can start from these. Adaptive execution re-plans joins and aggregations from
the sizes it observes, splits skewed join partitions and merges small ones.
"""

from __future__ import annotations


def recommended_settings(shuffle_partitions: int = 2000, advisory_partition_mb: int = 256) -> dict[str, str]:
    """Settings for a cluster run; ``shuffle_partitions`` is the upper bound adaptive execution coalesces from."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    }
