"""A full outer equi-join that adaptive execution can split on a hot key.

Spark cannot split a skewed partition of a full outer join, and every NULL key
of a full outer join hashes to the same task. Written as disjoint parts — the
matched pairs (an inner join, splittable on either side), each side's rows
whose key the other side lacks (anti joins against the other side's distinct
keys, combined per task before the shuffle) and the NULL-key rows of both
sides, which never match — the same rows come out without either hazard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pad(df: DataFrame, like: DataFrame) -> list:
    have = set(df.columns)
    return [F.col(f"`{c}`") if c in have else F.lit(None).cast(like.schema[c].dataType).alias(c) for c in like.columns]


def full_outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left FULL OUTER JOIN right ON left_key = right_key``; column names must not clash."""
    lk, rk = F.col(f"`{left_key}`"), F.col(f"`{right_key}`")
    left_keyed, right_keyed = left.where(lk.isNotNull()), right.where(rk.isNotNull())
    left_keys = left_keyed.select(lk.alias("_lk")).distinct()
    right_keys = right_keyed.select(rk.alias("_rk")).distinct()
    matched = left_keyed.join(right_keyed, lk == rk, "inner")
    out_cols = matched.columns
    parts = [
        matched,
        left_keyed.join(right_keys, lk == F.col("_rk"), "left_anti"),
        right_keyed.join(left_keys, rk == F.col("_lk"), "left_anti"),
        left.where(lk.isNull()),
        right.where(rk.isNull()),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part.select(*_pad(part, matched)))
    return result.select(*out_cols)
