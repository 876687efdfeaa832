"""Let rows that share a key meet in groups of bounded size.

Pair searches give every row a key and compare the rows of each key. A key may
hold a large share of all rows; its rows are then cut into parts, and every two
parts meet in a cell of their own, so no task ever gathers the whole key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells(rows: DataFrame, size: int) -> DataFrame:
    """Replace ``key`` by ``cell`` and ``side`` so that one cell holds about ``2 * size`` rows at most.

    ``rows`` has ``key``, ``id`` and ``home``. Every home row meets every other
    row of its key in exactly one cell; visitors do not meet each other. Within
    a cell, rows of side 0 meet each other and those of side 1, and rows of
    side 2 meet only those of side 1.
    """
    home = F.count_if("home")
    large = rows.groupBy("key").agg(
        F.greatest(F.lit(1), F.ceil(home / size)).alias("homes"), F.ceil((F.count("*") - home) / size).alias("guests")
    ).where("homes + guests > 2")
    part = "IF(home, pmod(xxhash64(id), homes), homes + pmod(xxhash64(id), greatest(guests, 1)))"
    dealt = rows.join(large, "key", "left").withColumn("part", F.expr(part)).select("*", F.expr("""
        inline(IF(homes IS NULL, array(struct(0L AS a, 0L AS b, IF(home, 0, 1) AS side)),
            transform(sequence(0L, IF(home, homes + guests, homes) - 1), q ->
                struct(least(part, q) AS a, greatest(part, q) AS b, IF(q = part, 0, IF(q > part, 2, 1)) AS side))))"""))
    return dealt.select(F.struct("key", "a", "b").alias("cell"), "side", *[c for c in rows.columns if c not in ("key", "home")])


def stars(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Edges ``(id, smallest id)`` that connect what ``links``, a matrix between two lists of ids, connects."""
    low, best = np.iinfo(np.int64).max, left.copy()
    while True:
        across = np.where(links, best[:, None], low).min(axis=0, initial=low)
        other = np.minimum(across, right)
        again = np.minimum(best, np.where(links, other[None, :], low).min(axis=1, initial=low))
        if np.array_equal(again, best):
            break
        best = again
    found = np.concatenate([np.stack([left, best], 1)[links.any(axis=1)], np.stack([right, other], 1)[links.any(axis=0)]])
    return np.unique(found[found[:, 0] != found[:, 1]], axis=0)
