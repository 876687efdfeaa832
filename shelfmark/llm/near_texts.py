"""Group texts whose 64-bit SimHash fingerprints differ in a few bits, with vantage-point trees.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Equal fingerprints are searched once. If two of them differ in at most
``distance`` bits, then in one of ``distance // 2 + 1`` stretches of the 64 bits they
differ in at most one, so each stretch gets a tree that searches radius 1. Each
level of a tree takes a few bits of its own and sorts fingerprints by the Hamming
distance of these bits to a vantage point. By the triangle inequality,
fingerprints one bit apart lie in the same branch or in neighbouring ones, and
as the levels share no bit, in neighbouring ones at a single level only. So each
fingerprint lives in one shard per tree, visits the few shards across a
boundary, and every candidate pair is compared exactly on all 64 bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from shelfmark.llm.components import components
from shelfmark.llm.meeting import cells, stars
from shelfmark.llm.tables import stored

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHARD = 2_000


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of one text, zero if it has no word."""
    found = WORD.findall((text or "").encode().lower())  # bytes.lower changes A-Z only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[min(words, len(found)) - 1 :] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    votes = np.zeros(64, np.int64)
    for run in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[run : run + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(words: int = 4):
    """A column function: the SimHash of a text column as a long."""

    @pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")

    return of


def tree_shards(prints: DataFrame, distance: int, seed: int = 1) -> DataFrame:
    """Each fingerprint ``id`` in its shard of every tree (``home``) and in those across a boundary."""
    stretches = distance // 2 + 1
    n = max(1, prints.count())
    levels = max(1, min(64 // stretches // 2, round(np.log2(n / SHARD + 1) / 1.4)))  # a level tells about 1.4 bits
    vantage = int(np.random.default_rng(seed).integers(1 << 62))
    trees = []
    for tree in range(stretches):
        low, high = 64 * tree // stretches, 64 * (tree + 1) // stretches
        branch = []
        for level in range(levels):
            bits = range(low + level * 2, low + level * 2 + 2)
            mask = sum(1 << b for b in bits)
            mask -= (mask >> 63) << 64
            branch.append(F.bit_count(F.col("id").bitwiseXOR(F.lit(vantage)).bitwiseAND(F.lit(mask))).cast("long") * 3**level)
        own = sum(branch, F.lit(tree * 3**levels))
        across = [F.when(d < 2 * 3**level, own + 3**level) for level, d in enumerate(branch)]
        shards = F.array(F.struct(own.alias("key"), F.lit(True).alias("home")), *[F.struct(k.alias("key"), F.lit(False).alias("home")) for k in across])
        trees.append(shards)
    return prints.select("id", F.inline(F.concat(*trees))).where("key IS NOT NULL")


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints ``id`` within ``distance`` bits of each other."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, side = rows["id"].to_numpy(), rows["side"].to_numpy()
        left, right = ids[side != 1], ids[side != 2]
        edges = [np.empty((0, 2), np.int64)]
        for run in range(0, len(left), SHARD):
            some = left[run : run + SHARD]
            links = np.bitwise_count(some.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :]) <= distance
            edges.append(stars(links, some, right))
        return pd.DataFrame(np.unique(np.concatenate(edges), axis=0), columns=["a", "b"])

    return cells(tree_shards(prints, distance), SHARD).groupBy("cell").applyInPandas(compare, "a long, b long")


def group_near_texts(
    docs: DataFrame, words: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key that links reach. Texts without a word,
    null ones included, share fingerprint zero and are linked like any other. A
    null key keeps its row; a group with no other key has a null component.
    Other columns are ignored, and no rows give no rows.
    """
    rows = stored(docs.select(F.col(key).alias("key"), fingerprint(words)(text).alias("id")))
    prints = stored(rows.groupBy("id").agg(F.min("key").alias("first")))
    groups = components(close_pairs(prints, distance))
    placed = stored(prints.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    firsts = stored(placed.groupBy("component").agg(F.min("first").alias("component_id")))  # so that a large group's join is split
    return rows.join(stored(placed.join(firsts, "component").select("id", "component_id")), "id").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("id"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, words: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near texts: that with the smallest key, any key before none.

    Every other column may hold anything; repeated rows count as copies too.
    """
    marks = [F.xxhash64(key, text), F.xxhash64(text, key)]
    order = F.struct(F.col(key).isNull().alias("absent"), F.col(key).alias("key"), *[m.alias(f"mark{i}") for i, m in enumerate(marks)])
    grouped = group_near_texts(docs.select(order.alias("key"), F.col(text).alias("text")), words, distance, "key", "text")
    chosen = grouped.select("component_id.mark0", "component_id.mark1").distinct()
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), *[m.alias(f"mark{i}") for i, m in enumerate(marks)])
    return rows.join(chosen, ["mark0", "mark1"]).dropDuplicates(["mark0", "mark1"]).select("row.*")
