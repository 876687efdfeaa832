"""Document fingerprints: 64 bits on which the hashes of a text's terms vote, and a search among them.

Everything is DataFrame operations: texts are split into terms, and each bit is
a plain sum that is combined within a task before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
LONGEST = 16


def fingerprint_texts(rows: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """``keys`` and, for each column of ``texts``, its fingerprint as a long under the same name.

    Terms are what white space separates, in lower case. A term votes with the
    square of its length (``LONGEST`` at most), as long terms tell texts apart; a bit
    is set if the weights for it outweigh those against. Null texts and those
    without terms get 0. ``keys`` tell rows apart: texts of equal keys are taken as
    one. If ``rows`` are already partitioned by some of the keys, nothing is shuffled.
    """
    each = F.inline(F.array(*[F.struct(F.lit(i).alias("which"), F.col(t).alias("body")) for i, t in enumerate(texts)]))
    blanks = F.translate(F.lower("body"), "\t\n\x0b\x0c\r", " " * 5)
    names = [f"key{i}" for i in range(len(keys))]
    bodies = rows.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], each)
    terms = bodies.select(*names, "which", F.explode_outer(F.split(blanks, " ")).alias("term"))
    size = F.least(F.coalesce(F.length("term"), F.lit(0)), F.lit(LONGEST)).cast("long")
    votes = terms.select(*names, "which", (size * size).alias("weight"), F.xxhash64("term").alias("hash"))
    for_bit = [F.sum(F.col("weight") * F.shiftright("hash", b).bitwiseAND(F.lit(1))).alias(f"bit{b}") for b in range(BITS)]
    sums = votes.groupBy(*names, "which").agg(F.sum("weight").alias("weight"), *for_bit)
    bits = [F.when(F.col(f"bit{b}") * 2 > F.col("weight"), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0)) for b in range(BITS)]
    prints = sums.select(*names, "which", reduce(Column.bitwiseOR, bits).alias("print"))
    wide = prints.groupBy(*names).agg(*[F.max(F.when(F.col("which") == i, F.col("print"))).alias(f"text{i}") for i in range(len(texts))])
    return wide.select(*[F.col(n).alias(k) for k, n in zip(keys, names)], *[F.col(f"text{i}").alias(t) for i, t in enumerate(texts)])


def bits_apart(a: str | Column, b: str | Column) -> Column:
    """How many bits two fingerprints differ in."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The cosine of the two texts' weighted terms that their fingerprints suggest, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(bits_apart(a, b) * F.lit(3.141592653589793 / BITS)))


def within_radius(wanted: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``wanted``, ``found``, ``bits`` of fingerprints at most ``radius`` bits apart.

    Both inputs have a long column ``print``; repeated fingerprints and nulls are
    dropped first. The bits are cut into ``radius + 1`` blocks; for each, a table holds
    the fingerprints with that block in front. Fingerprints within the radius
    agree on a whole block, so they meet in its table.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]

    def tables(side: DataFrame, name: str) -> DataFrame:
        front = [F.shiftrightunsigned(F.shiftleft("print", BITS - b), BITS - b + a) for a, b in zip(edges, edges[1:])]
        return side.select("print").dropna().distinct().select(F.col("print").alias(name), F.posexplode(F.array(*front)).alias("block", "front"))

    met = tables(wanted, "wanted").join(tables(prints, "found"), ["block", "front"])
    return met.withColumn("bits", bits_apart("wanted", "found")).where(F.col("bits") <= radius).select("wanted", "found", "bits").distinct()
