"""A Merkle manifest of a dataset: one root for all rows, and for each row a proof that it belongs to it.

The rows of a group, in order, are the leaves of a tree in which every three
consecutive nodes get a parent. Builders work on aligned blocks of leaves and
append each node to the block's log when it is complete, children before
parents. Where a node stands in such a log follows from the sizes of the subtrees
before it, so a proof picks a leaf's siblings by position, without links or searches.
The roots of a tree's blocks are the leaves of its next tier, and the roots of all
trees those of one more tree, whose root stands for the dataset.

Digests are SHA-256 over the joined inputs, written in lowercase hex everywhere.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from shelfmark.llm.places import numbered

RUN = 3
LOG = "tree string, place long, block long, leaves int, levels int, nodes binary, leaf string"
OWN = ("tree", "place", "block", "siblings", "turns", "subroot", "root")
PROOF = "siblings binary, turns binary, subroot string, root string"


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*told), 256)


def node_digest(children: list[bytes]) -> bytes:
    return sha256(b"".join(children).hex().encode()).digest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def build(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes of ``levels`` levels over the leaves in the order of their completion, the root last."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(levels + 1)]

    def complete(node: bytes, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if len(waiting[level]) == RUN and level < levels:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        complete(node_digest(children), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def position(leaves: int, levels: int, level: int, index: int) -> int:
    """Where a log over ``leaves`` leaves holds node ``index`` of a level: after all that is complete before it."""
    end = min((index + 1) * RUN**level, leaves)
    below = sum(-(-end // RUN**k) for k in range(level + 1))
    above = sum(index // RUN**k for k in range(1, levels - level + 1))
    return below + above - 1


def write_manifest(
    rows: DataFrame, folder: str, group: str = "source", order: str = "doc_id", leaf: str = "leaf", levels: int = 6
) -> None:
    """Write the manifest of ``rows``, whose digests are in the column ``leaf``, into a new ``folder``.

    There is a tree for each ``group`` (by its text; nulls have one of their own, the
    first), its leaves ascending by ``order``, nulls first, then by digest. Repeated
    rows are leaves of their own. No rows make an empty manifest. Other columns are kept
    beside the leaves, except those named like a column of the proofs. A builder
    works on ``levels`` levels at a time, so on 3 to the power of ``levels`` leaves.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in (*OWN, leaf, group, order)]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-"))
    keys = [F.col(f"`{c}`") for c in dict.fromkeys([group, order])]
    leaves = rows.select(*keys, *kept, F.col(f"`{leaf}`").alias("leaf"), tree.alias("tree"))
    subroots = _grow(numbered(leaves, "tree", [F.col(f"`{order}`"), F.col("leaf")]), f"{folder}/rows", levels)
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "leaf")
    _grow(numbered(trees, "tree", [F.col("of")]), f"{folder}/trees", levels)


def _grow(leaves: DataFrame, folder: str, levels: int) -> DataFrame:
    """Store leaves and the logs of every tier above them; return ``tree`` and its root as ``leaf``."""
    spark, size, tier = leaves.sparkSession, RUN**levels, 0
    leaves.withColumn("block", F.expr(f"place DIV {size}")).write.parquet(f"{folder}/leaves")
    below = spark.read.parquet(f"{folder}/leaves")

    def append(block: pa.Table) -> pa.Table:
        tree, place = block["tree"][0].as_py(), block["block"][0].as_py()
        digests = [bytes.fromhex(x) for x in block.sort_by("place")["leaf"].to_pylist()]
        # A first block that is not full is a whole tree; every other block reaches full height.
        up = levels if place else height(len(digests))
        log = build(digests, up)
        row = [tree, place, place // size, len(digests), up, b"".join(log), log[-1].hex()]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.string()]
        return pa.table([pa.array([x], k) for x, k in zip(row, kinds)], ["tree", "place", "block", "leaves", "levels", "nodes", "leaf"])

    while True:
        below.select("tree", "place", "block", "leaf").groupBy("tree", "block").applyInArrow(append, LOG).write.parquet(f"{folder}/log{tier}")
        below = spark.read.parquet(f"{folder}/log{tier}")
        if _is_top(below):
            return below.select("tree", "leaf")
        tier += 1


def _is_top(log: DataFrame) -> bool:
    return not log.agg(F.max("place")).first()[0]


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of a manifest with its ``leaf``, ``subroot``, ``root`` and the proof ``siblings``, ``turns``.

    ``siblings`` joins the digests (32 bytes each) that ``fold`` needs, from the leaf's
    own up to those under the root; ``turns`` says for each level how many stand on either side.
    """
    none, first = F.lit(b""), F.lit(0).cast("long").alias("place")
    logs = _logs(spark, f"{folder}/trees")
    root = logs[-1].select("tree", first, none.alias("siblings"), none.alias("turns"), F.lit("").alias("subroot"), F.col("leaf").alias("root"))
    trees = _descend(spark, f"{folder}/trees", logs, root)
    subroots = trees.select(F.col("of").alias("tree"), first, "siblings", "turns", F.col("leaf").alias("subroot"), "root")
    return _descend(spark, f"{folder}/rows", _logs(spark, f"{folder}/rows"), subroots).drop("tree", "place")


def _logs(spark: SparkSession, folder: str) -> list[DataFrame]:
    logs = [spark.read.parquet(f"{folder}/log0")]
    while not _is_top(logs[-1]):
        logs.append(spark.read.parquet(f"{folder}/log{len(logs)}"))
    return logs


def _descend(spark: SparkSession, folder: str, logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the proofs of the trees' roots down to their leaves, tier by tier."""
    tiers = [spark.read.parquet(f"{folder}/leaves"), *[log.select("tree", "place", "block") for log in logs[:-1]]]
    for leaves, log in zip(reversed(tiers), reversed(logs)):
        blocks = log.drop("block", "leaf").join(above, ["tree", "place"]).withColumnRenamed("place", "block")
        sides = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name != "block")
        above = sides.applyInArrow(_proofs, f"{kept}, {PROOF}")
    return above


def _proofs(leaves: pa.Table, log: pa.Table) -> pa.Table:
    """Add to the leaves of one block the proof of each, which ends in that of the block's root."""
    row = log.to_pylist()[0]
    nodes, count, levels = row["nodes"], row["leaves"], row["levels"]

    def node(level: int, index: int) -> bytes:
        at = 32 * position(count, levels, level, index)
        return nodes[at : at + 32]

    @cache
    def proof(level: int, index: int) -> tuple[bytes, bytes]:
        if level == levels:
            return row["siblings"], row["turns"]
        first = index - index % RUN
        run = range(first, min(first + RUN, -(-count // RUN**level)))
        siblings, turns = proof(level + 1, index // RUN)
        turn = (index - first) * RUN + run[-1] - index
        return b"".join(node(level, i) for i in run if i != index) + siblings, bytes([turn]) + turns

    places = leaves["place"].to_pylist()
    start = min(places)
    found = [proof(0, place - start) for place in places]
    leaves = leaves.drop_columns(["block"])
    for name, values in {"siblings": [s for s, _ in found], "turns": [t for _, t in found]}.items():
        leaves = leaves.append_column(name, pa.array(values, pa.binary()))
    for name in ("subroot", "root"):
        leaves = leaves.append_column(name, pa.array([row[name]] * len(found), pa.string()))
    return leaves


@pandas_udf(StringType())
def fold(leaf: pd.Series, siblings: pd.Series, turns: pd.Series) -> pd.Series:
    """The root that a row's digest and its proof lead to: equal to the manifest's if neither row nor proof changed."""

    def up(digest: str | None, siblings: bytes | None, turns: bytes | None) -> str | None:
        if digest is None or siblings is None:
            return None
        node, at = bytes.fromhex(digest), 0
        for turn in turns:
            left, right = at + 32 * (turn // RUN), at + 32 * (turn // RUN + turn % RUN)
            node, at = node_digest([siblings[at:left], node, siblings[left:right]]), right
        return node.hex()

    return pd.Series([up(*x) for x in zip(leaf, siblings, turns)], dtype=object)
