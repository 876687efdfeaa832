"""The manifest against a tree built and proved level by level on one machine."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import manifest


def H(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, its siblings level by level."""
    proofs, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            proofs[i] += [x for j, x in enumerate(level[first : first + 3]) if first + j != place]
        level, at = [H(level[i : i + 3]) for i in range(0, len(level), 3)], [p // 3 for p in at]
    return level[0], proofs


def expected(rows):
    """(doc_id, source, leaf) -> per leaf its subroot, root and joined siblings."""
    groups = {}
    for doc_id, source, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(source, []).append((doc_id, leaf))
    built = {s: tree([leaf for _, leaf in g]) for s, g in groups.items()}
    root, tops = tree([r for r, _ in built.values()])
    return sorted(
        (repr(doc_id), leaf, built[s][0], root, "".join(p + top))
        for (s, g), top in zip(groups.items(), tops)
        for (doc_id, leaf), p in zip(g, built[s][1])
    )


def test_positions_in_the_order_of_completion():
    for count in [*range(1, 30), 80, 81, 82]:
        for levels in {manifest.height(count), manifest.height(count) + 2}:
            level = [bytes([i]) * 32 for i in range(count)]
            log = manifest.build(level, levels)
            for k in range(levels + 1):
                assert [log[manifest.position(count, levels, k, i)] for i in range(len(level))] == level
                level = [manifest.node_digest(level[i : i + 3]) for i in range(0, len(level), 3)]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_roots_and_proofs(spark, tmp_path, levels):
    # Small blocks give tall trees of several tiers; repeated and null ids and a null source are among the rows.
    sizes = {None: 4, "": 1, "a": 31, "é": 3, "z": 10}
    rows = [(i if i % 9 else None, s, H([str(s), str(i // 2)])) for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("place", F.lit("x"))
    manifest.write_manifest(table.repartition(5), f"file:{tmp_path}/m", levels=levels)
    got = manifest.read_proofs(spark, f"file:{tmp_path}/m").withColumn("folded", manifest.fold("leaf", "siblings", "turns"))
    other = manifest.fold(F.sha2("leaf", 256), "siblings", "turns")
    found = got.withColumn("other", other).collect()
    assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, r.siblings.hex()) for r in found) == expected(rows)
    assert all(r.folded == r.root != r.other for r in found)


def test_lone_row_and_no_rows(spark, tmp_path):
    one = spark.createDataFrame([(1, "a", H(["x"]))], "doc_id long, source string, leaf string")
    manifest.write_manifest(one, f"file:{tmp_path}/one")
    row = manifest.read_proofs(spark, f"file:{tmp_path}/one").first()
    assert row.leaf == row.subroot == row.root and row.siblings == b""
    manifest.write_manifest(one.limit(0), f"file:{tmp_path}/none")
    assert manifest.read_proofs(spark, f"file:{tmp_path}/none").count() == 0


def test_digest_of_a_row(spark):
    row = spark.range(1).select(manifest.leaf_digest(F.lit(12), F.lit(None).cast("string"), F.lit("é\n"), F.lit("")).alias("d")).first()
    assert row.d == H(["2:12", "-", "3:é\n", "0:"])
