"""Vector links against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from shelfmark.llm import near_vectors
from tests.llm.test_near_texts import plain_groups


def vectors():
    """Made up for the test: random directions, tight and loose groups around some, scaled and repeated vectors."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(700, 24))
    loose = base[:40].repeat(5, axis=0) + rng.normal(size=(200, 24)) * 0.25
    tight = base[50] + rng.normal(size=(150, 24)) * 0.05
    return np.concatenate([base, loose, tight, base[:30] * 3, base[:30], np.tile(base[3], (40, 1))]).astype(np.float32)


@pytest.mark.parametrize("cell", [2_000, 60], ids=["whole lists", "split lists"])
def test_links_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 90)
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell)
    x = vectors()
    odd = [None, [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], []]
    rows = [(i + 1, v.tolist(), "a", "b") for i, v in enumerate(x)] + [(5_000 + i, v, None, None) for i, v in enumerate(odd)]
    got = near_vectors.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, v string")).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, True)
    groups = plain_groups(list(range(1, len(x) + 1)), linked)
    want = {i + 1: (int(linked[i].sum()) - 1, groups[i + 1], groups[i + 1] == i + 1) for i in range(len(x))}
    want |= {5_000 + i: (0, 5_000 + i, True) for i in range(len(odd))}
    assert {r.vec_id: tuple(r)[1:] for r in got} == want


def test_no_rows(spark):
    assert near_vectors.link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_every_length_link(spark):
    # Made up for the test.
    rows = [(i, [1.0, 0.0, float(i)], None) for i in range(5)] + [(10, [1.0, 2.0], None), (11, [2.0, 4.0], None), (12, [1.0], None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, v string")).collect()}
    assert (got[10], got[11], got[12]) == ((1, 10), (1, 10), (0, 12))
    assert got[0] == (0, 0) and got[3] == (2, 2)
