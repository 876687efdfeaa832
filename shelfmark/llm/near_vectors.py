"""Link vectors of high cosine similarity through inverted lists and product-quantised codes, losing no link.

Every distinct vector lives in the list of its nearest centroid, with a code for
its residual: the nearest codeword in each subspace. Two linked vectors of
different lists lie on both sides of the plane halfway between the centroids, so
one of them is within half the largest link distance of it. A vector probes the
lists whose plane is that near. Within a list, table lookups
give the distance to every coded vector; the stored coding error bounds how far
off that is, and what may be a link is decided by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.components import components
from shelfmark.llm.meeting import cells, stars
from shelfmark.llm.tables import stored

SAMPLE = 20_000
LIST_ROWS = 1_000
CELL_ROWS = 2_000
BLOCK = 256
CODEWORDS = 256


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and of ``b``."""
    return np.maximum(0, (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1))


def centres(x: np.ndarray, k: int, turns: int = 8, seed: int = 1) -> np.ndarray:
    """At most ``k`` cluster means of the rows of ``x``."""
    found = np.unique(x, axis=0)
    found = np.random.default_rng(seed).permutation(found)[:k]
    for _ in range(turns):
        nearest = np.argmin(squared(x, found), axis=1)
        sums, sizes = np.zeros_like(found), np.bincount(nearest, minlength=len(found))
        np.add.at(sums, nearest, x)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(1, sizes)[:, None], found)
    return found


@dataclass(frozen=True)
class Quantizer:
    """List centroids and, per subspace, the codewords of residuals."""

    lists: np.ndarray
    words: list[np.ndarray]
    spans: list[slice]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, subspaces: int = 8) -> Quantizer:
        found = centres(x, lists)
        residual = x - found[np.argmin(squared(x, found), axis=1)]
        edges = np.linspace(0, x.shape[1], min(subspaces, x.shape[1]) + 1).astype(int).tolist()
        spans = [slice(a, b) for a, b in zip(edges, edges[1:])]
        return cls(found, [centres(residual[:, s], CODEWORDS) for s in spans], spans)

    def place(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each row's list, the other lists it probes (a matrix), its code and its coding error."""
        far = squared(x, self.lists)
        own = np.argmin(far, axis=1)
        between = np.sqrt(squared(self.lists, self.lists))[own]
        probes = far - far[np.arange(len(x)), own][:, None] <= 2 * between * (reach / 2 + 1e-6)
        probes[np.arange(len(x)), own] = False
        residual = x - self.lists[own]
        code = np.stack([np.argmin(squared(residual[:, s], w), axis=1) for s, w in zip(self.spans, self.words)], 1).astype(np.uint8)
        coded = np.hstack([w[code[:, i]] for i, w in enumerate(self.words)])
        return own, probes, code, np.linalg.norm(residual - coded, axis=1)

    def distances(self, x: np.ndarray, own: int, code: np.ndarray) -> np.ndarray:
        """Distance of the rows of ``x`` to coded vectors of list ``own``, by table lookup."""
        offset = x - self.lists[own]
        tables = (squared(offset[:, s], w).astype(np.float32) for s, w in zip(self.spans, self.words))
        return np.sqrt(sum(t.take(code[:, i], axis=1) for i, t in enumerate(tables)))


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors stored as doubles, scaled to length one."""
    x = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=0)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_near_vectors(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    ``n_links`` counts the other rows whose cosine is at least ``cosine``;
    ``component_id`` is the smallest key that links reach. Vectors that are null,
    zero or hold null or non-finite components link with nothing. Vectors of
    different lengths never link; each length is searched by itself. Repeated rows count as
    vectors of their own. Centroids and codewords are fitted on about ``SAMPLE`` rows.
    """
    sound = f"size({vector}) > 0 AND forall({vector}, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('Infinity')) AND exists({vector}, v -> v <> 0)"
    usable = F.coalesce(F.expr(sound), F.lit(False))
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, F.col(vector).cast("array<double>")).alias("v"))
    rows = rows.withColumn("id", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    distinct = stored(rows.where("id IS NOT NULL").groupBy("id").agg(F.any_value("v").alias("v"), F.min("key").alias("first"), F.count("*").alias("copies")))
    lengths = [r.n for r in distinct.select(F.size("v").alias("n")).distinct().collect()]
    none = distinct.where("false").selectExpr("id AS a", "id AS b", "0L AS links")
    links = reduce(DataFrame.union, [near_links(distinct.where(F.size("v") == n), cosine) for n in lengths], none)
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(links.where("a <> b").select("a", "b"))
    placed = stored(distinct.drop("v").join(groups, "id", "left").join(counts, "id", "left").withColumn("component", F.coalesce("component", "id")))
    firsts = stored(placed.groupBy("component").agg(F.min("first").alias("component_id")))  # so that a large group's join is split
    found = stored(placed.join(firsts, "component").select("id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = rows.where("id IS NOT NULL").join(found, "id").select("key", "n_links", "component_id")
    alone = rows.where("id IS NULL").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).select(F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))


def near_links(distinct: DataFrame, cosine: float) -> DataFrame:
    """From distinct vectors ``id``, ``v``, ``copies``: rows ``a``, ``b``, ``links``.

    Rows with two different ids are edges that connect all linked vectors; rows
    with ``a = b`` add to the number of rows that ``a`` links with.
    """
    n = distinct.count()
    picked = distinct.where(F.pmod("id", F.lit(1_000_003)) < 1_000_003 * min(1.0, SAMPLE / n)).select("v").collect()
    x = np.array([r.v for r in picked] or [distinct.first().v])
    model = Quantizer.fit(unit(pd.Series([v.tobytes() for v in x])), max(1, min(4096, n // LIST_ROWS)))
    reach = float(np.sqrt(2 - 2 * cosine))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in range(0, len(batch), CELL_ROWS):
                some = batch.iloc[run : run + CELL_ROWS]
                x = np.array(some["v"].tolist())
                stored_x = [v.tobytes() for v in x]
                own, probes, code, error = model.place(unit(pd.Series(stored_x)), reach)
                row, to = np.nonzero(probes)
                every = pd.DataFrame({
                    "id": some["id"].to_numpy(), "copies": some["copies"].to_numpy(), "own": own, "v": stored_x,
                    "probes": [np.nonzero(p)[0].astype("<i4").tobytes() for p in probes], "code": [c.tobytes() for c in code], "error": error,
                })
                yield every.assign(key=own, home=True)
                yield every.iloc[row].assign(key=to, home=False, probes=None, code=None)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        side = rows["side"].to_numpy()
        coded, asking = rows[side != 1], rows[side != 2]
        if not len(coded) or not len(asking):
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        own = int(coded["own"].iloc[0])
        y, ids, copies = unit(coded["v"]), coded["id"].to_numpy(), coded["copies"].to_numpy()
        code, error = np.frombuffer(b"".join(coded["code"]), np.uint8).reshape(len(coded), -1), coded["error"].to_numpy()
        probes = np.zeros((len(coded), len(model.lists)), bool)
        for i, p in enumerate(coded["probes"]):
            probes[i, np.frombuffer(p, "<i4")] = True
        edges, counted, counts = [np.empty((0, 2), np.int64)], [ids], [np.zeros(len(ids), np.int64)]
        for run in range(0, len(asking), BLOCK):
            some = asking.iloc[run : run + BLOCK]
            x, theirs, lists = unit(some["v"]), some["id"].to_numpy(), some["own"].to_numpy()
            near = model.distances(x, own, code) <= reach + error + 1e-4
            columns = np.nonzero(near.any(axis=0))[0]
            links = near[:, columns] & (x @ y[columns].T >= cosine)
            edges.append(stars(links, theirs, ids[columns]))
            # A pair of one list meets in both orders where side 0 meets itself; one of two lists may also meet in the other list.
            twice = (some["side"].to_numpy() == 0)[:, None] & (theirs[:, None] >= ids[columns][None, :])
            links &= ~twice & ~((lists < own)[:, None] & probes[columns][:, lists].T)
            counted.append(theirs)
            counts.append(links @ copies[columns])
            counts[0][columns] += some["copies"].to_numpy() @ links
        totals = pd.DataFrame({"a": np.concatenate(counted), "links": np.concatenate(counts)}).groupby("a", as_index=False).sum()
        joined = pd.DataFrame(np.unique(np.concatenate(edges), axis=0), columns=["a", "b"]).assign(links=0)
        return pd.concat([joined, totals[totals["links"] > 0].assign(b=lambda t: t["a"])])[["a", "b", "links"]]

    placed = distinct.select("id", "v", "copies").mapInPandas(
        place, "key long, id long, home boolean, copies long, own long, v binary, probes binary, code binary, error double"
    )
    return stored(cells(placed, CELL_ROWS).groupBy("cell").applyInPandas(compare, "a long, b long, links long"))
