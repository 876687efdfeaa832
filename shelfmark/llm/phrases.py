"""Mine the phrases of each language whose words go together more often than chance.

Only the longest windows of words are counted: each word with those that follow it,
padded at the end of a piece of text. The counts of all shorter phrases are sums over
windows that begin alike, which one ROLLUP takes, so no text is searched once for each length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.places import numbered
from shelfmark.llm.tables import stored
from shelfmark.llm.token_counts import even_batches

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(BLANKS + BREAKS, b" " * len(BLANKS) + b"\n" * len(BREAKS))


def numbered_beginnings(ids: list[np.ndarray], known: int) -> list[np.ndarray]:
    """For rows of numbers below ``known``: after each column, the number of the group of rows that are equal so far."""
    groups = [np.zeros(len(ids[0]), np.int64)]
    for own in ids:
        groups.append(pd.factorize(groups[-1] * known + own)[0])
    return groups[1:]


def first_of_each(group: np.ndarray) -> np.ndarray:
    """The first row of each group."""
    first = np.empty(group.max(initial=-1) + 1, np.int64)
    first[group[::-1]] = np.arange(len(group))[::-1]
    return first


def count_windows(texts: pa.Array, longest: int) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """The words of some texts, each distinct window as places in them, and how often it occurs.

    The first word is the empty one that pads windows at the end of a piece.
    """
    text = np.frombuffer(b"\n".join(texts.cast(pa.binary()).drop_null().to_pylist()).lower().translate(PLAIN), np.uint8)
    breaks = text == ord("\n")
    inside = (text != ord(" ")) & ~breaks
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text[inside])]).dictionary_encode()
    own = words.indices.to_numpy().astype(np.int64) + 1
    piece = np.cumsum(breaks, dtype=np.int32)[starts]
    ids = [own]
    for ahead in range(1, longest):
        ids.append(np.zeros_like(own))
        if ahead < len(own):
            ids[-1][:-ahead] = own[ahead:] * (piece[ahead:] == piece[:-ahead])
    known = pa.concat_arrays([pa.array([b""], pa.large_binary()), words.dictionary]).cast(pa.binary()).cast(pa.string())
    group = numbered_beginnings(ids, len(known))[-1]
    one = first_of_each(group)
    return known, [column[one] for column in ids], np.bincount(group, minlength=len(one))


def dealt(lang: str, known: pa.Array, ids: list[np.ndarray], n: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """Windows packed by part; those that agree in every word but the last come to the same part."""
    marks = pd.util.hash_array(known.to_numpy(zero_copy_only=False), categorize=False)
    mixed = np.full(len(n), pd.util.hash_array(np.array([lang], object))[0])
    for own in ids[:-1]:
        mixed = (mixed ^ marks[own]) * np.uint64(0x9E3779B97F4A7C15)
    part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    table = pa.table([*[known.take(pa.array(own[order])) for own in ids], n[order]], [*[f"w{i + 1}" for i in range(len(ids))], "n"])
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for i, (start, end) in enumerate(zip([0, *ends], ends)):
        if start < end:
            own = table.slice(start, end - start).combine_chunks().add_column(0, "lang", pa.array([lang] * (end - start), pa.string()))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(own)
            yield i, sink.getvalue().to_pybytes()


def fold_rare(windows: pa.Table, keys: list[str], least: int) -> pa.Table:
    """Sum equal windows, then pad the end of those too rare to matter, so that they only count for what they begin with.

    The last word goes from windows that occur less than ``least`` times, and the one
    before it too where even that beginning is as rare. All windows that agree in
    every word but the last must be in one table.
    """
    n = windows["n"].to_numpy()
    known = pa.concat_arrays([c for k in keys for c in windows[k].chunks]).dictionary_encode()
    ids = list(known.indices.to_numpy().reshape(len(keys), -1))
    begun, kept = numbered_beginnings(ids, len(known.dictionary)), np.full(len(n), 2)
    for size in range(3, len(keys) + 1):
        often = size < len(keys) - 1 or np.bincount(begun[size - 1], n)[begun[size - 1]] >= least
        kept[often] = size
    group = pd.factorize(np.choose(kept - 1, begun) * len(keys) + kept - 1)[0]
    one, blank = first_of_each(group), len(known.dictionary)
    words = pa.concat_arrays([known.dictionary, pa.array([""], pa.string())])
    columns = [words.take(pa.array(np.where(i < kept[one], own[one], blank))) for i, own in enumerate(ids)]
    return pa.table([*columns, np.bincount(group, n).astype(np.int64)], [*keys, "n"])


def phrase_counts(docs: DataFrame, longest: int, least: int, held: int = 3_000_000) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of up to ``longest`` words that occur ``least`` times or more.

    The row without words counts all words of a language. Windows cross the network
    packed, into as many parts as the session has shuffle partitions. A task sums
    up to ``held`` of them at once; where it gets more, they go on as they are and the
    ROLLUP has more to sum.
    """
    words = [f"w{i + 1}" for i in range(longest)]
    keys = ["lang", *words]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for texts in even_batches(batch.filter(pa.compute.equal(batch["lang"], lang))["text"]):
                    for part, packed in dealt(lang, *count_windows(texts, longest), parts):
                        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], ["part", "windows"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for packed in (p for batch in batches for p in batch["windows"]):
            waiting += pa.ipc.open_stream(packed.as_buffer()).read_all().to_batches()
            size += len(waiting[-1])
            if size > held:
                yield from waiting
                waiting = []
        if waiting:
            yield from waiting if size > held else fold_rare(pa.Table.from_batches(waiting), keys, least).to_batches()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    packed = rows.mapInArrow(windows, "part int, windows binary").repartitionById(parts, "part")
    counted = packed.mapInArrow(fold, ", ".join(f"{k} string" for k in keys) + ", n long")
    sums = counted.rollup(*keys).agg(F.sum("n").alias("n"))
    phrases = sums.where(" AND ".join(f"coalesce({w}, '-') <> ''" for w in words)).where(f"lang IS NOT NULL AND (n >= {least} OR w1 IS NULL)")
    size = sum((F.col(w).isNotNull().cast("int") for w in words), F.lit(0))
    return phrases.select("lang", F.concat_ws(" ", *words).alias("phrase"), size.alias("words"), "n")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each ``lang`` of ``docs`` by how much more often they occur than their parts suggest.

    A phrase has 2 to ``longest`` words (lower-cased A-Z, split at blanks) without
    punctuation or line break between them and occurs ``least`` times or more. Cut in
    two, of which one part occurs ``l`` and the other ``r`` times, a phrase with ``a``
    occurrences scores a * a / (l * r) in millionths; its weakest cut counts. A phrase
    goes if a longer one that holds it occurs at least ``covered`` percent as often.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``. Null texts are empty, a null language is ``und``,
    repeated documents count each time, no documents give no phrases.
    """
    counts = stored(phrase_counts(docs, longest, least))
    phrases = counts.where("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    several = phrases.where("words > 1")
    ways = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, F.col("words") - k).alias("rest")))
    cuts = several.select("lang", "phrase", "a", F.inline(ways))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = {c: f"CAST({c} AS DECIMAL(15, 0))" for c in "alr"}  # a product of three such numbers fits into 38 digits
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000) DIV ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    spots = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("words") - k + 1), lambda i: part(i, k))))
    longer = phrases.where("words > 2").select("lang", F.explode(spots).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * a").select("lang", "phrase", "a", "cut.*")
    ranked = numbered(kept, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")]).where(F.col("place") < top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", (F.col("place") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score")
