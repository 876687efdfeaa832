"""Pack documents into as few training sequences as possible, with a proof of how few are possible.

Pieces are dealt out at random to groups that fit a task. Each group packs its
pieces by best-fit decreasing and computes a lower bound on its sequences from
dual feasible functions. A group that needs no more than its bound is certified
and gives up only its emptiest sequence; a group with a gap gives up every
sequence that has room. What was given up is dealt to new groups and packed
again, until one group holds all that is left or the exchanges are used up.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shelfmark.llm.tables import stored
from shelfmark.llm.tokens import encoder


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's ids and the ``end`` id, cut into pieces of ``capacity`` if there are more; the first may be shorter.

    Columns: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``. A null
    text is empty and gives one piece holding the end id.
    """
    tail = int(end).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            rows = []
            for i, ids in enumerate(known.encode(v.as_py() for v in batch.column(1))):
                ids += tail
                n = len(ids) // 4
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((i, piece, start, stop - start, crc32(ids[4 * start : 4 * stop])))
            cols = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(cols[0]), *cols[1:]], ["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"key {kind}, piece long, start long, length long, ids_crc32 long"
    )
    return pieces.select(F.col("key").alias(key), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and its place there, longest items first."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, count = capacity, count, count + 1
        bins[i], places[i] = bin_, capacity - room
        by_room[room - n].append(bin_)
        rooms |= 1 << (room - n)
    return bins, places


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for these items: the largest that a family of dual feasible functions proves.

    One family counts items over ``capacity - e`` as whole bins and drops those
    under ``e``; the other rounds ``(k + 1) * length / capacity`` down to k-ths.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    above, volume = np.cumsum(counts[::-1])[::-1], np.cumsum((counts * sizes)[::-1])[::-1]
    e = np.arange(1, capacity // 2 + 1)
    over = np.append(above, 0)[capacity - e + 1]
    middle = volume[e] - np.append(volume, 0)[capacity - e + 1]
    best = int(np.max(over - (-middle // capacity), initial=-(-volume[0] // capacity)))
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, k * sizes, (scaled // capacity) * capacity)  # in 1 / (k * capacity)
        best = max(best, int(-(-(value * counts).sum() // (k * capacity))))
    return best


def arrange(pieces: DataFrame, capacity: int = 2048, share: int = 20_000, exchanges: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    ``share`` is about how many pieces one group packs at a time. Every row comes
    back once, repeated rows and null keys too; no rows give no rows.
    """
    columns = pieces.columns
    left, done, turn = stored(pieces), [], 0
    while True:
        groups = max(1, -(-left.count() // share))
        last = groups == 1 or turn == exchanges

        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            bins, places = best_fit(lengths, capacity)
            room = capacity - np.bincount(bins, weights=lengths).astype(np.int64)
            certified = len(room) == fewest_bins(lengths, capacity)
            open_ = (np.arange(len(room)) == room.argmax()) if certified else room > 0
            return rows.assign(sequence_id=rows["group"] * 2**32 + bins, offset=places, kept=last | ~open_[bins])

        dealt = left.withColumn("group", (F.rand(turn) * groups).cast("long") + (turn << 26))
        shape = StructType(dealt.schema.fields + [StructField("sequence_id", LongType()), StructField("offset", LongType()), StructField("kept", BooleanType())])
        packed = stored(dealt.groupBy("group").applyInPandas(pack, shape))
        done.append(packed.where("kept").select(*columns, "sequence_id", "offset"))
        if last:
            break
        left, turn = packed.where("not kept").select(*columns), turn + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Columns: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; sequences have no gaps. Null texts count as
    empty, null or repeated keys keep their rows, other columns are ignored.
    """
    return arrange(token_pieces(docs, tokenizer, capacity, end, key, text), capacity)
