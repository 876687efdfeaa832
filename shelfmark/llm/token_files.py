"""Store token ids compactly, with direct access to single documents.

A folder holds three tables. ``dictionary``: one zstandard dictionary trained
on serialised id arrays. ``shards``: per row, a run of documents in key order,
each compressed on its own with that dictionary, joined in ``payload``;
``offsets`` says where each begins and ``dictionary`` names the dictionary by its
SHA-256. ``starts``: how many ids precede those of each task that wrote shards. Parquet is the container, so any
store that Spark writes to will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.tokens import encoder

SAMPLE_DOCS = 2_000
SAMPLE_IDS = 1_024
DICTIONARY_BYTES = 64 << 10
SHARD_BYTES = 4 << 20


def train_dictionary(docs: DataFrame, tokenizer: str, text: str) -> bytes:
    """A dictionary from the first ``SAMPLE_IDS`` ids of the table's first ``SAMPLE_DOCS`` documents.

    Too few documents to train on serve as the dictionary themselves.
    """
    rows = docs.select(F.substring(text, 1, 8 * SAMPLE_IDS).alias("text")).limit(SAMPLE_DOCS).collect()
    samples = [ids[: 4 * SAMPLE_IDS] for ids in encoder(tokenizer).encode(r.text for r in rows)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end: int = 1, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append ``end`` and write the ids to ``folder`` in ascending ``key`` order.

    ``key`` is an integer; null keys come first and rows that share a key stand
    side by side. A null text is empty. Other columns are ignored. No rows give
    empty tables.
    """
    spark, tail = docs.sparkSession, int(end).to_bytes(4, "little")
    content = train_dictionary(docs, tokenizer, text)
    name = sha256(content).hexdigest()
    spark.createDataFrame([(name, bytearray(content))], "dictionary string, content binary").write.parquet(os.path.join(folder, "dictionary"))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=1)
        squeeze = zstandard.ZstdCompressor(level=1, dict_data=dictionary).compress
        keys, lengths, payload, offsets = [], [], bytearray(), [0]

        def row() -> pa.RecordBatch:
            whole = {"task": task, "start": start, "dictionary": name, "keys": keys, "lengths": lengths, "offsets": offsets}
            return pa.RecordBatch.from_pylist([whole | {"payload": bytes(payload)}], SHARD_ARROW)

        for batch in batches:
            for k, ids in zip(batch.column(0).to_pylist(), known.encode(v.as_py() for v in batch.column(1))):
                payload += squeeze(ids + tail)
                keys.append(k)
                lengths.append(len(ids) // 4 + 1)
                offsets.append(len(payload))
                if len(payload) >= SHARD_BYTES:
                    yield row()
                    start += sum(lengths)
                    keys, lengths, payload, offsets = [], [], bytearray(), [0]
        if keys:
            yield row()

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    shards = os.path.join(folder, "shards")
    ordered.mapInArrow(shard, SHARD_COLUMNS).write.option("compression", "none").parquet(shards)
    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    tasks = spark.read.parquet(shards).groupBy("task").agg(F.sum(ids).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("task")) - F.col("ids")
    tasks.select("task", before.alias("before")).write.parquet(os.path.join(folder, "starts"))


SHARD_COLUMNS = "task long, start long, dictionary string, keys array<long>, lengths array<long>, offsets array<long>, payload binary"
SHARD_ARROW = pa.schema(
    [("task", pa.int64()), ("start", pa.int64()), ("dictionary", pa.string())]
    + [(c, pa.list_(pa.int64())) for c in ("keys", "lengths", "offsets")]
    + [("payload", pa.binary())]
)


def read_token_files(spark: SparkSession, folder: str, only: list[int] | None = None) -> DataFrame:
    """The stored documents: ``key``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``only`` names the keys to read; the offsets lead straight to them and no
    other document is decompressed.
    """
    dictionaries = {r.dictionary: bytes(r.content) for r in spark.read.parquet(os.path.join(folder, "dictionary")).collect()}
    shards = spark.read.parquet(os.path.join(folder, "shards"))
    if only is not None:
        shards = shards.where(F.arrays_overlap("keys", F.array(*map(F.lit, only)).cast("array<long>")))
    wanted = None if only is None else frozenset(only)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionaries[row["dictionary"]])).decompress
                lengths, at, payload = row["lengths"], row["offsets"], row["payload"]
                begins = row["before"] + row["start"] + np.cumsum([0, *lengths[:-1]])
                picked = [i for i, k in enumerate(row["keys"]) if wanted is None or k in wanted]
                for run in range(0, len(picked), 1_000):
                    some = picked[run : run + 1_000]
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array([row["keys"][i] for i in some], pa.int64()),
                        "start": pa.array([int(begins[i]) for i in some], pa.int64()),
                        "n_tokens": pa.array([lengths[i] for i in some], pa.int64()),
                        "ids": [expand(payload[at[i] : at[i + 1]]) for i in some],
                    })

    starts = spark.read.parquet(os.path.join(folder, "starts"))  # one row per writing task
    placed = shards.join(F.broadcast(starts), "task")
    return placed.mapInArrow(unpack, "key long, start long, n_tokens long, ids binary")
