"""Count the tokens of every text, to size training runs and find texts over a context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tokens import encoder

BATCH_BYTES = 8 << 20


def even_batches(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of about ``most`` bytes, so short and long texts load a task alike."""
    start = size = 0
    for i, n in enumerate(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + n > most:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    yield texts.slice(start)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` file on the executors. Only
    lengths leave Python. Null and empty texts count nothing; a null or repeated
    key keeps its rows; other columns are ignored; no rows give no rows.
    """
    kind = docs.schema[key].dataType

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            n = [len(ids) // 4 for part in even_batches(batch.column(1)) for ids in known.encode(part.to_pylist())]
            size = pa.compute.binary_length(batch.column(1)).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(n, pa.int64())], ["key", "n_bytes", "n_tokens"])

    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        lengths, f"key {kind.simpleString()}, n_bytes long, n_tokens long"
    )
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
