"""Mix sources to target weights by repeating documents a Poisson number of times.

Each document draws how often it occurs from a Poisson distribution whose mean is
its source's target repetition rate, by inverting the distribution at a number
hashed from the seed and the document. The same seed gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tables import stored

FEW_SOURCES = 10_000  # their table takes less than 10 MB
TERMS = 80  # of a Poisson distribution with a mean of at most 16


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None, flatten: float, epochs: float, source: str, text: str) -> DataFrame:
    """``source`` and ``rate``: how often a document of each source should occur on average.

    A source's size is its characters plus one per document. Without
    ``weights`` its target share is proportional to its size to the power ``flatten``.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg((F.coalesce(F.sum(F.length(text)), F.lit(0)) + F.count("*")).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    everything, weights_sum = sizes.agg(F.sum("size")).scalar(), sizes.agg(F.sum(weight)).scalar()
    rate = F.coalesce(F.try_divide(epochs * everything * weight, weights_sum * F.col("size")), F.lit(0.0))
    return sizes.select("source", rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    flatten: float = 0.7,
    epochs: float = 1.0,
    seed: int = 1,
    copy: str | None = None,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` with each row repeated by its draw, in an order shuffled across all sources.

    ``weights`` maps sources to shares of the mixture's text (they need not sum to
    one; a source left out gets none); ``epochs`` is the size of the mixture over
    that of ``docs``. ``copy`` names a column to number a row's copies from 1. Rows
    without a source are a source of their own. Rows equal in key and text draw
    alike. No rows give no rows.
    """
    columns = docs.columns
    # Up to 16 a draw: a Poisson number of a larger mean is the sum of several.
    law = repetition_rates(docs, weights, flatten, epochs, source, text).select("source", "rate", F.expr("greatest(1, ceil(rate / 16))").alias("draws"))
    law = law.select("source", "draws", F.expr(f"""
        aggregate(sequence(1, {TERMS}), struct(exp(-rate / draws) AS p, array(exp(-rate / draws)) AS upto),
            (a, k) -> struct(a.p * rate / draws / k AS p, concat(a.upto, array(element_at(a.upto, -1) + a.p * rate / draws / k)) AS upto)).upto""").alias("upto"))
    law = stored(law)
    if law.count() <= FEW_SOURCES:
        law = F.broadcast(law)
    row = docs.select(F.struct(*[F.col(c) for c in columns]).alias("row"), F.col(source).alias("source"), F.xxhash64(F.lit(seed), key, text).alias("ticket"))
    drawn = "size(filter(upto, u -> u <= shiftrightunsigned(xxhash64(ticket, i), 11) / 9007199254740992D))"
    times = f"aggregate(sequence(1L, draws), 0, (n, i) -> n + {drawn})"
    joined = row.join(law.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    copies = joined.withColumn("times", F.expr(times)).where("times > 0").select("row", "ticket", F.explode(F.sequence(F.lit(1), "times")).alias("n"))
    order = F.xxhash64("ticket", "n", F.lit("order"))
    shuffled = copies.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    return shuffled.select("row.*", *([F.col("n").alias(copy)] if copy else []))
