"""From raw documents to training sequences: four stages, each working on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import language, mixing, near_texts, packing
from shelfmark.llm.queries import tokenizer_file
from shelfmark.plans.storage import table_root
from shelfmark.sources.sinks import new_version_path
from shelfmark.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labels teach; those without letters or with an unsure language go."""
    told = language.language_of("text", language.fit_languages(docs))
    return docs.where(told["score"] >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most 4 bits apart."""
    return near_texts.keep_one_of_each(docs, words=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in shuffled order."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("language", keep_known_languages), ("near copies", drop_near_copies), ("mixture", mix), ("sequences", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each stage's result is stored as Parquet."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_version_path(table_root(spark, tables_dir, "pipeline"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
