"""The operators applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import extraction, language, manifest, mixing, near_texts, near_vectors, packing, perplexity, phrases, secret_scan, token_counts, token_files
from shelfmark.plans.storage import table_root
from shelfmark.sources.sinks import new_version_path
from shelfmark.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and read back where each document lies, with a checksum of its ids."""
    folder = new_version_path(table_root(spark, tables_dir, "token_files"))
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    told = language.language_of("text", language.fit_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), told.alias("told")).select("doc_id", "held_out", "told.*")


def near_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among those that links of 4 bits reach."""
    return near_texts.group_near_texts(read_table(spark, tables_dir, "documents"), words=4, distance=4)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as one epoch of a mixture in which large sources weigh less than their size, in shuffled order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), copy="copy")


def near_embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors whose cosine is at least 0.95."""
    return near_vectors.link_near_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_pages(read_table(spark, tables_dir, "pages"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    scored = perplexity.score_texts(docs, "learn", new_version_path(table_root(spark, tables_dir, "text_scores")))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a manifest of the documents, then hold each against its proof after half of them lost their line breaks."""
    docs = read_table(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaf = manifest.leaf_digest(*columns, "text")
    now = F.when(changed, manifest.leaf_digest(*columns, F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf)
    folder = new_version_path(table_root(spark, tables_dir, "manifest"))
    manifest.write_manifest(docs.select("doc_id", "source", leaf.alias("leaf"), now.alias("now")), folder)
    proofs = manifest.read_proofs(spark, folder).withColumn("folded_root", manifest.fold("now", "siblings", "turns"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document: counts, places and a digest of those that any rule set must find."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_scan.find_secrets("text").alias("found"))
    base = ["assign", "access", "hex"]
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.sha2(told(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), told(F.col("found")).alias("spans")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))
